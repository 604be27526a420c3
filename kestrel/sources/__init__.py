"""Readers and writers for the raw inputs and saved tables."""

from kestrel.sources.readers import (Loaded, film_genres, load_badge_swipes, load_ratings,
                                     parse_adjacency, parse_hero_names, read_badge_swipes,
                                     read_book_lines, read_customer_orders, read_film_genres,
                                     read_films, read_films_with_flags, read_genres,
                                     read_hero_graph, read_hero_names, read_lines, read_people,
                                     read_ratings, read_staff, read_table, read_users, resolve_films,
                                     tag_badge_swipes, validate_badge_swipes, validate_ratings)
from kestrel.sources.schemas import BADGE_SWIPES
from kestrel.sources.validation import CHECKS, set_aside
from kestrel.sources.writers import (read_sets, read_similarities, write_sets,
                                     write_similarities)

__all__ = [
    "BADGE_SWIPES", "CHECKS", "Loaded", "film_genres", "load_badge_swipes", "load_ratings", "parse_adjacency",
    "parse_hero_names", "read_badge_swipes", "read_book_lines", "read_customer_orders",
    "read_film_genres", "read_films", "read_films_with_flags", "read_genres", "read_hero_graph",
    "read_hero_names", "read_lines", "read_people", "read_ratings", "read_sets",
    "read_similarities", "read_staff", "read_table", "read_users", "resolve_films", "set_aside", "tag_badge_swipes",
    "validate_badge_swipes",
    "validate_ratings", "write_sets", "write_similarities",
]
