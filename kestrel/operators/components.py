"""Connected components of an undirected graph of any shape.

Alternates two steps over the edge table.  In the first, every node ties its
larger neighbours to the smallest node it knows; in the second, it ties its
smaller neighbours and itself to the smallest of them.  Distances shrink by
a factor each round, so a long path needs a logarithmic number of rounds,
and the table never grows beyond the number of edges.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Observation
from pyspark.sql import functions as F

from kestrel.session import KeptTable


def connected_components(edges: DataFrame, src: str = "src", dst: str = "dst") -> DataFrame:
    """One row ``(node, component)`` per node that has an edge to another node.

    ``component`` is the smallest node reachable, the node itself included.
    Direction, repeated edges, self-links and null ends do not matter (the
    last two link nothing).  The state of a round is one Parquet table in the
    shared folder, and the table before it is removed once the next exists.
    """
    a, b = F.col(src), F.col(dst)
    links = (edges.where(a.isNotNull() & b.isNotNull() & (a != b))
             .select(F.greatest(a, b).alias("high"), F.least(a, b).alias("low")).distinct())
    kept, state = _keep_round(links)
    while True:
        following, next_state = _keep_round(_tie_lower(_tie_higher(kept.read())))
        kept.remove()
        kept = following
        if next_state == state:
            break
        state = next_state
    stars = kept.read()
    return (stars.select(F.col("high").alias("node"), F.col("low").alias("component"))
            .unionByName(stars.select(F.col("low").alias("node"), F.col("low").alias("component")).distinct()))


def _tie_higher(links: DataFrame) -> DataFrame:
    """Tie the higher neighbours of each node to the least of the node and its neighbours."""
    # A node without lower neighbours is itself the least, so only edges whose lower end has some change.
    least = links.groupBy(F.col("high").alias("low")).agg(F.min("low").alias("least"))
    return links.join(least, "low", "left").select("high", F.coalesce("least", "low").alias("low"))


def _tie_lower(links: DataFrame) -> DataFrame:
    """Tie each node and its lower neighbours to the least of those neighbours."""
    least = links.groupBy("high").agg(F.min("low").alias("least"))
    others = (links.join(least, "high").where(F.col("low") != F.col("least"))
              .select(F.col("low").alias("high"), F.col("least").alias("low")))
    return least.select("high", F.col("least").alias("low")).unionByName(others).distinct()


def _keep_round(links: DataFrame) -> tuple[KeptTable, tuple[int, int]]:
    """Write the edges; a count and an order-free checksum tell whether a round changed them."""
    seen = Observation()
    kept = KeptTable(links.observe(
        seen, F.count(F.lit(1)).alias("n"),
        F.sum(F.xxhash64("high", "low") % F.lit(1 << 31)).alias("checksum")), "components")
    return kept, (seen.get["n"], seen.get["checksum"] or 0)
