"""Text helpers: word tokens and SQL LIKE patterns."""

from pyspark.sql import Column
from pyspark.sql import functions as F

# A run of non-word characters; word characters are ASCII letters, digits
# and underscore (Java's \W without Unicode classes), so accented letters
# and apostrophes separate words.
NON_WORD_RUN = r"\W+"
TRAILING_NON_WORD = r"\W+$"
EDGE_SPACE = r"^\s+|\s+$"

# Characters with a meaning in Java regular expressions.
_REGEX_SPECIAL = set("\\^$.|?*+()[]{}")


def tokens(line: Column, keep_empty: bool = True) -> Column:
    """The word tokens of a line, as an array.

    An empty line gives one empty token.  Otherwise a trailing run of
    non-word characters is removed; a line with nothing left gives no token;
    the rest is split on runs of non-word characters, and a leading run gives
    one leading empty token.  ``keep_empty=False`` drops empty tokens.
    """
    stripped = F.regexp_replace(line, TRAILING_NON_WORD, "")
    split = (F.when(line == F.lit(""), F.array(F.lit("")))
             .when(stripped == F.lit(""), F.array().cast("array<string>"))
             .otherwise(F.split(stripped, NON_WORD_RUN, -1)))
    if keep_empty:
        return split
    return F.filter(split, lambda t: t != F.lit(""))


def strip_space(text: Column) -> Column:
    """Remove leading and trailing white space (spaces, tabs, line breaks)."""
    return F.regexp_replace(text, EDGE_SPACE, "")


def like_regex(pattern: str) -> str:
    """An anchored regular expression equivalent to an SQL LIKE pattern.

    ``%`` matches any run of characters (line breaks included), ``_``
    exactly one character, and every other character only itself; there is
    no escape character.
    """
    out = []
    for ch in pattern:
        if ch == "%":
            out.append(".*")
        elif ch == "_":
            out.append(".")
        elif ch in _REGEX_SPECIAL:
            out.append("\\" + ch)
        else:
            out.append(ch)
    return "(?s)^" + "".join(out) + r"\z"
