"""Durations of the attendance reports.

Reports give a duration twice: as whole ``minutes`` and as the legacy
"hours-dot-minutes" number ``hm``, where the minutes are written unpadded
after the dot and the text read back as a decimal number.  8h05 and 8h50
therefore both read 8.5, and 8h00 reads 8.0.
"""

from pyspark.sql import Column
from pyspark.sql import functions as F


def whole_minutes(millis: Column) -> Column:
    """Milliseconds truncated to whole minutes (integer division by 60000)."""
    return F.floor(millis / F.lit(60000)).cast("bigint")


def hm_numerator(minutes: Column) -> Column:
    """``100h + (10m if m < 10 else m)`` for ``h = minutes div 60``, ``m = minutes mod 60``.

    Means of ``hm`` values sum these integers and divide by 100 at the end.
    """
    h = F.floor(minutes / F.lit(60)).cast("bigint")
    m = minutes - h * 60
    return h * 100 + F.when(m < 10, m * 10).otherwise(m)


def hm(minutes: Column) -> Column:
    """The hours-dot-minutes number of a whole-minute duration."""
    return hm_numerator(minutes) / F.lit(100.0)
