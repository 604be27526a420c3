"""Attendance reports from a badge log.

Input: swipes ``emp_id, name, designation, ts_ms, status, day`` as
:func:`kestrel.sources.read_badge_swipes` returns them (``day`` a date).
Status is never interpreted: swipes pair up by their position in time.

Every report is built on one **daily table** with a row per employee and
day.  Within a day, with swipes sorted by time and numbered 1, 2, ...:

- ``span`` is last minus first swipe;
- ``inside`` is the sum of the intervals 1-2, 3-4, ... (an odd last swipe
  adds nothing);
- ``longest break`` is the largest of the intervals 2-3, 4-5, ... (0 if none).

Each duration is truncated to whole minutes once per day.  The window and
the aggregate share one hash partitioning on ``(emp_id, day)``, so the
table costs one shuffle.

Reports on some days need only the swipes of these days.  Names and
designations come from the whole log, which can be given apart as ``log``.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from kestrel.functions import hm, hm_numerator, strip_space, whole_minutes

# Default parameters: the report day, the short-day limit in minutes, the
# day count of the monthly means, and the part-time cohort and its period.
WORK_START = dt.time(9, 0)
REPORT_DAY = dt.date(2026, 12, 2)
SHORT_DAY_MINUTES = 480
PERIOD_DAYS = 31
COHORT_DESIGNATION = "PT"
COHORT_START = dt.date(2026, 12, 15)
COHORT_END = dt.date(2026, 12, 20)

# Length of the slots in which a day's headcount is swept.
SLOT_MS = 3_600_000

DAILY_COLUMNS = ["emp_id", "day", "swipes", "span_minutes", "inside_minutes", "longest_break_minutes"]


def _daily(swipes: DataFrame, keys: list[str], *more: Column) -> DataFrame:
    w = Window.partitionBy(*keys).orderBy("ts_ms")
    ordered = (swipes.withColumn("rn", F.row_number().over(w))
               .withColumn("gap", F.col("ts_ms") - F.lag("ts_ms").over(w)))
    even = F.col("rn") % 2 == 0
    return ordered.groupBy(*keys).agg(
        F.count(F.lit(1)).alias("swipes"),
        whole_minutes(F.max("ts_ms") - F.min("ts_ms")).alias("span_minutes"),
        whole_minutes(F.coalesce(F.sum(F.when(even, F.col("gap"))), F.lit(0))).alias("inside_minutes"),
        whole_minutes(F.coalesce(F.max(F.when(~even, F.col("gap"))), F.lit(0))).alias("longest_break_minutes"),
        *more)


def attendance_daily(swipes: DataFrame) -> DataFrame:
    """``emp_id, day, swipes, span_minutes, inside_minutes, longest_break_minutes``.

    Repeated rows are separate swipes (a zero-length interval).
    """
    return _daily(swipes.select("emp_id", "day", "ts_ms"), ["emp_id", "day"])


def employee_names(swipes: DataFrame) -> DataFrame:
    """``emp_id, name``: the name on the employee's latest named swipe.

    Latest means the largest ``ts_ms``, ties going to the greatest name; the
    chosen name is returned without surrounding white space.  An employee
    who never has a name gets null.  ``max`` of a struct is combined
    map-side, so a busy employee costs one partial row per task.
    """
    latest = F.max(F.when(F.col("name").isNotNull(), F.struct("ts_ms", "name")))
    return (swipes.groupBy("emp_id").agg(latest.alias("latest"))
            .select("emp_id", strip_space(F.col("latest.name")).alias("name")))


def _on_day(daily: DataFrame, day: dt.date) -> DataFrame:
    return daily.filter(F.col("day") == F.lit(day))


def _with_names(frame: DataFrame, swipes: DataFrame) -> DataFrame:
    """Attach :func:`employee_names`; names are one row per id, so this keeps rows."""
    return frame.join(employee_names(swipes), "emp_id", "left")


def _minutes_report(swipes: DataFrame, day: dt.date, column: str, log: DataFrame | None) -> DataFrame:
    daily = _on_day(attendance_daily(swipes), day).select("emp_id", F.col(column).alias("minutes"))
    return (_with_names(daily, swipes if log is None else log)
            .select("emp_id", "name", "minutes", hm(F.col("minutes")).alias("hm")))


def daily_span(swipes: DataFrame, day: dt.date = REPORT_DAY) -> DataFrame:
    """``emp_id, minutes, hm``: first-to-last span of each employee present on ``day``."""
    return (_on_day(attendance_daily(swipes), day)
            .select("emp_id", F.col("span_minutes").alias("minutes"), hm(F.col("span_minutes")).alias("hm"))
            .orderBy("emp_id"))


def short_days(swipes: DataFrame, day: dt.date = REPORT_DAY, max_minutes: int = SHORT_DAY_MINUTES,
               log: DataFrame | None = None) -> DataFrame:
    """``emp_id, name, minutes, hm`` with a span of at most ``max_minutes``, shortest first."""
    return (_minutes_report(swipes, day, "span_minutes", log)
            .filter(F.col("minutes") <= F.lit(max_minutes))
            .orderBy("minutes", "emp_id"))


def mean_span(swipes: DataFrame, day: dt.date = REPORT_DAY) -> DataFrame:
    """``avg_minutes, avg_hm`` over the employees present on ``day``; null if nobody was."""
    daily = _on_day(attendance_daily(swipes), day)
    return daily.agg(F.avg("span_minutes").alias("avg_minutes"),
                     (F.avg(hm_numerator(F.col("span_minutes"))) / F.lit(100.0)).alias("avg_hm"))


def span_calendar(swipes: DataFrame) -> DataFrame:
    """``emp_id, name, days``: each employee's ``(day, minutes, hm)`` list in calendar order.

    The list has one entry per day the employee swiped, so its length is
    bounded by the days the log covers.
    """
    entry = F.struct(F.col("day"), F.col("span_minutes").alias("minutes"), hm(F.col("span_minutes")).alias("hm"))
    per_emp = (attendance_daily(swipes).groupBy("emp_id")
               .agg(F.sort_array(F.collect_list(entry)).alias("days")))
    return _with_names(per_emp, swipes).select("emp_id", "name", "days")


def period_mean_span(swipes: DataFrame, n_days: int = PERIOD_DAYS) -> DataFrame:
    """``emp_id, name, avg_minutes, avg_hm``: daily spans summed over the log, divided by ``n_days``."""
    per_emp = attendance_daily(swipes).groupBy("emp_id").agg(
        F.sum("span_minutes").alias("total"), F.sum(hm_numerator(F.col("span_minutes"))).alias("total_hm"))
    return (_with_names(per_emp, swipes)
            .select("emp_id", "name", (F.col("total") / F.lit(float(n_days))).alias("avg_minutes"),
                    (F.col("total_hm") / F.lit(float(n_days)) / F.lit(100.0)).alias("avg_hm"))
            .orderBy(F.col("avg_minutes").desc(), "emp_id"))


def cohort_mean_span(swipes: DataFrame, start: dt.date = COHORT_START, end: dt.date = COHORT_END,
                     designation: str = COHORT_DESIGNATION, log: DataFrame | None = None) -> DataFrame:
    """``emp_id, name, avg_minutes, avg_hm`` for one designation over ``start..end``.

    The cohort is every employee with at least one swipe of that designation
    on any date; all of a member's swipes then count.  Means divide by the
    number of days in the range, so an absent day counts 0 and a member who
    never swiped in the range gets 0.0.
    """
    n_days = (end - start).days + 1
    log = swipes if log is None else log
    cohort = (log.filter(F.col("designation") == F.lit(designation))
              .groupBy("emp_id").agg(F.count(F.lit(1)).alias("_n")).select("emp_id"))
    in_range = (attendance_daily(swipes).filter(F.col("day").between(F.lit(start), F.lit(end)))
                .groupBy("emp_id").agg(F.sum("span_minutes").alias("total"),
                                       F.sum(hm_numerator(F.col("span_minutes"))).alias("total_hm")))
    members = cohort.join(in_range, "emp_id", "left")
    return (_with_names(members, log)
            .select("emp_id", "name",
                    (F.coalesce(F.col("total"), F.lit(0)) / F.lit(float(n_days))).alias("avg_minutes"),
                    (F.coalesce(F.col("total_hm"), F.lit(0)) / F.lit(float(n_days)) / F.lit(100.0)).alias("avg_hm"))
            .orderBy(F.col("avg_minutes").desc(), "emp_id"))


def _int_div(a: Column, b: int) -> Column:
    return F.floor(a / F.lit(b)).cast("bigint")


def mean_swipes(swipes: DataFrame, n_days: int = PERIOD_DAYS) -> DataFrame:
    """``emp_id, name, avg_swipes``: swipes integer-divided by ``n_days``, highest first."""
    counts = swipes.groupBy("emp_id").agg(F.count(F.lit(1)).alias("n"))
    return (_with_names(counts, swipes)
            .select("emp_id", "name", _int_div(F.col("n"), n_days).alias("avg_swipes"))
            .orderBy(F.col("avg_swipes").desc(), "emp_id"))


def time_inside(swipes: DataFrame, day: dt.date = REPORT_DAY, log: DataFrame | None = None) -> DataFrame:
    """``emp_id, name, minutes, hm``: time inside on ``day``, breaks excluded, longest first."""
    return _minutes_report(swipes, day, "inside_minutes", log).orderBy(F.col("minutes").desc(), "emp_id")


def longest_break(swipes: DataFrame, day: dt.date = REPORT_DAY, log: DataFrame | None = None) -> DataFrame:
    """``emp_id, name, minutes, hm``: longest time out on ``day``, longest first."""
    return _minutes_report(swipes, day, "longest_break_minutes", log).orderBy(F.col("minutes").desc(), "emp_id")


def monthly_attendance_summary(swipes: DataFrame) -> DataFrame:
    """One row per employee over the whole log.

    ``emp_id, name, days_present, swipes, span_minutes, inside_minutes,
    longest_break_minutes``: counts and sums of the daily table, and the
    largest daily break.
    """
    per_emp = attendance_daily(swipes).groupBy("emp_id").agg(
        F.count(F.lit(1)).alias("days_present"), F.sum("swipes").alias("swipes"),
        F.sum("span_minutes").alias("span_minutes"), F.sum("inside_minutes").alias("inside_minutes"),
        F.max("longest_break_minutes").alias("longest_break_minutes"))
    return (_with_names(per_emp, swipes)
            .select("emp_id", "name", "days_present", "swipes", "span_minutes", "inside_minutes",
                    "longest_break_minutes"))


def weekly_inside_time(swipes: DataFrame) -> DataFrame:
    """One row per employee and week (weeks start on Monday).

    ``emp_id, week_start, days_present, swipes, span_minutes,
    inside_minutes``: sums of the daily table over the days of the week
    the employee was present.  Each daily row is already whole minutes, so
    the weekly sums add exactly.
    """
    daily = attendance_daily(swipes).withColumn("week_start", F.to_date(F.date_trunc("week", F.col("day"))))
    return daily.groupBy("emp_id", "week_start").agg(
        F.count(F.lit(1)).alias("days_present"), F.sum("swipes").alias("swipes"),
        F.sum("span_minutes").alias("span_minutes"), F.sum("inside_minutes").alias("inside_minutes"))


def odd_swipe_days(swipes: DataFrame) -> DataFrame:
    """``emp_id, day, swipes`` for days with an odd swipe count (a missed swipe)."""
    return (attendance_daily(swipes).filter(F.col("swipes") % 2 == 1)
            .select("emp_id", "day", "swipes"))


# Target quantiles of the span distribution and the accuracy of the sketch:
# its rank error is at most 1 / accuracy.
SPAN_QUANTILES = (0.5, 0.9, 0.99)
QUANTILE_ACCURACY = 10000


def approx_span_quantiles(swipes: DataFrame) -> DataFrame:
    """``p50, p90, p99``: approximate quantiles of the daily first-to-last span.

    Uses Spark's mergeable quantile sketch (Greenwald-Khanna summaries merged
    across tasks), whose rank error is at most ``1 / QUANTILE_ACCURACY``.
    """
    q = F.percentile_approx("span_minutes", list(SPAN_QUANTILES), QUANTILE_ACCURACY)
    return (attendance_daily(swipes).agg(q.alias("q"))
            .select(*[F.get("q", i).cast("bigint").alias(name)
                      for i, name in enumerate(["p50", "p90", "p99"])]))


def late_arrivals(swipes: DataFrame, start: dt.time = WORK_START) -> DataFrame:
    """``emp_id, name, day, first_ts_ms, delay_minutes`` where the first swipe of a day is later than ``start``.

    ``start`` is a UTC time on the day that the swipes are booked on, so a night
    shift's first swipe after midnight is measured from the day before.
    """
    begin = F.unix_date("day").cast("bigint") * 86_400_000 + (start.hour * 60 + start.minute) * 60_000
    first = (swipes.groupBy("emp_id", "day").agg(F.min("ts_ms").alias("first_ts_ms"))
             .filter(F.col("first_ts_ms") > begin))
    return _with_names(first, swipes).select(
        "emp_id", "name", "day", "first_ts_ms", F.floor((F.col("first_ts_ms") - begin) / 60_000).alias("delay_minutes"))


def peak_headcount_daily(swipes: DataFrame) -> DataFrame:
    """``day, n_present, peak, peak_ts_ms``: the most employees inside at one moment of each day, and when.

    An employee is inside from the 1st swipe up to the 2nd, from the 3rd up to the 4th and so on;
    an odd last swipe opens nothing.  ``peak_ts_ms`` is the first moment with that many inside,
    null when nobody ever was.

    The swipes of a day are merged to one row per moment with the change it brings.  A day is
    swept in slots of an hour, each by itself; what was inside before a slot comes from the slots'
    totals, of which a day has a few dozen.
    """
    own = Window.partitionBy("emp_id", "day").orderBy("ts_ms")
    turn = F.row_number().over(own)
    change = F.when(turn % 2 == 0, F.lit(-1)).when(F.lead("ts_ms").over(own).isNotNull(), F.lit(1)).otherwise(F.lit(0))
    moments = (swipes.select("emp_id", "day", "ts_ms")
               .select("day", "ts_ms", change.alias("change"), (turn == 1).cast("int").alias("first"))
               .groupBy("day", F.floor(F.col("ts_ms") / SLOT_MS).alias("slot"), "ts_ms")
               .agg(F.sum("change").alias("change"), F.sum("first").alias("present")))
    inside = F.sum("change").over(Window.partitionBy("day", "slot").orderBy("ts_ms"))
    slots = (moments.withColumn("inside", inside).groupBy("day", "slot")
             .agg(F.sum("change").alias("change"), F.sum("present").alias("present"),
                  F.max(F.struct("inside", (-F.col("ts_ms")).alias("earlier"))).alias("top")))
    before = F.sum("change").over(Window.partitionBy("day").orderBy("slot").rowsBetween(Window.unboundedPreceding, -1))
    most = F.struct((F.coalesce(before, F.lit(0)) + F.col("top.inside")).alias("inside"), F.col("top.earlier").alias("earlier"))
    return (slots.withColumn("most", most).groupBy("day")
            .agg(F.sum("present").alias("n_present"), F.max("most").alias("most"))
            .select("day", "n_present", F.col("most.inside").alias("peak"),
                    F.when(F.col("most.inside") > 0, -F.col("most.earlier")).alias("peak_ts_ms")))


def daily_with_rejects(tagged: DataFrame, designation: str = COHORT_DESIGNATION) -> DataFrame:
    """The daily table and the rejected rows together, from a single pass over the log.

    ``tagged`` has the raw swipes with their parsed ``day``, the ``day_text`` it came from and a
    ``fault``, null for good rows.  Good rows become one row per employee and day, with the number of
    swipes under ``designation`` as ``of_cohort``; every rejected row stays a row of its own with its
    fields in ``rejected``.
    """
    own_row = F.when(F.col("fault").isNotNull(), F.monotonically_increasing_id()).alias("own_row")
    raw = F.when(F.col("fault").isNotNull(), F.struct("emp_id", "name", "designation", "ts_ms", "status",
                                                      F.col("day_text").alias("day"), F.col("fault").alias("reason")))
    rows = tagged.select("emp_id", "day", "ts_ms", own_row, (F.col("designation") == designation).alias("of_cohort"),
                         raw.alias("rejected"))
    return _daily(rows, ["emp_id", "day", "own_row"], F.count_if("of_cohort").alias("of_cohort"),
                  F.first("rejected").alias("rejected")).drop("own_row")


def attendance_answers(daily: DataFrame, day: dt.date = REPORT_DAY, max_minutes: int = SHORT_DAY_MINUTES,
                       n_days: int = PERIOD_DAYS, start: dt.date = COHORT_START, end: dt.date = COHORT_END) -> DataFrame:
    """``question, emp_id, value``: nine reports from one row per employee.

    1 span on ``day``, 2 the short ones of these, 3 their mean (``emp_id`` is ``all``), 4 summed spans, 5 the same
    per day of the period, 6 mean span of the cohort, 7 swipes per day, 8 time inside and 9 longest break on ``day``.
    """
    on_day = F.col("day") == F.lit(day)
    people = daily.groupBy("emp_id").agg(
        *[F.max(F.when(on_day, F.col(f"{c}_minutes"))).alias(c) for c in ("span", "inside", "longest_break")],
        F.sum("span_minutes").alias("total"), F.sum("swipes").alias("swipes"), F.sum("of_cohort").alias("of_cohort"),
        F.coalesce(F.sum(F.when(F.col("day").between(F.lit(start), F.lit(end)), F.col("span_minutes"))), F.lit(0)).alias("in_range"))
    values = {1: F.col("span"), 2: F.when(F.col("span") <= max_minutes, F.col("span")), 4: F.col("total"),
              5: F.col("total") / float(n_days), 6: F.when(F.col("of_cohort") > 0, F.col("in_range") / float((end - start).days + 1)),
              7: _int_div(F.col("swipes"), n_days), 8: F.col("inside"), 9: F.col("longest_break")}
    answers = people.select("emp_id", F.inline(F.array(*[
        F.struct(F.lit(q).alias("question"), v.cast("double").alias("value")) for q, v in values.items()]))).where("value IS NOT NULL")
    mean = daily.where(on_day).agg(F.avg("span_minutes").alias("value"))
    return (answers.select("question", "emp_id", "value")
            .unionByName(mean.select(F.lit(3).alias("question"), F.lit("all").alias("emp_id"), "value")))


def _joined_periods(periods: DataFrame, *keys: str) -> DataFrame:
    """Periods ``emp_id, designation, first_ts_ms, last_ts_ms, n_swipes`` with neighbours of one designation made one."""
    w = Window.partitionBy("emp_id", *keys).orderBy("first_ts_ms", "designation")
    changed = ~F.col("designation").eqNullSafe(F.lag("designation").over(w))
    return (periods.withColumn("changed", changed.cast("int")).withColumn("period", F.sum("changed").over(w))
            .groupBy("emp_id", *keys, "period", "designation")
            .agg(F.min("first_ts_ms").alias("first_ts_ms"), F.max("last_ts_ms").alias("last_ts_ms"), F.sum("n_swipes").alias("n_swipes"))
            .drop("period"))


def designation_history(swipes: DataFrame) -> DataFrame:
    """``emp_id, designation, first_ts_ms, last_ts_ms, n_swipes``: who held which designation from when to when.

    A period lasts until a swipe shows another designation; going back to an earlier one begins a new
    period.  Swipes of one moment count in order of their designations.

    Equal swipes are counted first and periods are found within slots of time, then joined across them.  So an
    id with a large share of the log is spread over many tasks, and only its few periods meet in one.
    """
    moments = (swipes.groupBy("emp_id", "designation", F.col("ts_ms").alias("first_ts_ms")).agg(F.count(F.lit(1)).alias("n_swipes"))
               .withColumn("last_ts_ms", F.col("first_ts_ms")).withColumn("slot", F.floor(F.col("first_ts_ms") / SLOT_MS)))
    return _joined_periods(_joined_periods(moments, "slot").drop("slot")).select(
        "emp_id", "designation", "first_ts_ms", "last_ts_ms", "n_swipes")
