"""Attendance queries over a data folder's badge log.

Each query takes ``(spark, data_dir)``; reports for one day use
2 December 2026 and the cohort report 15-20 December 2026, as the
launcher of the original reports did.  ``*_SQL`` constants give the same
results in plain SQL over the raw ``badge_swipes`` table.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from kestrel import sources as src
from kestrel.operators import attendance as ops
from kestrel.plans import tables
from kestrel.session import keep_table, new_scratch_dir
from kestrel.sources.badge_archive import read_stored_swipes, store_days


def read_badge_swipes(spark: SparkSession, data_dir: str, quarantine_dir: str | None = None) -> DataFrame:
    """Swipes with a time and a parseable day; the others are written aside with a reason."""
    loaded = src.load_badge_swipes(spark, tables.table_path(data_dir, "badge_swipes"))
    return tables.write_quarantine(loaded, quarantine_dir)


def late_arrivals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Employee days that began after nine o'clock, with the delay."""
    return ops.late_arrivals(tables.badge_swipes(spark, data_dir))


def designation_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Which designation each employee held from when to when."""
    return ops.designation_history(tables.badge_swipes(spark, data_dir))


def badge_archive_job(spark: SparkSession, data_dir: str, archive_dir: str | None = None,
                      quarantine_dir: str | None = None) -> DataFrame:
    """Load the log into the table kept by day at ``archive_dir`` and sum up each loaded day as the table now holds it.

    Without ``archive_dir`` the table is a new one in the shared folder for intermediate tables.
    """
    folder = archive_dir or new_scratch_dir(spark, "badge-archive")
    swipes = read_badge_swipes(spark, data_dir, quarantine_dir)
    store_days(swipes, folder)
    loaded = read_stored_swipes(spark, folder).join(swipes.select("day").distinct(), "day", "left_semi")
    # Employees are counted in two steps, so that a day's swipes needn't meet in one task.
    return (loaded.groupBy("day", "emp_id").agg(F.count(F.lit(1)).alias("n"), F.min("ts_ms").alias("first"), F.max("ts_ms").alias("last"))
            .groupBy("day").agg(F.sum("n").alias("n_swipes"), F.count(F.lit(1)).alias("n_employees"),
                                F.min("first").alias("first_ts_ms"), F.max("last").alias("last_ts_ms")))


def badge_swipes_quarantine(spark: SparkSession, data_dir: str) -> DataFrame:
    """The badge rows set aside: no ``ts_ms`` or an unparseable day, with a reason."""
    return src.load_badge_swipes(spark, tables.table_path(data_dir, "badge_swipes")).quarantine


def attendance_daily(spark: SparkSession, data_dir: str) -> DataFrame:
    return ops.attendance_daily(tables.badge_swipes(spark, data_dir))


def employee_names(spark: SparkSession, data_dir: str) -> DataFrame:
    return ops.employee_names(tables.badge_swipes(spark, data_dir))


def _on_report_day(spark: SparkSession, data_dir: str) -> DataFrame:
    return tables.badge_swipes(spark, data_dir, (ops.REPORT_DAY, ops.REPORT_DAY))


def daily_span(spark: SparkSession, data_dir: str) -> DataFrame:
    return ops.daily_span(_on_report_day(spark, data_dir))


def short_days(spark: SparkSession, data_dir: str) -> DataFrame:
    return ops.short_days(_on_report_day(spark, data_dir), log=tables.badge_swipes(spark, data_dir))


def mean_span(spark: SparkSession, data_dir: str) -> DataFrame:
    return ops.mean_span(_on_report_day(spark, data_dir))


def span_calendar(spark: SparkSession, data_dir: str) -> DataFrame:
    return ops.span_calendar(tables.badge_swipes(spark, data_dir))


def period_mean_span(spark: SparkSession, data_dir: str) -> DataFrame:
    return ops.period_mean_span(tables.badge_swipes(spark, data_dir))


def cohort_mean_span(spark: SparkSession, data_dir: str) -> DataFrame:
    in_range = tables.badge_swipes(spark, data_dir, (ops.COHORT_START, ops.COHORT_END))
    return ops.cohort_mean_span(in_range, log=tables.badge_swipes(spark, data_dir))


def mean_swipes(spark: SparkSession, data_dir: str) -> DataFrame:
    return ops.mean_swipes(tables.badge_swipes(spark, data_dir))


def time_inside(spark: SparkSession, data_dir: str) -> DataFrame:
    return ops.time_inside(_on_report_day(spark, data_dir), log=tables.badge_swipes(spark, data_dir))


def longest_break(spark: SparkSession, data_dir: str) -> DataFrame:
    return ops.longest_break(_on_report_day(spark, data_dir), log=tables.badge_swipes(spark, data_dir))


def monthly_attendance_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    return ops.monthly_attendance_summary(tables.badge_swipes(spark, data_dir))


def weekly_inside_time(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per employee and week: days present, swipes, summed span and time inside."""
    return ops.weekly_inside_time(tables.badge_swipes(spark, data_dir))


def odd_swipe_days(spark: SparkSession, data_dir: str) -> DataFrame:
    return ops.odd_swipe_days(tables.badge_swipes(spark, data_dir))


def approx_span_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    return ops.approx_span_quantiles(tables.badge_swipes(spark, data_dir))


def attendance_longest_break_job(spark: SparkSession, data_dir: str, quarantine_dir: str | None = None) -> DataFrame:
    """The launcher's active report: longest break of each employee on 2 December 2026."""
    return ops.longest_break(_on_report_day(spark, data_dir), log=read_badge_swipes(spark, data_dir, quarantine_dir))


def attendance_reports_job(spark: SparkSession, data_dir: str, quarantine_dir: str | None = None) -> DataFrame:
    """All nine attendance reports as ``question, emp_id, value``, from one reading of the badge log.

    Rows without a time or with an unparseable day are written to ``quarantine_dir`` with a reason.
    """
    tagged = src.tag_badge_swipes(src.read_table(spark, tables.table_path(data_dir, "badge_swipes"), src.BADGE_SWIPES))
    daily = keep_table(ops.daily_with_rejects(tagged), "attendance-daily")
    tables.write_quarantine(src.Loaded(daily.where("rejected IS NULL"), daily.where("rejected IS NOT NULL").select("rejected.*")),
                            quarantine_dir)
    return ops.attendance_answers(daily.where("rejected IS NULL"))


def peak_headcount_daily(spark: SparkSession, data_dir: str) -> DataFrame:
    """The most employees inside at one moment of each day, and when."""
    return ops.peak_headcount_daily(tables.badge_swipes(spark, data_dir))


# ---------------------------------------------------------------- reference SQL

SWIPES_CTE = r"""s AS (
  SELECT emp_id, name, designation, ts_ms, status, CAST(try_strptime(day, '%d/%m/%Y') AS DATE) AS day
  FROM badge_swipes
  WHERE ts_ms IS NOT NULL AND regexp_full_match(day, '[0-9]{1,2}/[0-9]{1,2}/[0-9]{4}')
    AND try_strptime(day, '%d/%m/%Y') IS NOT NULL)"""

DAILY_CTE = """d AS (
  SELECT emp_id, day, count(*) AS swipes,
         CAST((max(ts_ms) - min(ts_ms)) // 60000 AS BIGINT) AS span_minutes,
         CAST(coalesce(sum(gap) FILTER (WHERE rn % 2 = 0), 0) // 60000 AS BIGINT) AS inside_minutes,
         CAST(coalesce(max(gap) FILTER (WHERE rn % 2 = 1), 0) // 60000 AS BIGINT) AS longest_break_minutes
  FROM (SELECT emp_id, day, ts_ms, row_number() OVER w AS rn, ts_ms - lag(ts_ms) OVER w AS gap
        FROM s WINDOW w AS (PARTITION BY emp_id, day ORDER BY ts_ms))
  GROUP BY emp_id, day)"""

NAMES_CTE = r"""nm AS (
  SELECT e.emp_id, l.name FROM (SELECT DISTINCT emp_id FROM s) e LEFT JOIN (
    SELECT emp_id, regexp_replace(name, '^\s+|\s+$', '', 'g') AS name FROM (
      SELECT emp_id, name, row_number() OVER (PARTITION BY emp_id ORDER BY ts_ms DESC, name DESC) AS rn
      FROM s WHERE name IS NOT NULL) WHERE rn = 1) l USING (emp_id))"""


def _hm_num(m: str) -> str:
    return f"(100 * ({m} // 60) + CASE WHEN {m} % 60 < 10 THEN 10 * ({m} % 60) ELSE {m} % 60 END)"


def _hm(m: str) -> str:
    return f"({_hm_num(m)} / 100.0)"


_BASE = f"WITH {SWIPES_CTE}, {DAILY_CTE}, {NAMES_CTE}"
_DAY = "DATE '2026-12-02'"

READ_BADGE_SWIPES_SQL = f"WITH {SWIPES_CTE} SELECT * FROM s"

ATTENDANCE_DAILY_SQL = f"WITH {SWIPES_CTE}, {DAILY_CTE} SELECT * FROM d"

EMPLOYEE_NAMES_SQL = f"WITH {SWIPES_CTE}, {NAMES_CTE} SELECT * FROM nm"

DAILY_SPAN_SQL = f"""{_BASE}
SELECT emp_id, span_minutes AS minutes, {_hm('span_minutes')} AS hm FROM d WHERE day = {_DAY} ORDER BY emp_id"""

SHORT_DAYS_SQL = f"""{_BASE}
SELECT d.emp_id, nm.name, span_minutes AS minutes, {_hm('span_minutes')} AS hm FROM d JOIN nm USING (emp_id)
WHERE day = {_DAY} AND span_minutes <= 480 ORDER BY minutes, emp_id"""

MEAN_SPAN_SQL = f"""{_BASE}
SELECT avg(span_minutes) AS avg_minutes, avg({_hm_num('span_minutes')}) / 100.0 AS avg_hm FROM d WHERE day = {_DAY}"""

SPAN_CALENDAR_SQL = f"""{_BASE}
SELECT d.emp_id, any_value(nm.name) AS name,
       list({{'day': day, 'minutes': span_minutes, 'hm': {_hm('span_minutes')}}} ORDER BY day) AS days
FROM d JOIN nm USING (emp_id) GROUP BY d.emp_id"""

PERIOD_MEAN_SPAN_SQL = f"""{_BASE}
SELECT d.emp_id, any_value(nm.name) AS name, CAST(sum(span_minutes) AS DOUBLE) / 31 AS avg_minutes,
       CAST(sum({_hm_num('span_minutes')}) AS DOUBLE) / 31 / 100.0 AS avg_hm
FROM d JOIN nm USING (emp_id) GROUP BY d.emp_id ORDER BY avg_minutes DESC, d.emp_id"""

COHORT_MEAN_SPAN_SQL = f"""{_BASE},
c AS (SELECT DISTINCT emp_id FROM s WHERE designation = 'PT'),
t AS (SELECT emp_id, sum(span_minutes) AS total, sum({_hm_num('span_minutes')}) AS total_hm FROM d
      WHERE day BETWEEN DATE '2026-12-15' AND DATE '2026-12-20' GROUP BY emp_id)
SELECT c.emp_id, nm.name, CAST(coalesce(t.total, 0) AS DOUBLE) / 6 AS avg_minutes,
       CAST(coalesce(t.total_hm, 0) AS DOUBLE) / 6 / 100.0 AS avg_hm
FROM c LEFT JOIN t USING (emp_id) LEFT JOIN nm USING (emp_id) ORDER BY avg_minutes DESC, c.emp_id"""

MEAN_SWIPES_SQL = f"""{_BASE}
SELECT s.emp_id, any_value(nm.name) AS name, CAST(count(*) // 31 AS BIGINT) AS avg_swipes
FROM s JOIN nm USING (emp_id) GROUP BY s.emp_id ORDER BY avg_swipes DESC, s.emp_id"""


def _day_report_sql(column: str) -> str:
    return f"""{_BASE}
SELECT d.emp_id, nm.name, {column} AS minutes, {_hm(column)} AS hm FROM d JOIN nm USING (emp_id)
WHERE day = {_DAY} ORDER BY minutes DESC, emp_id"""


TIME_INSIDE_SQL = _day_report_sql("inside_minutes")
LONGEST_BREAK_SQL = _day_report_sql("longest_break_minutes")
ATTENDANCE_LONGEST_BREAK_JOB_SQL = LONGEST_BREAK_SQL

MONTHLY_ATTENDANCE_SUMMARY_SQL = f"""{_BASE}
SELECT d.emp_id, any_value(nm.name) AS name, count(*) AS days_present, CAST(sum(swipes) AS BIGINT) AS swipes,
       CAST(sum(span_minutes) AS BIGINT) AS span_minutes, CAST(sum(inside_minutes) AS BIGINT) AS inside_minutes,
       max(longest_break_minutes) AS longest_break_minutes
FROM d JOIN nm USING (emp_id) GROUP BY d.emp_id"""

ODD_SWIPE_DAYS_SQL = f"WITH {SWIPES_CTE}, {DAILY_CTE} SELECT emp_id, day, swipes FROM d WHERE swipes % 2 = 1"

WEEKLY_INSIDE_TIME_SQL = f"""WITH {SWIPES_CTE}, {DAILY_CTE}
SELECT emp_id, CAST(date_trunc('week', day) AS DATE) AS week_start, count(*) AS days_present,
       sum(swipes) AS swipes, sum(span_minutes) AS span_minutes, sum(inside_minutes) AS inside_minutes
FROM d GROUP BY 1, 2"""

DESIGNATION_HISTORY_SQL = f"""WITH {SWIPES_CTE},
marked AS (SELECT *, designation IS DISTINCT FROM lag(designation) OVER (PARTITION BY emp_id ORDER BY ts_ms, designation) AS changed FROM s),
numbered AS (SELECT *, sum(CAST(changed AS INT)) OVER (PARTITION BY emp_id ORDER BY ts_ms, designation ROWS UNBOUNDED PRECEDING) AS period
             FROM marked)
SELECT emp_id, designation, min(ts_ms) AS first_ts_ms, max(ts_ms) AS last_ts_ms, count(*) AS n_swipes
FROM numbered GROUP BY emp_id, designation, period"""

BADGE_ARCHIVE_JOB_SQL = f"""WITH {SWIPES_CTE}
SELECT day, count(*) AS n_swipes, count(DISTINCT emp_id) AS n_employees, min(ts_ms) AS first_ts_ms, max(ts_ms) AS last_ts_ms
FROM s GROUP BY day"""

PEAK_HEADCOUNT_DAILY_SQL = f"""WITH {SWIPES_CTE},
o AS (SELECT emp_id, day, ts_ms, row_number() OVER w AS rn, lead(ts_ms) OVER w AS until
      FROM s WINDOW w AS (PARTITION BY emp_id, day ORDER BY ts_ms)),
stays AS (SELECT * FROM o WHERE rn % 2 = 1 AND until > ts_ms),
counts AS (SELECT a.day, a.ts_ms, count(*) AS inside
           FROM (SELECT DISTINCT day, ts_ms FROM stays) a JOIN stays b ON b.day = a.day AND b.ts_ms <= a.ts_ms AND b.until > a.ts_ms
           GROUP BY 1, 2),
best AS (SELECT * FROM counts QUALIFY row_number() OVER (PARTITION BY day ORDER BY inside DESC, ts_ms) = 1)
SELECT d.day, d.n_present, coalesce(best.inside, 0) AS peak, best.ts_ms AS peak_ts_ms
FROM (SELECT day, count(DISTINCT emp_id) AS n_present FROM s GROUP BY day) d LEFT JOIN best USING (day)"""

_QUESTIONS = {1: ("emp_id", "minutes", DAILY_SPAN_SQL), 2: ("emp_id", "minutes", SHORT_DAYS_SQL),
              3: ("'all'", "avg_minutes", MEAN_SPAN_SQL), 4: ("emp_id", "span_minutes", MONTHLY_ATTENDANCE_SUMMARY_SQL),
              5: ("emp_id", "avg_minutes", PERIOD_MEAN_SPAN_SQL), 6: ("emp_id", "avg_minutes", COHORT_MEAN_SPAN_SQL),
              7: ("emp_id", "avg_swipes", MEAN_SWIPES_SQL), 8: ("emp_id", "minutes", TIME_INSIDE_SQL),
              9: ("emp_id", "minutes", LONGEST_BREAK_SQL)}
ATTENDANCE_REPORTS_JOB_SQL = "\nUNION ALL\n".join(
    f"SELECT {q} AS question, {who} AS emp_id, CAST({value} AS DOUBLE) AS value FROM ({sql})"
    for q, (who, value, sql) in _QUESTIONS.items())
