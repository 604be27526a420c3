"""Staff, people and customer reports.

Inputs are the frames of :mod:`kestrel.sources`: ``staff`` (nine fields),
``people`` (``id, name, age, num_friends``) and ``orders``
(``customer_id, product_id, amount``).  Comparisons on text are exact and
case-sensitive; repeated rows count each time.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from kestrel.functions import like_regex
from kestrel.operators.running import running_sum
from kestrel.operators.splits import global_positions

# Default parameters of the staff and people reports.
DESIGNATION = "CLERK"
DEPT = "IT"
MACHINE = "Desktop"
NAME_PATTERN = "A%S"
NTH = 2
AGE_LO = 13
AGE_HI = 19
# Customers whose running spend is summed up in one task.
RANKS_PER_BLOCK = 100_000

STAFF_COLUMNS = ["empno", "ename", "sal", "dept", "machine"]


def mean_salary(staff: DataFrame) -> DataFrame:
    """``avg_sal``: mean of the non-null salaries; null if there is none."""
    return staff.agg(F.avg("sal").alias("avg_sal"))


def max_salary(staff: DataFrame, designation: str = DESIGNATION) -> DataFrame:
    """``max_sal``: highest salary within one designation."""
    return staff.filter(F.col("designation") == F.lit(designation)).agg(F.max("sal").alias("max_sal"))


def min_salary(staff: DataFrame, designation: str = DESIGNATION) -> DataFrame:
    """``min_sal``: lowest salary within one designation."""
    return staff.filter(F.col("designation") == F.lit(designation)).agg(F.min("sal").alias("min_sal"))


def staff_by_equipment(staff: DataFrame, dept: str = DEPT, machine: str = MACHINE) -> DataFrame:
    """Staff of one department working on one kind of machine."""
    return (staff.filter((F.col("dept") == F.lit(dept)) & (F.col("machine") == F.lit(machine)))
            .select(*STAFF_COLUMNS))


def staff_by_name(staff: DataFrame, pattern: str = NAME_PATTERN) -> DataFrame:
    """Staff whose name matches an SQL LIKE pattern in full, case-sensitively.

    The pattern has no escape character: only ``%`` and ``_`` are special.
    """
    return staff.filter(F.col("ename").rlike(like_regex(pattern))).select(*STAFF_COLUMNS)


def nth_highest_salary(staff: DataFrame, n: int = NTH) -> DataFrame:
    """Everyone paid the salary of the ``n``-th row by salary, descending.

    Rows, not distinct values: a tie at the top can make the second row's
    salary the top salary.  The ``n`` largest salaries come from a top-k
    (each task keeps its own ``n`` best, then they are merged), and the
    single qualifying salary is joined back; fewer than ``n`` rows give no
    rows.
    """
    paid = staff.filter(F.col("sal").isNotNull())
    top = paid.select("sal").orderBy(F.col("sal").desc()).limit(n)
    nth = (top.agg(F.count(F.lit(1)).alias("rows"), F.min("sal").alias("nth_sal"))
           .filter(F.col("rows") == F.lit(n)).select("nth_sal"))
    return (paid.join(F.broadcast(nth), paid.sal == nth.nth_sal, "left_semi")
            .select(*STAFF_COLUMNS))


def people_in_age_range(people: DataFrame, lo: int = AGE_LO, hi: int = AGE_HI) -> DataFrame:
    """People with ``lo <= age <= hi``, all four columns; null ages never match."""
    return people.filter(F.col("age").between(F.lit(lo), F.lit(hi)))


# The age selection as SQL over a registered view, with named parameters.
AGE_RANGE_SQL = "SELECT id, name, age, num_friends FROM {view} WHERE age BETWEEN :lo AND :hi"


def people_in_age_range_sql(spark: SparkSession, people: DataFrame, lo: int = AGE_LO, hi: int = AGE_HI,
                            view: str = "people") -> DataFrame:
    """:func:`people_in_age_range` through SQL: registers ``people`` as a view and
    runs one parameterised selection."""
    people.createOrReplaceTempView(view)
    return spark.sql(AGE_RANGE_SQL.format(view=view), args={"lo": lo, "hi": hi})


def customer_spend(orders: DataFrame) -> DataFrame:
    """``customer_id, total``: exact decimal sum per customer, smallest first.

    Refunds and repeated rows count; the total is null when all of a
    customer's amounts are null (those sort first).  Summing ``decimal(18,2)``
    gives ``decimal(28,2)``, which cannot lose a cent.
    """
    return (orders.groupBy("customer_id").agg(F.sum("amount").cast("decimal(28,2)").alias("total"))
            .orderBy(F.col("total").asc_nulls_first(), "customer_id"))


def spend_concentration(spend: DataFrame) -> DataFrame:
    """``rank, customer_id, total, running_share`` of the customers with a total, biggest first.

    ``spend`` is :func:`customer_spend`.  ``running_share`` is the exact sum of the totals up to this
    rank over the sum of all, null when that is 0; refunds can lift it above 1 on the way.  Customers
    are range-sorted, and each block of ranks is summed up by itself: no task sees them all.
    """
    ranked = global_positions(spend.where("total IS NOT NULL"), [F.col("total").desc(), F.col("customer_id").asc()], pos="rank")
    everything = ranked.agg(F.sum("total")).first()[0]
    blocks = ranked.withColumn("block", F.floor((F.col("rank") - 1) / RANKS_PER_BLOCK))
    share = F.col("running").cast("double") / F.lit(float(everything)) if everything else F.lit(None).cast("double")
    return (running_sum(blocks, [], "block", ["rank"], "total", "running")
            .select("rank", "customer_id", "total", share.alias("running_share")).orderBy("rank"))


def department_salary_stats(staff: DataFrame) -> DataFrame:
    """``dept, n_staff, avg_sal, min_sal, max_sal`` per department as stored."""
    return staff.groupBy("dept").agg(
        F.count("sal").alias("n_staff"), F.avg("sal").alias("avg_sal"),
        F.min("sal").alias("min_sal"), F.max("sal").alias("max_sal"))


def mean_friends_by_age(people: DataFrame) -> DataFrame:
    """``age, n, avg_friends`` per non-null age; implausible ages are their own groups."""
    return (people.filter(F.col("age").isNotNull())
            .groupBy("age").agg(F.count(F.lit(1)).alias("n"), F.avg("num_friends").alias("avg_friends")))


def staff_reports(staff: DataFrame, designation: str = DESIGNATION, dept: str = DEPT, machine: str = MACHINE,
                  pattern: str = NAME_PATTERN, n: int = NTH) -> DataFrame:
    """All staff reports in one table: ``report, value`` and the staff columns.

    ``mean_salary``, ``max_salary`` and ``min_salary`` rows carry a value;
    ``staff_by_equipment``, ``staff_by_name`` and ``nth_highest_salary`` rows
    carry the matching staff.
    """
    def scalar(name: str, frame: DataFrame, col: str) -> DataFrame:
        return frame.select(F.lit(name).alias("report"), F.col(col).cast("double").alias("value"),
                            *[F.lit(None).cast(t).alias(c) for c, t in
                              [("empno", "string"), ("ename", "string"), ("sal", "int"),
                               ("dept", "string"), ("machine", "string")]])

    def listing(name: str, frame: DataFrame) -> DataFrame:
        return frame.select(F.lit(name).alias("report"), F.lit(None).cast("double").alias("value"),
                            *STAFF_COLUMNS)

    parts = [
        scalar("mean_salary", mean_salary(staff), "avg_sal"),
        scalar("max_salary", max_salary(staff, designation), "max_sal"),
        scalar("min_salary", min_salary(staff, designation), "min_sal"),
        listing("staff_by_equipment", staff_by_equipment(staff, dept, machine)),
        listing("staff_by_name", staff_by_name(staff, pattern)),
        listing("nth_highest_salary", nth_highest_salary(staff, n)),
    ]
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out
