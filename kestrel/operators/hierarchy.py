"""How many people each manager leads, in reporting lines of any shape.

Almost everybody names one manager.  Their lines are followed by doubling: each round looks
twice as far up, so the rounds grow with the logarithm of the longest line and the table keeps
one row per employee.  People on a loop lead one another and all below them, and are counted as one group.

Where somebody names several managers, ways to the top part and meet again, and sums would count
people twice.  Only the groups connected to such an employee list every pair of employee and leader.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from kestrel.operators.components import connected_components
from kestrel.session import keep_table, keep_table_counted

#: What stands in the manager field of somebody without a manager.
NO_MANAGER = "NULL"


def org_headcount(staff: DataFrame) -> DataFrame:
    """``empno, n_direct, n_total``: the other employees who report to each manager, directly and at any level.

    Only managers with a row of their own appear, and a line ends at one without.  Repeated rows
    and people who report to themselves change nothing; on a loop everybody leads all others.
    """
    lines = staff.select("empno", "manager").where((F.col("manager") != NO_MANAGER) & (F.col("manager") != F.col("empno")))
    known = staff.select(F.col("empno").alias("manager")).distinct()
    lines = keep_table(lines.distinct().join(known, "manager", "left_semi").select("empno", "manager"), "reporting-lines")
    several, n_several = keep_table_counted(
        lines.groupBy("empno").agg(F.count(F.lit(1)).alias("n")).where("n > 1").select("empno"), "several-managers")
    if n_several:
        groups = keep_table(connected_components(lines, "empno", "manager"), "staff-groups")
        parted = groups.join(several, F.col("node") == F.col("empno"), "left_semi").select("component").distinct()
        members = groups.join(parted, "component", "left_semi").select(F.col("node").alias("empno"))
        totals = (_count_pairs(keep_table(lines.join(members, "empno", "left_semi"), "parted-lines"))
                  .unionByName(_count_by_doubling(keep_table(lines.join(members, "empno", "left_anti"), "single-lines"))))
    else:
        totals = _count_by_doubling(lines)
    direct = lines.groupBy("manager").agg(F.count(F.lit(1)).alias("n_direct"))
    return direct.join(totals, "manager").select(F.col("manager").alias("empno"), "n_direct", "n_total")


def _count_pairs(lines: DataFrame) -> DataFrame:
    """``manager, n_total`` from all pairs of an employee and somebody above, found with ever longer steps."""
    pairs, n = keep_table_counted(lines, "led-pairs")
    before = -1
    while n != before:
        further = (pairs.select("empno", F.col("manager").alias("middle"))
                   .join(pairs.select(F.col("empno").alias("middle"), "manager"), "middle").select("empno", "manager"))
        before = n
        pairs, n = keep_table_counted(pairs.unionByName(further).distinct(), "led-pairs")
    return pairs.where("empno != manager").groupBy("manager").agg(F.count(F.lit(1)).alias("n_total"))


def _skip(lines: DataFrame) -> DataFrame:
    """Lines of twice the length; those that end before have no row."""
    above = lines.select(F.col("empno").alias("middle"), "manager")
    return lines.select("empno", F.col("manager").alias("middle")).join(above, "middle").select("empno", "manager")


def _on_loops(lines: DataFrame) -> DataFrame:
    """``empno`` of everybody on a loop: whom lines still reach when they are followed for ever.

    Fewer and fewer people stand at the end of ever longer lines; once doubling loses nobody, they are on loops.
    """
    reached, n = keep_table_counted(lines.select("manager").distinct(), "line-ends")
    before = -1
    while n and n != before:
        lines, before = keep_table(_skip(lines), "long-lines"), n
        reached, n = keep_table_counted(lines.select("manager").distinct(), "line-ends")
    return reached.withColumnRenamed("manager", "empno")


def _count_by_doubling(lines: DataFrame) -> DataFrame:
    """``manager, n_total`` where nobody names several managers."""
    loops = _on_loops(lines)
    people = lines.select("empno").unionByName(lines.select(F.col("manager").alias("empno"))).distinct()
    # Loops are cut open: nobody on one has a manager, and each leads those who don't pass another of the loop.
    open_lines = lines.join(loops, "empno", "left_anti")
    state, rising = keep_table_counted(
        people.join(open_lines, "empno", "left").select("empno", "manager", F.lit(1).cast("bigint").alias("n"),
                                                        F.col("manager").isNotNull().alias("rising")), "led-people", flag="rising")
    while rising:
        below = state.where("rising").groupBy(F.col("manager").alias("empno")).agg(F.sum("n").alias("below"))
        above = state.where("rising").select(F.col("empno").alias("manager"), F.col("manager").alias("further"))
        following = (state.join(above, "manager", "left").join(below, "empno", "left")
                     .select("empno", F.col("further").alias("manager"), (F.col("n") + F.coalesce("below", F.lit(0))).alias("n"),
                             F.col("further").isNotNull().alias("rising")))
        state, rising = keep_table_counted(following, "led-people", flag="rising")
    looped = lines.join(loops, "empno", "left_semi")
    groups = connected_components(looped, "empno", "manager").withColumnRenamed("node", "empno")
    grouped = keep_table(state.select("empno", "n").join(groups, "empno", "left"), "led-groups")
    whole = grouped.where("component IS NOT NULL").groupBy("component").agg(F.sum("n").alias("whole"))
    return grouped.join(whole, "component", "left").select(
        F.col("empno").alias("manager"), (F.coalesce("whole", "n") - 1).alias("n_total"))
