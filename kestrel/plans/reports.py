"""Staff, people and customer queries over a data folder.

Each query takes ``(spark, data_dir)``; ``*_SQL`` constants give the same
results in plain SQL over the raw tables.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from kestrel.operators import hierarchy, reports as ops
from kestrel.plans import tables


def read_staff(spark: SparkSession, data_dir: str) -> DataFrame:
    return tables.staff(spark, data_dir)


def read_people(spark: SparkSession, data_dir: str) -> DataFrame:
    return tables.people(spark, data_dir)


def read_customer_orders(spark: SparkSession, data_dir: str) -> DataFrame:
    return tables.customer_orders(spark, data_dir)


def mean_salary(spark: SparkSession, data_dir: str) -> DataFrame:
    return ops.mean_salary(tables.staff(spark, data_dir))


def max_salary(spark: SparkSession, data_dir: str) -> DataFrame:
    return ops.max_salary(tables.staff(spark, data_dir))


def min_salary(spark: SparkSession, data_dir: str) -> DataFrame:
    return ops.min_salary(tables.staff(spark, data_dir))


def staff_by_equipment(spark: SparkSession, data_dir: str) -> DataFrame:
    return ops.staff_by_equipment(tables.staff(spark, data_dir))


def staff_by_name(spark: SparkSession, data_dir: str) -> DataFrame:
    return ops.staff_by_name(tables.staff(spark, data_dir))


def nth_highest_salary(spark: SparkSession, data_dir: str) -> DataFrame:
    return ops.nth_highest_salary(tables.staff(spark, data_dir))


def department_salary_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    return ops.department_salary_stats(tables.staff(spark, data_dir))


def staff_reports_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """All six staff reports as one table (``report, value`` and staff columns)."""
    return ops.staff_reports(tables.staff(spark, data_dir))


def people_in_age_range(spark: SparkSession, data_dir: str) -> DataFrame:
    return ops.people_in_age_range(tables.people(spark, data_dir))


def mean_friends_by_age(spark: SparkSession, data_dir: str) -> DataFrame:
    return ops.mean_friends_by_age(tables.people(spark, data_dir))


def teen_people_sql_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Register people as a view and select ages 13 to 19 through parameterised SQL."""
    return ops.people_in_age_range_sql(spark, tables.people(spark, data_dir), view="people")


def customer_spend(spark: SparkSession, data_dir: str) -> DataFrame:
    return ops.customer_spend(tables.customer_orders(spark, data_dir))


def customer_spend_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return customer_spend(spark, data_dir)


def org_headcount(spark: SparkSession, data_dir: str) -> DataFrame:
    """How many people each manager leads, directly and through all levels below."""
    return hierarchy.org_headcount(tables.staff(spark, data_dir))


def spend_concentration(spark: SparkSession, data_dir: str) -> DataFrame:
    """Customers ranked by spend, with the running share of the revenue."""
    return ops.spend_concentration(ops.customer_spend(tables.customer_orders(spark, data_dir)))


# ---------------------------------------------------------------- reference SQL

STAFF_CTE = "st AS (SELECT * FROM staff WHERE empno <> 'empno')"

READ_STAFF_SQL = f"WITH {STAFF_CTE} SELECT * FROM st"
READ_PEOPLE_SQL = "SELECT id, name, age, num_friends FROM people"
READ_CUSTOMER_ORDERS_SQL = "SELECT customer_id, product_id, amount FROM customer_orders"

MEAN_SALARY_SQL = f"WITH {STAFF_CTE} SELECT avg(sal) AS avg_sal FROM st"
MAX_SALARY_SQL = f"WITH {STAFF_CTE} SELECT max(sal) AS max_sal FROM st WHERE designation = 'CLERK'"
MIN_SALARY_SQL = f"WITH {STAFF_CTE} SELECT min(sal) AS min_sal FROM st WHERE designation = 'CLERK'"
STAFF_BY_EQUIPMENT_SQL = f"""WITH {STAFF_CTE}
SELECT empno, ename, sal, dept, machine FROM st WHERE dept = 'IT' AND machine = 'Desktop'"""
STAFF_BY_NAME_SQL = f"WITH {STAFF_CTE} SELECT empno, ename, sal, dept, machine FROM st WHERE ename LIKE 'A%S'"
NTH_HIGHEST_SALARY_SQL = f"""WITH {STAFF_CTE},
nth AS (SELECT sal FROM st WHERE sal IS NOT NULL ORDER BY sal DESC LIMIT 1 OFFSET 1)
SELECT empno, ename, sal, dept, machine FROM st WHERE sal = (SELECT sal FROM nth)"""
DEPARTMENT_SALARY_STATS_SQL = f"""WITH {STAFF_CTE}
SELECT dept, count(sal) AS n_staff, avg(sal) AS avg_sal, min(sal) AS min_sal, max(sal) AS max_sal
FROM st GROUP BY dept"""

PEOPLE_IN_AGE_RANGE_SQL = "SELECT id, name, age, num_friends FROM people WHERE age BETWEEN 13 AND 19"
TEEN_PEOPLE_SQL_JOB_SQL = PEOPLE_IN_AGE_RANGE_SQL
MEAN_FRIENDS_BY_AGE_SQL = """SELECT age, count(*) AS n, avg(num_friends) AS avg_friends FROM people
WHERE age IS NOT NULL GROUP BY age"""

CUSTOMER_SPEND_SQL = """SELECT customer_id, CAST(sum(amount) AS DECIMAL(28, 2)) AS total FROM customer_orders
GROUP BY customer_id ORDER BY total ASC NULLS FIRST, customer_id"""
CUSTOMER_SPEND_JOB_SQL = CUSTOMER_SPEND_SQL

SPEND_CONCENTRATION_SQL = f"""WITH t AS ({CUSTOMER_SPEND_SQL}), k AS (SELECT * FROM t WHERE total IS NOT NULL)
SELECT row_number() OVER w AS rank, customer_id, total,
       CAST(sum(total) OVER w AS DOUBLE) / nullif(CAST(sum(total) OVER () AS DOUBLE), 0) AS running_share
FROM k WINDOW w AS (ORDER BY total DESC, customer_id ROWS UNBOUNDED PRECEDING)"""

ORG_HEADCOUNT_SQL = f"""WITH RECURSIVE {STAFF_CTE},
l AS (SELECT DISTINCT empno, manager FROM st WHERE manager <> 'NULL' AND manager <> empno
      AND manager IN (SELECT empno FROM st)),
led AS (SELECT empno, manager FROM l UNION SELECT led.empno, l.manager FROM led JOIN l ON l.empno = led.manager)
SELECT manager AS empno, n_direct, n_total
FROM (SELECT manager, count(*) AS n_direct FROM l GROUP BY 1)
JOIN (SELECT manager, count(*) AS n_total FROM led WHERE empno <> manager GROUP BY 1) USING (manager)"""
