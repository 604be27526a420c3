"""Fixed schemas of the raw inputs, bound by position for text files."""

from pyspark.sql.types import (DecimalType, DoubleType, IntegerType, LongType, StringType,
                               StructField, StructType)

# Number of genre flag columns in the film catalogue (genre ids 0 to 18).
N_GENRE_FLAGS = 19

RATINGS = StructType([
    StructField("user_id", LongType()),
    StructField("item_id", LongType()),
    StructField("rating", DoubleType()),
    StructField("ts_seconds", LongType()),
])

USERS = StructType([
    StructField("user_id", LongType()),
    StructField("age", IntegerType()),
    StructField("gender", StringType()),
    StructField("occupation", StringType()),
    StructField("zip", StringType()),
])

FILMS = StructType(
    [
        StructField("item_id", LongType()),
        StructField("title", StringType()),
        StructField("release_date", StringType()),
        StructField("video_release_date", StringType()),
        StructField("url", StringType()),
    ]
    + [StructField(f"flag_{g:02d}", IntegerType()) for g in range(N_GENRE_FLAGS)]
)

GENRES = StructType([
    StructField("name", StringType()),
    StructField("genre_id", IntegerType()),
])

BADGE_SWIPES = StructType([
    StructField("emp_id", StringType()),
    StructField("name", StringType()),
    StructField("designation", StringType()),
    StructField("ts_ms", LongType()),
    StructField("status", StringType()),
    StructField("day", StringType()),
])

STAFF = StructType([
    StructField("empno", StringType()),
    StructField("ename", StringType()),
    StructField("designation", StringType()),
    StructField("manager", StringType()),
    StructField("hire_date", StringType()),
    StructField("sal", IntegerType()),
    StructField("dept_no", IntegerType()),
    StructField("dept", StringType()),
    StructField("machine", StringType()),
])

PEOPLE = StructType([
    StructField("id", LongType()),
    StructField("name", StringType()),
    StructField("age", IntegerType()),
    StructField("num_friends", IntegerType()),
])

CUSTOMER_ORDERS = StructType([
    StructField("customer_id", LongType()),
    StructField("product_id", LongType()),
    StructField("amount", DecimalType(18, 2)),
])

LINES = StructType([StructField("value", StringType())])
