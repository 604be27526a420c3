"""Streaming jobs end equal to their batch queries, across a stop and restart."""

from __future__ import annotations

import os
from collections import Counter

import pyarrow.parquet as pq
import pytest

import compare
from kestrel.plans import attendance, ratings, reports, text
from kestrel.streaming import jobs

CASES = [
    ("badge_swipes", jobs.streaming_attendance_daily, attendance.attendance_daily),
    ("ratings", jobs.streaming_rating_histogram, ratings.rating_histogram),
    ("ratings", jobs.streaming_item_popularity,
     lambda s, d: ratings.item_popularity(s, d).select("item_id", "n")),
    ("book_lines", jobs.streaming_word_counts, text.word_counts),
    ("customer_orders", jobs.streaming_customer_spend, reports.customer_spend),
]


def _split_table(data_dir: str, table: str, folder: str, parts: int) -> list[str]:
    """Cut a table into ``parts`` files in stored row order (later files hold later rows)."""
    whole = pq.read_table(os.path.join(data_dir, f"{table}.parquet"))
    step = -(-whole.num_rows // parts)
    names = []
    for i in range(parts):
        name = os.path.join(folder, f"part-{i:03d}.parquet")
        pq.write_table(whole.slice(i * step, step), name)
        names.append(name)
    return names


@pytest.mark.parametrize("table,job,batch", CASES, ids=[c[1].__name__ for c in CASES])
def test_restart_gives_batch_result(spark, odd_dir, scratch, table, job, batch):
    staging = os.path.join(scratch, "staging")
    source = os.path.join(scratch, "source")
    os.makedirs(staging)
    os.makedirs(source)
    files = _split_table(odd_dir, table, staging, 4)
    out, ckpt = os.path.join(scratch, "out"), os.path.join(scratch, "ckpt")
    for f in files[:2]:
        os.link(f, os.path.join(source, os.path.basename(f)))
    job(spark, odd_dir, out_dir=out, checkpoint=ckpt, source_dir=source, max_files_per_trigger=1).collect()
    for f in files[2:]:
        os.link(f, os.path.join(source, os.path.basename(f)))
    final = job(spark, odd_dir, out_dir=out, checkpoint=ckpt, source_dir=source, max_files_per_trigger=1)
    got = compare.spark_rows(final)
    want = compare.spark_rows(batch(spark, odd_dir))
    assert Counter(got) == Counter(want), compare.diff(got, want)


def test_hourly_swipes_counts_late_rows(spark, odd_dir):
    got = {r.window_start: r.swipes for r in jobs.streaming_hourly_swipes(spark, odd_dir).collect()}
    con = compare.duckdb_for(odd_dir)
    want = dict(con.execute(f"""WITH {attendance.SWIPES_CTE}
        SELECT time_bucket(INTERVAL 1 HOUR, make_timestamp(ts_ms * 1000)) AS h, count(*) FROM s GROUP BY h""")
                .fetchall())
    assert {k.replace(tzinfo=None): v for k, v in got.items()} == {k.replace(tzinfo=None): v for k, v in want.items()}


def test_attendance_stream_quarantines(spark, odd_dir, scratch):
    out = os.path.join(scratch, "att")
    jobs.streaming_attendance_daily(spark, odd_dir, out_dir=out, checkpoint=os.path.join(scratch, "c")).count()
    quarantined = spark.read.parquet(os.path.join(out, "quarantine"))
    expected = attendance.badge_swipes_quarantine(spark, odd_dir)
    assert quarantined.count() == expected.count() > 0
