"""Streams give the batch answer whatever the batch boundaries and restarts.

The purchase log and the panel are cut into several files, a repeated delivery
is placed in a later file, and the stream is run twice: once over the first
files, then again after the rest have arrived, as after a stop.
"""

from __future__ import annotations

import os
import shutil
import time
from pathlib import Path

import pytest

from cohortlens.operators.retention import retention_curve
from cohortlens.operators.revenue import user_revenue
from cohortlens.sources import distinct_panel, distinct_purchases, load_purchases, load_retention, load_users
from cohortlens.streaming import (
    arm_purchasers_stream,
    daily_revenue_stream,
    purchases_stream_ingest,
    retention_curve_stream,
    user_revenue_stream,
)
from cohortlens.streaming import result_sql
from tests.helpers import duckdb_rows, rows_of

CHUNKS = 4


def _cut(spark, df, staging: Path, name: str) -> list[Path]:
    """Write ``df`` as ``CHUNKS`` files, plus a file of repeated rows, under staging."""
    df.repartition(CHUNKS).write.parquet(str(staging / name))
    df.limit(50).coalesce(1).write.parquet(str(staging / f"{name}_repeats"))
    files = sorted((staging / name).glob("*.parquet")) + sorted((staging / f"{name}_repeats").glob("*.parquet"))
    return files


@pytest.fixture()
def source(spark, data_root, scratch_dir):
    """A source folder whose tables arrive file by file: half now, half later."""
    original = data_root / "sf0.001"
    root = Path(scratch_dir)
    staging = root / "staging"
    src = root / "source"
    src.mkdir()
    shutil.copy(original / "app_users.parquet", src / "app_users.parquet")
    files = {
        "purchases": _cut(spark, load_purchases(spark, str(original / "purchases.parquet")), staging, "purchases"),
        "retention_panel": _cut(
            spark, load_retention(spark, str(original / "retention_panel.parquet")), staging, "retention_panel"
        ),
    }
    for name in files:
        (src / f"{name}.parquet").mkdir()

    def arrive(first: bool) -> None:
        for name, paths in files.items():
            half = paths[: len(paths) // 2] if first else paths[len(paths) // 2:]
            for p in half:
                shutil.copy(p, src / f"{name}.parquet" / p.name.replace("part-", f"part-{p.parent.name}-"))

    return src, original, arrive


STREAMS = {
    "purchases_stream_ingest": (purchases_stream_ingest, result_sql.PURCHASES_STREAM_INGEST_SQL),
    "user_revenue_stream": (user_revenue_stream, result_sql.USER_REVENUE_STREAM_SQL),
    "daily_revenue_stream": (daily_revenue_stream, result_sql.DAILY_REVENUE_STREAM_SQL),
    "arm_purchasers_stream": (arm_purchasers_stream, result_sql.ARM_PURCHASERS_STREAM_SQL),
    "retention_curve_stream": (retention_curve_stream, result_sql.RETENTION_CURVE_STREAM_SQL),
}


@pytest.mark.parametrize("name", sorted(STREAMS))
def test_stream_with_restart_equals_batch(spark, source, name):
    job, sql = STREAMS[name]
    src, original, arrive = source
    arrive(first=True)
    job(spark, str(src), max_files_per_trigger=1).collect()
    arrive(first=False)
    result = job(spark, str(src), max_files_per_trigger=1)
    assert rows_of(result) == duckdb_rows(original, sql)


def test_rerun_without_new_files_changes_nothing(spark, source):
    src, original, arrive = source
    arrive(first=True)
    arrive(first=False)
    first = rows_of(user_revenue_stream(spark, str(src)))
    again = rows_of(user_revenue_stream(spark, str(src)))
    expected = rows_of(user_revenue(load_purchases(spark, str(original / "purchases.parquet"))).select(
        "user_id", "total_revenue"))
    assert first == again
    assert [r[:2] for r in first] == expected


def test_batch_views_agree_with_streams(spark, source):
    src, original, arrive = source
    arrive(first=True)
    arrive(first=False)
    curve = rows_of(retention_curve_stream(spark, str(src)).select("week", "retention_rate"))
    batch = rows_of(retention_curve(distinct_panel(load_retention(spark, str(original / "retention_panel.parquet")))))
    assert curve == batch
    ingested = purchases_stream_ingest(spark, str(src))
    assert ingested.count() == distinct_purchases(
        load_purchases(spark, str(original / "purchases.parquet"))).count()


def test_a_file_dated_before_the_others_still_arrives(spark, source):
    src, original, arrive = source
    arrive(first=True)
    user_revenue_stream(spark, str(src)).collect()
    before = set((src / "purchases.parquet").glob("*.parquet"))
    arrive(first=False)
    old = time.time() - 10 * 86_400
    for path in set((src / "purchases.parquet").glob("*.parquet")) - before:
        os.utime(path, (old, old))
    assert rows_of(user_revenue_stream(spark, str(src))) == duckdb_rows(original, result_sql.USER_REVENUE_STREAM_SQL)


def test_outputs_under_one_checkpoint_root_each_hold_everything(spark, source, scratch_dir):
    src, original, arrive = source
    arrive(first=True)
    arrive(first=False)
    spark.conf.set("spark.sql.streaming.checkpointLocation", f"{scratch_dir}/progress")
    try:
        results = [rows_of(user_revenue_stream(spark, str(src), f"{scratch_dir}/{name}")) for name in ("a", "b")]
    finally:
        spark.conf.unset("spark.sql.streaming.checkpointLocation")
    assert results == [duckdb_rows(original, result_sql.USER_REVENUE_STREAM_SQL)] * 2


def test_a_user_who_arrives_later_still_counts_for_their_arm(spark, source):
    src, original, arrive = source
    users = load_users(spark, str(original / "app_users.parquet"))
    arrive(first=True)
    (src / "app_users.parquet").unlink()
    users.where("user_id % 2 = 0").write.parquet(str(src / "app_users.parquet"))
    arm_purchasers_stream(spark, str(src), max_files_per_trigger=1).collect()
    users.where("user_id % 2 <> 0").write.mode("append").parquet(str(src / "app_users.parquet"))
    arrive(first=False)
    result = arm_purchasers_stream(spark, str(src), max_files_per_trigger=1)
    assert rows_of(result) == duckdb_rows(original, result_sql.ARM_PURCHASERS_STREAM_SQL)


def test_daily_stream_sets_late_and_undated_rows_aside(spark, source, scratch_dir):
    import pandas as pd

    src, original, arrive = source
    arrive(first=True)
    arrive(first=False)
    out = f"{scratch_dir}/daily"
    daily_revenue_stream(spark, str(src), output_dir=out, max_files_per_trigger=2).collect()
    rows = load_purchases(spark, str(original / "purchases.parquet")).distinct().toPandas()
    dated = rows[rows.transaction_date.notna()]
    cutoff = pd.to_datetime(dated.transaction_date) + pd.Timedelta(days=8)
    late = dated[pd.to_datetime(dated.loaded_at).dt.tz_localize(None) >= cutoff]
    late_ids = {r.transaction_id for r in spark.read.parquet(f"{out}/daily_revenue_stream/late_rows").collect()}
    undated_ids = {r.transaction_id for r in spark.read.parquet(f"{out}/daily_revenue_stream/quarantine").collect()}
    assert len(late) > 0 and late_ids == set(late.transaction_id)
    assert undated_ids == set(rows[rows.transaction_date.isna()].transaction_id)
