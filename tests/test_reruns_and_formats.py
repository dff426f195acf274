"""Exports that change between reads, jobs that run side by side, and CSV folders."""

from __future__ import annotations

from concurrent.futures import ThreadPoolExecutor

import pytest

from cohortlens.plans.churn import churn_auc, churn_refresh
from cohortlens.plans.funnel import funnel_by_channel
from cohortlens.plans.ingest import purchases_ingest, users_ingest
from cohortlens.sources import load_purchases, load_users, write_csv
from tests.helpers import rows_of


def test_an_export_that_lost_a_column_is_refused(spark, data_root, scratch_dir):
    users = spark.read.parquet(str(data_root / "sf0.001" / "app_users.parquet"))
    path = f"{scratch_dir}/in/app_users.parquet"
    users.write.parquet(path)
    assert users_ingest(spark, f"{scratch_dir}/in", f"{scratch_dir}/out").count() > 0
    users.drop("country").write.mode("overwrite").parquet(path)
    with pytest.raises(ValueError, match="country"):
        users_ingest(spark, f"{scratch_dir}/in", f"{scratch_dir}/out")


def test_churn_jobs_side_by_side_agree(spark, data_root, scratch_dir):
    folder = str(data_root / "sf0.001")
    with ThreadPoolExecutor(2) as pool:
        written = pool.submit(lambda: rows_of(churn_refresh(spark, folder, f"{scratch_dir}/out")))
        read = pool.submit(lambda: rows_of(churn_auc(spark, folder)))
        assert written.result() == read.result()


def test_csv_exports_give_the_same_funnel(spark, data_root, scratch_dir):
    folder = data_root / "sf0.001"
    write_csv(load_users(spark, str(folder / "app_users.parquet")), f"{scratch_dir}/app_users.csv")
    write_csv(load_purchases(spark, str(folder / "purchases.parquet")), f"{scratch_dir}/purchases.csv")
    assert rows_of(funnel_by_channel(spark, scratch_dir)) == rows_of(funnel_by_channel(spark, str(folder)))


def test_ingest_leaves_no_checkpoints(spark, data_root, scratch_dir):
    context = spark.sparkContext
    folder = context._jvm.org.apache.hadoop.fs.Path(context.getCheckpointDir())
    files = folder.getFileSystem(context._jsc.hadoopConfiguration())
    before = files.getContentSummary(folder).getFileCount()
    purchases_ingest(spark, str(data_root / "sf0.001"), f"{scratch_dir}/out")
    assert files.getContentSummary(folder).getFileCount() == before
