"""Results do not depend on how the input is split into files and partitions.

The 0.01 scale tables are rewritten as six files each, rows shuffled, and the
jobs' results on that copy must equal the SQL run on the original files.
"""

from __future__ import annotations

from pathlib import Path

import pytest
from pyspark.sql import functions as F

from cohortlens.plans import churn, experiments, funnel, overview, retention, revenue
from tests.helpers import duckdb_rows, rows_of

TABLES = ("app_users", "purchases", "retention_panel")

CASES = {
    "funnel_refresh": (funnel.funnel_refresh, funnel.FUNNEL_REFRESH_SQL),
    "ab_summary_joined": (experiments.ab_summary_joined_table, experiments.AB_SUMMARY_JOINED_SQL),
    "repeat_purchase_rate": (experiments.repeat_purchase_rate_table, experiments.REPEAT_PURCHASE_RATE_SQL),
    "table_preview": (overview.table_preview_rows, overview.TABLE_PREVIEW_SQL),
    "user_distribution": (overview.user_distribution_table, overview.USER_DISTRIBUTION_SQL),
    "input_quality_report": (overview.input_quality, overview.INPUT_QUALITY_REPORT_SQL),
    "retention_refresh": (retention.retention_refresh, retention.RETENTION_REFRESH_SQL),
    "user_revenue": (revenue.user_revenue_table, revenue.USER_REVENUE_SQL),
    "revenue_by_purchase_month": (revenue.revenue_by_purchase_month_table, revenue.REVENUE_BY_PURCHASE_MONTH_SQL),
    "cohort_revenue_curve": (revenue.cohort_revenue_curve_table, revenue.COHORT_REVENUE_CURVE_SQL),
    "churn_features": (churn.churn_feature_rows, churn.CHURN_FEATURES_SQL),
}


@pytest.fixture(scope="module")
def split_copy(spark, data_root, tmp_path_factory):
    original = data_root / "sf0.01"
    folder = tmp_path_factory.mktemp("split")
    for t in TABLES:
        df = spark.read.parquet(str(original / f"{t}.parquet"))
        df.orderBy(F.rand(7)).repartition(6).write.parquet(str(folder / f"{t}.parquet"))
    return original, Path(folder)


def test_copy_has_many_files(split_copy):
    _, folder = split_copy
    for t in TABLES:
        assert len(list((folder / f"{t}.parquet").glob("*.parquet"))) == 6


@pytest.mark.parametrize("name", sorted(CASES))
def test_split_input_gives_the_same_result(spark, split_copy, name):
    original, folder = split_copy
    job, sql = CASES[name]
    assert rows_of(job(spark, str(folder))) == duckdb_rows(original, sql)
