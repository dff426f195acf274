"""Readers bind by name; results do not depend on partitioning; plans stay on the JVM."""

from __future__ import annotations

import datetime as dt
from decimal import Decimal
from pathlib import Path

import pytest
from pyspark.sql import functions as F

from cohortlens.functions import ratio_half_up
from cohortlens.operators.experiments import activation_ztest
from cohortlens.operators.funnel import funnel, funnel_by_dimensions
from cohortlens.operators.quality import split_conflicts
from cohortlens.operators.retention import retention_milestones
from cohortlens.plans import funnel as funnel_jobs
from cohortlens.plans import ingest, retention, revenue
from cohortlens.sources import Tables, load_purchases, load_users
from tests.helpers import rows_of


def test_csv_with_reordered_and_extra_columns(spark, scratch_dir):
    path = Path(scratch_dir) / "users.csv"
    path.write_text(
        "country,extra,user_id,activated,signup_date,user_segment,device_type,experiment_group,acquisition_channel\n"
        "US,x,1,True,2024-01-05,power,desktop,control,organic\n"
        ",y,2,False,2024-02-29,,mobile,treatment,paid\n"
    )
    users = load_users(spark, str(path)).orderBy("user_id").collect()
    assert users[0].user_id == 1 and users[0].activated is True and users[0].signup_date == dt.date(2024, 1, 5)
    assert users[0].country == "US" and users[0].acquisition_channel == "organic"
    assert users[1].country is None and users[1].signup_date == dt.date(2024, 2, 29)
    assert "extra" not in load_users(spark, str(path)).columns


def test_csv_purchases_keep_exact_decimals(spark, scratch_dir):
    path = Path(scratch_dir) / "purchases.csv"
    path.write_text(
        "revenue,user_id,transaction_id,transaction_date,loaded_at\n"
        "0.10,1,10,2024-01-06,2024-01-06 10:00:00\n"
        "0.20,1,11,2024-01-07,2024-01-07 10:00:00\n"
    )
    total = load_purchases(spark, str(path)).agg(F.sum("revenue")).first()[0]
    assert total == Decimal("0.30")


def test_missing_column_is_an_error(spark, scratch_dir):
    path = Path(scratch_dir) / "bad.csv"
    path.write_text("user_id,week\n1,2\n")
    with pytest.raises(ValueError, match="signup_date"):
        load_users(spark, str(path))


def test_ratio_half_up_ties(spark):
    df = spark.createDataFrame([(57, 800), (1, 3), (2, 3), (0, 5), (5, 0)], "n long, d long")
    got = [r[0] for r in df.select(ratio_half_up(F.col("n"), F.col("d"))).collect()]
    assert got == [0.0713, 0.3333, 0.6667, 0.0, None]


def test_conflicting_rows_are_quarantined(spark):
    # Made up for the test: user 2 arrives twice identically, user 3 with two
    # different segments.
    rows = [(1, "a"), (2, "b"), (2, "b"), (3, "c"), (3, "d")]
    df = spark.createDataFrame(rows, "user_id long, user_segment string")
    clean, quarantine = split_conflicts(df, ["user_id"])
    assert sorted(tuple(r) for r in clean.collect()) == [(1, "a"), (2, "b")]
    assert sorted(tuple(r) for r in quarantine.collect()) == [(3, "c"), (3, "d")]


def test_ingest_writes_conflicts_and_an_empty_quarantine_without_any(spark, scratch_dir):
    # Made up for the test: purchase 3 arrives with two amounts, purchase 2 twice alike, and one row has no key.
    rows = "VALUES (1L, 5.0), (2L, NULL), (2L, NULL), (3L, 1.0), (3L, 2.0), (NULL, 7.0) AS t(id, amount)"
    for k, (condition, kept, conflicting) in enumerate([("true", 3, 2), ("id <> 3 OR id IS NULL", 3, 0), ("false", 0, 0)]):
        raw = spark.sql(f"SELECT * FROM {rows} WHERE {condition}")
        clean = ingest.ingest(raw, ("id",), f"{scratch_dir}/{k}/clean", f"{scratch_dir}/{k}/quarantine")
        quarantine = spark.read.parquet(f"{scratch_dir}/{k}/quarantine")
        assert (clean.count(), quarantine.count()) == (kept, conflicting)
        assert clean.columns == quarantine.columns == ["id", "amount"]


def test_ingest_rerun_replaces_output(spark, data_root, scratch_dir):
    folder = str(data_root / "odd")
    first = ingest.purchases_ingest(spark, folder, scratch_dir).count()
    second = ingest.purchases_ingest(spark, folder, scratch_dir).count()
    assert first == second == spark.read.parquet(f"{scratch_dir}/purchases").count()


def test_group_counts_add_up_to_overall(spark, data_root):
    t = Tables(spark, str(data_root / "odd"))
    long = funnel_by_dimensions(t.users, t.purchases)
    overall = long.where("dimension = 'overall'").select("signups", "activated_users", "purchasers").first()
    sums = long.where("dimension <> 'overall'").groupBy("dimension").agg(
        F.sum("signups"), F.sum("activated_users"), F.sum("purchasers")
    ).collect()
    assert len(sums) == 4
    for row in sums:
        assert tuple(row[1:]) == tuple(overall)


def test_grains_agree_when_nobody_buys_twice(spark, data_root):
    t = Tables(spark, str(data_root / "sf0.01"))
    once = t.purchases.dropDuplicates(["user_id"])
    assert rows_of(funnel(t.users, once)) == rows_of(funnel(t.users, once, grain="joined"))


def test_swapping_arms_negates_z(spark, data_root):
    users = Tables(spark, str(data_root / "sf0.01")).users
    swapped = users.withColumn(
        "experiment_group",
        F.when(F.col("experiment_group") == "control", "treatment")
        .when(F.col("experiment_group") == "treatment", "control")
        .otherwise(F.col("experiment_group")),
    )
    a, b = activation_ztest(users).first(), activation_ztest(swapped).first()
    assert a.z_stat == pytest.approx(-b.z_stat) and a.p_value == pytest.approx(b.p_value)


def test_repartitioning_changes_nothing(spark, data_root):
    t = Tables(spark, str(data_root / "odd"))
    base = rows_of(funnel(t.users, t.purchases, ["device_type"]))
    shuffled = rows_of(funnel(t.users.repartition(7), t.purchases.repartition(13, "revenue"), ["device_type"]))
    assert base == shuffled


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


@pytest.mark.parametrize(
    "job",
    [funnel_jobs.funnel_by_channel, revenue.revenue_by_cohort, revenue.revenue_histogram_table,
     retention.retention_by_device, revenue.cohort_revenue_curve_table],
)
def test_plans_have_no_python_evaluation(spark, data_root, job):
    plan = _plan(job(spark, str(data_root / "sf0.001")))
    assert "BatchEvalPython" not in plan and "ArrowEvalPython" not in plan and "FlatMapGroupsInPandas" not in plan


def test_week_filter_reaches_the_scan(spark, data_root):
    t = Tables(spark, str(data_root / "sf0.001"))
    plan = _plan(retention_milestones(t.retention))
    assert "PushedFilters: [IsNotNull(week), In(week" in plan or "PushedFilters: [In(week" in plan


def test_scan_reads_only_needed_columns(spark, data_root):
    t = Tables(spark, str(data_root / "sf0.001"))
    plan = _plan(funnel(t.users, t.purchases, ["device_type"]))
    assert "ReadSchema: struct<user_id:bigint,activated:boolean,device_type:string>" in plan
    assert "ReadSchema: struct<user_id:bigint>" in plan


def test_table_preview_with_copies_and_null_keys(spark):
    from cohortlens.operators.overview import table_preview

    rows = [(None, "x"), (3, "c"), (1, "a"), (1, "a"), (1, "a"), (2, "b"), (5, "e"), (4, "d")]
    df = spark.createDataFrame(rows, "user_id long, name string")
    assert [tuple(r) for r in table_preview(df, "user_id", 3).collect()] == [(None, "x"), (1, "a"), (2, "b")]
    assert [r.user_id for r in table_preview(df.where("user_id IS NOT NULL"), "user_id", 3).collect()] == [1, 2, 3]
    assert len(table_preview(df, "user_id", 10).collect()) == 6
