"""Hand-worked growth reports, exact ranks, lossless CSV, attribute clean-up and publishing, on rows made up here."""

from __future__ import annotations

import datetime as dt
import random
from concurrent.futures import ThreadPoolExecutor
from decimal import Decimal

import pytest
from pyspark.sql import functions as F

from cohortlens.functions.intermediate import Intermediates
from cohortlens.operators import growth
from cohortlens.operators.attributes import attribute_mapping, with_standard_values
from cohortlens.operators.ranking import numbered
from cohortlens.plans.dashboard import dashboard_refresh, published_folder
from cohortlens.plans.revenue import revenue_by_segment
from cohortlens.sources import PURCHASES_SCHEMA, RETENTION_SCHEMA, USERS_SCHEMA, load_purchases, load_users, write_csv
from tests.helpers import rows_of
from tests.test_small_cases import tables

D = dt.date


def _purchases(spark, rows):
    made = [(k, u, d, None if r is None else Decimal(r), dt.datetime(2024, 1, 1)) for k, (u, d, r) in enumerate(rows)]
    return spark.createDataFrame(made, PURCHASES_SCHEMA)


def test_ranks_equal_a_sort(spark):
    rng = random.Random(3)
    rows = [(rng.choice("aaab"), rng.randint(0, 50), k) for k in range(2000)]
    data = spark.createDataFrame(rows, "name string, value int, id int").repartition(7)
    found = numbered(data, [F.desc("value"), F.asc("id")], Intermediates(spark), by="name").collect()
    for name in "ab":
        own = sorted((-v, i) for n, v, i in rows if n == name)
        assert [(-r.value, r.id) for r in sorted((r for r in found if r.name == name), key=lambda r: r.position)] == own
        assert sorted(r.position for r in found if r.name == name) == list(range(len(own)))
        assert {r.total for r in found if r.name == name} == {len(own)}


def test_intermediates_free_only_what_they_wrote(spark):
    store = Intermediates(spark)
    first, second = store.save(spark.range(3)), store.save(spark.range(4))
    store.free(first, spark.range(5))
    assert second.count() == 4
    with pytest.raises(Exception):
        spark.read.parquet(store.tables[0][1])


def test_revenue_concentration(tables):
    users, purchases, _ = tables
    rows = [tuple(r) for r in growth.revenue_concentration(users, purchases).collect()]
    # Three users pay: 200 and 160 dollars (power users) and 30 dollars.
    assert rows == [
        (4, 1, 1, Decimal("200.00"), pytest.approx(200 / 390), pytest.approx(200 / 390)),
        (7, 1, 1, Decimal("160.00"), pytest.approx(160 / 390), pytest.approx(360 / 390)),
        (10, 1, 0, Decimal("30.00"), pytest.approx(30 / 390), 1.0),
    ]


def test_buyers_are_new_retained_returned_or_lapsed(spark):
    rows = [(1, D(2023, 12, 5), "10"), (1, D(2024, 1, 5), "20"), (1, D(2024, 3, 1), "-5"), (2, D(2024, 1, 31), None), (2, None, "99"), (3, D(2024, 3, 9), "7")]
    found = [tuple(r) for r in growth.buyer_growth(_purchases(spark, rows)).collect()]
    zero = Decimal("0.00")
    assert found == [
        ("2023-12", 1, 1, 0, 0, 0, Decimal("10.00"), zero, zero),
        ("2024-01", 2, 1, 1, 0, 0, zero, Decimal("20.00"), zero),
        # Nobody bought in February, so it has no row, and nobody can lapse in March.
        ("2024-03", 2, 1, 0, 1, 0, Decimal("7.00"), zero, Decimal("-5.00")),
    ]


def test_days_to_the_first_purchase(tables):
    users, purchases, _ = tables
    found = [tuple(r) for r in growth.time_to_first_purchase(users, purchases).where("breakdown = 'overall'").collect()]
    assert found == [("overall", None, 1, 4, 4, 1.0)]


def test_transitions_do_not_bridge_gaps(spark):
    rows = [(1, 1, 1), (1, 2, 0), (1, 4, 1), (2, 1, 0), (2, 2, 1), (2, 3, None), (2, 4, 0), (3, 2, 1), (3, 3, 1), (3, 3, 1)]
    found = [tuple(r) for r in growth.retention_transitions(spark.createDataFrame(rows, RETENTION_SCHEMA)).collect()]
    assert found == [(2, 1, 1, 1.0, 1, 1, 1.0), (3, 1, 0, 0.0, 0, 0, None)]


def test_expected_activity_adds_up_to_the_actual(tables):
    users, _, retention = tables
    rows = growth.retention_seasonality(retention, users).collect()
    assert sum(r.panel_rows for r in rows) == 35 and all(r.week_start.weekday() == 0 for r in rows)
    assert sum(r.panel_rows * r.retention_rate for r in rows) == pytest.approx(sum(r.panel_rows * r.expected_rate for r in rows))


def test_months_of_the_allocation_add_up(tables):
    months = {r.signup_month: r for r in growth.arm_allocation(tables[0]).collect()}
    assert [(m, r.control_users, r.treatment_users, r.holdout_users) for m, r in sorted(months.items())] == [("2024-01", 2, 2, 0), ("2024-02", 2, 2, 0), ("all", 4, 4, 0)]
    assert months["all"].chi_square == pytest.approx(2 * 0.08**2 / 3.92 + 0.16) and not months["all"].off_plan


def test_groups_without_a_lift_come_last(tables):
    users, purchases, retention = tables
    rows = growth.rollout_scorecard(users, retention, purchases).collect()
    first = rows[0]
    # Of desktop power users, one of one activated and stayed in each arm; they paid 160 and 200 dollars.
    assert (first.device_type, first.user_segment, first.control_value, first.treatment_value, first.value_lift, first.priority) == ("desktop", "power", 160.0, 200.0, 40.0, 1)
    known = [r.value_lift is not None for r in rows]
    assert known == sorted(known, reverse=True) and [r.priority for r in rows] == list(range(1, len(rows) + 1))


def test_csv_exports_keep_every_value(spark, scratch_dir):
    tags = ['tag "x", y', "", None, " padded ", '"', '""', ",", "\\", '\\"', "Côte", "Côte", "\t", "'", "#"]
    users = spark.createDataFrame([(k, D(2024, 1, 1), None, tag, "a", tag, "b", "c") for k, tag in enumerate(tags)], USERS_SCHEMA)
    write_csv(users.select(*reversed(users.columns)), f"{scratch_dir}/app_users.csv")
    assert rows_of(load_users(spark, f"{scratch_dir}/app_users.csv")) == rows_of(users)
    purchases = spark.createDataFrame([(1, 2, None, Decimal("-0.10"), dt.datetime(2024, 10, 27, 1, 30, 0, 123456))], PURCHASES_SCHEMA)
    write_csv(purchases, f"{scratch_dir}/purchases.csv")
    assert rows_of(load_purchases(spark, f"{scratch_dir}/purchases.csv")) == rows_of(purchases)
    with pytest.raises(Exception, match="line break"):
        write_csv(users.withColumn("country", F.lit("a\nb")), f"{scratch_dir}/broken.csv")


def test_clean_up_unifies_spellings_and_then_changes_nothing(spark):
    devices = ["mobile", "mobile", " Mobile", "MOBILE", None, "tablet ", "Tablet"]
    countries = ["Côte", "Côte", "côte", "Cote", None, "", " "]
    users = spark.createDataFrame([(k, None, None, None, None, d, None, c) for k, (d, c) in enumerate(zip(devices, countries))], USERS_SCHEMA)
    found = {(r.column_name, r.stored_value): (r.standard_value, r.users) for r in attribute_mapping(users).collect()}
    assert found[("device_type", "mobile")] == ("mobile", 2) and found[("device_type", "MOBILE")] == ("mobile", 1)
    # One user each: the first by code point stands for both.
    assert found[("device_type", "tablet ")] == ("Tablet", 1)
    assert found[("country", "Côte")] == ("Côte", 1) and found[("country", "Cote")] == ("Cote", 1) and found[("country", " ")] == ("", 1)
    clean = with_standard_values(users, attribute_mapping(users))
    assert [r.device_type for r in clean.orderBy("user_id").collect()] == ["mobile"] * 4 + [None] + ["Tablet"] * 2
    again = attribute_mapping(clean)
    assert again.where("stored_value <> standard_value").count() == 0
    assert rows_of(with_standard_values(clean, again)) == rows_of(clean)


def test_overlapping_dashboards_publish_whole_runs(spark, data_root, scratch_dir):
    folders = [str(data_root / "sf0.001"), str(data_root / "odd")]
    with ThreadPoolExecutor(2) as pool:
        headlines = [r.first() for r in pool.map(lambda folder: dashboard_refresh(spark, folder, scratch_dir), folders)]
    current = published_folder(spark, f"{scratch_dir}/dashboard")
    shown = spark.read.parquet(f"{current}/headline").first()
    source = folders[headlines.index(shown)]
    assert rows_of(spark.read.parquet(f"{current}/revenue_by_segment")) == rows_of(revenue_by_segment(spark, source))
    assert spark.read.parquet(f"{current}/funnel").where("dimension = 'overall'").first().signups == shown.users
    assert spark.read.parquet(f"{current}/churn_scores").count() > 0
