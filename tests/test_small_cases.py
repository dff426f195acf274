"""Hand-checked results on an eight-user data set built here.

The users cover a repeat buyer, a refund that nets to zero, a buyer who never
activated, an unknown buyer, a missing segment, a missing country and a user
without a week 8 row.  Expected values are worked out by hand from the
definitions.
"""

from __future__ import annotations

import datetime as dt
from decimal import Decimal

import pytest
from pyspark.sql import functions as F

from cohortlens.operators.churn import churn_features, churn_one_hot, one_hot_levels, roc_auc
from cohortlens.operators.experiments import ab_lift, activation_ztest
from cohortlens.operators.funnel import funnel, funnel_stages
from cohortlens.operators.overview import data_summary, user_distribution
from cohortlens.operators.retention import (
    early_retention_by_experiment,
    retention_curve,
    retention_enriched,
)
from cohortlens.operators.revenue import revenue_by, revenue_histogram, revenue_kpis, users_with_revenue
from cohortlens.sources import PURCHASES_SCHEMA, RETENTION_SCHEMA, USERS_SCHEMA, distinct_panel

D = dt.date

USERS = [
    (1, D(2024, 1, 5), True, "control", "organic", "desktop", "power", "US"),
    (2, D(2024, 1, 31), False, "control", "paid", "mobile", "casual", "US"),
    (3, D(2024, 2, 1), True, "control", "organic", "mobile", "regular", "DE"),
    (4, D(2024, 2, 29), False, "control", "referral", "tablet", "casual", None),
    (5, D(2024, 1, 10), True, "treatment", "paid", "desktop", "power", "US"),
    (6, D(2024, 1, 20), True, "treatment", "organic", "mobile", "regular", "DE"),
    (7, D(2024, 2, 10), True, "treatment", "paid", "mobile", None, "IN"),
    (8, D(2024, 2, 15), False, "treatment", "organic", "desktop", "casual", "IN"),
]

# (transaction_id, user_id, date, revenue): user 1 buys three times, user 3 is
# refunded, user 8 never activated, user 99 is not in the user table.
PURCHASES = [
    (11, 1, D(2024, 1, 6), "100.00"),
    (12, 1, D(2024, 1, 20), "50.00"),
    (13, 1, D(2024, 2, 3), "10.00"),
    (31, 3, D(2024, 2, 2), "40.00"),
    (32, 3, D(2024, 2, 9), "-40.00"),
    (51, 5, D(2024, 1, 11), "200.00"),
    (81, 8, D(2024, 2, 16), "30.00"),
    (991, 99, D(2024, 2, 20), "25.00"),
]

# Weeks 1, 2, 3, 4 and 8 per user; None means the row is missing.
PANEL = {
    1: [1, 1, 1, 1, 1],
    2: [1, 0, 0, 0, 0],
    3: [1, 1, 0, 1, 0],
    4: [0, 0, 0, 0, 0],
    5: [1, 1, 1, 0, 1],
    6: [1, 1, 0, 0, 1],
    7: [1, 0, 1, 0, None],
    8: [None, None, None, None, 0],
}
WEEKS = [1, 2, 3, 4, 8]


@pytest.fixture(scope="module")
def tables(spark):
    users = spark.createDataFrame(USERS, USERS_SCHEMA)
    purchases = spark.createDataFrame(
        [(t, u, d, Decimal(r), dt.datetime.combine(d, dt.time(12))) for t, u, d, r in PURCHASES], PURCHASES_SCHEMA
    )
    panel_rows = [(u, w, a) for u, flags in PANEL.items() for w, a in zip(WEEKS, flags) if a is not None]
    retention = spark.createDataFrame(panel_rows, RETENTION_SCHEMA)
    # Repeated deliveries must not change any result.
    return users.unionByName(users.limit(2)), purchases.unionByName(purchases.limit(3)), retention.unionByName(
        retention.limit(4)
    )


def one(df):
    rows = df.collect()
    assert len(rows) == 1
    return rows[0]


def test_panel_has_35_rows(tables):
    assert distinct_panel(tables[2]).count() == 35


def test_data_summary(tables):
    users, purchases, _ = tables
    assert tuple(one(data_summary(users, purchases))) == (8, 8, Decimal("415.00"))


def test_user_distribution_segment(tables):
    rows = user_distribution(tables[0], ["user_segment"]).collect()
    assert [(r.value, r.users) for r in rows] == [("casual", 3), ("power", 2), ("regular", 2)]
    assert [r.share for r in rows] == pytest.approx([3 / 7, 2 / 7, 2 / 7])


def test_funnel_user_grain(tables):
    users, purchases, _ = tables
    assert tuple(one(funnel(users, purchases))) == (8, 5, 4, 0.625, 0.8, 0.5)


def test_funnel_joined_grain(tables):
    users, purchases, _ = tables
    assert tuple(one(funnel(users, purchases, grain="joined"))) == (11, 8, 4, 0.7273, 0.5, 0.3636)


def test_funnel_by_device_purchase_rate(tables):
    users, purchases, _ = tables
    rates = {r.device_type: r.purchase_rate_from_activated for r in funnel(users, purchases, ["device_type"]).collect()}
    assert rates == {"desktop": 1.5, "mobile": 0.3333, "tablet": None}


def test_funnel_by_country_keeps_null(tables):
    users, purchases, _ = tables
    countries = [r.country for r in funnel(users, purchases, ["country"]).collect()]
    assert len(countries) == 4 and None in countries


def test_funnel_stages(tables):
    users, purchases, _ = tables
    stages = funnel_stages(funnel(users, purchases)).orderBy("stage_order").collect()
    assert [r.pct_of_previous for r in stages] == [1.0, 0.625, 0.8]


def test_activation_ztest(tables):
    row = one(activation_ztest(tables[0]))
    assert (row.control_n, row.control_successes, row.treatment_n, row.treatment_successes) == (4, 2, 4, 3)
    assert row.z_stat == pytest.approx(-0.730297, abs=1e-6)
    assert row.p_value == pytest.approx(0.465209, abs=1e-6)
    assert row.significant is False


def test_ab_lift(tables):
    assert tuple(one(ab_lift(tables[0]))) == pytest.approx((0.5, 0.75, 0.25, 0.5))


def test_retention_overall(tables):
    curve = retention_curve(distinct_panel(tables[2])).collect()
    assert [(r.week, r.retention_rate) for r in curve] == [
        (1, pytest.approx(6 / 7)), (2, pytest.approx(4 / 7)), (3, pytest.approx(3 / 7)),
        (4, pytest.approx(2 / 7)), (8, pytest.approx(3 / 7)),
    ]


def test_early_retention_by_experiment(tables):
    users, _, retention = tables
    rows = early_retention_by_experiment(retention_enriched(retention, users)).collect()
    assert {r.experiment_group: r.retention_rate for r in rows} == {
        "control": pytest.approx(6 / 12), "treatment": pytest.approx(7 / 9)
    }


def test_revenue_kpis(tables):
    users, purchases, _ = tables
    row = one(revenue_kpis(users_with_revenue(users, purchases)))
    assert row.total_revenue == Decimal("390.00")
    assert (row.arpu, row.paying_arpu, row.paying_users, row.paying_share) == (48.75, 130.0, 3, 0.375)


def test_revenue_by_experiment(tables):
    users, purchases, _ = tables
    ltv = users_with_revenue(users, purchases, "experiment_group")
    rows = revenue_by(ltv, "experiment_group", order="key").collect()
    assert [tuple(r) for r in rows] == [
        ("control", 4, Decimal("160.00"), 40.0, 1),
        ("treatment", 4, Decimal("230.00"), 57.5, 2),
    ]


def test_revenue_by_cohort(tables):
    users, purchases, _ = tables
    ltv = users_with_revenue(users, purchases, "signup_date").withColumn(
        "signup_month", F.date_format("signup_date", "yyyy-MM")
    )
    rows = revenue_by(ltv, "signup_month", keep_null=True, with_paying=False, order="key").collect()
    assert [tuple(r) for r in rows] == [
        ("2024-01", 4, Decimal("360.00"), 90.0),
        ("2024-02", 4, Decimal("30.00"), 7.5),
    ]


def test_revenue_by_segment_drops_null(tables):
    users, purchases, _ = tables
    rows = revenue_by(users_with_revenue(users, purchases, "user_segment"), "user_segment", with_paying=False).collect()
    assert [(r.user_segment, r.arpu) for r in rows] == [("power", 180.0), ("casual", 10.0), ("regular", 0.0)]


def test_revenue_histogram_bins(tables):
    users, purchases, _ = tables
    rows = revenue_histogram(users_with_revenue(users, purchases)).collect()
    assert [(r.bin, r.users) for r in rows] == [(1, 1), (39, 1), (50, 1)]
    assert rows[0].bin_start == pytest.approx(30.0) and rows[-1].bin_end == pytest.approx(200.0)


def test_churn_features(tables):
    users, _, retention = tables
    rows = churn_features(users, retention).orderBy("user_id").collect()
    assert [r.early_activity_rate for r in rows] == pytest.approx([1, 0.25, 0.75, 0, 0.75, 0.5, 0.5, 0])
    assert [r.churned for r in rows] == [0, 1, 1, 1, 0, 0, None, 1]


def test_churn_one_hot(tables):
    users, _, retention = tables
    features = churn_features(users, retention)
    long = churn_one_hot(features, one_hot_levels(features))
    names = sorted(r.indicator for r in long.select("indicator").distinct().collect())
    assert names == [
        "device_type_mobile", "device_type_tablet", "experiment_group_treatment",
        "user_segment_power", "user_segment_regular",
    ]
    user7 = {r.indicator: r.value for r in long.where("user_id = 7").collect()}
    assert user7["user_segment_power"] == 0 and user7["user_segment_regular"] == 0


def test_auc_of_early_activity_score(tables):
    users, _, retention = tables
    scored = churn_features(users, retention).select("churned", (1 - F.col("early_activity_rate")).alias("score"))
    assert roc_auc(scored, "churned", "score") == pytest.approx(10.5 / 12)


def test_auc_single_class_is_none(spark):
    scored = spark.createDataFrame([(1, 0.2), (1, 0.9)], "churned int, score double")
    assert roc_auc(scored, "churned", "score") is None
