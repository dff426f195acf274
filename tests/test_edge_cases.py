"""Small made-up cases at the edges: empty inputs, empty or third arms, NULL flags,
only NULL revenue and a single paying user."""

from __future__ import annotations

import datetime as dt
from decimal import Decimal

import pytest

from cohortlens.operators.experiments import ab_lift, activation_ztest, lift_confidence_interval
from cohortlens.operators.funnel import funnel, funnel_stages
from cohortlens.operators.overview import data_summary
from cohortlens.operators.retention import retention_cohort_matrix, retention_enriched
from cohortlens.operators.revenue import revenue_histogram, revenue_kpis, user_revenue, users_with_revenue
from cohortlens.sources import PURCHASES_SCHEMA, RETENTION_SCHEMA, USERS_SCHEMA

D = dt.date(2024, 1, 1)


def users_df(spark, rows):
    return spark.createDataFrame(
        [(u, D, act, arm, "organic", "mobile", "casual", "US") for u, act, arm in rows], USERS_SCHEMA
    )


def purchases_df(spark, rows):
    return spark.createDataFrame(
        [(t, u, D, None if r is None else Decimal(r), dt.datetime(2024, 1, 2)) for t, u, r in rows], PURCHASES_SCHEMA
    )


def test_empty_tables(spark):
    users, purchases = users_df(spark, []), purchases_df(spark, [])
    row = funnel(users, purchases).first()
    assert tuple(row) == (0, 0, 0, None, None, None)
    stages = [tuple(r) for r in funnel_stages(funnel(users, purchases)).orderBy("stage_order").collect()]
    assert stages == [(1, "Signups", 0, 1.0), (2, "Activated", 0, None), (3, "Purchasers", 0, None)]
    assert tuple(data_summary(users, purchases).first()) == (0, 0, Decimal("0.00"))
    kpis = revenue_kpis(users_with_revenue(users, purchases)).first()
    assert kpis.total_revenue == Decimal("0.00") and kpis.arpu is None and kpis.paying_arpu is None
    assert revenue_histogram(users_with_revenue(users, purchases)).count() == 0


def test_empty_arm_gives_null_test(spark):
    users = users_df(spark, [(1, True, "control"), (2, False, "control"), (3, True, "holdout")])
    row = activation_ztest(users).first()
    assert (row.control_n, row.treatment_n) == (2, 0)
    assert row.z_stat is None and row.p_value is None and row.significant is None
    ci = lift_confidence_interval(users).first()
    assert all(v is None for v in ci)


def test_null_activation_is_a_failure_in_tests_but_skipped_in_means(spark):
    users = users_df(spark, [(1, True, "control"), (2, None, "control"), (3, True, "treatment"), (4, False, "treatment")])
    z = activation_ztest(users).first()
    assert (z.control_n, z.control_successes) == (2, 1)
    lift = ab_lift(users).first()
    assert lift.control_rate == 1.0 and lift.treatment_rate == 0.5
    assert lift.lift == -0.5 and lift.relative_lift == -0.5


def test_custom_arms_and_alpha(spark):
    users = users_df(spark, [(u, u % 3 == 0, "a" if u % 2 else "b") for u in range(1, 41)])
    default = activation_ztest(users).first()
    assert default.control_n == 0
    named = activation_ztest(users, control="a", treatment="b", alpha=0.99).first()
    assert named.control_n == 20 and named.treatment_n == 20 and named.significant is True


def test_only_null_revenue_sums_to_zero(spark):
    purchases = purchases_df(spark, [(1, 5, None), (2, 5, None)])
    assert [tuple(r) for r in user_revenue(purchases).collect()] == [(5, Decimal("0.00"))]


def test_single_paying_user_fills_bin_one(spark):
    users = users_df(spark, [(1, True, "control"), (2, False, "control")])
    purchases = purchases_df(spark, [(1, 1, "12.50")])
    rows = [tuple(r) for r in revenue_histogram(users_with_revenue(users, purchases)).collect()]
    assert rows == [(1, 12.5, 12.5, 1)]


def test_cohort_matrix_keeps_unknown_users_as_null_month(spark):
    users = users_df(spark, [(1, True, "control")])
    panel = spark.createDataFrame([(1, 1, 1), (1, 2, 0), (99, 1, 0), (99, 2, None)], RETENTION_SCHEMA)
    rows = {r.signup_month: r for r in retention_cohort_matrix(retention_enriched(panel, users), weeks=[1, 2]).collect()}
    assert rows["2024-01"].week_1 == 1.0 and rows["2024-01"].week_2 == 0.0
    assert rows[None].week_1 == 0.0 and rows[None].week_2 is None


@pytest.mark.parametrize("grain", ["user", "joined"])
def test_unknown_buyers_are_ignored(spark, grain):
    users = users_df(spark, [(1, True, "control")])
    purchases = purchases_df(spark, [(1, 99, "5.00"), (2, 99, "5.00")])
    assert tuple(funnel(users, purchases, grain=grain).first())[:3] == (1, 1, 0)
