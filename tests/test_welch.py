"""Welch's t-test against an independent computation of the Student t tail."""

from __future__ import annotations

import math

import numpy as np
import pytest

from cohortlens.operators.experiments import revenue_ttest, revenue_ztest


def t_two_sided(t: float, df: float) -> float:
    """2 * P(T > |t|) by Simpson's rule on the t density after x = |t| + u/(1-u)."""
    c = math.exp(math.lgamma((df + 1) / 2) - math.lgamma(df / 2)) / math.sqrt(df * math.pi)
    n = 200_000
    u = np.linspace(0.0, 1.0, n + 1)[:-1]
    h = 1.0 / n
    x = abs(t) + u / (1 - u)
    f = c * (1 + x * x / df) ** (-(df + 1) / 2) / (1 - u) ** 2
    w = np.ones(n)
    w[1::2], w[2::2] = 4, 2
    return 2 * float(np.sum(w * f) * h / 3)


@pytest.fixture(scope="module")
def arms(spark):
    rng = np.random.default_rng(3)
    rows = [("control", float(v)) for v in rng.exponential(10.0, 12)] + [
        ("treatment", float(v)) for v in rng.exponential(16.0, 9)
    ]
    return spark.createDataFrame(rows, "experiment_group string, total_revenue double"), rows


def test_matches_independent_computation(arms):
    df, rows = arms
    c = np.array([v for g, v in rows if g == "control"])
    t_ = np.array([v for g, v in rows if g == "treatment"])
    qc, qt = c.var(ddof=1) / len(c), t_.var(ddof=1) / len(t_)
    t = (c.mean() - t_.mean()) / math.sqrt(qc + qt)
    dof = (qc + qt) ** 2 / (qc ** 2 / (len(c) - 1) + qt ** 2 / (len(t_) - 1))
    row = revenue_ttest(df).first()
    assert row.t_stat == pytest.approx(t, rel=1e-12)
    assert row.degrees_of_freedom == pytest.approx(dof, rel=1e-12)
    assert row.p_value == pytest.approx(t_two_sided(t, dof), abs=1e-7)


def test_large_arms_agree_with_the_z_test(spark):
    rng = np.random.default_rng(5)
    rows = [("control", float(v)) for v in rng.exponential(10.0, 4000)] + [
        ("treatment", float(v)) for v in rng.exponential(10.4, 4000)
    ]
    df = spark.createDataFrame(rows, "experiment_group string, total_revenue double")
    t, z = revenue_ttest(df).first(), revenue_ztest(df).first()
    assert t.t_stat == pytest.approx(z.z_stat, rel=1e-12)
    assert t.p_value == pytest.approx(z.p_value, abs=2e-4)


def test_single_user_arm_is_undefined(spark):
    df = spark.createDataFrame([("control", 1.0), ("treatment", 2.0), ("treatment", 3.0)],
                               "experiment_group string, total_revenue double")
    row = revenue_ttest(df).first()
    assert row.t_stat is None and row.p_value is None and row.significant is None
