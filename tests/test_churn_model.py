"""The churn model against an independent solution of the same objective.

The data are made up for the test: about 5,000 users whose week 8 churn is drawn
from a known logistic model, with a strong negative weight on early activity and
smaller weights on device and segment.
"""

from __future__ import annotations

import datetime as dt

import numpy as np
import pytest
from pyspark.sql import functions as F

from cohortlens.operators.churn import (
    feature_names,
    key_factors,
    roc_auc,
    run_churn_model,
    top_factors,
)
from cohortlens.sources import RETENTION_SCHEMA, USERS_SCHEMA

N_USERS = 5000


@pytest.fixture(scope="module")
def planted(spark):
    rng = np.random.default_rng(7)
    devices = np.array(["desktop", "mobile", "tablet"])
    segments = np.array(["casual", "power", "regular"])
    arms = np.array(["control", "treatment"])
    users, panel = [], []
    for uid in range(1, N_USERS + 1):
        device = devices[rng.integers(3)]
        segment = segments[rng.integers(3)] if rng.random() > 0.02 else None
        arm = arms[rng.integers(2)]
        activated = bool(rng.random() < 0.4)
        early = rng.random(5) < rng.beta(2, 2)
        rate = early.mean()
        margin = 1.0 - 3.0 * rate + 0.6 * (device == "mobile") - 0.5 * (segment == "power") + 0.2 * activated
        churned = rng.random() < 1 / (1 + np.exp(-margin))
        users.append((uid, dt.date(2024, 1, 1), activated, arm, "organic", str(device), segment, "US"))
        panel += [(uid, w, int(a)) for w, a in zip(range(5), early)]
        if rng.random() > 0.05:
            panel.append((uid, 8, int(not churned)))
    return spark.createDataFrame(users, USERS_SCHEMA), spark.createDataFrame(panel, RETENTION_SCHEMA)


def newton(x: np.ndarray, y: np.ndarray, c: float = 1.0, iters: int = 50) -> np.ndarray:
    """Minimise C * total log-loss + 0.5 * |w|^2 with an unpenalised intercept."""
    xt = np.hstack([np.ones((len(x), 1)), x])
    beta = np.zeros(xt.shape[1])
    penalty = np.eye(xt.shape[1]) / c
    penalty[0, 0] = 0.0
    for _ in range(iters):
        p = 1 / (1 + np.exp(-xt @ beta))
        grad = xt.T @ (p - y) + penalty @ beta
        hess = xt.T @ (xt * (p * (1 - p))[:, None]) + penalty
        step = np.linalg.solve(hess, grad)
        beta -= step
        if np.max(np.abs(step)) < 1e-12:
            break
    return beta


@pytest.fixture(scope="module")
def fitted(planted):
    users, retention = planted
    run = run_churn_model(users, retention)
    yield run
    run.matrix.unpersist()


def test_coefficients_match_newton(fitted):
    names = feature_names(fitted.levels)
    slots = [f"x{i}" for i in range(len(names))]
    train = (
        fitted.matrix.where((F.col("split") == "train") & F.col("churned").isNotNull())
        .select("churned", *slots)
        .toPandas()
    )
    beta = newton(train[slots].to_numpy(float), train["churned"].to_numpy(float))
    assert fitted.model.n_train == len(train)
    assert fitted.model.intercept == pytest.approx(beta[0], abs=1e-5)
    assert list(fitted.model.coefficients) == pytest.approx(list(beta[1:]), abs=1e-5)
    assert names[:2] == ["activated", "early_activity_rate"]
    assert dict(zip(names, fitted.model.coefficients))["early_activity_rate"] < -1.5


def test_split_is_about_thirty_percent(fitted):
    share = fitted.matrix.agg(F.avg((F.col("split") == "test").cast("int"))).first()[0]
    assert 0.27 < share < 0.33


def test_auc_matches_pairwise_definition(spark, fitted):
    scored = fitted.scores()
    auc = roc_auc(scored, "churned", "churn_probability")
    pdf = scored.select("churned", "churn_probability").toPandas()
    pos = pdf.loc[pdf.churned == 1, "churn_probability"].to_numpy()
    neg = pdf.loc[pdf.churned == 0, "churn_probability"].to_numpy()
    wins = (pos[:, None] > neg[None, :]).sum() + 0.5 * (pos[:, None] == neg[None, :]).sum()
    assert auc == pytest.approx(wins / (len(pos) * len(neg)), abs=1e-9)
    assert auc > 0.7


def test_scores_are_the_logistic_of_the_margin(fitted):
    row = fitted.matrix.where("split = 'test' AND churned IS NOT NULL").limit(1).collect()[0]
    names = feature_names(fitted.levels)
    margin = fitted.model.intercept + sum(
        w * row[f"x{i}"] for i, w in enumerate(fitted.model.coefficients)
    )
    prob = fitted.scores().where(F.col("user_id") == row.user_id).first().churn_probability
    assert len(names) == len(fitted.model.coefficients)
    assert prob == pytest.approx(1 / (1 + np.exp(-margin)), rel=1e-12)


def test_top_and_key_factors(spark):
    coefs = spark.createDataFrame(
        [(f"neg{i:02d}", -float(i)) for i in range(1, 13)] + [("pos", 2.0), ("zero", 0.0), ("tie_b", 2.0)],
        "feature string, coefficient double",
    )
    rows = top_factors(coefs).collect()
    negative = [r.feature for r in rows if r.direction == "negative"]
    positive = [r.feature for r in rows if r.direction == "positive"]
    assert negative == [f"neg{i:02d}" for i in range(12, 2, -1)]
    assert positive == ["pos", "tie_b"]
    key = key_factors(coefs).first()
    assert (key.top_risk, key.top_protective) == ("pos", "neg12")
