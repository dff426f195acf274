"""Hot keys: one buyer with a third of all purchases, one purchase delivered
thousands of times.  Results equal a brute-force computation, and every shuffle
of purchases is preceded by a partial aggregation that collapses the hot key.

The data are made up for the test.
"""

from __future__ import annotations

import datetime as dt
from decimal import Decimal

import pandas as pd
import pytest

from cohortlens.operators.funnel import funnel
from cohortlens.operators.revenue import revenue_by_purchase_month, user_revenue
from cohortlens.sources import PURCHASES_SCHEMA, USERS_SCHEMA

HOT_USER = 7
N_USERS = 300


@pytest.fixture(scope="module")
def skewed(spark):
    users = [(u, dt.date(2024, 1, 1 + u % 28), u % 3 == 0, "control" if u % 2 else "treatment",
              "organic", "mobile", "casual", "US") for u in range(1, N_USERS + 1)]
    purchases = []
    tid = 0
    for u in range(1, N_USERS + 1):
        for _ in range(u % 4):
            tid += 1
            purchases.append((tid, u, dt.date(2024, 2, 1 + tid % 28), Decimal("9.99")))
    hot = len(purchases) // 2
    for _ in range(hot):
        tid += 1
        purchases.append((tid, HOT_USER, dt.date(2024, 3, 1 + tid % 28), Decimal("1.00")))
    copied = purchases[0]
    purchases += [copied] * 3000
    rows = [(t, u, d, r, dt.datetime.combine(d, dt.time(9))) for t, u, d, r in purchases]
    return (
        spark.createDataFrame(users, USERS_SCHEMA),
        spark.createDataFrame(rows, PURCHASES_SCHEMA).repartition(8),
        pd.DataFrame(rows, columns=["transaction_id", "user_id", "transaction_date", "revenue", "loaded_at"]),
    )


def test_hot_keys_are_hot(skewed):
    _, _, pdf = skewed
    assert (pdf.drop_duplicates().user_id == HOT_USER).mean() > 0.3
    assert pdf.duplicated(keep=False).mean() > 0.5


def test_user_revenue_matches_brute_force(skewed):
    _, purchases, pdf = skewed
    expected = pdf.drop_duplicates().groupby("user_id")["revenue"].sum()
    got = {r.user_id: r.total_revenue for r in user_revenue(purchases).collect()}
    assert got == {int(k): Decimal(v) for k, v in expected.items()}


def test_purchase_month_matches_brute_force(skewed):
    _, purchases, pdf = skewed
    d = pdf.drop_duplicates()
    d = d.assign(m=pd.to_datetime(d.transaction_date).dt.strftime("%Y-%m"))
    expected = {m: (len(g), g.user_id.nunique()) for m, g in d.groupby("m")}
    got = {r.purchase_month: (r.purchases, r.purchasers) for r in revenue_by_purchase_month(purchases).collect()}
    assert got == expected


def test_funnel_matches_brute_force(skewed):
    users, purchases, pdf = skewed
    buyers = set(pdf.user_id)
    row = funnel(users, purchases).first()
    assert (row.signups, row.purchasers) == (N_USERS, len(buyers & set(range(1, N_USERS + 1))))


@pytest.mark.parametrize("build", [user_revenue, revenue_by_purchase_month])
def test_partial_aggregation_before_every_purchase_shuffle(skewed, build):
    _, purchases, _ = skewed
    plan = build(purchases)._jdf.queryExecution().executedPlan().toString()
    lines = [line.strip(" +-:") for line in plan.splitlines()]
    for i, line in enumerate(lines):
        if line.startswith("Exchange hashpartitioning"):
            assert lines[i + 1].startswith("HashAggregate"), plan
