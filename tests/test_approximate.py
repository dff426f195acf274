"""Approximate answers stay within their stated error of the exact ones."""

from __future__ import annotations

import math

import pytest
from pyspark.sql import functions as F

from cohortlens.operators.funnel import buyers
from cohortlens.plans import overview, revenue
from cohortlens.operators.revenue import users_with_revenue
from cohortlens.sources import Tables


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_distinct_counts_within_five_percent(spark, data_root, scale):
    folder = str(data_root / scale)
    t = Tables(spark, folder)
    approx = {r.country: (r.users, r.purchasers) for r in overview.approx_purchasers_by_country_table(spark, folder).collect()}
    flagged = t.users.join(buyers(t.purchases).withColumn("bought", F.lit(True)), "user_id", "left")
    exact = {
        r.country: (r.users, r.purchasers)
        for r in flagged.groupBy("country").agg(
            F.countDistinct("user_id").alias("users"),
            F.countDistinct(F.when(F.col("bought"), F.col("user_id"))).alias("purchasers"),
        ).collect()
    }
    assert approx.keys() == exact.keys()
    for country, (users, purchasers) in exact.items():
        got_users, got_purchasers = approx[country]
        assert abs(got_users - users) <= 0.05 * users
        assert abs(got_purchasers - purchasers) <= 0.05 * purchasers
        assert (got_purchasers == 0) == (purchasers == 0)


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_quantiles_within_one_percent_of_rank(spark, data_root, scale):
    folder = str(data_root / scale)
    t = Tables(spark, folder)
    row = revenue.revenue_quantile_row(spark, folder).first()
    totals = sorted(
        float(r.total_revenue)
        for r in users_with_revenue(t.users, t.purchases).where("total_revenue > 0").collect()
    )
    n = len(totals)
    assert row.paying_users == n
    for q, value in ((0.5, row.p50), (0.9, row.p90), (0.99, row.p99)):
        target = math.ceil(q * n)
        ranks = [i + 1 for i, x in enumerate(totals) if x == value]
        assert ranks and min(abs(r - target) for r in ranks) <= 0.01 * n
