"""Conversion funnel: signups, activated users and purchasers, with their rates.

The funnel is computed at one row per user.  Purchases are first reduced to one
row per buying user (map-side partial aggregation collapses even a house account
that holds a tenth of all purchases), then joined to the de-duplicated users, then
aggregated per group.  Both sides of the join hold one row per user, so no key is
hot in the join.

Two grains are offered:

* ``grain="user"`` counts every user once;
* ``grain="joined"`` weighs a user with ``k`` purchases ``max(k, 1)`` times among
  signups and activated users, which is what counting rows of a user-purchase
  left join gives.  The two agree when nobody buys twice.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cohortlens.functions import ratio_half_up, safe_ratio
from cohortlens.sources import distinct_purchases, distinct_users

FUNNEL_METRICS = [
    "signups",
    "activated_users",
    "purchasers",
    "activation_rate",
    "purchase_rate_from_activated",
    "overall_conversion",
]

FUNNEL_DIMENSIONS = ("device_type", "acquisition_channel", "user_segment", "country")

GRAINS = ("user", "joined")


def buyers(purchases: DataFrame) -> DataFrame:
    """The distinct user_ids that have at least one purchase row, whatever its revenue."""
    return purchases.select("user_id").distinct()


def purchase_counts(purchases: DataFrame) -> DataFrame:
    """``[user_id, purchases]``: distinct purchase rows per buying user."""
    return distinct_purchases(purchases, "user_id").groupBy("user_id").agg(F.count(F.lit(1)).alias("purchases"))


def funnel_users(users: DataFrame, purchases: DataFrame, columns: Sequence[str] = (), grain: str = "user") -> DataFrame:
    """One row per distinct user with ``activated`` (NULL as false), the purchase
    count ``k`` (0 for non-buyers; 1 for any buyer at user grain) and ``columns``."""
    if grain not in GRAINS:
        raise ValueError(f"grain must be one of {GRAINS}, not {grain!r}")
    per_user = distinct_users(users, "activated", *columns)
    if grain == "user":
        counts = buyers(purchases).withColumn("k", F.lit(1).cast("long"))
    else:
        counts = purchase_counts(purchases).withColumnRenamed("purchases", "k")
    return per_user.join(counts, "user_id", "left").select(
        "user_id",
        *[c for c in columns if c != "user_id"],
        F.coalesce(F.col("activated"), F.lit(False)).alias("activated"),
        F.coalesce(F.col("k"), F.lit(0).cast("long")).alias("k"),
    )


def funnel_counts(grain: str = "user") -> list[Column]:
    """Aggregate expressions of the three funnel counts over ``funnel_users`` rows
    (0, not NULL, over no rows)."""
    purchasers = F.count_if(F.col("k") >= 1).alias("purchasers")
    if grain == "user":
        return [F.count(F.lit(1)).alias("signups"), F.count_if(F.col("activated")).alias("activated_users"), purchasers]
    weight = F.greatest(F.col("k"), F.lit(1).cast("long"))
    zero = F.lit(0).cast("long")
    return [
        F.coalesce(F.sum(weight), zero).cast("long").alias("signups"),
        F.coalesce(F.sum(F.when(F.col("activated"), weight)), zero).cast("long").alias("activated_users"),
        purchasers,
    ]


def with_funnel_rates(counts: DataFrame) -> DataFrame:
    """Add the three rates, exact ratios rounded half up to 4 places."""
    return counts.select(
        *[c for c in counts.columns],
        ratio_half_up(F.col("activated_users"), F.col("signups")).alias("activation_rate"),
        ratio_half_up(F.col("purchasers"), F.col("activated_users")).alias("purchase_rate_from_activated"),
        ratio_half_up(F.col("purchasers"), F.col("signups")).alias("overall_conversion"),
    )


def funnel(users: DataFrame, purchases: DataFrame, by: Sequence[str] = (), grain: str = "user") -> DataFrame:
    """The funnel overall (``by=()``) or per group of the ``by`` columns.

    Group values are compared as stored and a NULL value is a group of its own.
    Grouped results come best converting first, ties broken by the keys.
    """
    by = list(by)
    base = funnel_users(users, purchases, by, grain)
    counts = base.groupBy(*by).agg(*funnel_counts(grain))
    result = with_funnel_rates(counts).select(*by, *FUNNEL_METRICS)
    if by:
        result = result.orderBy(F.col("overall_conversion").desc_nulls_last(), *[F.col(c).asc_nulls_first() for c in by])
    return result


def funnel_by_dimensions(
    users: DataFrame, purchases: DataFrame, dimensions: Sequence[str] = FUNNEL_DIMENSIONS, grain: str = "user"
) -> DataFrame:
    """Long-form funnel: an ``overall`` row, then one row per dimension and value.

    Every user row is unpivoted into one row per dimension before a single
    aggregation, so all breakdowns come from one scan and one shuffle of
    partial aggregates.
    """
    dimensions = list(dimensions)
    base = funnel_users(users, purchases, dimensions, grain)
    labelled = base.select(
        "activated",
        "k",
        F.lit(None).cast("string").alias("overall"),
        *[F.col(d).cast("string").alias(d) for d in dimensions],
    )
    long = labelled.unpivot(["activated", "k"], ["overall", *dimensions], "dimension", "value")
    counts = long.groupBy("dimension", "value").agg(*funnel_counts(grain))
    order = F.when(F.col("dimension") == "overall", F.lit(0))
    for i, d in enumerate(dimensions, start=1):
        order = order.when(F.col("dimension") == d, F.lit(i))
    return (
        with_funnel_rates(counts)
        .orderBy(order, F.col("overall_conversion").desc_nulls_last(), F.col("value").asc_nulls_first())
        .select("dimension", "value", *FUNNEL_METRICS)
    )


def funnel_stages(overall: DataFrame) -> DataFrame:
    """The three stages of a one-row overall funnel as rows, as a funnel chart draws them.

    ``pct_of_previous`` is 1.0 for Signups, otherwise the stage's users over the
    previous stage's users, unrounded, NULL when the previous stage is empty.
    """
    stages = F.array(
        F.struct(F.lit(1).alias("stage_order"), F.lit("Signups").alias("stage"),
                 F.col("signups").alias("users"), F.lit(1.0).alias("pct_of_previous")),
        F.struct(F.lit(2).alias("stage_order"), F.lit("Activated").alias("stage"),
                 F.col("activated_users").alias("users"),
                 safe_ratio(F.col("activated_users"), F.col("signups")).alias("pct_of_previous")),
        F.struct(F.lit(3).alias("stage_order"), F.lit("Purchasers").alias("stage"),
                 F.col("purchasers").alias("users"),
                 safe_ratio(F.col("purchasers"), F.col("activated_users")).alias("pct_of_previous")),
    )
    return overall.select(F.inline(stages)).select(
        F.col("stage_order").cast("int"), "stage", F.col("users").cast("long"), "pct_of_previous"
    )
