"""Dashboard overview: headline totals, user distributions, previews, geography."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cohortlens.operators.funnel import buyers
from cohortlens.sources import distinct_purchases, distinct_users

DISTRIBUTION_DIMENSIONS = ("user_segment", "acquisition_channel", "device_type")


def data_summary(users: DataFrame, purchases: DataFrame) -> DataFrame:
    """One row: distinct users, distinct purchase rows (unknown users included) and
    their net revenue (NULLs skipped, 0 when there is none).

    The distinct user ids and the distinct purchase rows are tagged and unioned
    into one aggregation, so the two tables never need to be joined.
    """
    user_rows = users.select("user_id").distinct().select(
        F.lit(True).alias("is_user"), F.lit(None).cast("decimal(18,2)").alias("revenue")
    )
    purchase_rows = distinct_purchases(purchases, "revenue").select(F.lit(False).alias("is_user"), "revenue")
    return user_rows.unionByName(purchase_rows).agg(
        F.count_if(F.col("is_user")).alias("total_users"),
        F.count_if(~F.col("is_user")).alias("total_transactions"),
        F.coalesce(F.sum("revenue"), F.lit(0)).cast("decimal(38,2)").alias("total_revenue"),
    )


def user_distribution(users: DataFrame, dimensions: Sequence[str] = DISTRIBUTION_DIMENSIONS) -> DataFrame:
    """Users per stored value of each dimension, with the value's share of the
    users that have a value in that dimension; NULL values are left out.

    Per-dimension totals are a second aggregation of the counts, one row per
    dimension, so the share needs no window over all values of a dimension.
    """
    dimensions = list(dimensions)
    long = distinct_users(users, *dimensions).unpivot(["user_id"], dimensions, "dimension", "value")
    counts = long.where(F.col("value").isNotNull()).groupBy("dimension", "value").agg(
        F.count(F.lit(1)).alias("users")
    )
    totals = counts.groupBy("dimension").agg(F.sum("users").alias("_total"))
    # ``totals`` holds one row per requested dimension, a size fixed by the caller.
    return (
        counts.join(F.broadcast(totals), "dimension")
        .select("dimension", "value", "users", (F.col("users") / F.col("_total")).alias("share"))
        .orderBy("dimension", F.col("users").desc(), "value")
    )


def table_preview(df: DataFrame, key: str = "user_id", n: int = 5) -> DataFrame:
    """The first ``n`` distinct rows in ``key`` order, NULL keys first.

    Copies collapse in every task before they move, and each task then keeps its first ``n`` rows only.
    """
    return df.distinct().orderBy(F.col(key).asc_nulls_first()).limit(n)


def approx_purchasers_by_country(users: DataFrame, purchases: DataFrame, lg_config_k: int = 14) -> DataFrame:
    """Approximate distinct users and purchasers per stored country (NULL a group).

    Each partition builds a DataSketches HLL sketch per country and the sketches
    are merged, so no per-user row crosses the network for the counts.  The
    sketches are compact binary buffers that stay small for small groups, so a
    dimension with many values does not inflate the shuffle.  With
    ``lg_config_k`` 14 the relative standard error is about 0.8%.  Repeated
    rows cannot inflate a distinct count, so the users are never de-duplicated
    exactly, and a country without buyers shows 0 (an empty sketch).
    """
    flagged = users.select("user_id", "country").join(
        buyers(purchases).withColumn("bought", F.lit(True)), "user_id", "left"
    )
    buyer_id = F.when(F.col("bought"), F.col("user_id"))
    return (
        flagged.groupBy("country")
        .agg(
            F.hll_sketch_estimate(F.hll_sketch_agg(F.col("user_id"), lg_config_k)).alias("users"),
            F.hll_sketch_estimate(F.hll_sketch_agg(buyer_id, lg_config_k)).alias("purchasers"),
        )
        .orderBy(F.col("country").asc_nulls_first())
    )
