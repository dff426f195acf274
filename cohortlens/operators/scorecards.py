"""Scorecards that put funnel, retention and revenue figures side by side.

Each input is first reduced to one row per user (activity flags per week, revenue
to date) and then left-joined to the distinct users.  All three sides are
partitioned by ``user_id``, so the joins need no further shuffle.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cohortlens.functions import month_label, safe_ratio
from cohortlens.operators.retention import weekly_user_activity
from cohortlens.operators.revenue import user_revenue
from cohortlens.sources import distinct_users


def _per_user(users: DataFrame, purchases: DataFrame, retention: DataFrame, weeks, *columns: str) -> DataFrame:
    return (
        distinct_users(users, *columns)
        .join(user_revenue(purchases), "user_id", "left")
        .join(weekly_user_activity(retention, weeks), "user_id", "left")
        .withColumn("total_revenue", F.coalesce(F.col("total_revenue"), F.lit(0).cast("decimal(38,2)")))
    )


def arm_tradeoff_summary(users: DataFrame, purchases: DataFrame, retention: DataFrame) -> DataFrame:
    """Per stored arm (NULL left out): users, activation rate (known flags only),
    week 8 retention, ARPU and paying share - to expose a trade-off between
    activation and retention."""
    per_user = _per_user(users, purchases, retention, [8], "experiment_group", "activated").where(
        F.col("experiment_group").isNotNull()
    )
    agg = per_user.groupBy("experiment_group").agg(
        F.count(F.lit(1)).alias("users"),
        F.avg(F.col("activated").cast("int")).alias("activation_rate"),
        F.avg("week_8").alias("week8_retention"),
        F.sum("total_revenue").alias("_revenue"),
        F.count_if(F.col("total_revenue") > 0).alias("_paying"),
    )
    return agg.select(
        "experiment_group",
        "users",
        "activation_rate",
        "week8_retention",
        safe_ratio(F.col("_revenue").cast("double"), F.col("users")).alias("arpu"),
        safe_ratio(F.col("_paying"), F.col("users")).alias("paying_share"),
    ).orderBy("experiment_group")


def cohort_retention_revenue(users: DataFrame, purchases: DataFrame, retention: DataFrame) -> DataFrame:
    """Per signup month (NULL dates a kept month): cohort size, week 4 and week 8
    retention of its users' panel rows, and revenue per user."""
    per_user = _per_user(users, purchases, retention, [4, 8], "signup_date").withColumn(
        "signup_month", month_label(F.col("signup_date"))
    )
    agg = per_user.groupBy("signup_month").agg(
        F.count(F.lit(1)).alias("users"),
        F.avg("week_4").alias("week4_retention"),
        F.avg("week_8").alias("week8_retention"),
        F.sum("total_revenue").alias("_revenue"),
    )
    return agg.select(
        "signup_month",
        "users",
        "week4_retention",
        "week8_retention",
        safe_ratio(F.col("_revenue").cast("double"), F.col("users")).alias("arpu"),
    ).orderBy(F.col("signup_month").asc_nulls_first())
