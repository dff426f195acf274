"""The user mart: one row per user with purchases, revenue and activity."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cohortlens.operators.revenue import MONEY, USER_COLUMNS
from cohortlens.plans.output import output_root, write_table
from cohortlens.sources import Tables, distinct_panel, distinct_purchases, distinct_users

USER_MART_SQL = """
WITH p AS (SELECT user_id, count(*) AS purchases, sum(revenue) AS total, max(loaded_at) AS last FROM (SELECT DISTINCT * FROM purchases) GROUP BY user_id),
     w AS (SELECT user_id, count(*) FILTER (WHERE is_active = 1) AS weeks FROM (SELECT DISTINCT * FROM retention_panel) GROUP BY user_id)
SELECT u.*, coalesce(purchases, 0) AS purchases, coalesce(total, 0)::DECIMAL(38,2) AS total_revenue, last AS last_loaded_at, coalesce(weeks, 0) AS active_weeks
FROM (SELECT DISTINCT user_id, signup_date, activated, experiment_group, acquisition_channel, device_type, user_segment, country FROM app_users) u
LEFT JOIN p USING (user_id) LEFT JOIN w USING (user_id)
"""


def user_mart(users: DataFrame, purchases: DataFrame, retention: DataFrame) -> DataFrame:
    """Every user as stored, with purchases, net revenue, the last load of a purchase and active weeks; facts of unknown users are left out."""
    bought = distinct_purchases(purchases, "user_id", "revenue", "loaded_at").groupBy("user_id").agg(
        F.count(F.lit(1)).alias("purchases"), F.sum("revenue").alias("total_revenue"), F.max("loaded_at").alias("last_loaded_at")
    )
    active = distinct_panel(retention.where("is_active = 1")).groupBy("user_id").agg(F.count(F.lit(1)).alias("active_weeks"))
    rows = distinct_users(users, *USER_COLUMNS[1:]).join(bought, "user_id", "left").join(active, "user_id", "left")
    counts = {c: F.coalesce(c, F.lit(0).cast("long")) for c in ("purchases", "active_weeks")}
    total = F.coalesce("total_revenue", F.lit(0)).cast(MONEY)
    return rows.withColumns({**counts, "total_revenue": total}).select(*USER_COLUMNS, "purchases", "total_revenue", "last_loaded_at", "active_weeks")


def user_mart_refresh(spark: SparkSession, source_dir: str, output_dir: str | None = None) -> DataFrame:
    """Mart job: build the table from a folder of parquet tables or CSV exports and write it to ``user_mart``."""
    t = Tables(spark, source_dir)
    return write_table(user_mart(t.users, t.purchases, t.retention), f"{output_root(spark, source_dir, output_dir)}/user_mart")
