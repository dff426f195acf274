"""The three inputs as SQL views, so analysts can query them with ``spark.sql``."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from cohortlens.sources.tables import PURCHASES, RETENTION, USERS, Tables


def register_views(users: DataFrame, purchases: DataFrame, retention: DataFrame) -> None:
    """Register the three tables as session temp views ``app_users``,
    ``purchases`` and ``retention_panel``."""
    users.createOrReplaceTempView(USERS)
    purchases.createOrReplaceTempView(PURCHASES)
    retention.createOrReplaceTempView(RETENTION)


def sql_over_views(spark: SparkSession, source_dir: str, query: str) -> DataFrame:
    """Run a Spark SQL ``query`` over the tables of ``source_dir`` named as views.

    The views are bound by column name like every other reader, and the query
    is planned by Catalyst like any DataFrame, with filters pushed to the scans.
    """
    t = Tables(spark, source_dir)
    register_views(t.users, t.purchases, t.retention)
    return spark.sql(query)
