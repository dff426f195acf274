"""Overview and data-quality jobs over a folder of tables.

The ``*_SQL`` constants state the results in plain SQL over ``app_users``,
``purchases`` and ``retention_panel`` for the test suite.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from cohortlens.operators.funnel import funnel, funnel_stages
from cohortlens.operators.overview import (
    approx_purchasers_by_country,
    data_summary,
    table_preview,
    user_distribution,
)
from cohortlens.operators.quality import input_quality_report, orphans
from cohortlens.plans.output import output_root, write_table
from cohortlens.sources import Tables

OVERVIEW_REFRESH_SQL = """
SELECT (SELECT count(DISTINCT user_id) FROM app_users) AS total_users,
       (SELECT count(*) FROM (SELECT DISTINCT * FROM purchases)) AS total_transactions,
       (SELECT coalesce(sum(revenue), 0)::DECIMAL(38,2) FROM (SELECT DISTINCT * FROM purchases)) AS total_revenue
"""

USER_DISTRIBUTION_SQL = """
WITH u AS (SELECT DISTINCT user_id, user_segment, acquisition_channel, device_type FROM app_users),
     l AS (SELECT 'user_segment' AS dimension, user_segment AS value FROM u
           UNION ALL SELECT 'acquisition_channel', acquisition_channel FROM u
           UNION ALL SELECT 'device_type', device_type FROM u),
     c AS (SELECT dimension, value, count(*) AS users FROM l WHERE value IS NOT NULL GROUP BY dimension, value)
SELECT dimension, value, users, users::DOUBLE / sum(users) OVER (PARTITION BY dimension) AS share
FROM c ORDER BY dimension, users DESC, value
"""

TABLE_PREVIEW_SQL = """
SELECT * FROM (SELECT DISTINCT user_id, signup_date, activated, experiment_group, acquisition_channel,
                               device_type, user_segment, country FROM app_users)
ORDER BY user_id LIMIT 5
"""

ORPHAN_PURCHASES_SQL = """
SELECT DISTINCT transaction_id, user_id, transaction_date, revenue, loaded_at FROM purchases
WHERE user_id NOT IN (SELECT user_id FROM app_users)
"""


def _quality_sql() -> str:
    def checks(table: str, cols: list[str], key: str, orphan: bool) -> str:
        parts = [
            f"SELECT '{table}' AS table_name, 'rows' AS check, (SELECT count(*) FROM {table}) AS value",
            f"SELECT '{table}', 'repeated_rows', (SELECT count(*) FROM {table}) - "
            f"(SELECT count(*) FROM (SELECT DISTINCT * FROM {table}))",
            f"SELECT '{table}', 'distinct_keys', (SELECT count(*) FROM (SELECT DISTINCT {key} FROM {table}))",
        ]
        parts += [
            f"SELECT '{table}', 'null:{c}', (SELECT count(*) FROM (SELECT DISTINCT * FROM {table}) WHERE {c} IS NULL)"
            for c in cols
        ]
        if orphan:
            parts.append(
                f"SELECT '{table}', 'orphan_rows', (SELECT count(*) FROM (SELECT DISTINCT * FROM {table}) "
                f"WHERE user_id NOT IN (SELECT user_id FROM app_users))"
            )
        return "\nUNION ALL ".join(parts)

    users = ["user_id", "signup_date", "activated", "experiment_group", "acquisition_channel", "device_type",
             "user_segment", "country"]
    purchases = ["transaction_id", "user_id", "transaction_date", "revenue", "loaded_at"]
    panel = ["user_id", "week", "is_active"]
    return "\nUNION ALL ".join(
        [
            checks("app_users", users, "user_id", False),
            checks("purchases", purchases, "transaction_id", True),
            checks("retention_panel", panel, "user_id, week", True),
        ]
    )


INPUT_QUALITY_REPORT_SQL = _quality_sql()


def overview_summary(spark: SparkSession, source_dir: str) -> DataFrame:
    """Distinct users, distinct purchase rows and their net revenue."""
    t = Tables(spark, source_dir)
    return data_summary(t.users, t.purchases)


def user_distribution_table(spark: SparkSession, source_dir: str) -> DataFrame:
    """Users and share per value of segment, channel and device."""
    return user_distribution(Tables(spark, source_dir).users)


def table_preview_rows(spark: SparkSession, source_dir: str) -> DataFrame:
    """The five users with the smallest user_id, as stored."""
    return table_preview(Tables(spark, source_dir).users, "user_id", 5)


def approx_purchasers_by_country_table(spark: SparkSession, source_dir: str) -> DataFrame:
    """Approximate distinct users and purchasers per country."""
    t = Tables(spark, source_dir)
    return approx_purchasers_by_country(t.users, t.purchases)


def input_quality(spark: SparkSession, source_dir: str) -> DataFrame:
    """Rows, repeats, distinct keys, NULLs and orphans per input table."""
    t = Tables(spark, source_dir)
    return input_quality_report(t.users, t.purchases, t.retention)


def orphan_purchases(spark: SparkSession, source_dir: str, output_dir: str | None = None) -> DataFrame:
    """Quarantine job: write the distinct purchases of users missing from the user
    table to ``orphan_purchases`` and return them."""
    t = Tables(spark, source_dir)
    root = output_root(spark, source_dir, output_dir)
    return write_table(orphans(t.purchases, t.users), f"{root}/orphan_purchases")


def overview_refresh(spark: SparkSession, source_dir: str, output_dir: str | None = None) -> DataFrame:
    """Overview job: write the user distributions and the funnel stages, and
    return the headline totals (one row)."""
    t = Tables(spark, source_dir)
    root = output_root(spark, source_dir, output_dir)
    write_table(user_distribution(t.users), f"{root}/user_distribution")
    write_table(funnel_stages(funnel(t.users, t.purchases)), f"{root}/funnel_stages")
    return data_summary(t.users, t.purchases)
