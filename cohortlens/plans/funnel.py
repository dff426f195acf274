"""Funnel page jobs: read the tables of a folder and compute its funnels.

Each function takes the session and the folder that holds ``app_users.parquet``
and ``purchases.parquet`` and returns a lazy DataFrame, except
``funnel_refresh``, which writes its table and returns what it wrote.

The ``*_SQL`` constants state the same results in plain SQL over tables named
``app_users`` and ``purchases``; the test suite runs them in DuckDB and compares.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from cohortlens.operators.funnel import FUNNEL_DIMENSIONS, funnel, funnel_by_dimensions, funnel_stages
from cohortlens.plans.output import output_root, write_table
from cohortlens.sources import Tables, sql_over_views

# Exact half-up rounding of n/d to 4 places in integer arithmetic; NULL when d = 0.
HALF_UP_4 = "CASE WHEN {d} = 0 THEN NULL ELSE CAST((20000 * {n} + {d}) // (2 * {d}) AS DOUBLE) / 10000 END"


def _rates_sql(signups: str = "signups") -> str:
    return ",\n       ".join(
        [
            HALF_UP_4.format(n="activated_users", d=signups) + " AS activation_rate",
            HALF_UP_4.format(n="purchasers", d="activated_users") + " AS purchase_rate_from_activated",
            HALF_UP_4.format(n="purchasers", d=signups) + " AS overall_conversion",
        ]
    )


def _grouped_funnel_sql(keys: list[str]) -> str:
    cols = ", ".join(keys)
    order = ", ".join(f"{k} ASC NULLS FIRST" for k in keys)
    return f"""
WITH u AS (SELECT DISTINCT user_id, activated, {cols} FROM app_users),
     b AS (SELECT DISTINCT user_id FROM purchases),
     g AS (SELECT {cols},
                  count(*) AS signups,
                  count(*) FILTER (WHERE u.activated) AS activated_users,
                  count(b.user_id) AS purchasers
           FROM u LEFT JOIN b ON u.user_id = b.user_id
           GROUP BY {cols})
SELECT {cols}, signups, activated_users, purchasers,
       {_rates_sql()}
FROM g
ORDER BY overall_conversion DESC NULLS LAST, {order}
"""


FUNNEL_OVERALL_SQL = f"""
WITH u AS (SELECT DISTINCT user_id, activated FROM app_users),
     b AS (SELECT DISTINCT user_id FROM purchases),
     g AS (SELECT count(*) AS signups,
                  count(*) FILTER (WHERE u.activated) AS activated_users,
                  count(b.user_id) AS purchasers
           FROM u LEFT JOIN b ON u.user_id = b.user_id)
SELECT signups, activated_users, purchasers,
       {_rates_sql()}
FROM g
"""

FUNNEL_OVERALL_JOINED_SQL = f"""
WITH u AS (SELECT DISTINCT user_id, activated FROM app_users),
     k AS (SELECT user_id, count(*) AS k FROM (SELECT DISTINCT * FROM purchases) GROUP BY user_id),
     g AS (SELECT CAST(sum(greatest(coalesce(k.k, 0), 1)) AS BIGINT) AS signups,
                  CAST(coalesce(sum(greatest(coalesce(k.k, 0), 1)) FILTER (WHERE u.activated), 0) AS BIGINT)
                      AS activated_users,
                  count(k.user_id) AS purchasers
           FROM u LEFT JOIN k ON u.user_id = k.user_id)
SELECT signups, activated_users, purchasers,
       {_rates_sql()}
FROM g
"""

FUNNEL_BY_CHANNEL_SQL = _grouped_funnel_sql(["acquisition_channel"])
FUNNEL_BY_DEVICE_SQL = _grouped_funnel_sql(["device_type"])
FUNNEL_BY_SEGMENT_SQL = _grouped_funnel_sql(["user_segment"])
FUNNEL_BY_COUNTRY_SQL = _grouped_funnel_sql(["country"])
FUNNEL_BY_DEVICE_AND_SEGMENT_SQL = _grouped_funnel_sql(["device_type", "user_segment"])

FUNNEL_STAGES_SQL = """
WITH u AS (SELECT DISTINCT user_id, activated FROM app_users),
     b AS (SELECT DISTINCT user_id FROM purchases),
     g AS (SELECT count(*) AS s, count(*) FILTER (WHERE u.activated) AS a, count(b.user_id) AS p
           FROM u LEFT JOIN b ON u.user_id = b.user_id)
SELECT 1 AS stage_order, 'Signups' AS stage, s AS users, 1.0::DOUBLE AS pct_of_previous FROM g
UNION ALL
SELECT 2, 'Activated', a, CASE WHEN s = 0 THEN NULL ELSE a::DOUBLE / s END FROM g
UNION ALL
SELECT 3, 'Purchasers', p, CASE WHEN a = 0 THEN NULL ELSE p::DOUBLE / a END FROM g
ORDER BY stage_order
"""

FUNNEL_REFRESH_SQL = f"""
WITH u AS (SELECT DISTINCT user_id, activated, device_type, acquisition_channel, user_segment, country
           FROM app_users),
     b AS (SELECT DISTINCT user_id FROM purchases),
     j AS (SELECT u.*, b.user_id IS NOT NULL AS bought FROM u LEFT JOIN b ON u.user_id = b.user_id),
     l AS (SELECT 'overall' AS dimension, NULL::VARCHAR AS value, activated, bought FROM j
           UNION ALL SELECT 'device_type', device_type, activated, bought FROM j
           UNION ALL SELECT 'acquisition_channel', acquisition_channel, activated, bought FROM j
           UNION ALL SELECT 'user_segment', user_segment, activated, bought FROM j
           UNION ALL SELECT 'country', country, activated, bought FROM j),
     g AS (SELECT dimension, value, count(*) AS signups,
                  count(*) FILTER (WHERE activated) AS activated_users,
                  count(*) FILTER (WHERE bought) AS purchasers
           FROM l GROUP BY dimension, value)
SELECT dimension, value, signups, activated_users, purchasers,
       {_rates_sql()}
FROM g
"""


def funnel_overall(spark: SparkSession, source_dir: str) -> DataFrame:
    """Overall funnel, each user counted once."""
    t = Tables(spark, source_dir)
    return funnel(t.users, t.purchases)


def funnel_overall_joined(spark: SparkSession, source_dir: str) -> DataFrame:
    """Overall funnel at join grain: a user with k purchases counts k times."""
    t = Tables(spark, source_dir)
    return funnel(t.users, t.purchases, grain="joined")


def funnel_by_channel(spark: SparkSession, source_dir: str) -> DataFrame:
    """Funnel per acquisition channel, best converting channel first."""
    t = Tables(spark, source_dir)
    return funnel(t.users, t.purchases, by=["acquisition_channel"])


def funnel_by_device(spark: SparkSession, source_dir: str) -> DataFrame:
    """Funnel per device type, best converting first."""
    t = Tables(spark, source_dir)
    return funnel(t.users, t.purchases, by=["device_type"])


def funnel_by_segment(spark: SparkSession, source_dir: str) -> DataFrame:
    """Funnel per user segment, best converting first."""
    t = Tables(spark, source_dir)
    return funnel(t.users, t.purchases, by=["user_segment"])


def funnel_by_country(spark: SparkSession, source_dir: str) -> DataFrame:
    """Funnel per country, best converting first."""
    t = Tables(spark, source_dir)
    return funnel(t.users, t.purchases, by=["country"])


def funnel_by_device_and_segment(spark: SparkSession, source_dir: str) -> DataFrame:
    """Funnel per (device type, user segment) pair, best converting pair first."""
    t = Tables(spark, source_dir)
    return funnel(t.users, t.purchases, by=["device_type", "user_segment"])


def funnel_stage_rows(spark: SparkSession, source_dir: str) -> DataFrame:
    """The three funnel stages as rows with their share of the previous stage."""
    t = Tables(spark, source_dir)
    return funnel_stages(funnel(t.users, t.purchases))


def funnel_refresh(spark: SparkSession, source_dir: str, output_dir: str | None = None) -> DataFrame:
    """Funnel page job: the overall funnel and one funnel per device, channel,
    segment and country, written as one long table ``funnel`` and returned."""
    t = Tables(spark, source_dir)
    table = funnel_by_dimensions(t.users, t.purchases, FUNNEL_DIMENSIONS)
    return write_table(table, f"{output_root(spark, source_dir, output_dir)}/funnel")


# The channel funnel as Spark SQL over the registered views: what an analyst
# would type, planned by Catalyst exactly like the DataFrame version.
CHANNEL_FUNNEL_SPARK_SQL = """
WITH u AS (SELECT DISTINCT user_id, activated, acquisition_channel FROM app_users),
     b AS (SELECT DISTINCT user_id FROM purchases),
     g AS (SELECT acquisition_channel, count(*) AS signups,
                  count(*) FILTER (WHERE u.activated) AS activated_users,
                  count(b.user_id) AS purchasers
           FROM u LEFT JOIN b ON u.user_id = b.user_id GROUP BY acquisition_channel)
SELECT acquisition_channel, signups, activated_users, purchasers,
       CAST((20000 * activated_users + signups) div (2 * nullif(signups, 0)) AS DOUBLE) / 10000 AS activation_rate,
       CAST((20000 * purchasers + activated_users) div (2 * nullif(activated_users, 0)) AS DOUBLE) / 10000
           AS purchase_rate_from_activated,
       CAST((20000 * purchasers + signups) div (2 * nullif(signups, 0)) AS DOUBLE) / 10000 AS overall_conversion
FROM g ORDER BY overall_conversion DESC NULLS LAST, acquisition_channel ASC NULLS FIRST
"""


def channel_funnel_via_sql(spark: SparkSession, source_dir: str) -> DataFrame:
    """The channel funnel written as SQL over the ``app_users`` and ``purchases`` views."""
    return sql_over_views(spark, source_dir, CHANNEL_FUNNEL_SPARK_SQL)
