"""Retention page jobs over a folder of tables.

``retention_refresh`` writes the long table of curves, the cohort matrix and the
milestones, and returns the curves.  The ``*_SQL`` constants state the results in
plain SQL over ``app_users`` and ``retention_panel`` for the test suite.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from cohortlens.operators.retention import (
    cohort_matrix_from_rollup,
    curves_from_rollup,
    early_retention_by_experiment,
    milestones_from_rollup,
    retention_cohort_matrix,
    retention_curve,
    retention_enriched,
    retention_milestones,
    retention_rollup,
)
from cohortlens.plans.output import output_root, write_table
from cohortlens.sources import Tables, distinct_panel

# Distinct panel rows with their user's attributes; shared by the statements below.
_ENRICHED = """e AS (
  SELECT r.user_id, r.week, r.is_active, u.signup_date, u.experiment_group, u.acquisition_channel,
         u.device_type, u.user_segment, strftime(u.signup_date, '%Y-%m') AS signup_month
  FROM (SELECT DISTINCT user_id, week, is_active FROM retention_panel) r
  LEFT JOIN (SELECT DISTINCT user_id, signup_date, experiment_group, acquisition_channel, device_type, user_segment
             FROM app_users) u ON r.user_id = u.user_id)"""

RETENTION_ENRICHED_SQL = f"WITH {_ENRICHED} SELECT * FROM e"


def _curve_sql(key: str) -> str:
    return f"""
WITH {_ENRICHED}
SELECT {key}, week, avg(is_active) AS retention_rate FROM e WHERE {key} IS NOT NULL
GROUP BY {key}, week ORDER BY {key}, week
"""


RETENTION_BY_DEVICE_SQL = _curve_sql("device_type")
RETENTION_BY_CHANNEL_SQL = _curve_sql("acquisition_channel")
RETENTION_BY_SEGMENT_SQL = _curve_sql("user_segment")
RETENTION_BY_EXPERIMENT_SQL = _curve_sql("experiment_group")

RETENTION_BY_COHORT_SQL = f"""
WITH {_ENRICHED}
SELECT signup_month, week, avg(is_active) AS retention_rate FROM e
GROUP BY signup_month, week ORDER BY signup_month NULLS FIRST, week
"""

RETENTION_OVERALL_SQL = """
SELECT week, avg(is_active) AS retention_rate
FROM (SELECT DISTINCT user_id, week, is_active FROM retention_panel) GROUP BY week ORDER BY week
"""

RETENTION_REFRESH_SQL = f"""
WITH {_ENRICHED}
SELECT 'overall' AS breakdown, NULL::VARCHAR AS value, week, avg(is_active) AS retention_rate FROM e GROUP BY week
UNION ALL
SELECT 'experiment_group', experiment_group, week, avg(is_active) FROM e
WHERE experiment_group IS NOT NULL GROUP BY experiment_group, week
UNION ALL
SELECT 'signup_month', signup_month, week, avg(is_active) FROM e GROUP BY signup_month, week
UNION ALL
SELECT 'user_segment', user_segment, week, avg(is_active) FROM e
WHERE user_segment IS NOT NULL GROUP BY user_segment, week
"""

RETENTION_COHORT_MATRIX_SQL = f"""
WITH {_ENRICHED}
SELECT signup_month, {", ".join(f"avg(CASE WHEN week = {w} THEN is_active END) AS week_{w}" for w in range(11))}
FROM e GROUP BY signup_month ORDER BY signup_month NULLS FIRST
"""

RETENTION_MILESTONES_SQL = """
SELECT week, avg(is_active) AS retention_rate
FROM (SELECT DISTINCT user_id, week, is_active FROM retention_panel WHERE week IN (1, 4, 8))
GROUP BY week HAVING avg(is_active) IS NOT NULL ORDER BY week
"""

EARLY_RETENTION_BY_EXPERIMENT_SQL = f"""
WITH {_ENRICHED}
SELECT experiment_group, avg(is_active) AS retention_rate FROM e
WHERE week <= 3 AND experiment_group IS NOT NULL GROUP BY experiment_group ORDER BY experiment_group
"""


def retention_enriched_table(spark: SparkSession, source_dir: str) -> DataFrame:
    """Every activity row with its user's attributes and signup month."""
    t = Tables(spark, source_dir)
    return retention_enriched(t.retention, t.users)


def retention_overall(spark: SparkSession, source_dir: str) -> DataFrame:
    """Weekly retention curve over all panel rows, unknown users included.

    No user attribute is needed, so the panel is not joined to the users."""
    return retention_curve(distinct_panel(Tables(spark, source_dir).retention))


def _curve_by(spark: SparkSession, source_dir: str, by: str, keep_null: bool = False) -> DataFrame:
    t = Tables(spark, source_dir)
    attrs = ["signup_date"] if by == "signup_month" else [by]
    return retention_curve(retention_enriched(t.retention, t.users, attrs), by, keep_null)


def retention_by_experiment(spark: SparkSession, source_dir: str) -> DataFrame:
    """Weekly retention curve per experiment arm."""
    return _curve_by(spark, source_dir, "experiment_group")


def retention_by_cohort(spark: SparkSession, source_dir: str) -> DataFrame:
    """Weekly retention curve per signup month, the NULL month kept."""
    return _curve_by(spark, source_dir, "signup_month", keep_null=True)


def retention_by_segment(spark: SparkSession, source_dir: str) -> DataFrame:
    """Weekly retention curve per user segment."""
    return _curve_by(spark, source_dir, "user_segment")


def retention_by_device(spark: SparkSession, source_dir: str) -> DataFrame:
    """Weekly retention curve per device type."""
    return _curve_by(spark, source_dir, "device_type")


def retention_by_channel(spark: SparkSession, source_dir: str) -> DataFrame:
    """Weekly retention curve per acquisition channel."""
    return _curve_by(spark, source_dir, "acquisition_channel")


def retention_cohort_matrix_table(spark: SparkSession, source_dir: str) -> DataFrame:
    """Signup month by week matrix of retention rates."""
    t = Tables(spark, source_dir)
    return retention_cohort_matrix(retention_enriched(t.retention, t.users, ["signup_date"]))


def retention_milestone_rows(spark: SparkSession, source_dir: str) -> DataFrame:
    """Overall retention at weeks 1, 4 and 8."""
    return retention_milestones(Tables(spark, source_dir).retention)


def early_retention_by_experiment_table(spark: SparkSession, source_dir: str) -> DataFrame:
    """Mean activity per arm pooled over weeks 0 to 3."""
    t = Tables(spark, source_dir)
    return early_retention_by_experiment(retention_enriched(t.retention, t.users, ["experiment_group"]))


def retention_refresh(spark: SparkSession, source_dir: str, output_dir: str | None = None) -> DataFrame:
    """Retention page job: write the curves overall and per arm, cohort and
    segment as one long table, the cohort matrix and the milestones; return
    the curves as written.

    All three come from one rollup of the enriched panel (flag counts per arm,
    segment, signup month and week), written first, so the panel is read,
    de-duplicated and joined to the users once.
    """
    t = Tables(spark, source_dir)
    root = output_root(spark, source_dir, output_dir)
    enriched = retention_enriched(t.retention, t.users, ["signup_date", "experiment_group", "user_segment"])
    rollup = write_table(retention_rollup(enriched), f"{root}/retention_rollup")
    curves = write_table(curves_from_rollup(rollup), f"{root}/retention_curves")
    write_table(cohort_matrix_from_rollup(rollup), f"{root}/retention_cohort_matrix")
    write_table(milestones_from_rollup(rollup), f"{root}/retention_milestones")
    return curves
