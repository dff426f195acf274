"""Weekly retention from the activity panel.

The retention rate of a group and week is the mean of ``is_active`` over the panel
rows present (NULL flags skipped).  A missing row is not an inactive row: the panel
is never filled in.  Rows of users missing from the user table keep NULL
attributes and still count where no attribute is needed.

Curves for several breakdowns are produced by one aggregation over the panel
unpivoted into (breakdown, value) pairs, and the cohort matrix by conditional
aggregation per week, so each result is one scan and one shuffle of partial
aggregates.  The retention page goes further: ``retention_rollup`` counts active
and known flags per arm, segment, signup month and week once, and the curves,
the matrix and the milestones are re-aggregations of that small table.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cohortlens.functions import month_label
from cohortlens.sources import distinct_panel, distinct_users

ATTRIBUTES = ("signup_date", "experiment_group", "acquisition_channel", "device_type", "user_segment")

RETENTION_BREAKDOWNS = ("experiment_group", "signup_month", "user_segment")

# Breakdowns whose NULL value is kept as a group: rows of unknown users and of
# unknown signup dates form the NULL cohort.
KEEP_NULL = ("overall", "signup_month")


def retention_enriched(retention: DataFrame, users: DataFrame, attributes: Sequence[str] = ATTRIBUTES) -> DataFrame:
    """Every distinct panel row with its user's attributes and signup month;
    rows of unknown users are kept with NULL attributes."""
    attributes = list(attributes)
    joined = distinct_panel(retention).join(distinct_users(users, *attributes), "user_id", "left")
    cols = ["user_id", "week", "is_active", *attributes]
    if "signup_date" in attributes:
        return joined.select(*cols, month_label(F.col("signup_date")).alias("signup_month"))
    return joined.select(*cols)


def retention_curve(enriched: DataFrame, by: str | None = None, keep_null: bool = False) -> DataFrame:
    """``[by, week, retention_rate]`` (or ``[week, retention_rate]`` overall).

    Rows whose ``by`` value is NULL are left out unless ``keep_null``.
    """
    keys = [by] if by else []
    rows = enriched if (not by or keep_null) else enriched.where(F.col(by).isNotNull())
    return (
        rows.groupBy(*keys, "week")
        .agg(F.avg("is_active").alias("retention_rate"))
        .orderBy(*[F.col(k).asc_nulls_first() for k in keys], "week")
    )


def retention_cohort_matrix(enriched: DataFrame, weeks: Sequence[int] = tuple(range(11))) -> DataFrame:
    """Signup month by week matrix of retention rates, one column ``week_<n>`` per
    week; NULL where the cohort has no known flag that week.  The NULL month
    (unknown users and dates) is kept.  One aggregation with a conditional mean
    per week, so no pivot value discovery job is needed."""
    cells = [F.avg(F.when(F.col("week") == w, F.col("is_active"))).alias(f"week_{w}") for w in weeks]
    return enriched.groupBy("signup_month").agg(*cells).orderBy(F.col("signup_month").asc_nulls_first())


def retention_milestones(retention: DataFrame, weeks: Sequence[int] = (1, 4, 8)) -> DataFrame:
    """Overall retention at the given weeks over all distinct panel rows; a week
    without a known flag is left out.  The week filter reaches the parquet scan."""
    return (
        distinct_panel(retention.where(F.col("week").isin(*weeks)))
        .groupBy("week")
        .agg(F.avg("is_active").alias("retention_rate"))
        .where(F.col("retention_rate").isNotNull())
        .orderBy("week")
    )


def early_retention_by_experiment(enriched: DataFrame, max_week: int = 3) -> DataFrame:
    """Mean activity per stored arm pooled over rows with week <= ``max_week``
    (week 0 included); rows without an arm are left out."""
    return (
        enriched.where((F.col("week") <= max_week) & F.col("experiment_group").isNotNull())
        .groupBy("experiment_group")
        .agg(F.avg("is_active").alias("retention_rate"))
        .orderBy("experiment_group")
    )


def weekly_user_activity(retention: DataFrame, weeks: Sequence[int]) -> DataFrame:
    """``[user_id, week_<n>...]``: each user's flag in the given weeks (NULL when
    the row is missing), from one aggregation per user over the distinct panel."""
    rows = distinct_panel(retention.where(F.col("week").isin(*weeks)))
    return rows.groupBy("user_id").agg(
        *[F.max(F.when(F.col("week") == w, F.col("is_active"))).alias(f"week_{w}") for w in weeks]
    )


def retention_rollup(enriched: DataFrame, attributes: Sequence[str] = RETENTION_BREAKDOWNS) -> DataFrame:
    """Active and known flag counts per combination of ``attributes`` and week.

    This is the finest grain the retention page needs, and it is small (the
    product of attribute values and weeks, never more than the panel); every
    curve, the cohort matrix and the milestones are re-aggregations of it, so
    the panel is scanned and shuffled once for all of them.  Means taken as
    ``active / known`` equal the mean of the known flags.
    """
    attributes = list(attributes)
    return enriched.groupBy(*attributes, "week").agg(
        F.sum("is_active").cast("long").alias("active"),
        F.count("is_active").alias("known"),
    )


def _rate(active, known):
    return F.try_divide(active.cast("double"), F.nullif(known, F.lit(0)).cast("double"))


def curves_from_rollup(rollup: DataFrame, breakdowns: Sequence[str] = RETENTION_BREAKDOWNS) -> DataFrame:
    """All breakdowns' weekly curves as one long table, from a ``retention_rollup``."""
    breakdowns = list(breakdowns)
    labelled = rollup.select(
        "week", "active", "known", F.lit(None).cast("string").alias("overall"),
        *[F.col(b).cast("string").alias(b) for b in breakdowns],
    )
    long = labelled.unpivot(["week", "active", "known"], ["overall", *breakdowns], "breakdown", "value")
    long = long.where(F.col("value").isNotNull() | F.col("breakdown").isin(*KEEP_NULL))
    return (
        long.groupBy("breakdown", "value", "week")
        .agg(_rate(F.sum("active"), F.sum("known")).alias("retention_rate"))
        .orderBy("breakdown", F.col("value").asc_nulls_first(), "week")
    )


def cohort_matrix_from_rollup(rollup: DataFrame, weeks: Sequence[int] = tuple(range(11))) -> DataFrame:
    """``retention_cohort_matrix`` computed from a ``retention_rollup`` with ``signup_month``."""
    cells = [
        _rate(F.sum(F.when(F.col("week") == w, F.col("active"))), F.sum(F.when(F.col("week") == w, F.col("known"))))
        .alias(f"week_{w}")
        for w in weeks
    ]
    return rollup.groupBy("signup_month").agg(*cells).orderBy(F.col("signup_month").asc_nulls_first())


def milestones_from_rollup(rollup: DataFrame, weeks: Sequence[int] = (1, 4, 8)) -> DataFrame:
    """``retention_milestones`` computed from a ``retention_rollup`` of every panel row."""
    return (
        rollup.where(F.col("week").isin(*weeks))
        .groupBy("week")
        .agg(_rate(F.sum("active"), F.sum("known")).alias("retention_rate"))
        .where(F.col("retention_rate").isNotNull())
        .orderBy("week")
    )
