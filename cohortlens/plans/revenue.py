"""Revenue page jobs over a folder of tables.

``revenue_refresh`` writes the per-arm, per-cohort and per-segment tables and the
histogram, and returns the headline KPIs.  The ``*_SQL`` constants state the
results in plain SQL over ``app_users`` and ``purchases`` for the test suite.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from cohortlens.operators.revenue import (
    activation_vs_arpu,
    cohort_revenue_curve,
    revenue_by,
    revenue_by_columns,
    revenue_by_purchase_month,
    revenue_histogram,
    revenue_kpis,
    revenue_quantiles,
    user_lifetime_value,
    user_revenue,
    users_with_revenue,
)
from cohortlens.operators.scorecards import cohort_retention_revenue
from cohortlens.plans.output import output_root, write_table
from cohortlens.sources import Tables

# Revenue to date of every distinct user; shared by the statements below.
_LTV = """ltv AS (
  SELECT u.*, coalesce(r.total, 0)::DECIMAL(38,2) AS total_revenue, strftime(u.signup_date, '%Y-%m') AS signup_month
  FROM (SELECT DISTINCT * FROM app_users) u
  LEFT JOIN (SELECT user_id, coalesce(sum(revenue), 0) AS total
             FROM (SELECT DISTINCT * FROM purchases) GROUP BY user_id) r
  ON u.user_id = r.user_id)"""

USER_REVENUE_SQL = """
SELECT user_id, coalesce(sum(revenue), 0)::DECIMAL(38,2) AS total_revenue
FROM (SELECT DISTINCT * FROM purchases) GROUP BY user_id
"""

USER_LIFETIME_VALUE_SQL = f"""
WITH {_LTV}
SELECT user_id, signup_date, activated, experiment_group, acquisition_channel, device_type, user_segment,
       country, total_revenue, signup_month
FROM ltv
"""

REVENUE_REFRESH_SQL = f"""
WITH {_LTV}
SELECT coalesce(sum(total_revenue), 0)::DECIMAL(38,2) AS total_revenue,
       sum(total_revenue)::DOUBLE / count(*) AS arpu,
       (sum(total_revenue) FILTER (WHERE total_revenue > 0))::DOUBLE
           / nullif(count(*) FILTER (WHERE total_revenue > 0), 0) AS paying_arpu,
       count(*) FILTER (WHERE total_revenue > 0) AS paying_users,
       (count(*) FILTER (WHERE total_revenue > 0))::DOUBLE / count(*) AS paying_share
FROM ltv
"""


def _revenue_by_sql(key: str, paying: bool, keep_null: bool, order: str) -> str:
    where = "" if keep_null else f"WHERE {key} IS NOT NULL"
    extra = ", count(*) FILTER (WHERE total_revenue > 0) AS paying_users" if paying else ""
    return f"""
WITH {_LTV}
SELECT {key}, count(*) AS users, sum(total_revenue)::DECIMAL(38,2) AS total_revenue,
       sum(total_revenue)::DOUBLE / count(*) AS arpu{extra}
FROM ltv {where} GROUP BY {key} ORDER BY {order}
"""


REVENUE_BY_EXPERIMENT_SQL = _revenue_by_sql("experiment_group", True, False, "experiment_group")
REVENUE_BY_COHORT_SQL = _revenue_by_sql("signup_month", False, True, "signup_month NULLS FIRST")
REVENUE_BY_SEGMENT_SQL = _revenue_by_sql("user_segment", False, False, "arpu DESC, user_segment")
REVENUE_BY_DEVICE_SQL = _revenue_by_sql("device_type", True, False, "arpu DESC, device_type")
REVENUE_BY_CHANNEL_SQL = _revenue_by_sql("acquisition_channel", True, False, "arpu DESC, acquisition_channel")

ACTIVATION_VS_ARPU_SQL = f"""
WITH {_LTV}
SELECT experiment_group, avg(activated::INT) AS activation_rate, sum(total_revenue)::DOUBLE / count(*) AS arpu
FROM ltv WHERE experiment_group IS NOT NULL GROUP BY experiment_group ORDER BY experiment_group
"""

REVENUE_HISTOGRAM_SQL = f"""
WITH {_LTV},
     p AS (SELECT (total_revenue * 100)::HUGEINT AS c FROM ltv WHERE total_revenue > 0),
     b AS (SELECT min(c) AS lo, max(c) AS hi FROM p),
     n AS (SELECT CASE WHEN hi = lo THEN 1 ELSE least((50 * (c - lo)) // (hi - lo) + 1, 50) END AS bin, lo, hi
           FROM p, b)
SELECT bin::INT AS bin, lo::DOUBLE / 100 + (bin - 1) * ((hi - lo)::DOUBLE / 100 / 50) AS bin_start,
       lo::DOUBLE / 100 + bin * ((hi - lo)::DOUBLE / 100 / 50) AS bin_end, count(*) AS users
FROM n GROUP BY bin, lo, hi ORDER BY bin
"""

REVENUE_BY_PURCHASE_MONTH_SQL = """
SELECT strftime(transaction_date, '%Y-%m') AS purchase_month, count(*) AS purchases,
       count(DISTINCT user_id) AS purchasers, coalesce(sum(revenue), 0)::DECIMAL(38,2) AS revenue,
       count(*) FILTER (WHERE revenue < 0) AS refunds
FROM (SELECT DISTINCT * FROM purchases) GROUP BY 1 ORDER BY 1 NULLS FIRST
"""

COHORT_REVENUE_CURVE_SQL = """
WITH u AS (SELECT DISTINCT user_id, signup_date FROM app_users WHERE signup_date IS NOT NULL),
     sizes AS (SELECT strftime(signup_date, '%Y-%m') AS m, count(*) AS n FROM u GROUP BY 1),
     p AS (SELECT strftime(u.signup_date, '%Y-%m') AS m,
                  (year(p.transaction_date) * 12 + month(p.transaction_date))
                    - (year(u.signup_date) * 12 + month(u.signup_date)) AS o,
                  p.revenue
           FROM (SELECT DISTINCT * FROM purchases WHERE transaction_date IS NOT NULL) p
           JOIN u ON p.user_id = u.user_id),
     agg AS (SELECT m, o, sum(revenue) AS rev FROM p WHERE o >= 0 GROUP BY m, o),
     grid AS (SELECT m, unnest(range(0, max(o) + 1)) AS o FROM agg GROUP BY m),
     filled AS (SELECT g.m, g.o, coalesce(a.rev, 0) AS rev FROM grid g LEFT JOIN agg a ON g.m = a.m AND g.o = a.o)
SELECT f.m AS signup_month, f.o::INT AS month_offset, s.n AS cohort_users, f.rev::DECIMAL(38,2) AS revenue,
       (sum(f.rev) OVER (PARTITION BY f.m ORDER BY f.o))::DECIMAL(38,2) AS cumulative_revenue,
       (sum(f.rev) OVER (PARTITION BY f.m ORDER BY f.o))::DOUBLE / s.n AS cumulative_arpu
FROM filled f JOIN sizes s ON f.m = s.m ORDER BY 1, 2
"""

CHANNEL_COHORT_REVENUE_SQL = """
WITH u AS (SELECT DISTINCT user_id, signup_date, acquisition_channel FROM app_users
           WHERE signup_date IS NOT NULL AND acquisition_channel IS NOT NULL),
     sizes AS (SELECT acquisition_channel AS c, count(*) AS n FROM u GROUP BY 1),
     p AS (SELECT u.acquisition_channel AS c,
                  (year(p.transaction_date) * 12 + month(p.transaction_date))
                    - (year(u.signup_date) * 12 + month(u.signup_date)) AS o,
                  p.revenue
           FROM (SELECT DISTINCT * FROM purchases WHERE transaction_date IS NOT NULL) p
           JOIN u ON p.user_id = u.user_id),
     agg AS (SELECT c, o, sum(revenue) AS rev FROM p WHERE o >= 0 GROUP BY c, o),
     grid AS (SELECT c, unnest(range(0, max(o) + 1)) AS o FROM agg GROUP BY c),
     filled AS (SELECT g.c, g.o, coalesce(a.rev, 0) AS rev FROM grid g LEFT JOIN agg a ON g.c = a.c AND g.o = a.o)
SELECT f.c AS acquisition_channel, f.o::INT AS month_offset, s.n AS cohort_users, f.rev::DECIMAL(38,2) AS revenue,
       (sum(f.rev) OVER (PARTITION BY f.c ORDER BY f.o))::DECIMAL(38,2) AS cumulative_revenue,
       (sum(f.rev) OVER (PARTITION BY f.c ORDER BY f.o))::DOUBLE / s.n AS cumulative_arpu
FROM filled f JOIN sizes s ON f.c = s.c ORDER BY 1, 2
"""

COHORT_RETENTION_REVENUE_SQL = """
WITH u AS (SELECT DISTINCT user_id, signup_date FROM app_users),
     rev AS (SELECT user_id, coalesce(sum(revenue), 0) AS total
             FROM (SELECT DISTINCT * FROM purchases) GROUP BY user_id),
     w AS (SELECT user_id, max(CASE WHEN week = 4 THEN is_active END) AS w4,
                  max(CASE WHEN week = 8 THEN is_active END) AS w8
           FROM (SELECT DISTINCT user_id, week, is_active FROM retention_panel WHERE week IN (4, 8))
           GROUP BY user_id)
SELECT strftime(u.signup_date, '%Y-%m') AS signup_month, count(*) AS users,
       avg(w.w4) AS week4_retention, avg(w.w8) AS week8_retention,
       sum(coalesce(rev.total, 0))::DOUBLE / count(*) AS arpu
FROM u LEFT JOIN rev ON u.user_id = rev.user_id LEFT JOIN w ON u.user_id = w.user_id
GROUP BY 1 ORDER BY 1 NULLS FIRST
"""


def user_revenue_table(spark: SparkSession, source_dir: str) -> DataFrame:
    """Revenue to date per user with purchases, unknown users included."""
    return user_revenue(Tables(spark, source_dir).purchases)


def user_lifetime_value_table(spark: SparkSession, source_dir: str) -> DataFrame:
    """Every user with revenue to date (0 for non-buyers) and signup month."""
    t = Tables(spark, source_dir)
    return user_lifetime_value(t.users, t.purchases)


def revenue_kpi_row(spark: SparkSession, source_dir: str) -> DataFrame:
    """Total revenue, ARPU, paying ARPU, paying users and paying share."""
    t = Tables(spark, source_dir)
    return revenue_kpis(users_with_revenue(t.users, t.purchases))


def revenue_by_experiment(spark: SparkSession, source_dir: str) -> DataFrame:
    """Users, revenue, ARPU and paying users per arm."""
    t = Tables(spark, source_dir)
    return revenue_by_columns(t.users, t.purchases, "experiment_group", order="key")


def revenue_by_cohort(spark: SparkSession, source_dir: str) -> DataFrame:
    """Users, revenue and ARPU per signup month, oldest first."""
    t = Tables(spark, source_dir)
    return revenue_by_columns(t.users, t.purchases, "signup_month", keep_null=True, with_paying=False, order="key")


def revenue_by_segment(spark: SparkSession, source_dir: str) -> DataFrame:
    """Users, revenue and ARPU per segment, highest ARPU first."""
    t = Tables(spark, source_dir)
    return revenue_by_columns(t.users, t.purchases, "user_segment", with_paying=False)


def revenue_by_device(spark: SparkSession, source_dir: str) -> DataFrame:
    """Users, revenue, ARPU and paying users per device type, highest ARPU first."""
    t = Tables(spark, source_dir)
    return revenue_by_columns(t.users, t.purchases, "device_type")


def revenue_by_channel(spark: SparkSession, source_dir: str) -> DataFrame:
    """Users, revenue, ARPU and paying users per acquisition channel, highest ARPU first."""
    t = Tables(spark, source_dir)
    return revenue_by_columns(t.users, t.purchases, "acquisition_channel")


def activation_vs_arpu_table(spark: SparkSession, source_dir: str) -> DataFrame:
    """Activation rate beside ARPU per arm."""
    t = Tables(spark, source_dir)
    return activation_vs_arpu(users_with_revenue(t.users, t.purchases, "experiment_group", "activated"))


def revenue_histogram_table(spark: SparkSession, source_dir: str) -> DataFrame:
    """Paying users' revenue in 50 equal-width bins."""
    t = Tables(spark, source_dir)
    return revenue_histogram(users_with_revenue(t.users, t.purchases))


def revenue_by_purchase_month_table(spark: SparkSession, source_dir: str) -> DataFrame:
    """Purchases, buyers, revenue and refunds per calendar month of purchase."""
    return revenue_by_purchase_month(Tables(spark, source_dir).purchases)


def revenue_quantile_row(spark: SparkSession, source_dir: str) -> DataFrame:
    """Paying users and approximate p50, p90 and p99 of their revenue."""
    t = Tables(spark, source_dir)
    return revenue_quantiles(users_with_revenue(t.users, t.purchases))


def cohort_revenue_curve_table(spark: SparkSession, source_dir: str) -> DataFrame:
    """Cumulative revenue per user of each signup cohort by months since signup."""
    t = Tables(spark, source_dir)
    return cohort_revenue_curve(t.users, t.purchases)


def channel_cohort_revenue(spark: SparkSession, source_dir: str) -> DataFrame:
    """Cumulative revenue per user of each acquisition channel by months since signup."""
    t = Tables(spark, source_dir)
    return cohort_revenue_curve(t.users, t.purchases, cohort="acquisition_channel")


def cohort_retention_revenue_table(spark: SparkSession, source_dir: str) -> DataFrame:
    """Per signup month: size, week 4 and week 8 retention and ARPU."""
    t = Tables(spark, source_dir)
    return cohort_retention_revenue(t.users, t.purchases, t.retention)


def revenue_refresh(spark: SparkSession, source_dir: str, output_dir: str | None = None) -> DataFrame:
    """Revenue page job: write revenue per arm, cohort and segment and the
    histogram, and return the one-row KPIs.

    The per-user revenue table feeds five results, so it is written once and
    every result reads the written copy: one pass over the purchases, and a
    lineage that starts at the files.
    """
    t = Tables(spark, source_dir)
    root = output_root(spark, source_dir, output_dir)
    ltv = write_table(user_lifetime_value(t.users, t.purchases), f"{root}/user_lifetime_value")
    write_table(revenue_by(ltv, "experiment_group", order="key"), f"{root}/revenue_by_experiment")
    write_table(revenue_by(ltv, "signup_month", keep_null=True, with_paying=False, order="key"),
                f"{root}/revenue_by_cohort")
    write_table(revenue_by(ltv, "user_segment", with_paying=False), f"{root}/revenue_by_segment")
    write_table(revenue_histogram(ltv), f"{root}/revenue_histogram")
    return revenue_kpis(ltv)
