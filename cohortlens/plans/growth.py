"""Growth reports over a folder of tables.

The ``*_SQL`` constants state the results in plain SQL over ``app_users``, ``purchases`` and ``retention_panel`` for the
test suite.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from cohortlens.operators import growth
from cohortlens.sources import Tables

_USERS = "u AS (SELECT DISTINCT * FROM app_users)"
_REVENUE = "r AS (SELECT user_id, coalesce(sum(revenue), 0) AS total FROM (SELECT DISTINCT * FROM purchases) GROUP BY user_id)"

REVENUE_CONCENTRATION_SQL = f"""
WITH {_USERS}, {_REVENUE},
     k AS (SELECT total, user_segment, row_number() OVER (ORDER BY total DESC, user_id) AS rank, count(*) OVER () AS n
           FROM u JOIN r USING (user_id) WHERE total > 0),
     t AS (SELECT ((10 * rank + n - 1) // n)::INT AS tenth, count(*) AS users, count(*) FILTER (WHERE user_segment = 'power') AS power_users,
                  sum(total)::DECIMAL(38,2) AS revenue FROM k GROUP BY 1)
SELECT *, revenue::DOUBLE / sum(revenue) OVER () AS revenue_share, (sum(revenue) OVER (ORDER BY tenth))::DOUBLE / sum(revenue) OVER () AS cumulative_share
FROM t ORDER BY tenth
"""

BUYER_GROWTH_SQL = """
WITH m AS (SELECT user_id, date_trunc('month', transaction_date) AS m, sum(revenue) AS revenue
           FROM (SELECT DISTINCT * FROM purchases) WHERE transaction_date IS NOT NULL GROUP BY ALL),
     k AS (SELECT a.*, (SELECT min(m) FROM m b WHERE b.user_id = a.user_id) AS first,
                  EXISTS (SELECT 1 FROM m b WHERE b.user_id = a.user_id AND b.m = a.m - INTERVAL 1 MONTH) AS before FROM m a),
     g AS (SELECT m, count(*) AS buyers, count(*) FILTER (WHERE m = first) AS n, count(*) FILTER (WHERE before) AS k, count(*) FILTER (WHERE m > first AND NOT before) AS b,
                  sum(revenue) FILTER (WHERE m = first) AS rn, sum(revenue) FILTER (WHERE before) AS rk, sum(revenue) FILTER (WHERE m > first AND NOT before) AS rb
           FROM k GROUP BY m)
SELECT strftime(g.m, '%Y-%m') AS purchase_month, g.buyers, g.n AS new_buyers, g.k AS retained_buyers, g.b AS returned_buyers,
       coalesce(p.buyers, 0) - g.k AS lapsed_buyers, coalesce(g.rn, 0)::DECIMAL(38,2) AS new_revenue,
       coalesce(g.rk, 0)::DECIMAL(38,2) AS retained_revenue, coalesce(g.rb, 0)::DECIMAL(38,2) AS returned_revenue
FROM g LEFT JOIN g p ON p.m = g.m - INTERVAL 1 MONTH ORDER BY 1
"""

TIME_TO_FIRST_PURCHASE_SQL = f"""
WITH {_USERS},
     f AS (SELECT acquisition_channel AS c, date_diff('day', signup_date, first) AS days
           FROM u JOIN (SELECT user_id, min(transaction_date) AS first FROM purchases GROUP BY user_id) USING (user_id)
           WHERE signup_date IS NOT NULL AND first IS NOT NULL),
     g AS (SELECT 'overall' AS breakdown, NULL AS value, days::INT AS days, count(*) AS buyers FROM f GROUP BY days
           UNION ALL SELECT 'acquisition_channel', c, days::INT, count(*) FROM f GROUP BY c, days)
SELECT *, (sum(buyers) OVER w)::BIGINT AS cumulative_buyers, (sum(buyers) OVER w)::DOUBLE / sum(buyers) OVER (PARTITION BY breakdown, value) AS cumulative_share
FROM g WINDOW w AS (PARTITION BY breakdown, value ORDER BY days)
"""

RETENTION_TRANSITIONS_SQL = """
WITH r AS (SELECT DISTINCT * FROM retention_panel WHERE is_active IS NOT NULL),
     g AS (SELECT b.week, count(*) FILTER (WHERE a.is_active = 1) AS ab, count(*) FILTER (WHERE a.is_active = 1 AND b.is_active = 0) AS l,
                  count(*) FILTER (WHERE a.is_active = 0) AS ib, count(*) FILTER (WHERE a.is_active = 0 AND b.is_active = 1) AS r
           FROM r a JOIN r b ON a.user_id = b.user_id AND a.week = b.week - 1 GROUP BY b.week)
SELECT week, ab AS active_before, l AS lapsed, l::DOUBLE / nullif(ab, 0) AS lapse_rate, ib AS inactive_before, r AS returned,
       r::DOUBLE / nullif(ib, 0) AS return_rate FROM g ORDER BY week
"""

RETENTION_SEASONALITY_SQL = f"""
WITH {_USERS},
     r AS (SELECT week, is_active, date_trunc('week', signup_date + (7 * week)::INT)::DATE AS week_start
           FROM (SELECT DISTINCT * FROM retention_panel) JOIN u USING (user_id) WHERE is_active IS NOT NULL AND signup_date IS NOT NULL),
     e AS (SELECT week, avg(is_active) AS expected FROM r GROUP BY week)
SELECT week_start, count(*) AS panel_rows, avg(is_active) AS retention_rate, avg(expected) AS expected_rate,
       CASE WHEN avg(expected) > 0 THEN avg(is_active) / avg(expected) END AS seasonal_index
FROM r JOIN e USING (week) GROUP BY week_start ORDER BY week_start
"""

ARM_ALLOCATION_SQL = f"""
WITH {_USERS},
     m AS (SELECT strftime(signup_date, '%Y-%m') AS signup_month, experiment_group AS g FROM u WHERE g IN ('control', 'treatment', 'holdout')
           UNION ALL SELECT 'all', experiment_group FROM u WHERE experiment_group IN ('control', 'treatment', 'holdout')),
     c AS (SELECT signup_month, count(*) FILTER (WHERE g = 'control') AS control_users, count(*) FILTER (WHERE g = 'treatment') AS treatment_users,
                  count(*) FILTER (WHERE g = 'holdout') AS holdout_users, count(*)::DOUBLE AS n FROM m GROUP BY signup_month),
     x AS (SELECT * EXCLUDE n, power(control_users - n * 0.49, 2) / (n * 0.49) + power(treatment_users - n * 0.49, 2) / (n * 0.49)
                  + power(holdout_users - n * 0.02, 2) / (n * 0.02) AS chi_square FROM c)
SELECT *, exp(-chi_square / 2) AS p_value, exp(-chi_square / 2) < 0.05 AS off_plan FROM x
"""

ROLLOUT_SCORECARD_SQL = f"""
WITH {_USERS}, {_REVENUE},
     w AS (SELECT DISTINCT user_id, is_active FROM retention_panel WHERE week = 8),
     j AS (SELECT lower(trim(device_type)) AS device_type, lower(trim(user_segment)) AS user_segment, experiment_group AS g,
                  coalesce(activated, false)::INT AS a, is_active AS k, coalesce(total, 0)::DOUBLE AS m
           FROM u LEFT JOIN r USING (user_id) LEFT JOIN w USING (user_id) WHERE g IN ('control', 'treatment')),
     v AS (SELECT device_type, user_segment, count(*) FILTER (WHERE g = 'control') AS control_users, count(*) FILTER (WHERE g = 'treatment') AS treatment_users,
                  avg(a) FILTER (WHERE g = 'control') * avg(k) FILTER (WHERE g = 'control') * avg(m) FILTER (WHERE g = 'control') AS control_value,
                  avg(a) FILTER (WHERE g = 'treatment') * avg(k) FILTER (WHERE g = 'treatment') * avg(m) FILTER (WHERE g = 'treatment') AS treatment_value
           FROM j GROUP BY device_type, user_segment)
SELECT *, treatment_value - control_value AS value_lift,
       (row_number() OVER (ORDER BY treatment_value - control_value DESC NULLS LAST, device_type NULLS LAST, user_segment NULLS LAST))::INT AS priority FROM v
"""


def revenue_concentration_tenths(spark: SparkSession, source_dir: str) -> DataFrame:
    """Share of revenue from each tenth of paying users, biggest spenders first."""
    t = Tables(spark, source_dir)
    return growth.revenue_concentration(t.users, t.purchases)


def buyer_growth_by_month(spark: SparkSession, source_dir: str) -> DataFrame:
    """New, retained, returned and lapsed buyers per month, with their revenue."""
    return growth.buyer_growth(Tables(spark, source_dir).purchases)


def first_purchase_days(spark: SparkSession, source_dir: str) -> DataFrame:
    """Distribution of days from signup to the first purchase, overall and per channel."""
    t = Tables(spark, source_dir)
    return growth.time_to_first_purchase(t.users, t.purchases)


def weekly_transitions(spark: SparkSession, source_dir: str) -> DataFrame:
    """Users who lapse and who return from one week to the next."""
    return growth.retention_transitions(Tables(spark, source_dir).retention)


def seasonality_by_week(spark: SparkSession, source_dir: str) -> DataFrame:
    """Retention per calendar week against what the users' weeks since signup let expect."""
    t = Tables(spark, source_dir)
    return growth.retention_seasonality(t.retention, t.users)


def arm_allocation_by_month(spark: SparkSession, source_dir: str) -> DataFrame:
    """Users per arm and signup month, tested against the planned shares."""
    return growth.arm_allocation(Tables(spark, source_dir).users)


def rollout_priorities(spark: SparkSession, source_dir: str) -> DataFrame:
    """Device and segment combinations ranked by what the treatment adds."""
    t = Tables(spark, source_dir)
    return growth.rollout_scorecard(t.users, t.retention, t.purchases)
