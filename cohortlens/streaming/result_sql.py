"""What each stream's final result equals, in plain SQL over the stored tables.

Once every row has arrived, a stream's result is a batch aggregate of the
distinct rows; the test suite runs these statements in DuckDB and compares.
"""

PURCHASES_STREAM_INGEST_SQL = "SELECT DISTINCT * FROM purchases"

USER_REVENUE_STREAM_SQL = """
SELECT user_id, coalesce(sum(revenue), 0)::DECIMAL(38,2) AS total_revenue, count(*) AS purchases
FROM (SELECT DISTINCT * FROM purchases) GROUP BY user_id
"""

DAILY_REVENUE_STREAM_SQL = """
WITH p AS (SELECT *, epoch_us(loaded_at) < (epoch(transaction_date + 8)::BIGINT * 1000000) AS on_time
           FROM (SELECT DISTINCT * FROM purchases) WHERE transaction_date IS NOT NULL)
SELECT transaction_date, count(*) FILTER (WHERE on_time) AS purchases,
       coalesce(sum(revenue) FILTER (WHERE on_time), 0)::DECIMAL(38,2) AS revenue,
       count(*) FILTER (WHERE NOT on_time) AS late_purchases
FROM p GROUP BY transaction_date ORDER BY transaction_date
"""

ARM_PURCHASERS_STREAM_SQL = """
SELECT u.experiment_group, count(DISTINCT p.user_id) AS purchasers, count(*) AS purchases,
       coalesce(sum(p.revenue), 0)::DECIMAL(38,2) AS revenue
FROM (SELECT DISTINCT * FROM purchases) p
JOIN (SELECT DISTINCT user_id, experiment_group FROM app_users) u ON p.user_id = u.user_id
GROUP BY u.experiment_group ORDER BY u.experiment_group NULLS FIRST
"""

RETENTION_CURVE_STREAM_SQL = """
SELECT week, count(*) AS panel_rows, avg(is_active) AS retention_rate
FROM (SELECT DISTINCT * FROM retention_panel) GROUP BY week ORDER BY week
"""
