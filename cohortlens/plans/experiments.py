"""A/B page jobs over a folder of tables.

``experiment_refresh`` writes the arm summary and the per-device activation table
and returns the one-row test report.  The ``*_SQL`` constants state the results
in plain SQL over ``app_users`` and ``purchases`` for the test suite.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from cohortlens.operators.experiments import (
    ab_lift,
    ab_summary,
    activation_by,
    activation_ztest,
    conversion_ztest,
    experiment_report,
    lift_confidence_interval,
    repeat_purchase_rate,
    retention_ztest_by_week,
    revenue_ttest,
    revenue_ztest,
    sample_ratio_check,
)
from cohortlens.operators.retention import retention_enriched
from cohortlens.operators.revenue import users_with_revenue
from cohortlens.operators.scorecards import arm_tradeoff_summary
from cohortlens.plans.funnel import HALF_UP_4
from cohortlens.plans.output import output_root, write_table
from cohortlens.sources import Tables

# erfc(x) for x >= 0 as 2/sqrt(pi) times the integral of exp(-t^2) over
# [x, x + 10] by Simpson's rule with 4000 panels (the rest of the tail is below
# exp(-100)); integrating the tail directly keeps far-tail values accurate and
# never negative.  Used only by the statements below, as DuckDB has no normal CDF.
_ERFC_SQL = (
    "((2 / sqrt(pi())) * (10 / 12000.0) * (SELECT sum(CASE WHEN i = 0 OR i = 4000 THEN 1 "
    "WHEN i % 2 = 1 THEN 4 ELSE 2 END * exp(-power({x} + i * 10 / 4000.0, 2))) FROM range(0, 4001) r(i)))"
)


def _ztest_select() -> str:
    p = "(sc + st)::DOUBLE / (nc + nt)"
    z = (
        f"CASE WHEN nc > 0 AND nt > 0 AND {p} > 0 AND {p} < 1 THEN "
        f"(sc::DOUBLE / nc - st::DOUBLE / nt) / sqrt({p} * (1 - {p}) * (1.0 / nc + 1.0 / nt)) END"
    )
    return f"""nc AS control_n, sc AS control_successes, nt AS treatment_n, st AS treatment_successes,
       {z} AS z_stat"""


def _ztest_sql(success: str, source: str, keys: str = "") -> str:
    group = f"GROUP BY {keys}" if keys else ""
    sel_keys = f"{keys}, " if keys else ""
    inner = f"""SELECT {sel_keys}
       count(*) FILTER (WHERE experiment_group = 'control') AS nc,
       count(*) FILTER (WHERE experiment_group = 'control' AND coalesce({success}, false)) AS sc,
       count(*) FILTER (WHERE experiment_group = 'treatment') AS nt,
       count(*) FILTER (WHERE experiment_group = 'treatment' AND coalesce({success}, false)) AS st
FROM {source} {group}"""
    z = f"SELECT {sel_keys}{_ztest_select()} FROM ({inner})"
    p = _ERFC_SQL.format(x="(abs(z_stat) / sqrt(2))")
    return f"""
WITH t AS ({z})
SELECT *, CASE WHEN z_stat IS NOT NULL THEN {p} END AS p_value
FROM t"""


def _finish_ztest(sql: str, keys: str = "") -> str:
    sel_keys = f"{keys}, " if keys else ""
    return f"""
SELECT {sel_keys}control_n, control_successes, treatment_n, treatment_successes, z_stat, p_value,
       p_value < 0.05 AS significant
FROM ({sql})"""


_ARM_USERS = "(SELECT DISTINCT user_id, experiment_group, activated, device_type FROM app_users " \
             "WHERE experiment_group IN ('control', 'treatment'))"

AB_ZTEST_BY_DEVICE_SQL = _finish_ztest(_ztest_sql("activated", _ARM_USERS, "device_type"), "device_type")

AB_ZTEST_CONVERSION_SQL = _finish_ztest(
    _ztest_sql(
        "bought",
        "(SELECT u.*, b.user_id IS NOT NULL AS bought FROM (SELECT DISTINCT user_id, experiment_group FROM app_users "
        "WHERE experiment_group IN ('control', 'treatment')) u LEFT JOIN (SELECT DISTINCT user_id FROM purchases) b "
        "ON u.user_id = b.user_id)",
    )
)

AB_ZTEST_SQL = _finish_ztest(_ztest_sql("activated", _ARM_USERS))

AB_LIFT_SQL = f"""
WITH r AS (SELECT avg(CASE WHEN experiment_group = 'control' THEN activated::INT END) AS control_rate,
                  avg(CASE WHEN experiment_group = 'treatment' THEN activated::INT END) AS treatment_rate
           FROM {_ARM_USERS})
SELECT control_rate, treatment_rate, treatment_rate - control_rate AS lift,
       CASE WHEN control_rate <> 0 THEN (treatment_rate - control_rate) / control_rate END AS relative_lift
FROM r
"""

EXPERIMENT_REFRESH_SQL = f"""
WITH z AS ({_finish_ztest(_ztest_sql("activated", _ARM_USERS))}),
     r AS (SELECT avg(CASE WHEN experiment_group = 'control' THEN activated::INT END) AS control_rate,
                  avg(CASE WHEN experiment_group = 'treatment' THEN activated::INT END) AS treatment_rate
           FROM {_ARM_USERS})
SELECT z.*, control_rate, treatment_rate, treatment_rate - control_rate AS lift,
       CASE WHEN control_rate <> 0 THEN (treatment_rate - control_rate) / control_rate END AS relative_lift
FROM z, r
"""


def _ab_summary_sql(joined: bool) -> str:
    if joined:
        k = "(SELECT user_id, count(*) AS k FROM (SELECT DISTINCT * FROM purchases) GROUP BY user_id)"
        w = "greatest(coalesce(k.k, 0), 1)"
        counts = f"""CAST(sum({w}) AS BIGINT) AS users,
                  CAST(coalesce(sum({w}) FILTER (WHERE u.activated), 0) AS BIGINT) AS activated_users,
                  count(k.user_id) AS purchasers"""
    else:
        k = "(SELECT DISTINCT user_id FROM purchases)"
        counts = """count(*) AS users, count(*) FILTER (WHERE u.activated) AS activated_users,
                  count(k.user_id) AS purchasers"""
    return f"""
WITH u AS (SELECT DISTINCT user_id, activated, experiment_group FROM app_users),
     g AS (SELECT experiment_group, {counts}
           FROM u LEFT JOIN {k} k ON u.user_id = k.user_id GROUP BY experiment_group)
SELECT experiment_group, users, activated_users, purchasers,
       {HALF_UP_4.format(n="activated_users", d="users")} AS activation_rate,
       {HALF_UP_4.format(n="purchasers", d="users")} AS overall_conversion
FROM g ORDER BY experiment_group NULLS FIRST
"""


AB_SUMMARY_SQL = _ab_summary_sql(False)
AB_SUMMARY_JOINED_SQL = _ab_summary_sql(True)


def _activation_by_sql(keys: list[str]) -> str:
    cols = ", ".join(keys)
    return f"""
WITH g AS (SELECT {cols}, count(*) AS users, count(*) FILTER (WHERE activated) AS a
           FROM (SELECT DISTINCT user_id, activated, {cols} FROM app_users) GROUP BY {cols})
SELECT {cols}, users, {HALF_UP_4.format(n="a", d="users")} AS activation_rate
FROM g ORDER BY {", ".join(k + " NULLS FIRST" for k in keys)}
"""


AB_SEGMENT_EFFECT_SQL = _activation_by_sql(["device_type", "experiment_group"])
AB_EFFECT_BY_USER_SEGMENT_SQL = _activation_by_sql(["user_segment", "experiment_group"])

AB_LIFT_CONFIDENCE_INTERVAL_SQL = f"""
WITH c AS (SELECT count(*) FILTER (WHERE experiment_group = 'control') AS nc,
                  count(*) FILTER (WHERE experiment_group = 'control' AND coalesce(activated, false)) AS sc,
                  count(*) FILTER (WHERE experiment_group = 'treatment') AS nt,
                  count(*) FILTER (WHERE experiment_group = 'treatment' AND coalesce(activated, false)) AS st
           FROM {_ARM_USERS}),
     r AS (SELECT CASE WHEN nc > 0 AND nt > 0 THEN sc::DOUBLE / nc END AS pc,
                  CASE WHEN nc > 0 AND nt > 0 THEN st::DOUBLE / nt END AS pt, nc, nt FROM c)
SELECT pc AS control_rate, pt AS treatment_rate, pt - pc AS lift,
       pt - pc - 1.959963984540054 * sqrt(pc * (1 - pc) / nc + pt * (1 - pt) / nt) AS ci_low,
       pt - pc + 1.959963984540054 * sqrt(pc * (1 - pc) / nc + pt * (1 - pt) / nt) AS ci_high
FROM r
"""

REPEAT_PURCHASE_RATE_SQL = """
WITH k AS (SELECT user_id, count(*) AS k FROM (SELECT DISTINCT * FROM purchases) GROUP BY user_id),
     g AS (SELECT experiment_group, count(*) FILTER (WHERE k.k >= 1) AS purchasers,
                  count(*) FILTER (WHERE k.k >= 2) AS repeat_purchasers
           FROM (SELECT DISTINCT user_id, experiment_group FROM app_users) u
           LEFT JOIN k ON u.user_id = k.user_id GROUP BY experiment_group)
SELECT experiment_group, purchasers, repeat_purchasers,
       CASE WHEN purchasers > 0 THEN repeat_purchasers::DOUBLE / purchasers END AS repeat_rate
FROM g ORDER BY experiment_group NULLS FIRST
"""

ARM_TRADEOFF_SUMMARY_SQL = """
WITH u AS (SELECT DISTINCT user_id, experiment_group, activated FROM app_users WHERE experiment_group IS NOT NULL),
     rev AS (SELECT user_id, coalesce(sum(revenue), 0) AS total
             FROM (SELECT DISTINCT * FROM purchases) GROUP BY user_id),
     w8 AS (SELECT DISTINCT user_id, week, is_active FROM retention_panel WHERE week = 8)
SELECT experiment_group, count(*) AS users, avg(activated::INT) AS activation_rate,
       avg(w8.is_active) AS week8_retention,
       sum(coalesce(rev.total, 0))::DOUBLE / count(*) AS arpu,
       count(*) FILTER (WHERE rev.total > 0)::DOUBLE / count(*) AS paying_share
FROM u LEFT JOIN rev ON u.user_id = rev.user_id LEFT JOIN w8 ON u.user_id = w8.user_id
GROUP BY experiment_group ORDER BY experiment_group
"""


def ab_summary_table(spark: SparkSession, source_dir: str) -> DataFrame:
    """Users, activated users, purchasers and rates per experiment arm."""
    t = Tables(spark, source_dir)
    return ab_summary(t.users, t.purchases)


def ab_summary_joined_table(spark: SparkSession, source_dir: str) -> DataFrame:
    """Arm summary at join grain: a user with k purchases counts k times."""
    t = Tables(spark, source_dir)
    return ab_summary(t.users, t.purchases, grain="joined")


def ab_segment_effect(spark: SparkSession, source_dir: str) -> DataFrame:
    """Activation rate per device type and arm."""
    return activation_by(Tables(spark, source_dir).users, ["device_type", "experiment_group"])


def ab_effect_by_user_segment(spark: SparkSession, source_dir: str) -> DataFrame:
    """Activation rate per user segment and arm."""
    return activation_by(Tables(spark, source_dir).users, ["user_segment", "experiment_group"])


def ab_ztest(spark: SparkSession, source_dir: str) -> DataFrame:
    """Two-proportion z-test of activation, treatment against control."""
    return activation_ztest(Tables(spark, source_dir).users)


def ab_lift_table(spark: SparkSession, source_dir: str) -> DataFrame:
    """Activation rate per arm, absolute and relative lift."""
    return ab_lift(Tables(spark, source_dir).users)


def ab_ztest_by_device(spark: SparkSession, source_dir: str) -> DataFrame:
    """Activation z-test within each device type."""
    return activation_ztest(Tables(spark, source_dir).users, ["device_type"])


def ab_ztest_conversion(spark: SparkSession, source_dir: str) -> DataFrame:
    """Two-proportion z-test of purchase conversion."""
    t = Tables(spark, source_dir)
    return conversion_ztest(t.users, t.purchases)


def ab_lift_confidence_interval(spark: SparkSession, source_dir: str) -> DataFrame:
    """Activation lift with a 95% confidence interval."""
    return lift_confidence_interval(Tables(spark, source_dir).users)


def repeat_purchase_rate_table(spark: SparkSession, source_dir: str) -> DataFrame:
    """Buyers, repeat buyers and repeat rate per arm."""
    t = Tables(spark, source_dir)
    return repeat_purchase_rate(t.users, t.purchases)


def arm_tradeoff_summary_table(spark: SparkSession, source_dir: str) -> DataFrame:
    """Activation, week 8 retention, ARPU and paying share per arm."""
    t = Tables(spark, source_dir)
    return arm_tradeoff_summary(t.users, t.purchases, t.retention)


def experiment_refresh(spark: SparkSession, source_dir: str, output_dir: str | None = None) -> DataFrame:
    """A/B page job: write ``ab_summary`` and ``ab_segment_effect``, and return the
    activation z-test with absolute and relative lift (one row)."""
    t = Tables(spark, source_dir)
    root = output_root(spark, source_dir, output_dir)
    write_table(ab_summary(t.users, t.purchases), f"{root}/ab_summary")
    write_table(activation_by(t.users, ["device_type", "experiment_group"]), f"{root}/ab_segment_effect")
    return experiment_report(t.users)


AB_SAMPLE_RATIO_CHECK_SQL = f"""
WITH c AS (SELECT count(*) FILTER (WHERE experiment_group = 'control') AS nc,
                  count(*) FILTER (WHERE experiment_group = 'treatment') AS nt
           FROM (SELECT DISTINCT user_id, experiment_group FROM app_users
                 WHERE experiment_group IN ('control', 'treatment'))),
     s AS (SELECT nc + nt AS n,
                  CASE WHEN nc + nt > 0 THEN power(nc - (nc + nt) * 0.5, 2) / ((nc + nt) * 0.5)
                                           + power(nt - (nc + nt) * 0.5, 2) / ((nc + nt) * 0.5) END AS chi
           FROM c),
     p AS (SELECT n, chi, CASE WHEN chi IS NOT NULL THEN {_ERFC_SQL.format(x="sqrt(chi / 2)")} END AS p FROM s)
SELECT n AS users, chi AS chi_square, 1 AS degrees_of_freedom, p AS p_value, p < 0.001 AS sample_ratio_mismatch
FROM p
"""

_ARM_PANEL = """(SELECT r.week, u.experiment_group, r.is_active
  FROM (SELECT DISTINCT user_id, week, is_active FROM retention_panel) r
  JOIN (SELECT DISTINCT user_id, experiment_group FROM app_users
        WHERE experiment_group IN ('control', 'treatment')) u ON r.user_id = u.user_id
  WHERE r.is_active IS NOT NULL)"""

RETENTION_ZTEST_BY_WEEK_SQL = _finish_ztest(_ztest_sql("is_active = 1", _ARM_PANEL, "week"), "week")

AB_REVENUE_ZTEST_SQL = f"""
WITH u AS (SELECT DISTINCT user_id, experiment_group FROM app_users WHERE experiment_group IN ('control', 'treatment')),
     rev AS (SELECT user_id, coalesce(sum(revenue), 0) AS total FROM (SELECT DISTINCT * FROM purchases) GROUP BY user_id),
     x AS (SELECT u.experiment_group AS g, coalesce(rev.total, 0)::DOUBLE AS v
           FROM u LEFT JOIN rev ON u.user_id = rev.user_id),
     s AS (SELECT count(*) FILTER (WHERE g = 'control') AS nc, avg(v) FILTER (WHERE g = 'control') AS mc,
                  var_samp(v) FILTER (WHERE g = 'control') AS vc,
                  count(*) FILTER (WHERE g = 'treatment') AS nt, avg(v) FILTER (WHERE g = 'treatment') AS mt,
                  var_samp(v) FILTER (WHERE g = 'treatment') AS vt
           FROM x),
     z AS (SELECT *, CASE WHEN nc > 1 AND nt > 1 AND vc / nc + vt / nt > 0
                          THEN (mc - mt) / sqrt(vc / nc + vt / nt) END AS z_stat FROM s),
     p AS (SELECT *, CASE WHEN z_stat IS NOT NULL THEN {_ERFC_SQL.format(x="(abs(z_stat) / sqrt(2))")} END AS p_value
           FROM z)
SELECT nc AS control_n, mc AS control_arpu, nt AS treatment_n, mt AS treatment_arpu, z_stat, p_value,
       p_value < 0.05 AS significant
FROM p
"""


def ab_sample_ratio_check(spark: SparkSession, source_dir: str) -> DataFrame:
    """Chi-square test that control and treatment sizes match an even split."""
    return sample_ratio_check(Tables(spark, source_dir).users)


def retention_ztest_by_week_table(spark: SparkSession, source_dir: str) -> DataFrame:
    """Per week, z-test of retention between treatment and control."""
    t = Tables(spark, source_dir)
    return retention_ztest_by_week(retention_enriched(t.retention, t.users, ["experiment_group"]))


def ab_revenue_ztest(spark: SparkSession, source_dir: str) -> DataFrame:
    """Welch z-test of revenue per user between treatment and control."""
    t = Tables(spark, source_dir)
    return revenue_ztest(users_with_revenue(t.users, t.purchases, "experiment_group"))


def ab_revenue_ttest(spark: SparkSession, source_dir: str) -> DataFrame:
    """Welch t-test of revenue per user between treatment and control."""
    t = Tables(spark, source_dir)
    return revenue_ttest(users_with_revenue(t.users, t.purchases, "experiment_group"))
