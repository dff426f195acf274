"""Churn page jobs over a folder of tables.

Reports that need the model fit it once through ``run_churn_model``.  The
``*_SQL`` constants state the model-free results in plain SQL over ``app_users``
and ``retention_panel`` for the test suite; the fitted model itself is checked
against an independent Newton solution in the tests.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cohortlens.functions import split_label
from cohortlens.operators.churn import (
    auc_report,
    churn_features,
    churn_indicators,
    churn_labels,
    churn_split,
    early_activity,
    design_matrix,
    fit_features,
    key_factors,
    label_correlations,
    one_hot_levels,
    roc_auc_with_counts,
    run_churn_model,
    top_factors,
)
from cohortlens.plans.output import output_root, write_table
from cohortlens.sources import Tables

CHURN_LABELS_SQL = """
SELECT user_id, is_active AS is_active_final, (1 - is_active)::INT AS churned
FROM (SELECT DISTINCT user_id, week, is_active FROM retention_panel WHERE week = 8)
"""

EARLY_ACTIVITY_SQL = """
SELECT user_id, avg(is_active) AS early_activity_rate
FROM (SELECT DISTINCT user_id, week, is_active FROM retention_panel WHERE week <= 4) GROUP BY user_id
"""

# One row per distinct user with label, activation flag, early activity and categories.
_FEATURES = """f AS (
  SELECT u.user_id, (1 - w8.is_active)::INT AS churned, CASE WHEN u.activated THEN 1 ELSE 0 END AS activated,
         coalesce(ea.r, 0.0) AS early_activity_rate, u.experiment_group, u.device_type, u.user_segment
  FROM (SELECT DISTINCT user_id, activated, experiment_group, device_type, user_segment FROM app_users) u
  LEFT JOIN (SELECT DISTINCT user_id, is_active FROM retention_panel WHERE week = 8) w8 ON u.user_id = w8.user_id
  LEFT JOIN (SELECT user_id, avg(is_active) AS r
             FROM (SELECT DISTINCT user_id, week, is_active FROM retention_panel WHERE week <= 4)
             GROUP BY user_id) ea ON u.user_id = ea.user_id)"""

_SPLIT = "CASE WHEN ('0x' || substr(md5('42:' || {k}::VARCHAR), 1, 8))::BIGINT % 10000 < 3000 " \
         "THEN 'test' ELSE 'train' END"

CHURN_FEATURES_SQL = f"WITH {_FEATURES} SELECT * FROM f"

CHURN_SPLIT_SQL = f"WITH {_FEATURES} SELECT user_id, {_SPLIT.format(k='user_id')} AS split FROM f"

CHURN_ONE_HOT_SQL = f"""
WITH {_FEATURES},
     v AS (SELECT 'experiment_group' AS col, experiment_group AS level FROM f
           UNION SELECT 'device_type', device_type FROM f
           UNION SELECT 'user_segment', user_segment FROM f),
     lv AS (SELECT col, level, row_number() OVER (PARTITION BY col ORDER BY level COLLATE "C") AS r
            FROM v WHERE level IS NOT NULL),
     ind AS (SELECT col, level, col || '_' || level AS indicator FROM lv WHERE r > 1)
SELECT f.user_id, ind.indicator,
       CASE WHEN (ind.col = 'experiment_group' AND f.experiment_group = ind.level)
              OR (ind.col = 'device_type' AND f.device_type = ind.level)
              OR (ind.col = 'user_segment' AND f.user_segment = ind.level) THEN 1 ELSE 0 END AS value
FROM f, ind
"""

# Correlation of every model feature with the label over labelled users; NULL
# where either side has no spread.
_CORRELATIONS = """cr AS (
  SELECT feature, CASE WHEN (n * xx - x * x) * (n * yy - y * y) > 0 THEN (n * xy - x * y) / sqrt((n * xx - x * x) * (n * yy - y * y)) END AS correlation
  FROM (SELECT feature, count(*)::DOUBLE AS n, sum(x) AS x, sum(y) AS y, sum(x * x) AS xx, sum(y * y) AS yy, sum(x * y) AS xy FROM (SELECT 'activated' AS feature, activated::DOUBLE AS x, churned::DOUBLE AS y FROM f WHERE churned IS NOT NULL
        UNION ALL SELECT 'early_activity_rate', early_activity_rate, churned FROM f WHERE churned IS NOT NULL
        UNION ALL SELECT oh.indicator, oh.value, f.churned FROM oh JOIN f ON oh.user_id = f.user_id
                  WHERE f.churned IS NOT NULL)
  GROUP BY feature))"""

CHURN_CORRELATION_TOP_FACTORS_SQL = f"""
WITH {_FEATURES}, oh AS ({CHURN_ONE_HOT_SQL.replace(f"WITH {_FEATURES},", "WITH")}), {_CORRELATIONS},
     s AS (SELECT *, CASE WHEN correlation > 0 THEN 'positive' ELSE 'negative' END AS direction
           FROM cr WHERE correlation <> 0),
     r AS (SELECT direction, row_number() OVER (PARTITION BY direction ORDER BY
                  CASE WHEN direction = 'positive' THEN -correlation ELSE correlation END,
                  feature) AS rank,
                  feature, correlation FROM s)
SELECT direction, rank::INT AS rank, feature, correlation FROM r WHERE rank <= 10
"""

CHURN_CORRELATION_KEY_FACTORS_SQL = f"""
WITH {_FEATURES}, oh AS ({CHURN_ONE_HOT_SQL.replace(f"WITH {_FEATURES},", "WITH")}), {_CORRELATIONS}
SELECT (SELECT feature FROM cr WHERE correlation IS NOT NULL
        ORDER BY correlation DESC, feature LIMIT 1) AS top_risk,
       (SELECT feature FROM cr WHERE correlation IS NOT NULL
        ORDER BY correlation ASC, feature LIMIT 1) AS top_protective
"""

CHURN_AUC_HEURISTIC_SQL = f"""
WITH {_FEATURES},
     t AS (SELECT churned AS y, 1 - early_activity_rate AS s FROM f
           WHERE churned IS NOT NULL AND {_SPLIT.format(k='user_id')} = 'test'),
     r AS (SELECT y, rank() OVER (ORDER BY s) + (count(*) OVER (PARTITION BY s) - 1) / 2.0 AS rk FROM t),
     c AS (SELECT count(*) FILTER (WHERE y = 1) AS np, count(*) FILTER (WHERE y = 0) AS nn,
                  sum(rk) FILTER (WHERE y = 1) AS sr, count(*) AS n FROM r),
     a AS (SELECT CASE WHEN np > 0 AND nn > 0 THEN (sr - np * (np + 1) / 2.0) / (np * nn) END AS auc, n FROM c)
SELECT auc, CASE WHEN auc >= 0.8 THEN 'Excellent' WHEN auc >= 0.7 THEN 'Good' WHEN auc IS NOT NULL THEN 'Fair' END
       AS grade, n AS n_test
FROM a
"""


def churn_label_rows(spark: SparkSession, source_dir: str) -> DataFrame:
    """Week 8 flag and churn label per user with a week 8 row."""
    return churn_labels(Tables(spark, source_dir).retention)


def early_activity_rows(spark: SparkSession, source_dir: str) -> DataFrame:
    """Mean activity per user over weeks up to 4."""
    return early_activity(Tables(spark, source_dir).retention)


def churn_feature_rows(spark: SparkSession, source_dir: str) -> DataFrame:
    """The churn model table, one row per user."""
    t = Tables(spark, source_dir)
    return churn_features(t.users, t.retention)


def churn_one_hot_rows(spark: SparkSession, source_dir: str) -> DataFrame:
    """Indicator encoding of arm, device and segment in long form."""
    t = Tables(spark, source_dir)
    features = churn_features(t.users, t.retention)
    return churn_indicators(features)


def churn_split_rows(spark: SparkSession, source_dir: str) -> DataFrame:
    """Seeded 70/30 train/test assignment of the model's users."""
    t = Tables(spark, source_dir)
    return churn_split(churn_features(t.users, t.retention))


def churn_model_row(spark: SparkSession, source_dir: str) -> DataFrame:
    """One row: labelled training users, number of features and the intercept."""
    t = Tables(spark, source_dir)
    run = run_churn_model(t.users, t.retention)
    n_features = 2 + sum(max(len(v) - 1, 0) for v in run.levels.values())
    intercept = run.model.intercept if run.model else None
    n_train = run.model.n_train if run.model else 0
    return spark.createDataFrame([(n_train, n_features, intercept)], "n_train bigint, n_features int, intercept double")


def _report(spark: SparkSession, source_dir: str, build, order_by=None) -> DataFrame:
    """Fit and build a report from the run, in the given order."""
    t = Tables(spark, source_dir)
    run = run_churn_model(t.users, t.retention)
    report = build(run)
    return report.orderBy(*order_by) if order_by else report


def churn_score_rows(spark: SparkSession, source_dir: str) -> DataFrame:
    """Churn probability of every labelled held-out user."""
    return _report(spark, source_dir, lambda run: run.scores().select("user_id", "churned", "churn_probability"))


def churn_coefficient_rows(spark: SparkSession, source_dir: str) -> DataFrame:
    """Fitted coefficient per feature, largest first."""
    return _report(spark, source_dir, lambda run: run.coefficients(spark),
                         [F.col("coefficient").desc(), F.col("feature")])


def churn_top_factor_rows(spark: SparkSession, source_dir: str) -> DataFrame:
    """Up to ten risk and ten protective factors."""
    return _report(spark, source_dir, lambda run: top_factors(run.coefficients(spark)),
                         [F.col("direction").desc(), F.col("rank")])


def churn_key_factor_row(spark: SparkSession, source_dir: str) -> DataFrame:
    """The strongest risk and the strongest protective feature."""
    return _report(spark, source_dir, lambda run: key_factors(run.coefficients(spark)))


def churn_risk_by_segment(spark: SparkSession, source_dir: str) -> DataFrame:
    """Per user segment: held-out users, mean predicted and actual churn."""
    return _report(
        spark,
        source_dir,
        lambda run: run.scores()
        .groupBy("user_segment")
        .agg(
            F.count(F.lit(1)).alias("users"),
            F.avg("churn_probability").alias("mean_churn_probability"),
            F.avg("churned").alias("churn_rate"),
        )
        .orderBy(F.col("user_segment").asc_nulls_first()),
        [F.col("user_segment").asc_nulls_first()],
    )


def churn_score_all_users(spark: SparkSession, source_dir: str, output_dir: str | None = None) -> DataFrame:
    """Risk table job: score every model user, labelled or not, and write
    ``churn_risk`` with split, label and churn probability."""
    t = Tables(spark, source_dir)
    run = run_churn_model(t.users, t.retention)
    table = run.scores(labelled_test_only=False).select("user_id", "split", "churned", "churn_probability")
    return write_table(table, f"{output_root(spark, source_dir, output_dir)}/churn_risk")


def churn_auc_heuristic(spark: SparkSession, source_dir: str) -> DataFrame:
    """Held-out ROC-AUC of the model-free score ``1 - early_activity_rate``."""
    t = Tables(spark, source_dir)
    features = churn_features(t.users, t.retention)
    test = features.where(
        (split_label(F.col("user_id")) == "test") & F.col("churned").isNotNull()
    ).select("churned", (F.lit(1.0) - F.col("early_activity_rate")).alias("score"))
    auc, positives, negatives = roc_auc_with_counts(test, "churned", "score")
    return auc_report(spark, auc, n_test=positives + negatives)


def churn_refresh(spark: SparkSession, source_dir: str, output_dir: str | None = None) -> DataFrame:
    """Churn page job: fit the model on the seeded split, write the coefficient
    table and the held-out scores, and return held-out ROC-AUC with its grade
    and the labelled train and test counts.

    Levels, fit and scores need the features, so these are written once, to ``churn_features``, and read from there."""
    t = Tables(spark, source_dir)
    root = output_root(spark, source_dir, output_dir)
    run = fit_features(write_table(churn_features(t.users, t.retention), f"{root}/churn_features"))
    write_table(run.coefficients(spark), f"{root}/churn_coefficients")
    scores = write_table(run.scores().select("user_id", "churned", "churn_probability"), f"{root}/churn_scores")
    return run.auc(scores)


def churn_auc(spark: SparkSession, source_dir: str) -> DataFrame:
    """Held-out ROC-AUC of the churn model with its grade and counts; writes nothing."""
    t = Tables(spark, source_dir)
    return run_churn_model(t.users, t.retention).auc()


def _correlations(spark: SparkSession, source_dir: str) -> DataFrame:
    t = Tables(spark, source_dir)
    features = churn_features(t.users, t.retention)
    levels = one_hot_levels(features)
    return label_correlations(design_matrix(features, levels), levels)


def churn_correlation_top_factors(spark: SparkSession, source_dir: str) -> DataFrame:
    """Model-free churn drivers: up to ten features most positively and ten most
    negatively correlated with the week 8 label."""
    return top_factors(_correlations(spark, source_dir), value="correlation")


def churn_correlation_key_factors(spark: SparkSession, source_dir: str) -> DataFrame:
    """The features most positively and most negatively correlated with churn."""
    return key_factors(_correlations(spark, source_dir), value="correlation")
