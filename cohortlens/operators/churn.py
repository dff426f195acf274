"""Week-8 churn prediction: labels, features, encoding, split, model and reports.

The model is an L2-penalised logistic regression of ``churned`` on ``activated``,
``early_activity_rate`` and indicator columns of arm, device and segment.  Its
objective is the total log-loss plus half the squared norm of the weights
(``C = 1``), intercept unpenalised, features unscaled.  MLlib minimises the mean
log-loss plus ``regParam / 2`` times the squared norm, so ``regParam = 1 / (C n)``
with ``n`` the training rows gives the same minimiser.  Fitting is a distributed
L-BFGS: each iteration is one aggregation of gradients over the partitions.

Only category levels and the fitted coefficients - both the size of the model,
not of the data - are brought to the driver.  Scores are a plain column
expression of the coefficients, so scoring stays in generated code.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.ml.classification import LogisticRegression
from pyspark.ml.evaluation import BinaryClassificationEvaluator
from pyspark.ml.feature import VectorAssembler
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from cohortlens.functions import auc_grade, split_label
from cohortlens.sources import distinct_panel, distinct_users

FINAL_WEEK = 8
EARLY_MAX_WEEK = 4
CATEGORICAL = ("experiment_group", "device_type", "user_segment")
NUMERIC = ("activated", "early_activity_rate")


def churn_labels(retention: DataFrame, final_week: int = FINAL_WEEK) -> DataFrame:
    """One row per user with a row in ``final_week``: its flag and ``churned = 1 -
    flag`` (NULL when the flag is).  Later weeks are ignored."""
    rows = distinct_panel(retention.where(F.col("week") == final_week))
    return rows.select(
        "user_id",
        F.col("is_active").alias("is_active_final"),
        (F.lit(1) - F.col("is_active")).cast("int").alias("churned"),
    )


def early_activity(retention: DataFrame, max_week: int = EARLY_MAX_WEEK) -> DataFrame:
    """Mean known flag per user over rows with week <= ``max_week`` (week 0 too)."""
    rows = distinct_panel(retention.where(F.col("week") <= max_week))
    return rows.groupBy("user_id").agg(F.avg("is_active").alias("early_activity_rate"))


def panel_features(retention: DataFrame, final_week: int = FINAL_WEEK, max_week: int = EARLY_MAX_WEEK) -> DataFrame:
    """Label and early activity of every panel user from one pass over the panel."""
    rows = distinct_panel(retention.where((F.col("week") <= max_week) | (F.col("week") == final_week)))
    return rows.groupBy("user_id").agg(
        (F.lit(1) - F.max(F.when(F.col("week") == final_week, F.col("is_active")))).cast("int").alias("churned"),
        F.avg(F.when(F.col("week") <= max_week, F.col("is_active"))).alias("early_activity_rate"),
    )


def churn_features(
    users: DataFrame, retention: DataFrame, final_week: int = FINAL_WEEK, max_week: int = EARLY_MAX_WEEK
) -> DataFrame:
    """The model table: one row per distinct user (panel-only users left out).

    ``churned`` is NULL without a known final-week flag; ``activated`` is 1 only
    when true; missing early activity is 0; arm, device and segment as stored.
    """
    per_user = distinct_users(users, "activated", *CATEGORICAL)
    joined = per_user.join(panel_features(retention, final_week, max_week), "user_id", "left")
    return joined.select(
        "user_id",
        "churned",
        F.when(F.col("activated"), F.lit(1)).otherwise(F.lit(0)).alias("activated"),
        F.coalesce(F.col("early_activity_rate"), F.lit(0.0)).alias("early_activity_rate"),
        *CATEGORICAL,
    )


def one_hot_levels(features: DataFrame, columns: Sequence[str] = CATEGORICAL) -> dict[str, list[str]]:
    """Distinct non-NULL stored values per column, sorted by code point.

    The levels define the model's columns, so they are collected; each column's
    set is merged from per-partition sets in a single aggregation.
    """
    row = features.agg(*[F.collect_set(c).alias(c) for c in columns]).first()
    return {c: sorted(row[c]) for c in columns}


def indicator_names(levels: dict[str, list[str]], drop_first: bool = True) -> list[tuple[str, str, str]]:
    """``(name, column, level)`` of every indicator: all levels but each column's
    first (or every level with ``drop_first=False``)."""
    start = 1 if drop_first else 0
    return [(f"{c}_{level}", c, level) for c, lv in levels.items() for level in lv[start:]]


def _indicator(column: str, level: str) -> Column:
    return F.when(F.col(column) == F.lit(level), F.lit(1)).otherwise(F.lit(0))


def churn_one_hot(features: DataFrame, levels: dict[str, list[str]], drop_first: bool = True) -> DataFrame:
    """Long-form indicators ``[user_id, indicator, value]``: one row per user and
    indicator, 1 when the stored value equals the level; NULL encodes as zeros."""
    names = indicator_names(levels, drop_first)
    if not names:
        return features.select("user_id", F.lit(None).cast("string").alias("indicator"),
                               F.lit(None).cast("int").alias("value")).where(F.lit(False))
    pairs = F.array(*[F.struct(F.lit(n).alias("indicator"), _indicator(c, lv).alias("value")) for n, c, lv in names])
    return features.select("user_id", F.inline(pairs))


def churn_indicators(features: DataFrame, columns: Sequence[str] = CATEGORICAL) -> DataFrame:
    """``churn_one_hot`` over all stored levels, which stay in the query: a scalar subquery
    finds each column's sorted levels, and none of them reaches the driver."""
    rows = features
    for c in columns:
        levels = features.agg(F.array_sort(F.collect_set(c)).alias(c)).scalar()
        rows = rows.withColumn(f"_levels_{c}", levels)

    def pairs(c: str) -> Column:
        def pair(level: Column) -> Column:
            value = F.when(F.col(c) == level, F.lit(1)).otherwise(F.lit(0))
            return F.struct(F.concat(F.lit(f"{c}_"), level).alias("indicator"), value.alias("value"))

        rest = F.filter(F.col(f"_levels_{c}"), lambda level, k: k > 0)
        return F.transform(rest, pair)

    return rows.select("user_id", F.inline(F.concat(*map(pairs, columns))))


def churn_split(features: DataFrame, test_share: float = 0.3, seed: int = 42) -> DataFrame:
    """``[user_id, split]``: a seeded, repeatable train/test assignment (about
    ``test_share`` test) that depends only on the user id."""
    return features.select("user_id", split_label(F.col("user_id"), test_share, seed).alias("split"))


def feature_names(levels: dict[str, list[str]]) -> list[str]:
    """Model feature names in column order: the two numeric features, then indicators."""
    return list(NUMERIC) + [n for n, _, _ in indicator_names(levels)]


def _slot(i: int) -> str:
    # Matrix columns are named by position; level text never becomes a column name.
    return f"x{i}"


def design_matrix(features: DataFrame, levels: dict[str, list[str]], test_share: float = 0.3, seed: int = 42) -> DataFrame:
    """Features with ``split`` and every model feature as a double column ``x<i>``,
    in the order of ``feature_names(levels)``."""
    values = [F.col("activated"), F.col("early_activity_rate")] + [
        _indicator(c, lv) for _, c, lv in indicator_names(levels)
    ]
    return features.select(
        "user_id",
        "churned",
        "user_segment",
        split_label(F.col("user_id"), test_share, seed).alias("split"),
        *[v.cast("double").alias(_slot(i)) for i, v in enumerate(values)],
    )


@dataclass(frozen=True)
class ChurnModel:
    """A fitted churn model: feature names, their weights and the intercept."""

    features: tuple[str, ...]
    coefficients: tuple[float, ...]
    intercept: float
    n_train: int

    def margin(self) -> Column:
        """``intercept + weights . features`` over a design matrix."""
        expr = F.lit(self.intercept)
        for i, w in enumerate(self.coefficients):
            expr = expr + F.lit(w) * F.col(_slot(i))
        return expr

    def probability(self) -> Column:
        """Churn probability ``1 / (1 + exp(-margin))``."""
        return F.lit(1.0) / (F.lit(1.0) + F.exp(-self.margin()))

    def coefficient_table(self, spark: SparkSession) -> DataFrame:
        """``[feature, coefficient]``, largest first, without the intercept."""
        rows = list(zip(self.features, [float(w) for w in self.coefficients]))
        df = spark.createDataFrame(rows, "feature string, coefficient double")
        return df.orderBy(F.col("coefficient").desc(), "feature")


def fit_churn_model(
    matrix: DataFrame,
    levels: dict[str, list[str]],
    C: float = 1.0,
    max_iter: int = 1000,
    tol: float = 1e-8,
) -> ChurnModel | None:
    """Fit the penalised logistic regression on the labelled training rows.

    Returns ``None`` when there is no labelled training row.
    """
    names = feature_names(levels)
    slots = [_slot(i) for i in range(len(names))]
    train = matrix.where((F.col("split") == "train") & F.col("churned").isNotNull()).select(
        F.col("churned").cast("double").alias("label"), *slots
    )
    # The features take few distinct values, so every L-BFGS iteration runs over the
    # distinct rows, weighted by their number, instead of all users.
    grouped = train.groupBy("label", *slots).agg(F.count(F.lit(1)).cast("double").alias("weight")).persist()
    n_train = int(grouped.agg(F.sum("weight")).first()[0] or 0)
    if n_train == 0:
        grouped.unpersist()
        return None
    assembled = VectorAssembler(inputCols=slots, outputCol="features").transform(grouped).select("label", "features", "weight")
    lr = LogisticRegression(
        featuresCol="features",
        labelCol="label",
        weightCol="weight",
        regParam=1.0 / (C * n_train),
        elasticNetParam=0.0,
        standardization=False,
        fitIntercept=True,
        maxIter=max_iter,
        tol=tol,
        family="binomial",
    )
    fitted = lr.fit(assembled)
    grouped.unpersist()
    return ChurnModel(tuple(names), tuple(float(w) for w in fitted.coefficients), float(fitted.intercept), n_train)


def roc_auc_with_counts(scored: DataFrame, label: str = "churned", score: str = "score") -> tuple[float | None, int, int]:
    """``(auc, positives, negatives)`` over rows with a label and a score.

    The AUC is exact: the chance that a random positive outscores a random
    negative, ties counting half; ``None`` when a class is absent.  MLlib's
    evaluator with ``numBins=0`` sorts the scores across the cluster and keeps
    every distinct threshold, which gives exactly that probability.
    """
    known = scored.where(F.col(label).isNotNull() & F.col(score).isNotNull()).select(
        F.col(label).cast("double").alias("label"), F.col(score).cast("double").alias("score")
    )
    rows = known.groupBy("label", "score").agg(F.count(F.lit(1)).cast("double").alias("weight")).persist()
    counts = {r["label"]: int(r["n"]) for r in rows.groupBy("label").agg(F.sum("weight").alias("n")).collect()}
    pos, neg = counts.get(1.0, 0), counts.get(0.0, 0)
    auc = None
    if pos and neg:
        evaluator = BinaryClassificationEvaluator(
            rawPredictionCol="score", labelCol="label", weightCol="weight", metricName="areaUnderROC", numBins=0
        )
        auc = float(evaluator.evaluate(rows))
    rows.unpersist()
    return auc, pos, neg


def roc_auc(scored: DataFrame, label: str = "churned", score: str = "score") -> float | None:
    """Exact ROC-AUC (see ``roc_auc_with_counts``); ``None`` when a class is absent."""
    return roc_auc_with_counts(scored, label, score)[0]


def auc_report(spark: SparkSession, auc: float | None, **counts: int) -> DataFrame:
    """One row ``[auc, grade, <counts>]``."""
    schema = "auc double, " + ", ".join(f"{k} bigint" for k in counts)
    df = spark.createDataFrame([(auc, *counts.values())], schema)
    return df.select("auc", auc_grade(F.col("auc")).alias("grade"), *counts.keys())


def top_factors(coefficients: DataFrame, k: int = 10, value: str = "coefficient") -> DataFrame:
    """Up to ``k`` positive weights (largest first) and up to ``k`` negative ones
    (most negative first) of a ``[feature, <value>]`` table; zeros and NULLs are
    left out, ties go by feature name."""
    signed = coefficients.where(F.col(value) != 0).withColumn(
        "direction", F.when(F.col(value) > 0, F.lit("positive")).otherwise(F.lit("negative"))
    )
    strength = F.when(F.col("direction") == "positive", -F.col(value)).otherwise(F.col(value))
    # One partition per sign; each holds at most the model's feature count.
    w = Window.partitionBy("direction").orderBy(strength, F.col("feature"))
    return (
        signed.withColumn("rank", F.row_number().over(w))
        .where(F.col("rank") <= k)
        .select("direction", F.col("rank").cast("int"), "feature", value)
        .orderBy(F.col("direction").desc(), "rank")
    )


def key_factors(coefficients: DataFrame, value: str = "coefficient") -> DataFrame:
    """One row: the feature with the highest and the one with the lowest weight,
    ties going to the smaller name; NULL weights are ignored."""
    rows = coefficients.where(F.col(value).isNotNull())
    return rows.agg(
        F.min_by("feature", F.struct(-F.col(value), F.col("feature"))).alias("top_risk"),
        F.min_by("feature", F.struct(F.col(value), F.col("feature"))).alias("top_protective"),
    )


def label_correlations(matrix: DataFrame, levels: dict[str, list[str]]) -> DataFrame:
    """``[feature, correlation]``: Pearson correlation of every model feature with
    the churn label over all labelled users, a model-free view of the drivers.

    One aggregation computes every correlation; a feature (or label) without
    spread has NULL correlation.  The result has one row per feature.  Sums of flags are whole numbers, so
    features that say the same have equal correlations, whatever the order of rows.
    """
    names = feature_names(levels)
    labelled = matrix.where(F.col("churned").isNotNull())
    y = F.col("churned").cast("double")
    n, sum_y = F.count(F.lit(1)), F.sum(y)

    def correlation(x):
        spread = (n * F.sum(x * x) - F.sum(x) * F.sum(x)) * (n * F.sum(y * y) - sum_y * sum_y)
        return F.when(spread > 0, F.try_divide(n * F.sum(x * y) - F.sum(x) * sum_y, F.sqrt(F.greatest(spread, F.lit(0.0)))))

    row = labelled.agg(*[correlation(F.col(_slot(i))).alias(_slot(i)) for i in range(len(names))])
    if not names:
        return matrix.sparkSession.createDataFrame([], "feature string, correlation double")
    long = row.unpivot([], [_slot(i) for i in range(len(names))], "slot", "correlation")
    label = F.create_map(*[x for i, n in enumerate(names) for x in (F.lit(_slot(i)), F.lit(n))])
    return long.select(label[F.col("slot")].alias("feature"), F.col("correlation").cast("double").alias("correlation"))


@dataclass
class ChurnRun:
    """Everything one fit produces, so that several reports share a single fit."""

    features: DataFrame
    levels: dict[str, list[str]]
    matrix: DataFrame
    model: ChurnModel | None

    def scores(self, labelled_test_only: bool = True) -> DataFrame:
        """``[user_id, split, churned, user_segment, churn_probability]``."""
        rows = self.matrix
        if labelled_test_only:
            rows = rows.where((F.col("split") == "test") & F.col("churned").isNotNull())
        prob = self.model.probability() if self.model else F.lit(None).cast("double")
        return rows.select("user_id", "split", "churned", "user_segment", prob.alias("churn_probability"))

    def auc(self, scores: DataFrame | None = None) -> DataFrame:
        """One row: held-out ROC-AUC with its grade, labelled training and test users.

        ``scores`` may be the written ``scores()`` of this run."""
        auc, positives, negatives = roc_auc_with_counts(self.scores() if scores is None else scores, "churned", "churn_probability")
        n_train = self.model.n_train if self.model else 0
        return auc_report(self.matrix.sparkSession, auc, n_train=n_train, n_test=positives + negatives)

    def coefficients(self, spark: SparkSession) -> DataFrame:
        if self.model is None:
            return spark.createDataFrame([], "feature string, coefficient double")
        return self.model.coefficient_table(spark)


def run_churn_model(users: DataFrame, retention: DataFrame, C: float = 1.0, seed: int = 42) -> ChurnRun:
    """Build features and levels, fit once, and return what the reports need."""
    return fit_features(churn_features(users, retention), C, seed)


def fit_features(features: DataFrame, C: float = 1.0, seed: int = 42) -> ChurnRun:
    """Fit the model to a table of ``churn_features``.

    One call gives AUC, scores and coefficients of the same model.  Levels, fit and scores each read the features, so a job that
    needs several of them passes a written table.
    """
    levels = one_hot_levels(features)
    matrix = design_matrix(features, levels, seed=seed)
    model = fit_churn_model(matrix, levels, C=C)
    return ChurnRun(features, levels, matrix, model)

