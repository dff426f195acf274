"""Column expressions shared by the analyses.

Everything here builds a lazy ``Column`` from built-in Spark SQL functions, so the
expressions stay inside whole-stage code generation and run on the executors.
"""

from __future__ import annotations

import math

from pyspark.sql import Column
from pyspark.sql import functions as F

# Two-sided 95% critical value of the standard normal distribution.
Z_95 = 1.959963984540054


def ratio_half_up(numerator: Column, denominator: Column, places: int = 4) -> Column:
    """``numerator / denominator`` rounded half up to ``places`` decimals, exactly.

    Both arguments are non-negative integer counts.  The rounding is done in
    integer arithmetic, ``floor((2 * 10^places * n + d) / (2 * d))``, so a tie such
    as 57/800 = 0.07125 always goes up, whatever the floating point error of the
    quotient.  A zero denominator gives NULL.
    """
    scale = 10**places
    n = numerator.cast("long")
    d = F.nullif(denominator.cast("long"), F.lit(0))
    rounded = F.call_function("div", n * (2 * scale) + d, d * 2)
    return rounded.cast("double") / F.lit(float(scale))


def safe_ratio(numerator: Column, denominator: Column) -> Column:
    """Unrounded ``numerator / denominator`` as a double; NULL for a zero divisor."""
    return F.try_divide(numerator.cast("double"), F.nullif(denominator.cast("double"), F.lit(0.0)))


def month_label(date: Column) -> Column:
    """Calendar month of a date as ``yyyy-MM`` text; NULL for a NULL date."""
    return F.date_format(date, "yyyy-MM")


def month_index(date: Column) -> Column:
    """Months since year 0 of a date, so that differences count calendar months."""
    return F.year(date) * 12 + F.month(date)


def erfc(x: Column) -> Column:
    """The complementary error function of a double column.

    Spark SQL has no normal CDF, so this calls ``Erf.erfc`` of Apache Commons Math,
    a jar that ships with Spark, through ``reflect``.  ``reflect`` fails on a NULL
    argument, hence the guard.
    """
    call = F.reflect(F.lit("org.apache.commons.math3.special.Erf"), F.lit("erfc"), x.cast("double"))
    return F.when(x.isNotNull(), call.cast("double"))


def two_proportion_ztest(
    control_n: Column, control_successes: Column, treatment_n: Column, treatment_successes: Column
) -> tuple[Column, Column]:
    """Pooled two-proportion z-test of control against treatment.

    Returns ``(z_stat, p_value)``.  z is ``(pc - pt) / se`` with the pooled standard
    error, so it is negative when treatment has the higher rate; the p-value is
    two-sided, ``erfc(|z| / sqrt 2)``.  Both are NULL when an arm is empty or the
    pooled rate is 0 or 1, where the test is undefined.
    """
    # Every division is NULL-safe: with ANSI arithmetic a shared subexpression
    # may be evaluated even where the guard below is false.
    nc, sc = control_n.cast("double"), control_successes.cast("double")
    nt, st = treatment_n.cast("double"), treatment_successes.cast("double")
    pooled = F.try_divide(sc + st, nc + nt)
    defined = (nc > 0) & (nt > 0) & (pooled > 0) & (pooled < 1)
    se = F.sqrt(pooled * (1 - pooled) * (F.try_divide(F.lit(1.0), nc) + F.try_divide(F.lit(1.0), nt)))
    z = F.when(defined, F.try_divide(F.try_divide(sc, nc) - F.try_divide(st, nt), se))
    p = erfc(F.abs(z) / F.lit(math.sqrt(2.0)))
    return z, p


def holdout_bucket(key: Column, seed: int = 42, buckets: int = 10000) -> Column:
    """A repeatable bucket in ``[0, buckets)`` for a key, independent of partitioning.

    The bucket is the first 8 hex digits of ``md5('<seed>:<key>')`` read base 16,
    modulo ``buckets``.  It depends on the key alone, so reruns, repartitioning
    and row order never move a user between train and test.
    """
    digest = F.md5(F.concat(F.lit(f"{seed}:"), key.cast("string")))
    return F.conv(F.substring(digest, 1, 8), 16, 10).cast("long") % F.lit(buckets)


def split_label(key: Column, test_share: float = 0.3, seed: int = 42, buckets: int = 10000) -> Column:
    """``'test'`` for about ``test_share`` of the keys, otherwise ``'train'``."""
    threshold = int(round(test_share * buckets))
    return F.when(holdout_bucket(key, seed, buckets) < threshold, F.lit("test")).otherwise(F.lit("train"))


def auc_grade(auc: Column) -> Column:
    """Verbal grade of a ROC-AUC: Excellent from 0.8, Good from 0.7, else Fair."""
    return (
        F.when(auc >= 0.8, F.lit("Excellent"))
        .when(auc >= 0.7, F.lit("Good"))
        .when(auc.isNotNull(), F.lit("Fair"))
    )


def chi_square_tail(statistic: Column, degrees_of_freedom: int) -> Column:
    """Upper tail probability of a chi-square statistic, ``Q(df / 2, x / 2)``.

    The regularized upper incomplete gamma function comes from Apache Commons
    Math (shipped with Spark) through ``reflect``; NULL in, NULL out.
    """
    call = F.reflect(
        F.lit("org.apache.commons.math3.special.Gamma"),
        F.lit("regularizedGammaQ"),
        F.lit(degrees_of_freedom / 2.0),
        (statistic / 2.0).cast("double"),
    )
    return F.when(statistic.isNotNull(), call.cast("double"))


def student_t_two_sided(t: Column, degrees_of_freedom: Column) -> Column:
    """Two-sided tail probability of Student's t: ``I_{df/(df+t^2)}(df/2, 1/2)``.

    The regularized incomplete beta function comes from Apache Commons Math
    (shipped with Spark) through ``reflect``; NULL when either input is NULL.
    """
    x = (degrees_of_freedom / (degrees_of_freedom + t * t)).cast("double")
    call = F.reflect(
        F.lit("org.apache.commons.math3.special.Beta"),
        F.lit("regularizedBeta"),
        x,
        (degrees_of_freedom / 2.0).cast("double"),
        F.lit(0.5),
    )
    return F.when(t.isNotNull() & degrees_of_freedom.isNotNull(), call.cast("double"))
