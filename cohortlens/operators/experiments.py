"""A/B experiment analyses: arm summaries, tests, lifts and per-segment rates.

Arm summaries, two-proportion z-tests of activation, conversion and weekly
retention, a lift confidence interval, tests of revenue per user (Welch z and t),
a sample-ratio check and repeat-purchase rates.  All of them aggregate one row
per distinct user (or panel row) and finish with a handful of numbers, so each
test is a single partially aggregated shuffle.  The tests compare the arms named
``control`` and ``treatment`` by default; other arms (a holdout, say) are
summarised but never tested.  The arm filter is a plain ``IN`` predicate, so it
reaches the parquet scan.
"""

from __future__ import annotations

import math
from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cohortlens.functions import (
    Z_95,
    chi_square_tail,
    erfc,
    ratio_half_up,
    safe_ratio,
    student_t_two_sided,
    two_proportion_ztest,
)
from cohortlens.operators.funnel import buyers, funnel_counts, funnel_users, purchase_counts
from cohortlens.sources import distinct_users

CONTROL = "control"
TREATMENT = "treatment"


def ab_summary(users: DataFrame, purchases: DataFrame, grain: str = "user") -> DataFrame:
    """Per stored arm (NULL an arm of its own): users, activated users, purchasers,
    activation rate and conversion, the rates rounded half up to 4 places."""
    base = funnel_users(users, purchases, ["experiment_group"], grain)
    counts = base.groupBy("experiment_group").agg(*funnel_counts(grain)).withColumnRenamed("signups", "users")
    return counts.select(
        "experiment_group",
        "users",
        "activated_users",
        "purchasers",
        ratio_half_up(F.col("activated_users"), F.col("users")).alias("activation_rate"),
        ratio_half_up(F.col("purchasers"), F.col("users")).alias("overall_conversion"),
    ).orderBy(F.col("experiment_group").asc_nulls_first())


def activation_by(users: DataFrame, by: Sequence[str]) -> DataFrame:
    """Users and activation rate (4 places, NULL activation as not activated) per
    group of ``by``; NULL values are groups of their own.  No test per group."""
    by = list(by)
    return (
        distinct_users(users, "activated", *by)
        .groupBy(*by)
        .agg(F.count(F.lit(1)).alias("users"), F.count_if(F.col("activated")).alias("activated"))
        .select(*by, "users", ratio_half_up(F.col("activated"), F.col("users")).alias("activation_rate"))
        .orderBy(*[F.col(c).asc_nulls_first() for c in by])
    )


def _arm_users(users: DataFrame, *columns: str, control: str = CONTROL, treatment: str = TREATMENT) -> DataFrame:
    return distinct_users(users, "experiment_group", *columns).where(
        F.col("experiment_group").isin(control, treatment)
    )


def _ztest(
    per_user: DataFrame,
    success: str,
    by: Sequence[str],
    control: str = CONTROL,
    treatment: str = TREATMENT,
    alpha: float = 0.05,
) -> DataFrame:
    is_c = F.col("experiment_group") == control
    is_t = F.col("experiment_group") == treatment
    ok = F.coalesce(F.col(success), F.lit(False))
    counts = per_user.groupBy(*by).agg(
        F.count_if(is_c).alias("control_n"),
        F.count_if(is_c & ok).alias("control_successes"),
        F.count_if(is_t).alias("treatment_n"),
        F.count_if(is_t & ok).alias("treatment_successes"),
    )
    z, p = two_proportion_ztest(
        F.col("control_n"), F.col("control_successes"), F.col("treatment_n"), F.col("treatment_successes")
    )
    return counts.select(
        *by, "control_n", "control_successes", "treatment_n", "treatment_successes",
        z.alias("z_stat"), p.alias("p_value"),
    ).withColumn("significant", F.col("p_value") < F.lit(alpha))


def activation_ztest(
    users: DataFrame,
    by: Sequence[str] = (),
    control: str = CONTROL,
    treatment: str = TREATMENT,
    alpha: float = 0.05,
) -> DataFrame:
    """Two-proportion z-test of activation, ``treatment`` against ``control``,
    overall or per group of ``by``; significant when p is below ``alpha``.  NULL
    ``activated`` is a failure; other arms are ignored."""
    by = list(by)
    arm = _arm_users(users, "activated", *by, control=control, treatment=treatment)
    result = _ztest(arm, "activated", by, control, treatment, alpha)
    return result.orderBy(*[F.col(c).asc_nulls_first() for c in by]) if by else result


def conversion_ztest(
    users: DataFrame,
    purchases: DataFrame,
    control: str = CONTROL,
    treatment: str = TREATMENT,
    alpha: float = 0.05,
) -> DataFrame:
    """Two-proportion z-test of purchase conversion (any purchase row), treatment
    against control."""
    arm = _arm_users(users, control=control, treatment=treatment)
    per_user = arm.join(buyers(purchases).withColumn("bought", F.lit(True)), "user_id", "left")
    return _ztest(per_user, "bought", [], control, treatment, alpha)


def ab_lift(users: DataFrame, control: str = CONTROL, treatment: str = TREATMENT) -> DataFrame:
    """Activation rate per arm as the mean over users with a known flag, the
    absolute lift (treatment minus control) and the lift relative to control."""
    arm = _arm_users(users, "activated", control=control, treatment=treatment)
    flag = F.col("activated").cast("int")
    rates = arm.agg(
        F.avg(F.when(F.col("experiment_group") == control, flag)).alias("control_rate"),
        F.avg(F.when(F.col("experiment_group") == treatment, flag)).alias("treatment_rate"),
    )
    lift = F.col("treatment_rate") - F.col("control_rate")
    return rates.select(
        "control_rate", "treatment_rate", lift.alias("lift"), safe_ratio(lift, F.col("control_rate")).alias("relative_lift")
    )


def experiment_report(users: DataFrame) -> DataFrame:
    """The activation z-test beside the lift, one row: what the A/B page shows.

    Test counts and lift rates come from a single aggregation over the two arms.
    """
    arm = _arm_users(users, "activated")
    is_c = F.col("experiment_group") == CONTROL
    is_t = F.col("experiment_group") == TREATMENT
    ok = F.coalesce(F.col("activated"), F.lit(False))
    flag = F.col("activated").cast("int")
    counts = arm.agg(
        F.count_if(is_c).alias("control_n"),
        F.count_if(is_c & ok).alias("control_successes"),
        F.count_if(is_t).alias("treatment_n"),
        F.count_if(is_t & ok).alias("treatment_successes"),
        F.avg(F.when(is_c, flag)).alias("control_rate"),
        F.avg(F.when(is_t, flag)).alias("treatment_rate"),
    )
    z, p = two_proportion_ztest(
        F.col("control_n"), F.col("control_successes"), F.col("treatment_n"), F.col("treatment_successes")
    )
    lift = F.col("treatment_rate") - F.col("control_rate")
    return counts.select(
        "control_n", "control_successes", "treatment_n", "treatment_successes",
        z.alias("z_stat"), p.alias("p_value"), (p < F.lit(0.05)).alias("significant"),
        "control_rate", "treatment_rate", lift.alias("lift"),
        safe_ratio(lift, F.col("control_rate")).alias("relative_lift"),
    )


def lift_confidence_interval(users: DataFrame, z: float = Z_95) -> DataFrame:
    """Activation lift of treatment over control with a normal confidence interval
    (unpooled standard error); all NULL when an arm is empty."""
    arm = _arm_users(users, "activated")
    is_c = F.col("experiment_group") == CONTROL
    is_t = F.col("experiment_group") == TREATMENT
    ok = F.coalesce(F.col("activated"), F.lit(False))
    counts = arm.agg(
        F.count_if(is_c).alias("nc"), F.count_if(is_c & ok).alias("sc"),
        F.count_if(is_t).alias("nt"), F.count_if(is_t & ok).alias("st"),
    )
    defined = (F.col("nc") > 0) & (F.col("nt") > 0)
    pc = F.when(defined, F.try_divide(F.col("sc").cast("double"), F.col("nc")))
    pt = F.when(defined, F.try_divide(F.col("st").cast("double"), F.col("nt")))
    se = F.sqrt(F.try_divide(pc * (1 - pc), F.col("nc")) + F.try_divide(pt * (1 - pt), F.col("nt")))
    lift = pt - pc
    return counts.select(
        pc.alias("control_rate"), pt.alias("treatment_rate"), lift.alias("lift"),
        (lift - F.lit(z) * se).alias("ci_low"), (lift + F.lit(z) * se).alias("ci_high"),
    )


def repeat_purchase_rate(users: DataFrame, purchases: DataFrame) -> DataFrame:
    """Per stored arm: buyers, buyers with two or more distinct purchases, and the
    repeat rate (NULL without buyers)."""
    per_user = distinct_users(users, "experiment_group").join(purchase_counts(purchases), "user_id", "left")
    return (
        per_user.groupBy("experiment_group")
        .agg(
            F.count_if(F.col("purchases") >= 1).alias("purchasers"),
            F.count_if(F.col("purchases") >= 2).alias("repeat_purchasers"),
        )
        .withColumn("repeat_rate", safe_ratio(F.col("repeat_purchasers"), F.col("purchasers")))
        .orderBy(F.col("experiment_group").asc_nulls_first())
    )


def sample_ratio_check(users: DataFrame, planned: dict[str, float] | None = None, alpha: float = 0.001) -> DataFrame:
    """Chi-square test that the arms' user counts match the planned split.

    A sample ratio mismatch means assignment or logging is broken, and then no
    lift read from the experiment can be trusted.  ``planned`` maps arm names to
    planned shares (default an even control/treatment split); users of other
    arms are ignored.  One row: users in the planned arms, the statistic, its
    degrees of freedom, the p-value and whether it is below ``alpha``.
    """
    planned = planned or {CONTROL: 0.5, TREATMENT: 0.5}
    arms = list(planned)
    share_total = float(sum(planned.values()))
    counts = distinct_users(users, "experiment_group").where(F.col("experiment_group").isin(*arms)).agg(
        *[F.count_if(F.col("experiment_group") == a).alias(f"_n{i}") for i, a in enumerate(arms)]
    )
    total = sum((F.col(f"_n{i}") for i in range(len(arms))), F.lit(0))
    terms = []
    for i, a in enumerate(arms):
        expected = total.cast("double") * (planned[a] / share_total)
        terms.append(F.try_divide(F.pow(F.col(f"_n{i}") - expected, 2), F.nullif(expected, F.lit(0.0))))
    statistic = sum(terms[1:], terms[0])
    df = len(arms) - 1
    p = chi_square_tail(statistic, df)
    return counts.select(
        total.cast("long").alias("users"),
        statistic.alias("chi_square"),
        F.lit(df).alias("degrees_of_freedom"),
        p.alias("p_value"),
        (p < F.lit(alpha)).alias("sample_ratio_mismatch"),
    )


def retention_ztest_by_week(
    enriched: DataFrame, control: str = CONTROL, treatment: str = TREATMENT, alpha: float = 0.05
) -> DataFrame:
    """Per week: two-proportion z-test of retention, treatment against control,
    over the arms' panel rows with a known flag (NULL flags are left out, missing
    rows are never filled in)."""
    rows = enriched.where(F.col("experiment_group").isin(control, treatment) & F.col("is_active").isNotNull())
    is_c = F.col("experiment_group") == control
    is_t = F.col("experiment_group") == treatment
    active = F.col("is_active") == 1
    counts = rows.groupBy("week").agg(
        F.count_if(is_c).alias("control_n"),
        F.count_if(is_c & active).alias("control_successes"),
        F.count_if(is_t).alias("treatment_n"),
        F.count_if(is_t & active).alias("treatment_successes"),
    )
    z, p = two_proportion_ztest(
        F.col("control_n"), F.col("control_successes"), F.col("treatment_n"), F.col("treatment_successes")
    )
    return counts.select(
        "week", "control_n", "control_successes", "treatment_n", "treatment_successes",
        z.alias("z_stat"), p.alias("p_value"), (p < F.lit(alpha)).alias("significant"),
    ).orderBy("week")


def revenue_ztest(
    per_user: DataFrame, control: str = CONTROL, treatment: str = TREATMENT, alpha: float = 0.05
) -> DataFrame:
    """Welch two-sample z-test of revenue per user (``total_revenue``, 0 for
    non-buyers), treatment against control: ``z = (mean_c - mean_t) / se`` with
    ``se = sqrt(var_c / n_c + var_t / n_t)`` from sample variances, negative when
    treatment earns more.  The normal approximation suits arms of thousands of
    users; z and p are NULL when an arm has fewer than two users or no spread."""
    rows = per_user.where(F.col("experiment_group").isin(control, treatment))
    x = F.col("total_revenue").cast("double")
    is_c = F.col("experiment_group") == control
    is_t = F.col("experiment_group") == treatment
    stats = rows.agg(
        F.count_if(is_c).alias("control_n"),
        F.avg(F.when(is_c, x)).alias("control_arpu"),
        F.var_samp(F.when(is_c, x)).alias("_vc"),
        F.count_if(is_t).alias("treatment_n"),
        F.avg(F.when(is_t, x)).alias("treatment_arpu"),
        F.var_samp(F.when(is_t, x)).alias("_vt"),
    )
    se = F.sqrt(F.try_divide(F.col("_vc"), F.col("control_n")) + F.try_divide(F.col("_vt"), F.col("treatment_n")))
    z = F.when(
        (F.col("control_n") > 1) & (F.col("treatment_n") > 1),
        F.try_divide(F.col("control_arpu") - F.col("treatment_arpu"), F.nullif(se, F.lit(0.0))),
    )
    p = erfc(F.abs(z) / F.lit(math.sqrt(2.0)))
    return stats.select(
        "control_n", "control_arpu", "treatment_n", "treatment_arpu",
        z.alias("z_stat"), p.alias("p_value"), (p < F.lit(alpha)).alias("significant"),
    )


def revenue_ttest(
    per_user: DataFrame, control: str = CONTROL, treatment: str = TREATMENT, alpha: float = 0.05
) -> DataFrame:
    """Welch's t-test of revenue per user (``total_revenue``, 0 for non-buyers),
    treatment against control, exact for any arm size.

    ``t = (mean_c - mean_t) / se`` with ``se = sqrt(v_c / n_c + v_t / n_t)`` from
    sample variances (negative when treatment earns more); the degrees of freedom
    follow Welch and Satterthwaite, and the two-sided p-value is the Student t
    tail.  One aggregation gives every moment; NULL when an arm has fewer than
    two users or there is no spread.
    """
    rows = per_user.where(F.col("experiment_group").isin(control, treatment))
    x = F.col("total_revenue").cast("double")
    is_c = F.col("experiment_group") == control
    is_t = F.col("experiment_group") == treatment
    stats = rows.agg(
        F.count_if(is_c).alias("control_n"),
        F.avg(F.when(is_c, x)).alias("control_arpu"),
        F.var_samp(F.when(is_c, x)).alias("_vc"),
        F.count_if(is_t).alias("treatment_n"),
        F.avg(F.when(is_t, x)).alias("treatment_arpu"),
        F.var_samp(F.when(is_t, x)).alias("_vt"),
    )
    qc = F.try_divide(F.col("_vc"), F.col("control_n").cast("double"))
    qt = F.try_divide(F.col("_vt"), F.col("treatment_n").cast("double"))
    defined = (F.col("control_n") > 1) & (F.col("treatment_n") > 1) & ((qc + qt) > 0)
    t = F.when(defined, F.try_divide(F.col("control_arpu") - F.col("treatment_arpu"), F.sqrt(qc + qt)))
    dof = F.when(
        defined,
        F.try_divide(
            F.pow(qc + qt, 2),
            F.try_divide(F.pow(qc, 2), F.col("control_n") - 1.0) + F.try_divide(F.pow(qt, 2), F.col("treatment_n") - 1.0),
        ),
    )
    p = student_t_two_sided(t, dof)
    return stats.select(
        "control_n", "control_arpu", "treatment_n", "treatment_arpu",
        t.alias("t_stat"), dof.alias("degrees_of_freedom"), p.alias("p_value"),
        (p < F.lit(alpha)).alias("significant"),
    )
