"""Revenue per user: lifetime value to date, ARPU by group, distribution and months.

Money is summed as exact decimals, so the totals cannot change with partitioning or
row order; means are taken as ``sum / count`` in double precision afterwards.
Purchases are always reduced to one row per user (``user_revenue``) before they
meet the user table, which both shrinks the join and removes the one account that
holds a tenth of all purchase rows as a hot key.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from cohortlens.functions import month_index, month_label, safe_ratio
from cohortlens.sources import distinct_purchases, distinct_users

MONEY = "decimal(38,2)"


def _zero() -> Column:
    return F.lit(0).cast(MONEY)


def user_revenue(purchases: DataFrame) -> DataFrame:
    """``[user_id, total_revenue]``: net revenue to date of every user with purchase
    rows, unknown users included; NULL revenue is skipped, refunds subtract."""
    return (
        distinct_purchases(purchases, "user_id", "revenue")
        .groupBy("user_id")
        .agg(F.coalesce(F.sum("revenue"), _zero()).cast(MONEY).alias("total_revenue"))
    )


def users_with_revenue(users: DataFrame, purchases: DataFrame, *columns: str) -> DataFrame:
    """One row per distinct user with ``columns`` and ``total_revenue`` (0 for users
    without purchases).  Purchases of unknown users drop out in the left join."""
    per_user = distinct_users(users, *columns)
    return per_user.join(user_revenue(purchases), "user_id", "left").withColumn(
        "total_revenue", F.coalesce(F.col("total_revenue"), _zero())
    )


USER_COLUMNS = (
    "user_id",
    "signup_date",
    "activated",
    "experiment_group",
    "acquisition_channel",
    "device_type",
    "user_segment",
    "country",
)


def user_lifetime_value(users: DataFrame, purchases: DataFrame) -> DataFrame:
    """Every user as stored, with revenue to date (0 for non-buyers) and signup month."""
    return users_with_revenue(users, purchases, *USER_COLUMNS[1:]).select(
        *USER_COLUMNS, "total_revenue", month_label(F.col("signup_date")).alias("signup_month")
    )


def _arpu(total: Column, users: Column) -> Column:
    return safe_ratio(total.cast("double"), users)


def revenue_kpis(ltv: DataFrame) -> DataFrame:
    """One row over users with ``total_revenue``: total, ARPU over all users, ARPU
    of paying users (net revenue above 0), count and share of paying users."""
    paying = F.col("total_revenue") > 0
    agg = ltv.agg(
        F.coalesce(F.sum("total_revenue"), _zero()).cast(MONEY).alias("total_revenue"),
        F.count(F.lit(1)).alias("users"),
        F.sum(F.when(paying, F.col("total_revenue"))).alias("paying_revenue"),
        F.count_if(paying).alias("paying_users"),
    )
    return agg.select(
        "total_revenue",
        _arpu(F.col("total_revenue"), F.col("users")).alias("arpu"),
        _arpu(F.col("paying_revenue"), F.col("paying_users")).alias("paying_arpu"),
        "paying_users",
        safe_ratio(F.col("paying_users"), F.col("users")).alias("paying_share"),
    )


def revenue_by(
    ltv: DataFrame,
    by: str,
    keep_null: bool = False,
    with_paying: bool = True,
    order: str = "arpu",
) -> DataFrame:
    """Users, total revenue, ARPU (and paying users) per value of ``by``.

    NULL values of ``by`` are left out unless ``keep_null``.  ``order`` is
    ``"arpu"`` (highest first, ties by key) or ``"key"`` (ascending).
    """
    rows = ltv if keep_null else ltv.where(F.col(by).isNotNull())
    aggs = [
        F.count(F.lit(1)).alias("users"),
        F.sum("total_revenue").cast(MONEY).alias("total_revenue"),
    ]
    if with_paying:
        aggs.append(F.count_if(F.col("total_revenue") > 0).alias("paying_users"))
    out = rows.groupBy(by).agg(*aggs).withColumn("arpu", _arpu(F.col("total_revenue"), F.col("users")))
    cols = [by, "users", "total_revenue", "arpu"] + (["paying_users"] if with_paying else [])
    if order == "arpu":
        ordering = [F.col("arpu").desc_nulls_last(), F.col(by).asc_nulls_first()]
    else:
        ordering = [F.col(by).asc_nulls_first()]
    return out.select(*cols).orderBy(*ordering)


def activation_vs_arpu(ltv: DataFrame) -> DataFrame:
    """Per stored arm (NULL left out): mean activation over users with a known flag,
    beside ARPU over all the arm's users."""
    return (
        ltv.where(F.col("experiment_group").isNotNull())
        .groupBy("experiment_group")
        .agg(
            F.avg(F.col("activated").cast("int")).alias("activation_rate"),
            F.sum("total_revenue").alias("_total"),
            F.count(F.lit(1)).alias("_users"),
        )
        .select("experiment_group", "activation_rate", _arpu(F.col("_total"), F.col("_users")).alias("arpu"))
        .orderBy("experiment_group")
    )


def revenue_histogram(ltv: DataFrame, bins: int = 50) -> DataFrame:
    """Paying users' revenue in ``bins`` equal-width bins between its min and max.

    Bin numbers come from exact integer arithmetic on cents,
    ``floor(bins * (x - lo) / (hi - lo)) + 1``, with the maximum in the last bin and
    everything in bin 1 when lo = hi.  Empty bins are omitted.  The bounds are one
    scalar subquery (a global min and max), so the only data every task sees is
    two numbers.
    """
    paying = ltv.where(F.col("total_revenue") > 0).select(
        (F.col("total_revenue") * 100).cast("decimal(38,0)").alias("cents")
    )
    bounds = paying.agg(F.struct(F.min("cents").alias("lo"), F.max("cents").alias("hi"))).scalar()
    # The bounds are attached once as a column, so the plan holds one subquery.
    rows = paying.select("cents", bounds.alias("bounds"))
    lo_c, hi_c = F.col("bounds.lo"), F.col("bounds.hi")
    raw = F.call_function("div", (F.col("cents") - lo_c) * bins, F.nullif(hi_c - lo_c, F.lit(0))) + 1
    bin_no = F.least(F.coalesce(raw, F.lit(1)), F.lit(bins)).cast("int")
    counted = rows.groupBy(bin_no.alias("bin"), "bounds").agg(F.count(F.lit(1)).alias("users"))
    lo = lo_c.cast("double") / 100
    width = (hi_c - lo_c).cast("double") / 100 / bins
    return counted.select(
        "bin",
        (lo + (F.col("bin") - 1) * width).alias("bin_start"),
        (lo + F.col("bin") * width).alias("bin_end"),
        "users",
    ).orderBy("bin")


def revenue_by_purchase_month(purchases: DataFrame) -> DataFrame:
    """Per calendar month of purchase (NULL dates a month of their own): purchase
    rows, distinct buyers, net revenue and refund rows, unknown users included.

    Distinct buyers are counted in two steps, per (month, user) then per month,
    so each step aggregates partially before it shuffles.
    """
    rows = distinct_purchases(purchases, "user_id", "transaction_date", "revenue").select(
        month_label(F.col("transaction_date")).alias("purchase_month"), "user_id", "revenue"
    )
    per_buyer = rows.groupBy("purchase_month", "user_id").agg(
        F.count(F.lit(1)).alias("n"),
        F.sum("revenue").alias("revenue"),
        F.count_if(F.col("revenue") < 0).alias("refunds"),
    )
    return (
        per_buyer.groupBy("purchase_month")
        .agg(
            F.sum("n").cast("long").alias("purchases"),
            F.count(F.lit(1)).alias("purchasers"),
            F.coalesce(F.sum("revenue"), _zero()).cast(MONEY).alias("revenue"),
            F.sum("refunds").cast("long").alias("refunds"),
        )
        .orderBy(F.col("purchase_month").asc_nulls_first())
    )


def revenue_quantiles(ltv: DataFrame, fractions: Sequence[float] = (0.5, 0.9, 0.99), accuracy: int = 10000) -> DataFrame:
    """Exact count of paying users and approximate quantiles of their revenue.

    ``percentile_approx`` keeps a bounded sketch per partition and merges them, so
    no user list is ever gathered; with ``accuracy`` 10000 the rank error is at
    most 1e-4 of the count.  Columns are named ``p50``, ``p90``, ``p99`` after the
    fractions.
    """
    paying = ltv.where(F.col("total_revenue") > 0).select(F.col("total_revenue").cast("double").alias("x"))
    q = F.percentile_approx("x", list(fractions), accuracy)
    agg = paying.agg(F.count(F.lit(1)).alias("paying_users"), q.alias("q"))
    names = [f"p{round(f * 100):d}" for f in fractions]
    return agg.select("paying_users", *[F.col("q")[i].alias(n) for i, n in enumerate(names)])


def cohort_revenue_curve(users: DataFrame, purchases: DataFrame, cohort: str = "signup_month") -> DataFrame:
    """Cumulative revenue per user of each cohort by months since signup.

    Cohorts are signup months by default; ``cohort`` may instead name a user
    column (an acquisition channel, say), whose NULL value then forms no cohort.
    Each purchase counts at the calendar months between its user's signup month
    and its own month; purchases before signup and users without a signup date
    are left out.  Purchases are summed per (user, purchase month) before the
    join, so the join sees at most one row per user and month.  Every cohort gets
    a row for each offset from 0 to its largest one; the running sum is a window
    per cohort, whose size is bounded by the number of months.
    """
    by_month = cohort == "signup_month"
    cohort_users = (
        distinct_users(users, "signup_date", *([] if by_month else [cohort]))
        .where(F.col("signup_date").isNotNull() & (F.lit(True) if by_month else F.col(cohort).isNotNull()))
        .select(
            "user_id",
            (month_label(F.col("signup_date")) if by_month else F.col(cohort)).alias(cohort),
            month_index(F.col("signup_date")).alias("signup_index"),
        )
    )
    sizes = cohort_users.groupBy(cohort).agg(F.count(F.lit(1)).alias("cohort_users"))
    monthly = (
        distinct_purchases(purchases, "user_id", "transaction_date", "revenue")
        .where(F.col("transaction_date").isNotNull())
        .groupBy("user_id", month_index(F.col("transaction_date")).alias("purchase_index"))
        .agg(F.sum("revenue").alias("revenue"))
    )
    per_offset = (
        monthly.join(cohort_users, "user_id", "inner")
        .select(cohort, (F.col("purchase_index") - F.col("signup_index")).alias("month_offset"), "revenue")
        .where(F.col("month_offset") >= 0)
        .groupBy(cohort, "month_offset")
        .agg(F.sum("revenue").alias("revenue"))
    )
    # A row also stands for the months without purchases after it, and a cohort's first row for those before it.
    months = Window.partitionBy(cohort).orderBy("month_offset")
    spans = per_offset.select(
        cohort,
        F.col("month_offset").alias("own"),
        "revenue",
        F.sum("revenue").over(months.rowsBetween(Window.unboundedPreceding, 0)).alias("running"),
        F.when(F.row_number().over(months) == 1, F.lit(0)).otherwise(F.col("month_offset")).alias("first"),
        F.lead("month_offset", 1).over(months).alias("next"),
    )
    last = F.coalesce(F.col("next") - 1, F.col("own"))
    filled = spans.withColumn("month_offset", F.explode(F.sequence("first", last))).join(sizes, cohort, "inner")
    cumulative = F.when(F.col("month_offset") < F.col("own"), _zero()).otherwise(F.coalesce("running", _zero())).cast(MONEY)
    return (
        filled.withColumn("cumulative_revenue", cumulative)
        .select(
            cohort,
            F.col("month_offset").cast("int"),
            "cohort_users",
            F.when(F.col("month_offset") == F.col("own"), F.coalesce("revenue", _zero())).otherwise(_zero()).cast(MONEY).alias("revenue"),
            "cumulative_revenue",
            _arpu(F.col("cumulative_revenue"), F.col("cohort_users")).alias("cumulative_arpu"),
        )
        .orderBy(cohort, "month_offset")
    )


def revenue_by_columns(users: DataFrame, purchases: DataFrame, by: str, **kwargs) -> DataFrame:
    """``revenue_by`` straight from the tables, reading only ``by`` from users."""
    extra = [by] if by != "signup_month" else ["signup_date"]
    ltv = users_with_revenue(users, purchases, *extra)
    if by == "signup_month":
        ltv = ltv.withColumn("signup_month", month_label(F.col("signup_date")))
    return revenue_by(ltv, by, **kwargs)
