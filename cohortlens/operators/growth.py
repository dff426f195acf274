"""How growth comes about: new and returning buyers, big spenders, speed of conversion, lapses and seasons.

Facts are reduced to one row per user, or per user and month, before anything else is done with them, so an account with a
large share of all purchases is a few rows by then.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from cohortlens.functions import month_index, month_label, safe_ratio
from cohortlens.functions.intermediate import Intermediates
from cohortlens.operators.ranking import numbered
from cohortlens.operators.retention import weekly_user_activity
from cohortlens.operators.revenue import MONEY, users_with_revenue
from cohortlens.sources import distinct_panel, distinct_purchases, distinct_users

PLANNED_SHARES = {"control": 0.49, "treatment": 0.49, "holdout": 0.02}


def _money(total: Column) -> Column:
    return F.coalesce(total, F.lit(0)).cast(MONEY)


def revenue_concentration(users: DataFrame, purchases: DataFrame, power: str = "power") -> DataFrame:
    """Share of revenue from each tenth of paying users, biggest spenders first, with its ``power`` users.

    Ranks are exact (ties go by ``user_id``) and come from ranges of the revenue, so no task sees all users.
    """
    paying = users_with_revenue(users, purchases, "user_segment").where("total_revenue > 0")
    ranked = numbered(paying, [F.desc("total_revenue"), F.asc("user_id")], Intermediates(users.sparkSession))
    tenth = F.call_function("div", 10 * (F.col("position") + 1) + F.col("total") - 1, F.col("total")).cast("int")
    tenths = ranked.groupBy(tenth.alias("tenth")).agg(
        F.count(F.lit(1)).alias("users"), F.count_if(F.col("user_segment") == power).alias("power_users"), _money(F.sum("total_revenue")).alias("revenue")
    )
    # Ten rows at most.
    all_rows, so_far = Window.partitionBy(), Window.orderBy("tenth").rowsBetween(Window.unboundedPreceding, 0)
    total = F.sum("revenue").over(all_rows)
    shares = safe_ratio(F.col("revenue"), total).alias("revenue_share"), safe_ratio(F.sum("revenue").over(so_far), total).alias("cumulative_share")
    return tenths.select("*", *shares).orderBy("tenth")


def buyer_growth(purchases: DataFrame) -> DataFrame:
    """Per month with purchases: new, retained, returned and lapsed buyers, and the revenue of each kind.

    A buyer is retained if they also bought in the month before, returned if they did so earlier only, and lapsed if they
    bought in the month before but not in this one.  Refunds and users missing from the user table count.
    """
    dated = distinct_purchases(purchases, "user_id", "transaction_date", "revenue").where("transaction_date IS NOT NULL")
    monthly = dated.groupBy("user_id", month_index(F.col("transaction_date")).alias("month")).agg(F.sum("revenue").alias("revenue"))
    history = Window.partitionBy("user_id").orderBy("month")
    before, after = F.lag("month").over(history), F.lead("month").over(history)
    kind = F.when(before.isNull(), "new").when(before == F.col("month") - 1, "retained").otherwise("returned")
    buying = monthly.select("month", "revenue", kind.alias("kind"), (F.coalesce(after, F.lit(0)) != F.col("month") + 1).alias("lapses"))
    # A buyer who lapses is a row of the next month, too.
    lapse = F.struct((F.col("month") + 1).alias("month"), F.lit("lapsed").alias("kind"), F.lit(None).cast(MONEY).alias("revenue"))
    bought = F.struct("month", "kind", F.col("revenue").cast(MONEY).alias("revenue"))
    rows = buying.select(F.inline(F.when(F.col("lapses"), F.array(bought, lapse)).otherwise(F.array(bought))))

    kinds = ("new", "retained", "returned")
    counted = rows.groupBy("month").agg(
        F.count_if(F.col("kind") != "lapsed").alias("buyers"),
        *(F.count_if(F.col("kind") == k).alias(f"{k}_buyers") for k in (*kinds, "lapsed")),
        *(_money(F.sum(F.when(F.col("kind") == k, F.col("revenue")))).alias(f"{k}_revenue") for k in kinds),
    )
    label = F.format_string("%04d-%02d", F.floor((F.col("month") - 1) / 12), (F.col("month") - 1) % 12 + 1)
    return counted.where("buyers > 0").withColumn("month", label).withColumnRenamed("month", "purchase_month").orderBy("purchase_month")


def time_to_first_purchase(users: DataFrame, purchases: DataFrame, by: str = "acquisition_channel") -> DataFrame:
    """Days from signup to the first purchase, as a distribution over all buyers and over those of each value of ``by``.

    Purchases dated before signup give negative days.  A NULL value is a group of its own.
    """
    firsts = purchases.groupBy("user_id").agg(F.min("transaction_date").alias("first"))
    days = F.datediff("first", "signup_date")
    buyers = distinct_users(users, "signup_date", by).join(firsts, "user_id").withColumn("days", days).where("days IS NOT NULL")
    counted = buyers.groupBy(by, "days").agg(F.count(F.lit(1)).alias("n"))
    groups = F.array(F.struct(F.lit("overall").alias("breakdown"), F.lit(None).cast("string").alias("value")), F.struct(F.lit(by).alias("breakdown"), F.col(by).alias("value")))
    counted = counted.select("days", "n", F.inline(groups)).groupBy("breakdown", "value", "days").agg(F.sum("n").alias("buyers"))
    group = Window.partitionBy("breakdown", "value")
    so_far = F.sum("buyers").over(group.orderBy("days").rowsBetween(Window.unboundedPreceding, 0))
    result = counted.withColumns({"cumulative_buyers": so_far, "cumulative_share": safe_ratio(so_far, F.sum("buyers").over(group))})
    return result.orderBy("breakdown", F.asc_nulls_first("value"), "days")


def retention_transitions(retention: DataFrame) -> DataFrame:
    """Per week: how many users active in the week before lapsed, and how many inactive ones returned.

    Only rows of two consecutive weeks make a pair; a missing week or an unknown flag is not bridged.
    """
    before = Window.partitionBy("user_id").orderBy("week")
    rows = distinct_panel(retention).withColumns({"_week": F.lag("week").over(before), "_active": F.lag("is_active").over(before)})
    pairs = rows.where("_week = week - 1 AND is_active IS NOT NULL AND _active IS NOT NULL")
    counted = pairs.groupBy("week").agg(
        F.count_if(F.col("_active") == 1).alias("active_before"),
        F.count_if((F.col("_active") == 1) & (F.col("is_active") == 0)).alias("lapsed"),
        F.count_if(F.col("_active") == 0).alias("inactive_before"),
        F.count_if((F.col("_active") == 0) & (F.col("is_active") == 1)).alias("returned"),
    )
    rates = {"lapse_rate": safe_ratio(F.col("lapsed"), F.col("active_before")), "return_rate": safe_ratio(F.col("returned"), F.col("inactive_before"))}
    return counted.withColumns(rates).select("week", "active_before", "lapsed", "lapse_rate", "inactive_before", "returned", "return_rate").orderBy("week")


def retention_seasonality(retention: DataFrame, users: DataFrame) -> DataFrame:
    """Retention per calendar week beside what the users' weeks since signup let expect.

    The expected activity of a row is the mean over all rows with the same week number.  An index above 1 means more
    activity than the age of the users explains.
    """
    dated = distinct_users(users, "signup_date").where("signup_date IS NOT NULL")
    rows = distinct_panel(retention).where("is_active IS NOT NULL").join(dated, "user_id")
    monday = F.trunc(F.expr("date_add(signup_date, 7 * week)"), "week")
    # From here on there is one row per week number and calendar week.
    cells = rows.groupBy("week", monday.alias("week_start")).agg(F.count(F.lit(1)).alias("n"), F.sum("is_active").alias("active"))
    of_age = Window.partitionBy("week")
    cells = cells.withColumn("expected", F.col("n") * safe_ratio(F.sum("active").over(of_age), F.sum("n").over(of_age)))
    weeks = cells.groupBy("week_start").agg(F.sum("n").alias("panel_rows"), F.sum("active").alias("active"), F.sum("expected").alias("expected"))
    rate, expected = safe_ratio(F.col("active"), F.col("panel_rows")), safe_ratio(F.col("expected"), F.col("panel_rows"))
    return weeks.select("week_start", "panel_rows", rate.alias("retention_rate"), expected.alias("expected_rate"), safe_ratio(rate, expected).alias("seasonal_index")).orderBy("week_start")


def arm_allocation(users: DataFrame, planned: dict[str, float] | None = None, alpha: float = 0.05) -> DataFrame:
    """Chi-square test of the users per arm against the planned shares, for each signup month and over all of them.

    ``planned`` maps three arms to their shares; users of other arms are left out.  A NULL signup date is a month of its own.
    """
    planned = planned or PLANNED_SHARES
    if len(planned) != 3:
        raise ValueError("the tail of the test is that of three arms")
    rows = distinct_users(users, "signup_date", "experiment_group").where(F.col("experiment_group").isin(*planned))
    months = rows.withColumn("signup_month", month_label(F.col("signup_date"))).rollup("signup_month")
    counted = months.agg(F.grouping("signup_month").alias("_all"), *(F.count_if(F.col("experiment_group") == arm).alias(f"{arm}_users") for arm in planned))
    total = sum((F.col(f"{arm}_users") for arm in planned), F.lit(0))
    statistic = sum((F.pow(F.col(f"{arm}_users") - total * share, 2) / (total * share) for arm, share in planned.items()), F.lit(0.0))
    month = F.when(F.col("_all") == 1, "all").otherwise(F.col("signup_month"))
    # Without any user the total is still a row.
    tested = counted.where(total > 0).select(month.alias("signup_month"), *(f"{arm}_users" for arm in planned), statistic.alias("chi_square"))
    tested = tested.withColumn("p_value", F.exp(-F.col("chi_square") / 2))
    return tested.withColumn("off_plan", F.col("p_value") < alpha).orderBy(F.asc_nulls_first("signup_month"))


def rollout_scorecard(users: DataFrame, retention: DataFrame, purchases: DataFrame, week: int = 8) -> DataFrame:
    """Device and segment combinations, ranked by how much the treatment raises activation times retention times revenue.

    Case and outer white space of device and segment do not matter; NULL is a group of its own.  An arm without users, or without a known flag in ``week``,
    has no value, and such groups come last.
    """
    keys = ("device_type", "user_segment")
    arms = users_with_revenue(users.where(F.col("experiment_group").isin("control", "treatment")), purchases, "experiment_group", "activated", *keys)
    per_user = arms.join(weekly_user_activity(retention, [week]), "user_id", "left")
    per_user = per_user.withColumns({k: F.lower(F.regexp_replace(k, r"(?U)^\s+|\s+$", "")) for k in keys})

    def measures(arm: str) -> list[Column]:
        own = F.col("experiment_group") == arm
        return [
            F.count_if(own).alias(f"{arm}_users"),
            F.count_if(own & F.col("activated")).alias(f"_{arm}_activated"),
            F.avg(F.when(own, F.col(f"week_{week}"))).alias(f"_{arm}_retention"),
            F.sum(F.when(own, F.col("total_revenue"))).alias(f"_{arm}_revenue"),
        ]

    def value(arm: str) -> Column:
        n = F.col(f"{arm}_users")
        return safe_ratio(F.col(f"_{arm}_activated"), n) * F.col(f"_{arm}_retention") * safe_ratio(F.col(f"_{arm}_revenue"), n)

    grouped = per_user.groupBy(*keys).agg(*measures("control"), *measures("treatment"))
    scored = grouped.select(*keys, "control_users", "treatment_users", value("control").alias("control_value"), value("treatment").alias("treatment_value"))
    scored = scored.withColumn("value_lift", F.col("treatment_value") - F.col("control_value"))
    # One row per combination of device and segment.
    order = Window.orderBy(F.desc_nulls_last("value_lift"), *(F.asc_nulls_last(k) for k in keys))
    return scored.withColumn("priority", F.row_number().over(order)).orderBy("priority")
