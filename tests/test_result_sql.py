"""Every job with a SQL statement of its result agrees with that SQL run in DuckDB.

Checked on the 0.01 scale tables and on the small tables with NULLs, repeated
rows and repeated keys.
"""

from __future__ import annotations

import pytest

from cohortlens.plans import attributes, churn, experiments, funnel, growth, ingest, mart, overview, retention, revenue
from cohortlens.streaming import jobs as streams
from cohortlens.streaming import result_sql as stream_sql
from tests.helpers import duckdb_rows, rows_of

CASES = {
    "users_ingest": (ingest.users_ingest, ingest.USERS_INGEST_SQL),
    "purchases_ingest": (ingest.purchases_ingest, ingest.PURCHASES_INGEST_SQL),
    "retention_ingest": (ingest.retention_ingest, ingest.RETENTION_INGEST_SQL),
    "sql_over_views": (funnel.channel_funnel_via_sql, funnel.FUNNEL_BY_CHANNEL_SQL),
    "table_preview": (overview.table_preview_rows, overview.TABLE_PREVIEW_SQL),
    "input_quality_report": (overview.input_quality, overview.INPUT_QUALITY_REPORT_SQL),
    "orphan_purchases": (overview.orphan_purchases, overview.ORPHAN_PURCHASES_SQL),
    "overview_refresh": (overview.overview_refresh, overview.OVERVIEW_REFRESH_SQL),
    "user_distribution": (overview.user_distribution_table, overview.USER_DISTRIBUTION_SQL),
    "funnel_by_channel": (funnel.funnel_by_channel, funnel.FUNNEL_BY_CHANNEL_SQL),
    "funnel_by_device": (funnel.funnel_by_device, funnel.FUNNEL_BY_DEVICE_SQL),
    "funnel_by_segment": (funnel.funnel_by_segment, funnel.FUNNEL_BY_SEGMENT_SQL),
    "funnel_by_country": (funnel.funnel_by_country, funnel.FUNNEL_BY_COUNTRY_SQL),
    "funnel_by_device_and_segment": (funnel.funnel_by_device_and_segment, funnel.FUNNEL_BY_DEVICE_AND_SEGMENT_SQL),
    "funnel_overall": (funnel.funnel_overall, funnel.FUNNEL_OVERALL_SQL),
    "funnel_overall_joined": (funnel.funnel_overall_joined, funnel.FUNNEL_OVERALL_JOINED_SQL),
    "funnel_stages": (funnel.funnel_stage_rows, funnel.FUNNEL_STAGES_SQL),
    "funnel_refresh": (funnel.funnel_refresh, funnel.FUNNEL_REFRESH_SQL),
    "ab_summary": (experiments.ab_summary_table, experiments.AB_SUMMARY_SQL),
    "ab_summary_joined": (experiments.ab_summary_joined_table, experiments.AB_SUMMARY_JOINED_SQL),
    "ab_ztest": (experiments.ab_ztest, experiments.AB_ZTEST_SQL),
    "ab_lift": (experiments.ab_lift_table, experiments.AB_LIFT_SQL),
    "ab_segment_effect": (experiments.ab_segment_effect, experiments.AB_SEGMENT_EFFECT_SQL),
    "ab_effect_by_user_segment": (experiments.ab_effect_by_user_segment, experiments.AB_EFFECT_BY_USER_SEGMENT_SQL),
    "ab_ztest_conversion": (experiments.ab_ztest_conversion, experiments.AB_ZTEST_CONVERSION_SQL),
    "ab_ztest_by_device": (experiments.ab_ztest_by_device, experiments.AB_ZTEST_BY_DEVICE_SQL),
    "ab_lift_confidence_interval": (experiments.ab_lift_confidence_interval,
                                    experiments.AB_LIFT_CONFIDENCE_INTERVAL_SQL),
    "experiment_refresh": (experiments.experiment_refresh, experiments.EXPERIMENT_REFRESH_SQL),
    "repeat_purchase_rate": (experiments.repeat_purchase_rate_table, experiments.REPEAT_PURCHASE_RATE_SQL),
    "arm_tradeoff_summary": (experiments.arm_tradeoff_summary_table, experiments.ARM_TRADEOFF_SUMMARY_SQL),
    "ab_sample_ratio_check": (experiments.ab_sample_ratio_check, experiments.AB_SAMPLE_RATIO_CHECK_SQL),
    "retention_ztest_by_week": (experiments.retention_ztest_by_week_table, experiments.RETENTION_ZTEST_BY_WEEK_SQL),
    "ab_revenue_ztest": (experiments.ab_revenue_ztest, experiments.AB_REVENUE_ZTEST_SQL),
    "retention_enriched": (retention.retention_enriched_table, retention.RETENTION_ENRICHED_SQL),
    "retention_overall": (retention.retention_overall, retention.RETENTION_OVERALL_SQL),
    "retention_by_experiment": (retention.retention_by_experiment, retention.RETENTION_BY_EXPERIMENT_SQL),
    "retention_by_cohort": (retention.retention_by_cohort, retention.RETENTION_BY_COHORT_SQL),
    "retention_by_segment": (retention.retention_by_segment, retention.RETENTION_BY_SEGMENT_SQL),
    "retention_by_device": (retention.retention_by_device, retention.RETENTION_BY_DEVICE_SQL),
    "retention_by_channel": (retention.retention_by_channel, retention.RETENTION_BY_CHANNEL_SQL),
    "retention_cohort_matrix": (retention.retention_cohort_matrix_table, retention.RETENTION_COHORT_MATRIX_SQL),
    "retention_milestones": (retention.retention_milestone_rows, retention.RETENTION_MILESTONES_SQL),
    "early_retention_by_experiment": (retention.early_retention_by_experiment_table,
                                      retention.EARLY_RETENTION_BY_EXPERIMENT_SQL),
    "retention_refresh": (retention.retention_refresh, retention.RETENTION_REFRESH_SQL),
    "cohort_retention_revenue": (revenue.cohort_retention_revenue_table, revenue.COHORT_RETENTION_REVENUE_SQL),
    "user_revenue": (revenue.user_revenue_table, revenue.USER_REVENUE_SQL),
    "user_lifetime_value": (revenue.user_lifetime_value_table, revenue.USER_LIFETIME_VALUE_SQL),
    "revenue_refresh": (revenue.revenue_refresh, revenue.REVENUE_REFRESH_SQL),
    "revenue_by_experiment": (revenue.revenue_by_experiment, revenue.REVENUE_BY_EXPERIMENT_SQL),
    "revenue_by_cohort": (revenue.revenue_by_cohort, revenue.REVENUE_BY_COHORT_SQL),
    "revenue_by_segment": (revenue.revenue_by_segment, revenue.REVENUE_BY_SEGMENT_SQL),
    "revenue_by_device": (revenue.revenue_by_device, revenue.REVENUE_BY_DEVICE_SQL),
    "revenue_by_channel": (revenue.revenue_by_channel, revenue.REVENUE_BY_CHANNEL_SQL),
    "activation_vs_arpu": (revenue.activation_vs_arpu_table, revenue.ACTIVATION_VS_ARPU_SQL),
    "revenue_histogram": (revenue.revenue_histogram_table, revenue.REVENUE_HISTOGRAM_SQL),
    "revenue_by_purchase_month": (revenue.revenue_by_purchase_month_table, revenue.REVENUE_BY_PURCHASE_MONTH_SQL),
    "cohort_revenue_curve": (revenue.cohort_revenue_curve_table, revenue.COHORT_REVENUE_CURVE_SQL),
    "channel_cohort_revenue": (revenue.channel_cohort_revenue, revenue.CHANNEL_COHORT_REVENUE_SQL),
    "churn_labels": (churn.churn_label_rows, churn.CHURN_LABELS_SQL),
    "early_activity": (churn.early_activity_rows, churn.EARLY_ACTIVITY_SQL),
    "churn_features": (churn.churn_feature_rows, churn.CHURN_FEATURES_SQL),
    "churn_one_hot": (churn.churn_one_hot_rows, churn.CHURN_ONE_HOT_SQL),
    "churn_split": (churn.churn_split_rows, churn.CHURN_SPLIT_SQL),
    "churn_auc_heuristic": (churn.churn_auc_heuristic, churn.CHURN_AUC_HEURISTIC_SQL),
    "churn_correlation_top_factors": (churn.churn_correlation_top_factors, churn.CHURN_CORRELATION_TOP_FACTORS_SQL),
    "churn_correlation_key_factors": (churn.churn_correlation_key_factors, churn.CHURN_CORRELATION_KEY_FACTORS_SQL),
    "user_attribute_cleanup": (attributes.user_attribute_cleanup, attributes.ATTRIBUTE_CLEANUP_SQL),
    "user_mart": (mart.user_mart_refresh, mart.USER_MART_SQL),
    "revenue_concentration": (growth.revenue_concentration_tenths, growth.REVENUE_CONCENTRATION_SQL),
    "buyer_growth": (growth.buyer_growth_by_month, growth.BUYER_GROWTH_SQL),
    "time_to_first_purchase": (growth.first_purchase_days, growth.TIME_TO_FIRST_PURCHASE_SQL),
    "retention_transitions": (growth.weekly_transitions, growth.RETENTION_TRANSITIONS_SQL),
    "retention_seasonality": (growth.seasonality_by_week, growth.RETENTION_SEASONALITY_SQL),
    "arm_allocation": (growth.arm_allocation_by_month, growth.ARM_ALLOCATION_SQL),
    "rollout_scorecard": (growth.rollout_priorities, growth.ROLLOUT_SCORECARD_SQL),
    "purchases_stream_ingest": (streams.purchases_stream_ingest, stream_sql.PURCHASES_STREAM_INGEST_SQL),
    "user_revenue_stream": (streams.user_revenue_stream, stream_sql.USER_REVENUE_STREAM_SQL),
    "daily_revenue_stream": (streams.daily_revenue_stream, stream_sql.DAILY_REVENUE_STREAM_SQL),
    "arm_purchasers_stream": (streams.arm_purchasers_stream, stream_sql.ARM_PURCHASERS_STREAM_SQL),
    "retention_curve_stream": (streams.retention_curve_stream, stream_sql.RETENTION_CURVE_STREAM_SQL),
}


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
@pytest.mark.parametrize("name", sorted(CASES))
def test_job_matches_its_sql(spark, data_root, scale, name):
    job, sql = CASES[name]
    folder = data_root / scale
    assert rows_of(job(spark, str(folder))) == duckdb_rows(folder, sql)
