"""Page jobs write the tables they promise, equal to the standalone queries."""

from __future__ import annotations

import pytest

from cohortlens.plans import churn, experiments, funnel, overview, retention, revenue
from tests.helpers import rows_of

WRITES = {
    "overview": (overview.overview_refresh, {
        "user_distribution": overview.user_distribution_table,
        "funnel_stages": funnel.funnel_stage_rows,
    }),
    "experiment": (experiments.experiment_refresh, {
        "ab_summary": experiments.ab_summary_table,
        "ab_segment_effect": experiments.ab_segment_effect,
    }),
    "retention": (retention.retention_refresh, {
        "retention_cohort_matrix": retention.retention_cohort_matrix_table,
        "retention_milestones": retention.retention_milestone_rows,
    }),
    "revenue": (revenue.revenue_refresh, {
        "revenue_by_experiment": revenue.revenue_by_experiment,
        "revenue_by_cohort": revenue.revenue_by_cohort,
        "revenue_by_segment": revenue.revenue_by_segment,
        "revenue_histogram": revenue.revenue_histogram_table,
        "user_lifetime_value": revenue.user_lifetime_value_table,
    }),
    "funnel": (funnel.funnel_refresh, {}),
    "churn": (churn.churn_refresh, {
        "churn_coefficients": churn.churn_coefficient_rows,
        "churn_scores": churn.churn_score_rows,
    }),
}


@pytest.mark.parametrize("page", sorted(WRITES))
def test_page_job_writes_its_tables(spark, data_root, scratch_dir, page):
    job, tables = WRITES[page]
    folder = str(data_root / "odd")
    job(spark, folder, scratch_dir).collect()
    for name, query in tables.items():
        written = spark.read.parquet(f"{scratch_dir}/{name}")
        assert rows_of(written) == rows_of(query(spark, folder)), name


def test_retention_curves_table_holds_every_breakdown(spark, data_root, scratch_dir):
    folder = str(data_root / "odd")
    curves = retention.retention_refresh(spark, folder, scratch_dir)
    written = {
        (r.breakdown, r.value, r.week): r.retention_rate
        for r in spark.read.parquet(f"{scratch_dir}/retention_curves").collect()
    }
    breakdowns = {b for b, _, _ in written}
    assert breakdowns == {"overall", "experiment_group", "signup_month", "user_segment"}
    assert len(written) == curves.count()
    by_arm = {(r.experiment_group, r.week): r.retention_rate for r in retention.retention_by_experiment(spark, folder).collect()}
    assert {k: pytest.approx(v) for k, v in by_arm.items()} == {
        (v, w): rate for (b, v, w), rate in written.items() if b == "experiment_group"
    }
