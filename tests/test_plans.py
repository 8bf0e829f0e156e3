"""Physical-plan checks: the jobs stay in the JVM and avoid quadratic joins."""

from __future__ import annotations

import pytest

from scoreline.plans import analytics, approx, extracts, identity, ingest, quality
from scoreline.plans.reports import bank_enrichment_report, score_distribution_report
from scoreline.sources import tables

BATCH_JOBS = [
    extracts.latest_score_rows, extracts.latest_bank_rows, extracts.latest_reports,
    analytics.score_distribution_by_status, analytics.average_latest_score_by_status,
    analytics.average_latest_score_by_bank, analytics.bank_summary_by_status,
    analytics.monthly_average_score, analytics.score_change_per_user, analytics.band_transitions,
    analytics.score_anomalies, analytics.reports_per_user_distribution, analytics.top_users_by_reports,
    analytics.late_report_arrivals, analytics.score_bin_counts_all_history, analytics.band_join_scores,
    analytics.users_by_bank, analytics.employment_by_residence, analytics.signups_per_month,
    analytics.salary_by_status, analytics.enriched_score_facts, analytics.account_status_history, analytics.bank_switch_flows, analytics.user_report_gaps,
    analytics.score_volatility_by_status, quality.report_key_counts,
    quality.reconcile_score_distribution, quality.reconcile_employment_status,
    quality.enrichment_key_coverage, quality.report_field_completeness,
    quality.account_field_completeness, quality.score_quality_summary,
    quality.duplicate_account_documents, quality.accounts_without_reports, quality.orphan_reports,
    quality.report_delivery_duplicates,
    ingest.read_accounts_json, ingest.read_reports_json, ingest.ingest_account_feed,
    ingest.ingest_report_feed, ingest.feed_rejects, ingest.upsert_accounts, ingest.append_new_reports,
    ingest.dedupe_credit_reports, ingest.current_accounts, ingest.accounts_as_of,
    ingest.latest_report_as_of, approx.approx_users_by_status, approx.approx_users_per_bank,
    approx.approx_score_quantiles, approx.approx_latest_score_median_by_bank,
    identity.shared_identity_documents,
]


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


@pytest.mark.parametrize("job", BATCH_JOBS, ids=lambda j: j.__name__)
def test_no_python_and_no_quadratic_join(spark, sf001, job):
    plan = _plan(job(spark, sf001))
    for operator in ("BatchEvalPython", "ArrowEvalPython", "FlatMapGroupsInPandas", "CartesianProduct",
                     "BroadcastNestedLoopJoin"):
        assert operator not in plan, operator


def test_latest_rows_limit_before_the_shuffle(spark, sf001):
    plan = _plan(extracts.latest_score_rows(spark, sf001))
    assert "WindowGroupLimit" in plan and "Partial" in plan


def test_score_distribution_bands_without_range_join(spark, sf001):
    from datetime import datetime, timezone

    df = score_distribution_report(tables.credit_reports(spark, sf001), datetime.now(timezone.utc))
    plan = _plan(df)
    assert "NestedLoop" not in plan and "Cartesian" not in plan


def test_reads_prune_nested_columns(spark, sf001):
    from datetime import datetime, timezone

    df = bank_enrichment_report(
        tables.accounts(spark, sf001), tables.credit_reports(spark, sf001), datetime.now(timezone.utc)
    )
    plan = _plan(df)
    # Only the fields the report uses are read from the wide nested documents.
    assert "score_block" not in plan
    assert "addressHistory" not in plan


def test_filters_reach_the_parquet_scan(spark, sf001):
    plan = _plan(ingest.accounts_as_of(spark, sf001, as_of=1_600_000_000_000))
    assert "PushedFilters: [IsNotNull(updatedTimestamp), LessThanOrEqual(updatedTimestamp,1600000000000)]" in plan
    plan = _plan(quality.orphan_reports(spark, sf001))
    assert "PushedFilters: [IsNotNull(user_uuid)]" in plan


def test_scans_read_only_the_needed_columns(spark, sf001):
    plan = _plan(analytics.signups_per_month(spark, sf001))
    assert "ReadSchema: struct<uuid:string,createdTimestamp:bigint>" in plan
