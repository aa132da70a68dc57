"""Each job against an independent SQL statement of its rows (DuckDB)."""

import pytest

from strata import jobs
from strata.plans import crosswalk, delivery, institutions, number_fields, panel, reconciliation, releases, reports, scorecard, sql_common
from tests.compare import assert_same

CASES = {
    "trusted_employers": (jobs.trusted_employers, sql_common.with_ctes("SELECT * FROM trusted_employers", **sql_common.TRUSTED_CTES)),
    "trusted_complaints": (jobs.trusted_complaints, sql_common.with_ctes("SELECT * FROM trusted_complaints", **sql_common.TRUSTED_CTES)),
    "flatten_registry_responses": (jobs.flatten_registry_responses, sql_common.REGISTRY_RECORDS_SQL),
    "complaints_by_institution": (jobs.complaints_by_institution, delivery.COMPLAINTS_BY_INSTITUTION_SQL),
    "complaints_by_group": (jobs.complaints_by_group, delivery.COMPLAINTS_BY_GROUP_SQL),
    "delivery_banks": (jobs.delivery_banks, delivery.DELIVERY_BANKS_SQL),
    "period_counts": (jobs.period_counts, reports.PERIOD_COUNTS_SQL),
    "quarterly_totals_by_institution": (jobs.quarterly_totals_by_institution, reports.QUARTERLY_TOTALS_SQL),
    "quarter_over_quarter_change": (jobs.quarter_over_quarter_change, reports.QUARTER_OVER_QUARTER_SQL),
    "top_institutions_per_quarter": (jobs.top_institutions_per_quarter, reports.TOP_INSTITUTIONS_SQL),
    "segment_quarter_summary": (jobs.segment_quarter_summary, reports.SEGMENT_QUARTER_SQL),
    "category_share_by_quarter": (jobs.category_share_by_quarter, reports.CATEGORY_SHARE_SQL),
    "late_arrivals": (jobs.late_arrivals, reports.LATE_ARRIVALS_SQL),
    "index_outliers": (jobs.index_outliers, reports.INDEX_OUTLIERS_SQL),
    "delivery_banks_by_quarter": (jobs.delivery_banks_by_quarter, reports.DELIVERY_BY_QUARTER_SQL),
    "rating_complaint_correlation": (jobs.rating_complaint_correlation, reports.RATING_CORRELATION_SQL),
    "repeated_bank_ids": (jobs.repeated_bank_ids, reports.REPEATED_BANK_IDS_SQL),
    "group_member_banks": (jobs.group_member_banks, reports.GROUP_MEMBER_BANKS_SQL),
    "employer_name_duplicates": (jobs.employer_name_duplicates, reports.EMPLOYER_NAME_DUPLICATES_SQL),
    "unrepairable_names": (jobs.unrepairable_names, reports.UNREPAIRABLE_NAMES_SQL),
    "registry_renames": (jobs.registry_renames, crosswalk.REGISTRY_RENAMES_SQL),
    "count_where_flags": (jobs.count_where_flags, reports.COUNT_WHERE_FLAGS_SQL),
    "count_distinct_ids": (jobs.count_distinct_ids, reports.COUNT_DISTINCT_IDS_SQL),
    "common_ids": (jobs.common_ids, reports.COMMON_IDS_SQL),
    "audit_key_coverage": (jobs.audit_key_coverage, reports.AUDIT_KEY_COVERAGE_SQL),
    "audit_match_rate": (jobs.audit_match_rate, reports.AUDIT_MATCH_RATE_SQL),
    "unmatched_employers": (jobs.unmatched_employers, reports.UNMATCHED_EMPLOYERS_SQL),
    "audit_name_probe": (jobs.audit_name_probe, reports.AUDIT_NAME_PROBE_SQL),
    "audit_enrichment": (jobs.audit_enrichment, reports.AUDIT_ENRICHMENT_SQL),
    "audit_repair": (jobs.audit_repair, reports.AUDIT_REPAIR_SQL),
    "search_names": (jobs.search_names, reports.SEARCH_NAMES_SQL),
    "restatement_impact": (jobs.restatement_impact, reports.RESTATEMENT_IMPACT_SQL),
    "segment_ratings": (jobs.segment_ratings, reports.SEGMENT_RATINGS_SQL),
    "complaint_panel": (jobs.complaint_panel, panel.COMPLAINT_PANEL_SQL),
    "institution_figures_history": (jobs.institution_figures_history, panel.FIGURES_HISTORY_SQL),
    "bank_scorecard": (jobs.bank_scorecard, scorecard.BANK_SCORECARD_SQL),
    "delivery_release_diff": (jobs.delivery_release_diff, releases.RELEASE_DIFF_SQL),
    "validate_number_fields": (jobs.validate_number_fields, number_fields.VALIDATE_NUMBER_FIELDS_SQL),
    "institution_master": (jobs.institution_master, institutions.INSTITUTION_MASTER_SQL),
    "registry_reconciliation": (jobs.registry_reconciliation, reconciliation.REGISTRY_RECONCILIATION_SQL),
}


@pytest.mark.parametrize("name", sorted(CASES))
def test_matches_sql_on_odd_rows(spark, odd, name):
    job, sql = CASES[name]
    assert_same(job(spark, odd), odd, sql)


@pytest.mark.parametrize("name", sorted(CASES))
def test_matches_sql_at_small_scale(spark, sf01, name):
    job, sql = CASES[name]
    assert_same(job(spark, sf01), sf01, sql)
