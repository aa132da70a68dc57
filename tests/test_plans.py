"""Plan shape: no Python evaluation, no product of tables, and results that
do not depend on how rows are partitioned."""

import pytest

from strata import jobs
from tests.compare import rows_of

PURE_JOBS = [
    "delivery_banks", "trusted_complaints", "complaints_by_institution", "complaints_by_group",
    "quarterly_totals_by_institution", "quarter_over_quarter_change", "top_institutions_per_quarter",
    "segment_quarter_summary", "category_share_by_quarter", "late_arrivals", "index_outliers",
    "delivery_banks_by_quarter", "rating_complaint_correlation", "repeated_bank_ids", "group_member_banks",
    "employer_name_duplicates", "unrepairable_names", "registry_renames", "count_where_flags",
    "count_distinct_ids", "common_ids", "audit_key_coverage", "audit_match_rate", "unmatched_employers",
    "audit_name_probe", "audit_enrichment", "audit_repair", "search_names", "preview_delivery",
    "profile_nulls", "profile_shape", "approx_distinct_institutions_per_quarter", "approx_index_percentiles",
    "approx_heavy_hitters", "employer_bank_match_candidates", "fuzzy_employer_bank_match",
    "enriched_complaints", "staging_employers", "staging_complaints", "flatten_registry_responses",
]
FORBIDDEN = ("BatchEvalPython", "ArrowEvalPython", "CartesianProduct", "BroadcastNestedLoopJoin", "PythonUDF")


@pytest.mark.parametrize("name", PURE_JOBS)
def test_plan_has_no_python_or_products(spark, sf001, name):
    plan = getattr(jobs, name)(spark, sf001)._jdf.queryExecution().executedPlan().toString()
    for node in FORBIDDEN:
        assert node not in plan, (name, node)


@pytest.mark.parametrize("name", ["delivery_banks", "delivery_banks_by_quarter", "segment_quarter_summary", "name_entity_resolution"])
def test_results_do_not_depend_on_partitioning(spark, odd, name):
    before = spark.conf.get("spark.sql.shuffle.partitions")
    try:
        spark.conf.set("spark.sql.shuffle.partitions", "3")
        a = sorted(rows_of(getattr(jobs, name)(spark, odd)), key=str)
        spark.conf.set("spark.sql.shuffle.partitions", "13")
        b = sorted(rows_of(getattr(jobs, name)(spark, odd)), key=str)
    finally:
        spark.conf.set("spark.sql.shuffle.partitions", before)
    assert a == b
