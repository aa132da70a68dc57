"""Named jobs. Each takes ``(spark, root)``, where ``root`` is the folder
holding the extract tables (``<root>/<table>.parquet``), and returns a
DataFrame. Jobs that store tables write under the session's storage root
(see ``strata.settings``) and return the stored rows.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from strata import schemas, settings
from strata.plans import crosswalk as crosswalk_plans
from strata.plans import (
    forecasts, institutions, matching, medallion, number_fields, panel, publishing, reconciliation, releases, reports, resolution, scorecard,
    staging, storage, trusted,
)
from strata.plans import raw as raw_plans
from strata.plans.inputs import Inputs
from strata.sinks.files import write_json_map
from strata.sources import extracts
from strata.sources.files import read_json_map


def _in(spark: SparkSession, root: str) -> Inputs:
    return Inputs(spark, root)


# ---------------------------------------------------------------- layers

def trusted_employers(spark: SparkSession, root: str) -> DataFrame:
    """Main employer scrape without denied names, founding year filled."""
    return _in(spark, root).employers


def trusted_complaints(spark: SparkSession, root: str) -> DataFrame:
    """Complaint rows with padded ids, parsed index and availability flag."""
    return _in(spark, root).complaints


def flatten_registry_responses(spark: SparkSession, root: str) -> DataFrame:
    """One row per registry record with its page and position."""
    return _in(spark, root).registry_records


def complaints_by_institution(spark: SparkSession, root: str) -> DataFrame:
    """Complaint metrics of single institutions per padded id."""
    return _in(spark, root).by_institution


def complaints_by_group(spark: SparkSession, root: str) -> DataFrame:
    """Complaint metrics of banking groups per group name."""
    return _in(spark, root).by_group


def delivery_banks(spark: SparkSession, root: str) -> DataFrame:
    """One row per bank with ratings and complaint metrics (16 columns)."""
    return _in(spark, root).delivery


# ---------------------------------------------------------------- reports

def period_counts(spark: SparkSession, root: str) -> DataFrame:
    """Cleaned complaint rows per year and quarter, in period order."""
    return reports.period_counts(_in(spark, root).complaints)


def quarterly_totals_by_institution(spark: SparkSession, root: str) -> DataFrame:
    """Total, mean index and rows per institution per year and quarter."""
    return reports.quarterly_totals(_in(spark, root).complaints)


def quarter_over_quarter_change(spark: SparkSession, root: str) -> DataFrame:
    """Each institution quarter's total and its change from the previous quarter with data."""
    return reports.quarter_over_quarter(reports.quarterly_totals(_in(spark, root).complaints))


def top_institutions_per_quarter(spark: SparkSession, root: str, k: int = 10) -> DataFrame:
    """The k institutions with the most complaints in each quarter, ranked."""
    return reports.top_per_quarter(reports.quarterly_totals(_in(spark, root).complaints), k)


def segment_quarter_summary(spark: SparkSession, root: str) -> DataFrame:
    """Complaint totals per registry segment and quarter."""
    i = _in(spark, root)
    return reports.segment_quarter_summary(i.complaints, i.banks)


def category_share_by_quarter(spark: SparkSession, root: str) -> DataFrame:
    """Each ranking category's complaint total and share of its quarter."""
    return reports.category_share(_in(spark, root).complaints)


def late_arrivals(spark: SparkSession, root: str) -> DataFrame:
    """Rows restating an earlier quarter inside a later quarter's file."""
    return reports.late_arrivals(_in(spark, root).raw_complaints)


def index_outliers(spark: SparkSession, root: str) -> DataFrame:
    """Institution quarters whose mean index exceeds three times the institution's mean."""
    return reports.index_outliers(reports.quarterly_totals(_in(spark, root).complaints))


def delivery_banks_by_quarter(spark: SparkSession, root: str) -> DataFrame:
    """Per bank and quarter, complaint metrics by id, else by banking group."""
    i = _in(spark, root)
    return reports.delivery_by_quarter(i.banks, i.complaints)


def rating_complaint_correlation(spark: SparkSession, root: str) -> DataFrame:
    """Pearson correlation of overall rating and mean complaint index."""
    return reports.rating_correlation(_in(spark, root).delivery)


def repeated_bank_ids(spark: SparkSession, root: str) -> DataFrame:
    """Padded ids on more than one registry row, with their names and segments."""
    return reports.repeated_bank_ids(_in(spark, root).banks)


def group_member_banks(spark: SparkSession, root: str) -> DataFrame:
    """Registry banks whose name equals each complaint group's name."""
    i = _in(spark, root)
    return reports.group_member_banks(i.by_group, i.banks)


def employer_name_duplicates(spark: SparkSession, root: str) -> DataFrame:
    """Employer name keys carried by more than one employer row."""
    return reports.employer_name_duplicates(_in(spark, root).employers)


def unrepairable_names(spark: SparkSession, root: str) -> DataFrame:
    """Banks whose name still holds U+FFFD, with the reason."""
    i = _in(spark, root)
    return reports.unrepairable_names(i.banks, i.crosswalk)


def registry_renames(spark: SparkSession, root: str) -> DataFrame:
    """Registry ids whose official name changed across responses."""
    return crosswalk_plans.registry_renames(_in(spark, root).registry_records)


def count_where_flags(spark: SparkSession, root: str) -> DataFrame:
    """Counts of data-quality conditions over banks and complaints, in one pass."""
    i = _in(spark, root)
    return reports.count_where_flags(i.raw_banks, i.complaints)


def count_distinct_ids(spark: SparkSession, root: str) -> DataFrame:
    """Exact distinct ids of complaints and crosswalk, and registry records."""
    i = _in(spark, root)
    return reports.count_distinct_ids(i.complaints, i.crosswalk, i.extract(extracts.REGISTRY_PAGES))


def common_ids(spark: SparkSession, root: str) -> DataFrame:
    """Ids present in both the cleaned banks and the cleaned complaints."""
    i = _in(spark, root)
    return reports.common_ids(i.banks, i.complaints)


def audit_key_coverage(spark: SparkSession, root: str) -> DataFrame:
    """Distinct ids in banks, in complaints and in both."""
    i = _in(spark, root)
    return reports.audit_key_coverage(i.banks, i.complaints)


def audit_match_rate(spark: SparkSession, root: str) -> DataFrame:
    """Employer rows after the exact name join with banks, and how many matched."""
    i = _in(spark, root)
    return reports.audit_match_rate(i.employers, i.banks)


def unmatched_employers(spark: SparkSession, root: str) -> DataFrame:
    """Employer rows whose name matches no bank with an id."""
    i = _in(spark, root)
    return reports.unmatched_employers(i.employers, i.banks)


def audit_name_probe(spark: SparkSession, root: str, terms=reports.NAME_PROBE_TERMS) -> DataFrame:
    """How each search term is spelled and keyed in banks and complaints."""
    i = _in(spark, root)
    return reports.name_probe(i.banks, i.complaints, terms)


def audit_enrichment(spark: SparkSession, root: str) -> DataFrame:
    """Delivery rows with ratings, complaints and both, totals by id, group or none."""
    i = _in(spark, root)
    return reports.enrichment_report(i.delivery, i.by_institution)


def audit_repair(spark: SparkSession, root: str) -> DataFrame:
    """Bank names holding U+FFFD before and after the crosswalk repair."""
    i = _in(spark, root)
    return reports.audit_repair(i.raw_banks, i.banks)


def search_names(spark: SparkSession, root: str, pattern: str = reports.SEARCH_PATTERN, case: bool = True) -> DataFrame:
    """Cleaned banks whose name matches a regular expression."""
    return reports.search_banks(_in(spark, root).banks, pattern, case)


def preview_delivery(spark: SparkSession, root: str, n: int = 20) -> DataFrame:
    """The first n delivery rows under an explicit sort order."""
    return reports.preview_delivery(_in(spark, root).delivery, n)


def profile_nulls(spark: SparkSession, root: str) -> DataFrame:
    """Null counts of every column of each raw table."""
    i = _in(spark, root)
    return reports.profile_nulls({name: i.extract(name) for name in extracts.RAW_TABLES})


def profile_shape(spark: SparkSession, root: str) -> DataFrame:
    """Row count, column count and column names of the cleaned and delivery tables."""
    i = _in(spark, root)
    return reports.profile_shape(
        {
            "trusted_banks": i.banks,
            "trusted_employers": i.employers,
            "trusted_complaints": i.complaints,
            "delivery_banks": i.delivery,
        }
    )


# ---------------------------------------------------------------- stored layers

def ingest_raw_banks(spark: SparkSession, root: str) -> DataFrame:
    """Store the registry extract unchanged as the raw banks table and
    Parquet dataset (replacing both), read with a declared all-string schema."""
    declared = spark.read.schema(schemas.all_strings(schemas.BANK_COLUMNS)).parquet(
        extracts.extract_path(root, extracts.BANK_REGISTRY)
    )
    return storage.store(raw_plans.raw_banks(declared), "raw", "banks", parquet=True)


def build_crosswalk(spark: SparkSession, root: str) -> DataFrame:
    """Build the id -> official name crosswalk, save it as JSON lines and
    return it as read back from the saved file."""
    path = settings.storage_path(spark, "lake", "raw", "crosswalk_json")
    write_json_map(_in(spark, root).crosswalk, path)
    return read_json_map(spark, path, lines=True)


def trusted_banks(spark: SparkSession, root: str) -> DataFrame:
    """Clean the registry and replace the trusted banks table and dataset."""
    return storage.store(_in(spark, root).banks, "trusted", "banks", parquet=True)


def medallion_load(spark: SparkSession, root: str) -> DataFrame:
    """Run raw, trusted and delivery layers end to end; one row per table."""
    return medallion.run_medallion(spark, root)


def medallion_restart(spark: SparkSession, root: str, stop_after: int = 5) -> DataFrame:
    """Stop a medallion load part way, run it again, and count the tables."""
    return medallion.restart_medallion(spark, root, stop_after=stop_after)


def staging_banks(spark: SparkSession, root: str) -> DataFrame:
    """Typed staging load of the registry, appended to the staging table;
    returns this run's rows."""
    load_id = staging.new_load_id()
    stored = staging.append_staged(staging.stage_banks(_in(spark, root).raw_banks), "stg_bancos", load_id)
    staging.finish_load(spark, load_id)
    return stored.select(*schemas.BANK_COLUMNS)


def staging_employers(spark: SparkSession, root: str) -> DataFrame:
    """Both employer files typed and appended into 24 columns (not stored)."""
    i = _in(spark, root)
    return staging.stage_employers(i.raw_employers, i.extract(extracts.EMPLOYER_RATINGS_ALT)).drop("source")


def staging_complaints(spark: SparkSession, root: str) -> DataFrame:
    """The complaint files typed (not stored)."""
    return staging.stage_complaints(_in(spark, root).raw_complaints)


def enriched_complaints(spark: SparkSession, root: str) -> DataFrame:
    """One row per complaint with bank name, segment and ratings by id (not stored)."""
    i = _in(spark, root)
    return staging.enrich_complaints(
        staging.stage_complaints(i.raw_complaints),
        staging.number_rows(staging.stage_banks(i.raw_banks)),
        staging.number_rows(staging.stage_employers(i.raw_employers, i.extract(extracts.EMPLOYER_RATINGS_ALT))),
    )


def typed_inputs(spark: SparkSession, root: str) -> tuple[DataFrame, DataFrame, DataFrame]:
    """The typed rows of banks, employers and complaints."""
    i = _in(spark, root)
    employers = staging.stage_employers(i.raw_employers, i.extract(extracts.EMPLOYER_RATINGS_ALT))
    return staging.stage_banks(i.raw_banks), employers, staging.stage_complaints(i.raw_complaints)


def staging_load(spark: SparkSession, root: str) -> DataFrame:
    """The typed staging flow: append the three staging tables, read this
    run's rows back, append the enriched complaints; one row per table with
    the rows this run appended. Readers see all four tables of a load once it
    has finished."""
    return staging.run_load(*typed_inputs(spark, root))


def staging_restart(spark: SparkSession, root: str, stop_after: int = 2) -> DataFrame:
    """Rows that readers of the staging tables see after one load, while a
    second is stopped part way, and after its restart."""
    return staging.restart_load(*typed_inputs(spark, root), stop_after=stop_after)


# ---------------------------------------------------------------- approximate, graph, matching

def approx_distinct_institutions_per_quarter(spark: SparkSession, root: str) -> DataFrame:
    """Estimated distinct institutions per quarter (HyperLogLog++)."""
    return reports.approx_institutions_per_quarter(_in(spark, root).complaints)


def approx_index_percentiles(spark: SparkSession, root: str) -> DataFrame:
    """Approximate median, 90th and 99th percentile of the index per quarter."""
    return reports.approx_index_percentiles(_in(spark, root).complaints)


def approx_heavy_hitters(spark: SparkSession, root: str) -> DataFrame:
    """Institutions holding at least 1% of complaint rows, with their share."""
    return reports.heavy_hitters(_in(spark, root).complaints)


def name_entity_resolution(spark: SparkSession, root: str) -> DataFrame:
    """Ids and names referring to one institution, as connected components."""
    i = _in(spark, root)
    return resolution.resolve_entities(i.banks, i.crosswalk, i.complaints, i.extract(extracts.EMPLOYER_RATINGS_ALT))


def employer_bank_match_candidates(spark: SparkSession, root: str) -> DataFrame:
    """Banks whose name holds every distinctive word of an employer's name."""
    i = _in(spark, root)
    return matching.match_candidates(i.employers, i.banks)


def fuzzy_employer_bank_match(spark: SparkSession, root: str) -> DataFrame:
    """Recompute each employer's best registry bank and match percent."""
    i = _in(spark, root)
    return matching.fuzzy_match(i.employers.select("employer_name"), i.banks)


def ingest_raw_employers(spark: SparkSession, root: str) -> DataFrame:
    """Store the main employer scrape unchanged as the raw employers table."""
    return storage.store(_in(spark, root).raw_employers, "raw", "employers", parquet=True)


def ingest_raw_complaints(spark: SparkSession, root: str) -> DataFrame:
    """Store the quarterly complaint rows (placeholder files skipped, ghost
    column dropped) as the raw complaints table."""
    return storage.store(_in(spark, root).raw_complaints, "raw", "complaints", parquet=True)


def restatement_impact(spark: SparkSession, root: str) -> DataFrame:
    """Per institution quarter restated by later files: on-time and late totals."""
    return reports.restatement_impact(_in(spark, root).raw_complaints)


def segment_ratings(spark: SparkSession, root: str) -> DataFrame:
    """Per registry segment: banks, rated banks, mean rating and mean complaint index."""
    return reports.segment_ratings(_in(spark, root).delivery)


# ---------------------------------------------------------------- review and planning

def delivery_release_diff(spark: SparkSession, root: str) -> DataFrame:
    """Banks whose delivery figures the newest complaint file changes, old beside new."""
    i = _in(spark, root)
    complaints = trusted.clean_complaints(i.raw_complaints, keep=(schemas.C_SOURCE,))
    return releases.release_diff(i.banks, complaints, releases.newest_file(i.raw_complaints))


def validate_number_fields(spark: SparkSession, root: str) -> DataFrame:
    """Missing and unreadable values and the range of every number field;
    unreadable values are stored in ``quarantine.number_fields``."""
    i = _in(spark, root)
    return number_fields.validate(
        {
            extracts.COMPLAINT_EXTRACTS: i.raw_complaints,
            extracts.EMPLOYER_RATINGS: i.extract(extracts.EMPLOYER_RATINGS),
            extracts.EMPLOYER_RATINGS_ALT: i.extract(extracts.EMPLOYER_RATINGS_ALT),
        }
    )


def forecast_quarter_totals(spark: SparkSession, root: str) -> DataFrame:
    """Each institution's complaint total of the latest quarter, forecast from earlier ones, beside the actual one."""
    return forecasts.forecast_latest(quarterly_totals_by_institution(spark, root))


def institution_master(spark: SparkSession, root: str) -> DataFrame:
    """One row per real institution: its ids, names, complaints and employee ratings."""
    i = _in(spark, root)
    return institutions.master_records(name_entity_resolution(spark, root), i.crosswalk, i.complaints, i.employers)


def registry_reconciliation(spark: SparkSession, root: str) -> DataFrame:
    """Bank extract against registry responses, id by id."""
    i = _in(spark, root)
    return reconciliation.reconcile(i.banks, reconciliation.official_records(i.extract(extracts.REGISTRY_PAGES)))


def publish_delivery(spark: SparkSession, root: str) -> DataFrame:
    """Replace the published table ``delivery.delivery_bancos``; returns the rows after every join."""
    i = _in(spark, root)
    return publishing.publish_delivery(i.banks, i.employers, i.complaints)


def complaint_panel(spark: SparkSession, root: str) -> DataFrame:
    """One corrected record per institution and quarter, restatements applied."""
    return panel.complaint_panel(_in(spark, root).raw_complaints)


def institution_figures_history(spark: SparkSession, root: str) -> DataFrame:
    """Each institution's complaint figures as they stood after every file."""
    raw = _in(spark, root).raw_complaints
    return panel.figures_history(trusted.clean_complaints(raw, keep=(schemas.C_SOURCE,)), raw)


def bank_scorecard(spark: SparkSession, root: str) -> DataFrame:
    """Every bank's rank within its segment by complaint index and by employee rating."""
    return scorecard.scorecard(_in(spark, root).delivery)
