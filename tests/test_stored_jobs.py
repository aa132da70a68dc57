"""Jobs that store tables: stored rows against SQL statements, reruns and
restarts."""

import pytest

from strata import jobs
from strata.plans import medallion, raw, sql_common
from tests.compare import assert_same


def test_ingest_raw_banks_keeps_values_and_replaces(spark, odd):
    assert_same(jobs.ingest_raw_banks(spark, odd), odd, raw.INGEST_RAW_BANKS_SQL)
    again = jobs.ingest_raw_banks(spark, odd)
    assert again.count() == spark.read.parquet(f"{odd}/bank_registry.parquet").count()


def test_build_crosswalk_round_trips_through_json(spark, odd):
    assert_same(jobs.build_crosswalk(spark, odd), odd, sql_common.CROSSWALK_SQL)


def test_trusted_banks_stored(spark, odd):
    assert_same(jobs.trusted_banks(spark, odd), odd, sql_common.TRUSTED_BANKS_SQL)


def test_enriched_complaints_keep_row_count(spark, odd):
    enriched = jobs.enriched_complaints(spark, odd)
    assert enriched.count() == jobs.staging_complaints(spark, odd).count()
    assert len(enriched.columns) == 21


def test_medallion_load_and_rerun(spark, odd):
    assert_same(jobs.medallion_load(spark, odd), odd, medallion.MEDALLION_COUNTS_SQL)
    assert_same(jobs.medallion_load(spark, odd), odd, medallion.MEDALLION_COUNTS_SQL)


def test_medallion_restart_after_each_write(spark, sf001):
    clean = {r["table_name"] + r["layer"]: r["row_count"] for r in medallion.run_medallion(spark, sf001).collect()}
    delivered = spark.table("delivery.banks").orderBy("CNPJ", "Nome").collect()
    for stop in (0, 3, 7):
        out = medallion.restart_medallion(spark, sf001, stop_after=stop)
        assert {r["table_name"] + r["layer"]: r["row_count"] for r in out.collect()} == clean
        assert spark.table("delivery.banks").orderBy("CNPJ", "Nome").collect() == delivered


def test_stopped_write_leaves_no_visible_partial_rows(spark, sf001):
    medallion.run_medallion(spark, sf001)
    tables = [f"{layer}.{name}" for layer, name in medallion.TABLE_ORDER]
    before = {t: spark.table(t).count() for t in tables}
    try:
        medallion.run_medallion(spark, sf001, stop_after=6)
    except medallion.StopRequested:
        pass
    # Old and new rows are the same here, so every table still holds them all.
    assert {t: spark.table(t).count() for t in tables} == before
    assert min(before.values()) > 0
