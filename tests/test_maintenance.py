"""Clean-up of replaced tables and compaction of streamed ones."""

import os
import uuid

import pytest
from strata.plans import maintenance
from strata.streaming import changelog


def rows(spark, table):
    return sorted(map(tuple, changelog.current(spark, table, ["k"]).collect()))


def test_compacted_table_reads_one_snapshot_and_goes_on(spark, tmp_path):
    table = str(tmp_path / "table")
    write = lambda batch, *pairs: changelog.write_batch(spark.createDataFrame(pairs, "k long, v string"), table, batch)
    for batch in range(12):
        write(batch, (batch % 5, f"v{batch}"), (100 + batch, "once"))
    before = rows(spark, table)
    assert changelog.compact(spark, table, ["k"]) == 11 == changelog.compact(spark, table, ["k"])
    assert rows(spark, table) == before and changelog.parts(spark, table) == (11, [])
    write(11, (1, "v11"), (111, "once"))  # replayed after the compaction
    assert rows(spark, table) == before
    write(12, (1, "new"))
    after = sorted([r for r in before if r[0] != 1] + [(1, "new")])
    assert rows(spark, table) == after
    maintenance.clean_up(spark, 0, table)
    assert rows(spark, table) == after
    assert changelog.compact(spark, table, ["k"]) == 12 and changelog.parts(spark, table) == (12, [])
    maintenance.clean_up(spark, 0, table)
    assert rows(spark, table) == after
    assert maintenance.unused_files(spark, changelog.current(spark, table, ["k"]), table) == 0


def test_a_stopped_compaction_changes_nothing(spark, tmp_path):
    table = str(tmp_path / "table")
    for batch in range(3):
        changelog.write_batch(spark.createDataFrame([(1, str(batch))], "k long, v string"), table, batch)
    # A snapshot without its mark of success, holding only part of its rows.
    spark.createDataFrame([(9, "partial")], "k long, v string").write.parquet(changelog.snapshot_path(table, 2))
    os.unlink(f"{changelog.snapshot_path(table, 2)}/_SUCCESS")
    assert rows(spark, table) == [(1, "2")]
    changelog.compact(spark, table, ["k"])
    assert rows(spark, table) == [(1, "2")]


def test_changed_rows_count_repeats_and_nulls(spark):
    df = lambda *data: maintenance.fingerprint(spark.createDataFrame(data, "a string, b string"))
    one = df(("x", None), ("x", None), ("y", "z"))
    assert maintenance.changed_rows(one, one) == 0
    assert maintenance.changed_rows(one, df(("x", None), (None, "x"), ("y", "z"))) == 2
