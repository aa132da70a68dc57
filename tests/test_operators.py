"""Operators on rows made up for each test."""

import os

import pytest
from pyspark.sql import functions as F

from strata.operators import aggregates, frames, quality


def test_split_require_search_and_keys(spark):
    df = spark.createDataFrame(
        [("Banco/financeira", "1", "Cooperativa X Ltda"), ("Conglomerado", "", "BANCO Y"), ("outro", None, None), ("Banco/financeira", "1", "cooperativa z ltda")],
        "t string, k string, n string",
    )
    parts = frames.split_by(df, "t", ["Banco/financeira", "Conglomerado"])
    assert parts["Banco/financeira"].count() == 2 and parts["Conglomerado"].count() == 1
    assert frames.require(df, ["k"]).count() == 3
    assert frames.require(df, ["k"], non_empty=True).count() == 2
    assert frames.search(df, "n", "COOPERATIVA .* LTDA$").count() == 0
    assert frames.search(df, "n", "COOPERATIVA .* LTDA$", case=False).count() == 2
    assert sorted(r[0] for r in frames.key_set(df, "k", minus=[""]).collect()) == ["1"]
    assert aggregates.distinct_of(df, ["t", "k"]).count() == 3
    assert df.agg(aggregates.distinct_count("k")).first()[0] == 2


def test_counts_and_group_counts(spark):
    df = spark.createDataFrame([("2021", "1º"), ("2021", "1º"), (None, "2º"), ("2020", None)], "a string, q string")
    rows = [tuple(r) for r in aggregates.group_counts(df, ["a", "q"]).collect()]
    assert rows == [(None, "2º", 1), ("2020", None, 1), ("2021", "1º", 2)]
    counts = aggregates.count_where(df, {"y2021": F.col("a") == "2021", "no_q": F.col("q").isNull()}).first()
    assert (counts["y2021"], counts["no_q"]) == (2, 1)


def test_last_per_key(spark):
    df = spark.createDataFrame([("1", 1, 0, "a"), ("1", 2, 5, "b"), ("1", 2, 1, "c"), ("2", 1, 0, "d")], "k string, p long, pos int, v string")
    out = {r["k"]: r["v"] for r in aggregates.last_per_key(df, "k", ["p", "pos"], ["v"]).collect()}
    assert out == {"1": "b", "2": "d"}


def test_null_profile_counts_arrays_as_values(spark):
    df = spark.createDataFrame([(None, []), ("", None), ("-", ["x"])], "s string, a array<string>")
    got = {r["column_name"]: (r["null_count"], r["row_count"]) for r in quality.null_profile(df, "t").collect()}
    assert got == {"s": (1, 3), "a": (1, 3)}


def test_key_coverage_and_match_rate(spark):
    a = spark.createDataFrame([("1",), ("2",), ("2",), (None,)], "k string")
    b = spark.createDataFrame([("2",), ("3",)], "k string")
    row = quality.key_coverage(a, b).first()
    assert tuple(row) == (2, 2, 1)
    joined = spark.createDataFrame([("x", "1"), ("y", None)], "e string, cnpj string")
    rate = quality.match_rate(joined, F.col("cnpj").isNotNull()).first()
    assert (rate["joined_rows"], rate["matched_rows"], rate["match_rate"]) == (2, 1, 0.5)


def test_shape_and_probe(spark):
    df = spark.createDataFrame([("1", "BANCO ÇUÇU"), ("2", "Crédito")], "id string, name string")
    shape = quality.shape({"t": df}).first()
    assert (shape["row_count"], shape["column_count"], list(shape["column_names"])) == (2, 2, ["id", "name"])
    probe = sorted(tuple(r) for r in quality.probe_names({"s": (df, "id", "name")}, ["çu", "BANCO"]).collect())
    assert probe == [("BANCO", "s", "1", "BANCO ÇUÇU"), ("çu", "s", "1", "BANCO ÇUÇU")]


def test_layer_views_answer_sql(spark, sf001):
    from strata.plans.views import register_views

    names = register_views(spark, sf001, prefix="v_")
    assert "v_delivery_banks" in names
    n_banks = spark.sql("SELECT count(*) FROM v_trusted_banks").first()[0]
    assert n_banks == spark.read.parquet(f"{sf001}/bank_registry.parquet").count()
    top = spark.sql(
        "SELECT Segmento, count(*) AS n FROM v_delivery_banks GROUP BY Segmento ORDER BY n DESC LIMIT 1"
    ).first()
    assert top["n"] > 0


def test_common_keys_are_distinct(spark):
    a = spark.createDataFrame([("1",), ("1",), ("2",), (None,)], "id string")
    b = spark.createDataFrame([("1",), ("1",), ("3",), (None,)], "key string")
    assert [tuple(r) for r in frames.common_keys(a, b, "id", "key").collect()] == [("1",)]
