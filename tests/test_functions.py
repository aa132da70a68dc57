"""Column functions and operators on small rows made up for each test,
including the edge cases the pipelines settle."""

from decimal import Decimal

import pytest
from pyspark.sql import functions as F

from strata import schemas
from strata.functions import (
    bank_name_key,
    blank_to,
    fill_missing,
    group_name_key,
    is_broken,
    is_present,
    pad_key,
    parse_number,
    prefer,
    replace_when,
    strip,
    to_number,
)
from strata.operators import aggregates, frames, joins
from strata.plans import delivery, trusted


def one_col(spark, values, name="x"):
    return spark.createDataFrame([(v,) for v in values], f"{name} string")


def col_values(df, expr):
    return [r[0] for r in df.select(expr).collect()]


def test_pad_key_keeps_long_ids_and_nulls_blanks(spark):
    df = one_col(spark, ["42", "123456789", " 7 ", "", "   ", None, "00000042", " 42\t"])
    assert col_values(df, pad_key("x")) == ["00000042", "123456789", "00000007", None, None, None, "00000042", "00000042"]
    assert col_values(df, pad_key("x", overflow="left"))[1] == "12345678"
    assert col_values(df, pad_key("x", overflow="right"))[1] == "23456789"


def test_pad_key_is_idempotent(spark):
    df = one_col(spark, ["1", "12345678", "123456789", None])
    once = col_values(df, pad_key("x"))
    twice = col_values(df.select(pad_key("x").alias("x")), pad_key("x"))
    assert once == twice


def test_strip_removes_unicode_white_space(spark):
    df = one_col(spark, ["\tBANCO ", " a b　", " ", None, "​x"])
    # U+200B (zero width space) is not white space and stays.
    assert col_values(df, strip("x")) == ["BANCO", "a b", "", None, "​x"]


def test_blank_and_presence_flags(spark):
    df = one_col(spark, [None, "", " ", "\t", "12,3", "n/d"])
    assert col_values(df, blank_to("x", "NAO_SE_APLICA")) == ["NAO_SE_APLICA"] * 4 + ["12,3", "n/d"]
    assert col_values(df, is_present("x")) == [False, False, False, False, True, True]


def test_parse_locale_numbers_exactly(spark):
    df = one_col(spark, ["54,79", "1.234,56", "1.234", " 3 ", "", None, "abc", "NaN", "1d", "1,2,3", "--", "12.5"])
    assert col_values(df, parse_number("x")) == [
        Decimal("54.79"), Decimal("1234.56"), Decimal("1234.00"), Decimal("3.00"),
        None, None, None, None, None, None, None, None,
    ]


def test_parse_number_takes_its_marks(spark):
    df = one_col(spark, ["1.234,56", "1,234.56", "7.5", "7,5"])
    assert col_values(df, parse_number("x")) == [Decimal("1234.56"), None, None, Decimal("7.50")]
    assert col_values(df, parse_number("x", decimal=".", group=",")) == [None, Decimal("1234.56"), Decimal("7.50"), None]


def test_parse_number_can_fail_on_junk(spark):
    df = one_col(spark, ["1,5", "abc"])
    with pytest.raises(Exception):
        df.select(parse_number("x", on_error="fail")).collect()
    ok = one_col(spark, ["1,5", "", None])
    assert col_values(ok, parse_number("x", on_error="fail")) == [Decimal("1.50"), None, None]


def test_to_number_rejects_nan_and_suffixes(spark):
    df = one_col(spark, ["3.8", "4", "NaN", "1d", "1990.0", " 77.0 ", None])
    assert col_values(df, to_number("x", "double")) == [3.8, 4.0, None, None, 1990.0, 77.0, None]
    assert col_values(df, to_number("x", "long")) == [None, 4, None, None, None, None, None]


def test_format_then_parse_round_trips(spark):
    from hypothesis import given, settings
    from hypothesis import strategies as st

    @settings(max_examples=30, deadline=None)
    @given(st.lists(st.integers(min_value=0, max_value=10**9), min_size=1, max_size=20))
    def check(cents):
        texts = [f"{c // 100:,}".replace(",", ".") + f",{c % 100:02d}" for c in cents]
        got = col_values(one_col(spark, texts), parse_number("x"))
        assert got == [Decimal(c) / 100 for c in cents]

    check()


def test_broken_text_and_replacement(spark):
    df = spark.createDataFrame(
        [("A�B", "AOB"), ("A�B", None), ("ok", "other"), (None, "x")], "n string, r string"
    )
    flagged = df.withColumn("f", is_broken("n"))
    assert col_values(flagged, "f") == [True, True, False, False]
    assert col_values(flagged, replace_when("n", "f", "r")) == ["AOB", "A�B", "ok", None]


def test_fill_missing_keeps_empty_strings(spark):
    df = one_col(spark, [None, "", "-", "S1"])
    assert col_values(df, fill_missing("x")) == ["NAO_INFORMADO", "", "-", "S1"]


def test_name_keys(spark):
    df = one_col(spark, ["BANCO X - PRUDENCIAL", " BANCO - PRUDENCIAL Y - PRUDENCIAL ", None])
    assert col_values(df, bank_name_key("x")) == ["BANCO X", "BANCO Y", None]
    g = one_col(spark, ["BANCO X (conglomerado)", "BANCO X  (conglomerado)", "BANCO X (CONGLOMERADO)", "BANCO X (conglomerado) "])
    assert col_values(g, group_name_key("x")) == ["BANCO X", "BANCO X", "BANCO X (CONGLOMERADO)", "BANCO X"]


def test_prefer_is_per_column(spark):
    df = spark.createDataFrame([(5.0, None, 9.0, 2.5)], "t double, i double, gt double, gi double")
    row = df.select(prefer("t", "gt"), prefer("i", "gi")).first()
    assert tuple(row) == (5.0, 2.5)


def test_denylist_keeps_null_names(spark):
    df = one_col(spark, ["Apex Group", None, "Banco Bom", "J.P. Morgan", "Votorantim"], "employer_name")
    kept = frames.exclude_values(df, "employer_name", schemas.EMPLOYER_DENYLIST)
    assert sorted(col_values(kept, "employer_name"), key=str) == sorted([None, "Banco Bom"], key=str)


def test_ghost_and_header_repairs(spark):
    df = spark.createDataFrame([("a", "b", None, None)], "a string, `b\u0096c` string, _c2 string, `Unnamed: 3` string")
    fixed = frames.drop_ghost_columns(frames.repair_headers(df, schemas.HEADER_REPAIRS))
    assert fixed.columns == ["a", "b-c"]


def test_union_aligned_fills_and_keeps_duplicates(spark):
    a = spark.createDataFrame([("1", "x"), ("1", "x")], "k string, a string")
    b = spark.createDataFrame([("2", "y")], "k string, b string")
    out = frames.union_aligned([a, b], ["k", "a", "b"], source_col="src").orderBy("src", "k").collect()
    assert [tuple(r) for r in out] == [("1", "x", None, 0), ("1", "x", None, 0), ("2", None, "y", 1)]


def test_lookup_keeps_row_count_and_last_row(spark):
    facts = spark.createDataFrame([("1",), ("1",), (None,), ("3",)], "k string")
    dim = spark.createDataFrame([("1", "old", 1), ("1", "new", 2), (None, "null", 3)], "k string, v string, o int")
    out = joins.lookup(facts, dim, "k", {"v": "value"}, order_by=[F.col("o")], defaults={"value": "none"})
    got = sorted((r["k"] or "", r["value"]) for r in out.collect())
    assert got == [("", "none"), ("1", "new"), ("1", "new"), ("3", "none")]


def test_name_join_multiplies_and_nulls_never_match(spark):
    left = spark.createDataFrame([("A",), (None,)], "n string")
    right = spark.createDataFrame([("A", 1), ("A", 2), (None, 3)], "n string, r int")
    out = joins.join_on_name(left, right, F.col("n"), F.col("n"), ["r"])
    assert sorted((r["n"] or "", r["r"]) for r in out.collect()) == [("", None), ("A", 1), ("A", 2)]


def test_sum_of_nulls_is_null_and_quarter_rows_count_rows(spark):
    df = spark.createDataFrame(
        [("1", None, None, "1º"), ("1", None, None, "1º"), ("2", "5", Decimal("2.00"), None)],
        "k string, total string, idx decimal(18,2), q string",
    )
    out = {r["k"]: r for r in aggregates.summarize(df, "k", "total", "idx", "q").collect()}
    assert out["1"]["total_reclamacoes"] is None and out["1"]["trimestres_com_reclamacao"] == 2
    assert out["2"]["total_reclamacoes"] == 5.0 and out["2"]["indice_medio"] == 2.0


def _complaint(spark, rows):
    cols = list(schemas.COMPLAINT_COLUMNS) + ["source_file"]
    full = [tuple(r.get(c) for c in cols) for r in rows]
    return spark.createDataFrame(full, ", ".join(f"`{c}` string" for c in cols))


def test_fallback_takes_group_metrics_per_column(spark):
    # Made-up bank with its own total but no index, and its banking group.
    banks = spark.createDataFrame([("00000042", "S1", "BANCO X - PRUDENCIAL")], "CNPJ string, Segmento string, Nome string")
    employers = spark.createDataFrame([], ", ".join(f"`{c}` string" for c in schemas.EMPLOYER_COLUMNS))
    raw = _complaint(spark, [
        {"Ano": "2021", "Trimestre": "1º", "Tipo": "Banco/financeira", "CNPJ_IF": "42", "Indice": " ", "Quantidade_total_de_reclamacoes": "5"},
        {"Ano": "2021", "Trimestre": "1º", "Tipo": "Conglomerado", "CNPJ_IF": " ", "Instituicao_financeira": "BANCO X (conglomerado)", "Indice": "2,50", "Quantidade_total_de_reclamacoes": "9"},
    ])
    out = delivery.deliver_banks(banks, employers, trusted.clean_complaints(raw)).first()
    assert out["total_reclamacoes"] == 5.0 and out["indice_medio"] == 2.5 and out["trimestres_com_reclamacao"] == 1
    assert delivery.deliver_banks(banks, employers, trusted.clean_complaints(raw)).columns == list(schemas.DELIVERY_COLUMNS)


def test_unpadded_complaint_id_joins_padded_bank_id(spark):
    banks = spark.createDataFrame([("00000042", "S1", "B")], "CNPJ string, Segmento string, Nome string")
    employers = spark.createDataFrame([], ", ".join(f"`{c}` string" for c in schemas.EMPLOYER_COLUMNS))
    raw = _complaint(spark, [{"Ano": "2021", "Trimestre": "1º", "Tipo": "Banco/financeira", "CNPJ_IF": "42", "Quantidade_total_de_reclamacoes": "3"}])
    assert delivery.deliver_banks(banks, employers, trusted.clean_complaints(raw)).first()["total_reclamacoes"] == 3.0
    unpadded = trusted.clean_complaints(raw, pad_id=False)
    assert delivery.deliver_banks(banks, employers, unpadded).first()["total_reclamacoes"] is None


def test_null_and_zero_ids_never_meet(spark):
    # A bank with a null id and one with id 0 must not pick up id-less rows.
    raw = spark.createDataFrame([("S1", None, "A�"), ("S1", "0", "B")], "Segmento string, CNPJ string, Nome string")
    crosswalk = spark.createDataFrame([("00000000", "ZERO")], "CNPJ string, Nome_DePara string")
    out = sorted((tuple(r) for r in trusted.clean_banks(raw, crosswalk).collect()), key=str)
    assert out == sorted([("00000000", "S1", "B"), (None, "S1", "A�")], key=str)
