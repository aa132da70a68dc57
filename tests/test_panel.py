"""Corrected quarters, figures over time and ranks, on small made-up rows."""

import numpy as np

from strata import schemas
from strata.operators.ranks import ranks
from strata.plans import panel, scorecard, trusted
from tests.test_reviews import GROUP, LANDED, ONE, complaints, sorted_rows


def counted(raw, rows):
    """Raw complaints with the three parts of each total, from (procedentes, outras, nao_reguladas) by file and total."""
    spark = raw.sparkSession
    parts = spark.createDataFrame(rows, "f string, t string, p string, o string, n string")
    joined = raw.join(parts, (raw.source_file == parts.f) & raw.Quantidade_total_de_reclamacoes.eqNullSafe(parts.t))
    names = list(panel.PARTS.values())
    return joined.withColumns(dict(zip(names, (joined.p, joined.o, joined.n)))).select(raw.columns)


def test_newest_file_restates_a_quarter_and_missing_counts_are_rebuilt(spark):
    raw = complaints(spark, [
        ("a.csv", ONE, "1", "ALFA", None, "100", "1º"),  # restated below
        ("b.csv", ONE, " 1", "ALFA", None, "9", "1º"), ("b.csv", ONE, " 1", "ALFA", None, "9", "1º"),  # equal rows count once
        ("b.csv", ONE, "00000001", "ALFA", None, None, "1º"),
        ("b.csv", ONE, "2", "BETA", None, "5", "1º"), ("c.csv", ONE, "3", "GAMA", None, "6", "1º"), ("c.csv", ONE, "4", "DELTA", None, "7", "1º"),
        ("a.csv", GROUP, "1", "ALFA", None, "100", "1º"), ("a.csv", ONE, " ", "?", None, "100", "1º"), ("a.csv", ONE, "1", "ALFA", None, "100", None),
    ])
    raw = counted(raw, [("a.csv", "100", "1", "1", "98"), ("b.csv", "9", "2", None, "3"), ("b.csv", None, "1", "1", "1"),
                        ("b.csv", "5", "4", "4", None), ("c.csv", "6", "1", "1", "1"), ("c.csv", "7", None, "x", "1")])
    assert sorted_rows(panel.complaint_panel(raw)) == [
        ("00000001", "2021", "1º", "b.csv", 2, 2, 3, 5, 4, 12, 0),
        ("00000002", "2021", "1º", "b.csv", 1, 1, 4, 4, None, 5, 0),  # the missing part would be negative
        ("00000003", "2021", "1º", "c.csv", 1, 1, 1, 1, 1, 6, 1),  # parts that don't add up
        ("00000004", "2021", "1º", "c.csv", 1, 1, None, None, 1, 7, 0),  # two are missing
    ]


def test_history_ends_with_todays_figures(spark):
    raw = complaints(spark, [
        ("a.csv", ONE, "1", "ALFA", "10,00", None, "1º"), ("c.csv", ONE, "1", "ALFA", None, "4", None), ("b.csv", ONE, "1", "ALFA", "20,00", "3", "2º"),
        ("b.csv", ONE, "2", "BETA", None, None, "1º"), ("a.csv", GROUP, "1", "ALFA", "1,00", "9", "1º"), ("a.csv", ONE, None, "?", "1,00", "9", "1º"),
    ])
    got = panel.figures_history(trusted.clean_complaints(raw, keep=(schemas.C_SOURCE,)), raw)
    a, b = LANDED["a.csv"], LANDED["b.csv"]  # b.csv and c.csv landed together and follow by name
    assert sorted_rows(got) == [
        ("00000001", "a.csv", a, b, None, 10.0, 1), ("00000001", "b.csv", b, b, 3.0, 15.0, 2), ("00000001", "c.csv", b, None, 7.0, 15.0, 2),
        ("00000002", "b.csv", b, None, None, None, 1),
    ]


def test_ranks_of_a_large_group_over_many_tasks(spark):
    rng = np.random.default_rng(4)
    rows = [("large", int(v)) for v in rng.integers(0, 700, 3000)] + [("small", 5), ("small", 5), ("small", 9), ("small", None), (None, 1)]
    for descending in (False, True):
        got = {(r.group, r.value): (r.rank, r.peers) for r in ranks(spark.createDataFrame(rows, "g string, v long"), "g", "v", descending).collect()}
        for group in ("large", "small", None):
            values = [v for g, v in rows if g == group and v is not None]
            for v in set(values):
                ahead = sum(w > v if descending else w < v for w in values)
                assert got.pop((group, v)) == (ahead + 1, len(values))
        assert not got


def test_scorecard_ranks_once_per_bank(spark):
    columns = "CNPJ string, Segmento string, Nome string, Geral string, total_reclamacoes double, indice_medio double"
    rows = [("1", "S1", "A", "4.0", 5.0, 2.0), ("1", "S1", "A", "3.0", 5.0, 2.0), ("1", "S1", "A", "n/d", 5.0, 2.0), ("2", "S1", "B", "3.5", None, 1.00000001),
            ("3", "S1", "C", None, None, 1.0), ("4", "S1", "D", "1", None, None), ("5", "-", "E", None, None, None), (None, "S1", "F", "5.0", 9.0, 0.1)]
    assert sorted_rows(scorecard.scorecard(spark.createDataFrame(rows, columns))) == [
        ("1", "S1", "A", 5.0, 2.0, 3.5, 3, 3, 1, 3), ("2", "S1", "B", None, 1.00000001, 3.5, 1, 3, 1, 3), ("3", "S1", "C", None, 1.0, None, 1, 3, None, 3),
        ("4", "S1", "D", None, None, 1.0, None, 3, 3, 3), ("5", "-", "E", None, None, None, None, 0, None, 0),
    ]


def test_panel_holds_no_rows_of_a_whole_input_part(spark):
    rows = [("a.csv", ONE, str(i), "ALFA", None, "9", "1º") for i in range(40)] * 2
    raw = complaints(spark, rows).repartition(3)
    got = panel.complaint_panel(raw)
    assert {(r.file_count, r.row_count, r.total) for r in got.collect()} == {(1, 1, 9)}
    plan = got._jdf.queryExecution().optimizedPlan().toString()
    distinct = plan[plan.rindex("Aggregate ["):].splitlines()[1]
    assert "RepartitionByExpression" in distinct and distinct.rstrip().endswith(f", {3 * panel.TASKS_PER_PART}")
