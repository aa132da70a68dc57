"""Release review, number checks, forecasts, reconciliation and master
records, on small made-up rows with their expected results."""

import datetime as dt

import pytest

from strata import jobs, schemas
from strata.plans import forecasts, institutions, number_fields, reconciliation, releases, trusted

LANDED = {"a.csv": dt.datetime(2021, 5, 1), "b.csv": dt.datetime(2021, 8, 1), "c.csv": dt.datetime(2021, 8, 1)}


def complaints(spark, rows):
    """Raw complaint rows from (file, type, id, name, index, total, quarter)."""
    data = []
    for file, kind, id_, name, index, total, quarter in rows:
        values = dict.fromkeys(schemas.COMPLAINT_COLUMNS)
        values |= {"Ano": "2021", "Trimestre": quarter, "Tipo": kind, "CNPJ_IF": id_, "Instituicao_financeira": name,
                   "Indice": index, "Quantidade_total_de_reclamacoes": total}
        data.append((*values.values(), file, LANDED.get(file)))
    columns = ", ".join(f"{c} string" for c in schemas.COMPLAINT_COLUMNS)
    return spark.createDataFrame(data, f"{columns}, source_file string, file_modified_at timestamp")


def sorted_rows(df):
    return sorted(map(tuple, df.collect()), key=str)


ONE, GROUP = schemas.TYPE_SINGLE, schemas.TYPE_GROUP


def test_release_diff_compares_figures_with_and_without_the_newest_file(spark):
    raw = complaints(spark, [
        ("a.csv", ONE, "1", "ALFA", "10,00", "5", "1º"), ("c.csv", ONE, "1", "ALFA", "20,00", "7", None),  # more complaints, quarter unknown
        ("c.csv", ONE, "2", "BETA", None, None, "2º"),  # first seen in the newest file
        ("a.csv", ONE, "3", "GAMA", "1,00", "1", "1º"), ("b.csv", ONE, "3", "GAMA", "1,00", "1", "2º"),  # not in the newest file
        ("a.csv", ONE, "4", "DELTA", "3,00", "0", "1º"), ("c.csv", ONE, "4", "DELTA", "3,00", "0", "2º"),  # one quarter more
        ("a.csv", GROUP, " ", "EPSILON (conglomerado)", "2,00", "9", "1º"), ("c.csv", GROUP, " ", "EPSILON (conglomerado)", None, "1", "1º"),
        ("c.csv", ONE, "6", "ZETA", None, None, None),  # counts nought quarters where there was nothing
    ])
    banks = spark.createDataFrame(
        [("00000001", "ALFA"), ("00000001", "ALFA"), ("00000002", "BETA"), ("00000003", "GAMA"), ("00000004", "DELTA"),
         (None, "EPSILON - PRUDENCIAL"), ("00000006", "ZETA"), ("00000007", "OMEGA")], "CNPJ string, Nome string")
    assert releases.newest_file(raw) == "c.csv"  # landed with b.csv; the greater name wins
    cleaned = trusted.clean_complaints(raw, keep=(schemas.C_SOURCE,))
    assert sorted_rows(releases.release_diff(banks, cleaned, "c.csv")) == sorted([
        ("00000001", "ALFA", "changed", 5.0, 12.0, 10.0, 15.0, 1, 1),
        ("00000002", "BETA", "added", None, None, None, None, None, 1),
        ("00000004", "DELTA", "changed", 0.0, 0.0, 3.0, 3.0, 1, 2),
        (None, "EPSILON - PRUDENCIAL", "changed", 9.0, 10.0, 2.0, 2.0, 1, 2),
        ("00000006", "ZETA", "added", None, None, None, None, None, 0),
    ], key=str)
    assert releases.newest_file(raw.limit(0)) is None
    assert releases.release_diff(banks, cleaned.limit(0), None).collect() == []


def test_release_diff_reads_complaints_once(spark, sf001):
    plan = jobs.delivery_release_diff(spark, sf001)
    plan.collect()
    text = plan._jdf.queryExecution().executedPlan().toString()
    final = text.split("== Initial Plan ==")[0]
    # The two roll-ups share one exchange over one scan of the complaints.
    assert final.count("complaint_extracts.parquet") == 1 and "ReusedExchange" in final


def test_unreadable_numbers_are_reported_and_kept_aside(spark):
    raw = complaints(spark, [("a.csv", ONE, "1", "ALFA", i, t, "1º") for i, t in
                             [("1.234,5", "10"), (" -2 ", "1.0"), ("n/d", "3,7"), ("n/d", "-"), ("1,2,3", " "), (None, "٣")]])
    got = {r.column_name: tuple(r)[2:] for r in number_fields.validate({"complaint_extracts": raw}).collect()}
    assert got["Indice"] == (6, 1, 3, -2.0, 1234.5)
    assert got["Quantidade_total_de_reclamacoes"] == (6, 2, 1, 3.7, 10.0)
    assert got["Ano"] == (6, 0, 0, 2021.0, 2021.0) and got["Quantidade_de_clientes_SCR"] == (6, 6, 0, None, None)
    assert sorted_rows(spark.table("quarantine.number_fields")) == sorted([
        ("complaint_extracts", "Indice", "n/d", 2), ("complaint_extracts", "Indice", "1,2,3", 1),
        ("complaint_extracts", "Quantidade_total_de_reclamacoes", "٣", 1)], key=str)


def test_forecasts_see_no_figure_of_their_quarter(spark, sf01):
    totals = jobs.quarterly_totals_by_institution(spark, sf01)
    found = {r.CNPJ: r for r in forecasts.forecast_latest(totals).collect()}
    median = lambda values: sorted(values)[len(found) // 2]
    assert len(found) >= 100 and all(r.forecast >= 0 for r in found.values())
    assert median(abs(r.forecast - r.actual) for r in found.values()) < 0.9 * median(abs(r.previous - r.actual) for r in found.values())
    year, quarter = next(iter(found.values()))[1:3]
    latest = (totals.Ano == year) & (totals.Trimestre == quarter)
    changed = totals.withColumn("total", forecasts.F.when(latest, totals.total * 100 + 7).otherwise(totals.total))
    again = {r.CNPJ: r for r in forecasts.forecast_latest(changed).collect()}
    assert {k: r.forecast for k, r in again.items()} == {k: r.forecast for k, r in found.items()}
    assert all(r.actual == found[k].actual * 100 + 7 for k, r in again.items())


def test_forecast_rows_of_few_quarters(spark):
    rows = [("1", "2020", "4º", 8.0), ("1", "2021", "1º", 9.0), ("2", "2021", "1º", 5.0), ("3", "2020", "4º", 3.0), ("4", "2020", "4º", None), ("4", "2021", "1º", 2.0),
            ("1", None, "1º", 99.0), ("1", "2022", None, 99.0)]
    df = spark.createDataFrame(rows, "CNPJ string, Ano string, Trimestre string, total double")
    assert sorted_rows(forecasts.forecast_latest(df)) == [("1", "2021", "1º", 9.0, 8.0, 8.0)]  # without examples, the mean level
    assert forecasts.forecast_latest(df.limit(0)).collect() == []
    lone = df.where("Ano = '2021' or CNPJ = '3'")  # nobody in the latest quarter has an earlier one
    assert forecasts.forecast_latest(lone).collect() == []


def test_reconciliation_by_id(spark):
    banks = spark.createDataFrame(
        [("1", "S1", "ALFA - PRUDENCIAL"), ("1", "S2", "other"), ("1", "S2", "other"), ("2", "S1", "beta"), ("3", "S1", "GAMA"), (None, "S1", "DELTA"), ("5", "S5", "E")],
        "CNPJ string, Segmento string, Nome string")
    official = spark.createDataFrame([("1", "\tALFA ", "S2"), ("2", "BETA", None), ("4", "DELTA", "S1"), ("5", "E", "S5")], "CNPJ string, official_name string, official_segment string")
    assert sorted_rows(reconciliation.reconcile(banks, official)) == [
        ("1", "both", 3, "\tALFA ", "S2", True, True),
        ("2", "both", 1, "BETA", None, False, False),
        ("3", "extract_only", 1, None, None, None, None),
        ("4", "registry_only", 0, "DELTA", "S1", None, None),
        ("5", "both", 1, "E", "S5", True, True),
    ]


def test_master_records_count_each_row_once(spark):
    nodes = spark.createDataFrame(
        [("id:00000001", "id:00000001"), ("id:00000009", "id:00000001"), ("name:ALFA", "id:00000001"), ("name:BETA", "name:BETA")], "node string, component string")
    crosswalk = spark.createDataFrame([("9", "ALFA S.A."), ("00000009", "ALFA"), ("7", "UNKNOWN")], "CNPJ string, Nome_DePara string")
    raw = complaints(spark, [
        ("a.csv", ONE, "1", "BETA", None, "5", "1º"),  # the id decides, though the name is another institution's
        ("a.csv", ONE, "8", "BETA", None, "x", "1º"), ("a.csv", ONE, "8", "BETA", None, "x", "1º"),  # unknown id, so the name decides
        ("a.csv", GROUP, None, "ALFA (conglomerado)", None, "2", "1º"), ("a.csv", "?", "7", "nobody", None, "100", "1º"),
    ])
    employers = spark.createDataFrame([(" ALFA", "3.5"), ("ALFA", "4.0"), ("ALFA", None), ("BETA", "n/d"), (None, "5.0"), ("nobody", "1.0")], "Nome string, Geral string")
    got = sorted_rows(institutions.master_records(nodes, crosswalk, trusted.clean_complaints(raw), employers))
    assert got == [("id:00000001", "ALFA", 2, 1, 2, 7.0, 3, 3.75), ("name:BETA", None, 0, 1, 2, None, 1, None)]


@pytest.mark.parametrize("name", ["delivery_release_diff", "registry_reconciliation"])
def test_no_python_in_plans(spark, sf001, name):
    plan = getattr(jobs, name)(spark, sf001)._jdf.queryExecution().executedPlan().toString()
    assert not any(node in plan for node in ("Python", "CartesianProduct", "BroadcastNestedLoopJoin"))
