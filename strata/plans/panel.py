"""Institution quarters corrected for analysis, and figures as they once stood.

Later files restate earlier quarters. The panel keeps the last word on every
quarter; the history keeps what was known after every file.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from strata import schemas
from strata.functions.numbers import PLAIN_INTEGER, count_value
from strata.functions.text import pad_key
from strata.plans.delivery import single_rows
from strata.plans.sql_common import TRUSTED_COMPLAINTS_SQL, count_value_sql, pad8_sql, with_ctes

PARTS = {
    "procedentes": "Quantidade_de_reclamacoes_reguladas_procedentes",
    "outras": "Quantidade_de_reclamacoes_reguladas_outras",
    "nao_reguladas": "Quantidade_de_reclamacoes_nao_reguladas",
}
TASKS_PER_PART = 16
QUARTER = ("CNPJ", schemas.C_YEAR, schemas.C_QUARTER)


def _whole(c: str) -> Column:
    return F.when(F.col(c).rlike(PLAIN_INTEGER), F.col(c).try_cast("long"))


def complaint_panel(raw: DataFrame) -> DataFrame:
    """One corrected record per institution and quarter.

    The newest file that holds a quarter restates it, so only its rows count,
    equal rows once. One missing count of a row is rebuilt from the others,
    unless it would be negative. Sums are null if a row still lacks the value.

    Rows are added up per file first; picking the newest file is then an
    aggregate too, so an institution with many rows burdens no single task.
    """
    known = single_rows(raw.withColumn("CNPJ", pad_key(schemas.C_ID))).where(F.col("CNPJ").isNotNull() & F.col(schemas.C_QUARTER).isNotNull())
    # Each part of the input is dealt out to many tasks, so that none holds more distinct rows as the input grows.
    tasks = TASKS_PER_PART * max(1, raw.rdd.getNumPartitions())
    rows = known.repartition(tasks, *[F.col(f"`{c}`") for c in known.columns]).distinct().select(*QUARTER, schemas.C_SOURCE, schemas.C_LANDED, *[_whole(c).alias(n) for n, c in PARTS.items()], _whole(schemas.C_TOTAL).alias("total"))
    values = [*PARTS, "total"]
    missing = sum((F.col(v).isNull().cast("int") for v in values), F.lit(0))
    parts = sum((F.coalesce(v, F.lit(0)) for v in PARTS), F.lit(0))
    rebuilt = {p: F.col("total") - parts for p in PARTS} | {"total": parts}
    fixed = [F.when(F.col(v).isNull() & (missing == 1) & (rebuilt[v] >= 0), rebuilt[v]).otherwise(F.col(v)).alias(v) for v in values]
    conflict = (missing == 0) & (parts != F.col("total"))
    rows = rows.select(*QUARTER, schemas.C_SOURCE, schemas.C_LANDED, *fixed, conflict.alias("conflict"))
    per_file = rows.groupBy(*QUARTER, schemas.C_SOURCE).agg(
        F.max(schemas.C_LANDED).alias("landed"),
        F.count(F.lit(1)).alias("row_count"),
        *[F.when(F.count(v) == F.count(F.lit(1)), F.sum(v)).alias(v) for v in values],
        F.count_if("conflict").alias("conflicts"),
    )
    newest = F.max_by(F.struct(schemas.C_SOURCE, "row_count", *values, "conflicts"), F.struct("landed", schemas.C_SOURCE))
    panel = per_file.groupBy(*QUARTER).agg(F.count(F.lit(1)).alias("file_count"), newest.alias("last"))
    return panel.select(*QUARTER, f"last.{schemas.C_SOURCE}", "file_count", "last.row_count", *[f"last.{v}" for v in values], "last.conflicts")


def figures_history(complaints: DataFrame, raw: DataFrame) -> DataFrame:
    """Each institution's figures after every file with rows of it, and the
    time they were valid; the row without an end holds today's figures.

    ``complaints`` are trusted complaints with their ``source_file``. They are
    rolled up per institution and file; the running sums then pass over as
    many rows as there are files.
    """
    files = raw.groupBy(schemas.C_SOURCE).agg(F.max(schemas.C_LANDED).alias("valid_from"))
    known = single_rows(complaints).where(F.col(schemas.C_ID) != schemas.NOT_APPLICABLE)
    per_file = known.groupBy(F.col(schemas.C_ID).alias("CNPJ"), schemas.C_SOURCE).agg(
        F.sum(count_value(schemas.C_TOTAL)).alias("total"), F.sum(schemas.C_INDEX).alias("index_sum"),
        F.count(schemas.C_INDEX).alias("index_n"), F.count(schemas.C_QUARTER).alias("quarters"),
    ).join(files, schemas.C_SOURCE)
    order = Window.partitionBy("CNPJ").orderBy("valid_from", schemas.C_SOURCE)
    so_far = lambda c: F.sum(c).over(order.rowsBetween(Window.unboundedPreceding, 0))
    return per_file.select(
        "CNPJ", schemas.C_SOURCE, "valid_from", F.lead("valid_from").over(order).alias("valid_to"),
        so_far("total").alias("total_reclamacoes"),
        (so_far("index_sum").cast("double") / F.nullif(so_far("index_n"), F.lit(0))).alias("indice_medio"),
        so_far("quarters").alias("trimestres_com_reclamacao"),
    )


_REAL = f"NOT contains(source_file, '{schemas.PLACEHOLDER_MARKER}')"
_SINGLE = f"SELECT DISTINCT *, {pad8_sql('CNPJ_IF')} AS CNPJ FROM complaint_extracts WHERE {_REAL} AND Tipo = '{schemas.TYPE_SINGLE}' AND Trimestre IS NOT NULL"


def _rebuilt_sql(value: str, others: str) -> str:
    return f"CASE WHEN {value} IS NULL AND {others} >= 0 THEN {others} ELSE {value} END"


COMPLAINT_PANEL_SQL = f"""
WITH r AS (SELECT CNPJ, Ano, Trimestre, source_file, file_modified_at,
    {", ".join(f"CAST({count_value_sql(c)} AS BIGINT) AS {v}" for v, c in zip("pont", [*PARTS.values(), schemas.C_TOTAL]))}
  FROM ({_SINGLE}) WHERE CNPJ IS NOT NULL),
kept AS (SELECT *, dense_rank() OVER (PARTITION BY CNPJ, Ano, Trimestre ORDER BY file_modified_at DESC, source_file DESC) AS age FROM r),
files AS (SELECT CNPJ, Ano, Trimestre, count(DISTINCT source_file) AS file_count FROM r GROUP BY ALL),
-- Adding the three other values is null if a second one is missing.
fixed AS (SELECT *, {_rebuilt_sql('p', '(t - o - n)')} AS p2, {_rebuilt_sql('o', '(t - p - n)')} AS o2,
    {_rebuilt_sql('n', '(t - p - o)')} AS n2, {_rebuilt_sql('t', '(p + o + n)')} AS t2 FROM kept WHERE age = 1)
SELECT CNPJ, Ano, Trimestre, max(source_file) AS source_file, max(file_count) AS file_count, count(*) AS row_count,
  {", ".join(f"CASE WHEN count({v}2) = count(*) THEN CAST(sum({v}2) AS BIGINT) END AS {name}" for v, name in zip("pont", [*PARTS, "total"]))},
  count(*) FILTER (p + o + n <> t) AS conflicts
FROM fixed JOIN files USING (CNPJ, Ano, Trimestre) GROUP BY CNPJ, Ano, Trimestre
"""

FIGURES_HISTORY_SQL = with_ctes(
    f"""
SELECT f.CNPJ, f.source_file, f.landed_at AS valid_from, lead(f.landed_at) OVER (PARTITION BY f.CNPJ ORDER BY f.landed_at, f.source_file) AS valid_to,
  sum({count_value_sql('Quantidade_total_de_reclamacoes')}) AS total_reclamacoes,
  CAST(sum(Indice) AS DOUBLE) / nullif(count(Indice), 0) AS indice_medio, count(Trimestre) AS trimestres_com_reclamacao
FROM (SELECT DISTINCT CNPJ_IF AS CNPJ, source_file, landed_at FROM c) f JOIN c ON c.CNPJ_IF = f.CNPJ AND (c.landed_at, c.source_file) <= (f.landed_at, f.source_file)
GROUP BY f.CNPJ, f.source_file, f.landed_at
""",
    landed=f"SELECT source_file AS file, max(file_modified_at) AT TIME ZONE 'UTC' AS landed_at FROM complaint_extracts WHERE {_REAL} GROUP BY 1",
    c=f"""SELECT * FROM ({TRUSTED_COMPLAINTS_SQL.replace('coalesce(' + pad8_sql('CNPJ_IF'), 'source_file, coalesce(' + pad8_sql('CNPJ_IF'))}) JOIN landed ON file = source_file
WHERE Tipo = '{schemas.TYPE_SINGLE}' AND CNPJ_IF <> '{schemas.NOT_APPLICABLE}'""",
)
