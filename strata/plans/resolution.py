"""Entity resolution: ids and normalized names that refer to one
institution, grouped into connected components across the registry, the
crosswalk, the complaints and the id-matched employer file.

Nodes are ``id:<padded id>`` and ``name:<name key>``; every source row that
carries both an id and a name links them. Edges are de-duplicated (map-side
first) before the component rounds, so the complaint table contributes one
edge per distinct (id, name), not one per row.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from strata import schemas
from strata.functions.text import pad_key, remove_all, strip, without_group_tag
from strata.operators.graph import connected_components
from strata.plans.delivery import group_rows
from strata.plans.reports import identified_single_rows


def entity_name_key(c) -> Column:
    """Name without ' - PRUDENCIAL' and group tags, stripped; an empty key
    or the not-reported sentinel counts as missing."""
    k = strip(without_group_tag(remove_all(c, schemas.PRUDENTIAL_SUFFIX)))
    return F.when((k != F.lit("")) & (k != F.lit(schemas.NOT_REPORTED)), k)


def _edges(df: DataFrame, id_col: Column, name_col: Column) -> DataFrame:
    """Edges of one source. Raw (id, name) pairs are de-duplicated first
    (map-side), so the key expressions run once per distinct pair rather
    than once per row."""
    pairs = df.select(id_col.alias("__id"), name_col.alias("__name")).distinct()
    return pairs.select(
        F.concat(F.lit("id:"), F.col("__id")).alias("src"),
        F.concat(F.lit("name:"), entity_name_key("__name")).alias("dst"),
    ).where(F.col("src").isNotNull() & F.col("dst").isNotNull())


def entity_graph(banks: DataFrame, crosswalk: DataFrame, complaints: DataFrame, employers_alt: DataFrame):
    """The (edges, lone nodes) of the institution graph."""
    edges = (
        _edges(banks, F.col("CNPJ"), F.col("Nome"))
        .unionByName(_edges(crosswalk, pad_key("CNPJ"), F.col("Nome_DePara")))
        .unionByName(_edges(identified_single_rows(complaints), F.col(schemas.C_ID), F.col(schemas.C_NAME)))
        .unionByName(_edges(employers_alt, pad_key("CNPJ"), F.col("Nome")))
    )
    lone = (
        group_rows(complaints)
        .select(F.concat(F.lit("name:"), entity_name_key(schemas.C_NAME)).alias("node"))
        .where(F.col("node").isNotNull())
        .distinct()
    )
    return edges, lone


def resolve_entities(banks: DataFrame, crosswalk: DataFrame, complaints: DataFrame, employers_alt: DataFrame) -> DataFrame:
    """One row per node: its component (smallest node string) and size."""
    edges, lone = entity_graph(banks, crosswalk, complaints, employers_alt)
    return connected_components(edges, lone)


def entity_key_sql(x: str) -> str:
    from strata.plans.sql_common import strip_sql

    k = strip_sql(f"regexp_replace(replace({x}, '{schemas.PRUDENTIAL_SUFFIX}', ''), '{schemas.GROUP_TAG_PATTERN}', '', 'g')")
    return f"(CASE WHEN {k} <> '' AND {k} <> '{schemas.NOT_REPORTED}' THEN {k} END)"


def _entity_ctes_sql() -> str:
    from strata.plans.delivery import DELIVERY_CTES
    from strata.plans.sql_common import pad8_sql, with_ctes

    body = f"""
, edges AS (
  SELECT DISTINCT src, dst FROM (
    SELECT 'id:' || CNPJ AS src, 'name:' || {entity_key_sql('Nome')} AS dst FROM trusted_banks
    UNION ALL SELECT 'id:' || {pad8_sql('CNPJ')}, 'name:' || {entity_key_sql('Nome_DePara')} FROM crosswalk
    UNION ALL SELECT 'id:' || CNPJ_IF, 'name:' || {entity_key_sql('Instituicao_financeira')} FROM trusted_complaints
      WHERE Tipo = '{schemas.TYPE_SINGLE}' AND CNPJ_IF <> '{schemas.NOT_APPLICABLE}'
    UNION ALL SELECT 'id:' || {pad8_sql('CNPJ')}, 'name:' || {entity_key_sql('Nome')} FROM employer_ratings_alt
  ) WHERE src IS NOT NULL AND dst IS NOT NULL
),
nodes AS (
  SELECT src AS node FROM edges UNION SELECT dst FROM edges
  UNION SELECT 'name:' || {entity_key_sql('Instituicao_financeira')} FROM trusted_complaints
    WHERE Tipo = '{schemas.TYPE_GROUP}' AND {entity_key_sql('Instituicao_financeira')} IS NOT NULL
),
sym AS (SELECT src AS a, dst AS b FROM edges UNION SELECT dst, src FROM edges),
reach(node, other) AS (
  SELECT node, node FROM nodes
  UNION SELECT r.node, s.b FROM reach r JOIN sym s ON s.a = r.other
),
labels AS (SELECT node, min(other) AS component FROM reach GROUP BY node)
"""
    sql = with_ctes("SELECT 1", **DELIVERY_CTES).replace("WITH ", "WITH RECURSIVE ", 1)
    return sql[: sql.rindex("SELECT 1")].rstrip() + body


# Common table expressions that end with ``labels``: each node's component.
ENTITY_CTES_SQL = _entity_ctes_sql().rstrip()

NAME_ENTITY_RESOLUTION_SQL = (
    f"{ENTITY_CTES_SQL}\nSELECT node, component, count(*) OVER (PARTITION BY component) AS component_size FROM labels"
)
