"""One master record per real institution.

Ids and names that refer to one institution form a component (see
``strata.plans.resolution``). Complaints and employer ratings are attached to
components by id or else by name, each row to one component only.
"""

from __future__ import annotations

import uuid

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from strata import schemas, settings
from strata.functions.numbers import count_value, to_number
from strata.functions.text import pad_key
from strata.plans.resolution import ENTITY_CTES_SQL, entity_key_sql, entity_name_key
from strata.plans.sql_common import count_value_sql, pad8_sql

ID, NAME = "id:", "name:"


def _component_of(rows: DataFrame, nodes: DataFrame, keys: list[Column]) -> DataFrame:
    """Rows with the ``component`` of the first of their nodes that exists.

    Rows without any are dropped. ``nodes`` has one row per node, so no row
    is multiplied or counted in two components.
    """
    for i, key in enumerate(keys):
        found = nodes.select(F.col("node").alias(f"__node{i}"), F.col("component").alias(f"__component{i}"))
        rows = rows.withColumn(f"__key{i}", key).join(found, F.col(f"__key{i}") == F.col(f"__node{i}"), "left")
    component = F.coalesce(*[F.col(f"__component{i}") for i in range(len(keys))])
    return rows.withColumn("component", component).where("component is not null")


def master_records(nodes: DataFrame, crosswalk: DataFrame, complaints: DataFrame, employers: DataFrame) -> DataFrame:
    """One row per component with its ids, names, complaints and ratings.

    Complaints and employers are rolled up by their raw id and name first, so
    an institution with many rows takes part in the joins once per spelling.
    ``official_name`` is the crosswalk's name for the smallest id that has one.
    """
    nodes, _ = settings.materialize(nodes, f"institutions-{uuid.uuid4().hex[:12]}")
    is_id = F.col("node").startswith(ID)
    members = nodes.groupBy("component").agg(F.count_if(is_id).alias("id_count"), F.count_if(~is_id).alias("name_count"))

    names = _component_of(crosswalk.withColumn("id", pad_key("CNPJ")), nodes, [F.concat(F.lit(ID), "id")])
    official = names.groupBy("component").agg(F.min(F.struct("id", "Nome_DePara"))["Nome_DePara"].alias("official_name"))

    by_spelling = complaints.groupBy(schemas.C_ID, schemas.C_NAME).agg(
        F.count(F.lit(1)).alias("n"), F.sum(count_value(schemas.C_TOTAL)).alias("total")
    )
    known_id = F.nullif(F.col(schemas.C_ID), F.lit(schemas.NOT_APPLICABLE))
    keys = [F.concat(F.lit(ID), known_id), F.concat(F.lit(NAME), entity_name_key(schemas.C_NAME))]
    complained = _component_of(by_spelling, nodes, keys).groupBy("component").agg(
        F.sum("n").alias("complaint_rows"), F.sum("total").alias("total_reclamacoes")
    )

    rating = to_number("Geral", "double").cast("decimal(20,6)")
    by_name = employers.groupBy("Nome").agg(F.count(F.lit(1)).alias("n"), F.sum(rating).alias("sum"), F.count(rating).alias("rated"))
    rated = _component_of(by_name, nodes, [F.concat(F.lit(NAME), entity_name_key("Nome"))]).groupBy("component").agg(
        F.sum("n").alias("employer_rows"), (F.sum("sum").cast("double") / F.nullif(F.sum("rated"), F.lit(0))).alias("mean_geral")
    )

    out = members
    for part in (official, complained, rated):
        out = out.join(part, "component", "left")
    return out.select(
        F.col("component").alias("institution"),
        "official_name",
        "id_count",
        "name_count",
        F.coalesce("complaint_rows", F.lit(0)).alias("complaint_rows"),
        "total_reclamacoes",
        F.coalesce("employer_rows", F.lit(0)).alias("employer_rows"),
        "mean_geral",
    )


INSTITUTION_MASTER_SQL = f"""{ENTITY_CTES_SQL},
owned AS (
  SELECT coalesce(i.component, m.component) AS component, c.total
  FROM (SELECT 'id:' || CNPJ_IF AS id, 'name:' || {entity_key_sql('Instituicao_financeira')} AS name,
               {count_value_sql('Quantidade_total_de_reclamacoes')} AS total FROM trusted_complaints) c
  LEFT JOIN labels i ON i.node = c.id LEFT JOIN labels m ON m.node = c.name
)
SELECT l.component AS institution,
  (SELECT arg_min(Nome_DePara, [{pad8_sql('CNPJ')}, Nome_DePara]) FROM crosswalk x JOIN labels k ON k.node = 'id:' || {pad8_sql('x.CNPJ')}
   WHERE k.component = l.component) AS official_name,
  count(*) FILTER (node LIKE 'id:%') AS id_count, count(*) FILTER (node LIKE 'name:%') AS name_count,
  (SELECT count(*) FROM owned o WHERE o.component = l.component) AS complaint_rows,
  (SELECT sum(total) FROM owned o WHERE o.component = l.component) AS total_reclamacoes,
  (SELECT count(*) FROM trusted_employers e JOIN labels k ON k.node = 'name:' || {entity_key_sql('e.Nome')}
   WHERE k.component = l.component) AS employer_rows,
  (SELECT avg(TRY_CAST(e.Geral AS DOUBLE)) FROM trusted_employers e JOIN labels k ON k.node = 'name:' || {entity_key_sql('e.Nome')}
   WHERE k.component = l.component) AS mean_geral
FROM labels l GROUP BY l.component
"""
