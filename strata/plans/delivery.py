"""Delivery layer: one row per bank with employee ratings and complaint
metrics.

Complaints are rolled up before any join, by padded id for single
institutions and by group name for banking groups, so the joins see at most
one row per key and the biggest table is shuffled only as partial
aggregates. A bank takes each metric from its own id row, else from its
group's row, column by column.
"""

from __future__ import annotations

from collections.abc import Callable, Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from strata import schemas
from strata.functions.text import bank_name_key, group_name_key, strip
from strata.functions.numbers import count_value
from strata.operators.aggregates import mean_of
from strata.operators.counting import rows
from strata.operators.frames import project
from strata.operators.joins import join_on_name, join_with_fallback
from strata.plans.sql_common import (
    TRUSTED_CTES,
    bank_key_sql,
    count_value_sql,
    group_key_sql,
    mean_sql,
    strip_sql,
    with_ctes,
)


def single_rows(complaints: DataFrame) -> DataFrame:
    return complaints.filter(F.col(schemas.C_TYPE) == F.lit(schemas.TYPE_SINGLE))


def group_rows(complaints: DataFrame) -> DataFrame:
    return complaints.filter(F.col(schemas.C_TYPE) == F.lit(schemas.TYPE_GROUP))


def complaint_rollups(
    complaints: DataFrame,
    extra_keys: tuple[str, ...] = (),
    types: tuple[str, ...] = (schemas.TYPE_SINGLE, schemas.TYPE_GROUP),
    metrics: Mapping[str, Column] | None = None,
) -> DataFrame:
    """Metrics of single-institution rows per padded id and of banking-group
    rows per group name, from one aggregation over one scan.

    Rows are keyed by their type and either their id or their group name;
    ``by_type`` then splits the result on ``__kind``, an aggregate output
    (not a grouping key), so the split is not pushed below the aggregation:
    both splits keep the same plan under the exchange, which Spark computes
    once and reuses. ``types`` narrows the scan when only one is needed;
    ``metrics`` replaces the three delivery figures by other aggregates.
    """
    metrics = metrics or {
        "total_reclamacoes": F.sum(count_value(schemas.C_TOTAL)),
        "indice_medio": mean_of(schemas.C_INDEX),
        "trimestres_com_reclamacao": F.count(F.col(schemas.C_QUARTER)),
    }
    kinds = complaints.filter(F.col(schemas.C_TYPE).isin(*types))
    key = F.when(F.col(schemas.C_TYPE) == schemas.TYPE_SINGLE, F.col(schemas.C_ID)).otherwise(
        group_name_key(schemas.C_NAME)
    )
    kind = F.when(F.col(schemas.C_TYPE) == schemas.TYPE_SINGLE, F.lit(1)).otherwise(F.lit(2))
    return kinds.groupBy(key.alias("__key"), F.col(schemas.C_TYPE), *[F.col(k) for k in extra_keys]).agg(
        F.max(kind).alias("__kind"), *[value.alias(name) for name, value in metrics.items()]
    ).drop(schemas.C_TYPE)


def by_type(rollups: DataFrame, kind: str, key_name: str) -> DataFrame:
    """One type's share of ``complaint_rollups``, keyed as ``key_name``."""
    code = 1 if kind == schemas.TYPE_SINGLE else 2
    return rollups.where(F.col("__kind") == code).drop("__kind").withColumnRenamed("__key", key_name)


def complaints_by_institution(complaints: DataFrame) -> DataFrame:
    """Metrics of single-institution rows per padded id (``NAO_SE_APLICA``
    included), as CNPJ."""
    return by_type(complaint_rollups(complaints, types=(schemas.TYPE_SINGLE,)), schemas.TYPE_SINGLE, "CNPJ")


def complaints_by_group(complaints: DataFrame) -> DataFrame:
    """Metrics of banking-group rows per group name stripped of its tag, as
    nome_join (a null name is its own group)."""
    return by_type(complaint_rollups(complaints, types=(schemas.TYPE_GROUP,)), schemas.TYPE_GROUP, "nome_join")


def unmarked(df: DataFrame, **counts: Column) -> DataFrame:
    return df


def deliver_banks(banks: DataFrame, employers: DataFrame, complaints: DataFrame, mark: Callable[..., DataFrame] = unmarked) -> DataFrame:
    """Banks with ratings (joined by exact name key; a name carried by two
    employers gives two rows) and complaint metrics with group fallback.

    Columns: CNPJ, Segmento, Nome, employer_name, the seven ratings,
    reviews_count, match_percent (strings as scraped), total_reclamacoes,
    indice_medio (double), trimestres_com_reclamacao (bigint). ``mark`` sees
    the inputs and the result of every join with the counts to take there
    (see ``strata.operators.counting``).
    """
    complaints = mark(complaints, complaints=rows())
    rated = join_on_name(
        mark(banks, banks=rows()),
        mark(employers, employers=rows()),
        left_key=bank_name_key("Nome"),
        right_key=strip("Nome"),
        columns=schemas.DELIVERY_RATING_COLUMNS,
        key_name="nome_join",
    )
    has_rating, has_total = F.col("Geral").isNotNull(), F.col("total_reclamacoes").isNotNull()
    rated = mark(rated, after_employers=rows(), with_ratings=F.count_if(has_rating))
    rollups = complaint_rollups(complaints)
    by_id = mark(by_type(rollups, schemas.TYPE_SINGLE, "CNPJ"), institutions=rows())
    by_group = mark(by_type(rollups, schemas.TYPE_GROUP, "nome_join"), groups=rows())
    out = join_with_fallback(rated, by_id, "CNPJ", by_group, "nome_join", schemas.METRIC_COLUMNS)
    out = mark(out, after_complaints=rows(), with_complaints=F.count_if(has_total), with_both=F.count_if(has_total & has_rating))
    return project(out, schemas.DELIVERY_COLUMNS)


def summary_sql(key: str, key_name: str, where: str) -> str:
    return (
        f"SELECT {key} AS {key_name}, sum({count_value_sql('Quantidade_total_de_reclamacoes')}) AS total_reclamacoes, "
        f"{mean_sql('Indice')} AS indice_medio, count(Trimestre) AS trimestres_com_reclamacao "
        f"FROM trusted_complaints WHERE {where} GROUP BY 1"
    )



BY_INSTITUTION_CTE = summary_sql("CNPJ_IF", "CNPJ", f"Tipo = '{schemas.TYPE_SINGLE}'")
BY_GROUP_CTE = summary_sql(group_key_sql("Instituicao_financeira"), "nome_join", f"Tipo = '{schemas.TYPE_GROUP}'")

DELIVERY_BANKS_CTE = f"""
SELECT b.CNPJ, b.Segmento, b.Nome, e.employer_name, e.Geral, e.Cultura_e_valores,
       e.Diversidade_e_inclusao, e.Qualidade_de_vida, e.Alta_lideranca,
       e.Remuneracao_e_beneficios, e.Oportunidades_de_carreira, e.reviews_count, e.match_percent,
       coalesce(i.total_reclamacoes, g.total_reclamacoes) AS total_reclamacoes,
       coalesce(i.indice_medio, g.indice_medio) AS indice_medio,
       coalesce(i.trimestres_com_reclamacao, g.trimestres_com_reclamacao) AS trimestres_com_reclamacao
FROM (SELECT *, {bank_key_sql('Nome')} AS nome_join FROM trusted_banks) b
LEFT JOIN (SELECT *, {strip_sql('Nome')} AS nome_join FROM trusted_employers) e ON e.nome_join = b.nome_join
LEFT JOIN complaints_by_institution i ON i.CNPJ = b.CNPJ
LEFT JOIN complaints_by_group g ON g.nome_join = b.nome_join
"""

DELIVERY_CTES = {
    **TRUSTED_CTES,
    "complaints_by_institution": BY_INSTITUTION_CTE,
    "complaints_by_group": BY_GROUP_CTE,
    "delivery_banks": DELIVERY_BANKS_CTE,
}

COMPLAINTS_BY_INSTITUTION_SQL = with_ctes("SELECT * FROM complaints_by_institution", **DELIVERY_CTES)
COMPLAINTS_BY_GROUP_SQL = with_ctes("SELECT * FROM complaints_by_group", **DELIVERY_CTES)
DELIVERY_BANKS_SQL = with_ctes("SELECT * FROM delivery_banks", **DELIVERY_CTES)
