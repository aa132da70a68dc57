"""Every bank ranked within its registry segment."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from strata.functions.numbers import PLAIN_DECIMAL, to_number
from strata.operators.ranks import ranks
from strata.plans.delivery import DELIVERY_CTES
from strata.plans.sql_common import strip_sql, with_ctes

COMPARED = "decimal(38,6)"  # values are compared after rounding to six places


def scorecard(delivery: DataFrame) -> DataFrame:
    """One row per distinct bank with an id, ranked by mean complaint index
    (lowest first) and by overall employee rating (highest first) among the
    banks of its segment. Repeated registry rows change nothing."""
    rating = to_number("Geral", "double").cast("decimal(20,6)")
    banks = delivery.where(F.col("CNPJ").isNotNull()).groupBy("CNPJ", "Segmento", "Nome").agg(
        F.max("total_reclamacoes").alias("total_reclamacoes"),
        F.max("indice_medio").alias("indice_medio"),
        (F.sum(rating).cast("double") / F.nullif(F.count(rating), F.lit(0))).alias("geral"),
    )
    banks = banks.withColumns({"__index": F.round("indice_medio", 6).cast(COMPARED), "__rating": F.round("geral", 6).cast(COMPARED)})
    for value, name, descending in (("__index", "index", False), ("__rating", "rating", True)):
        found = ranks(banks, "Segmento", value, descending)
        places = found.select(F.col("group").alias("Segmento"), F.col("value").alias(value), F.col("rank").alias(f"{name}_rank"))
        peers = found.groupBy(F.col("group").alias("Segmento")).agg(F.max("peers").alias(f"{name}_peers"))
        banks = banks.join(places, ["Segmento", value], "left").join(peers, "Segmento", "left")
    return banks.select(
        "CNPJ", "Segmento", "Nome", "total_reclamacoes", "indice_medio", "geral",
        "index_rank", F.coalesce("index_peers", F.lit(0)).alias("index_peers"), "rating_rank", F.coalesce("rating_peers", F.lit(0)).alias("rating_peers"),
    )


_RATING = f"CASE WHEN regexp_matches({strip_sql('Geral')}, '{PLAIN_DECIMAL}') THEN CAST({strip_sql('Geral')} AS DOUBLE) END"
BANK_SCORECARD_SQL = with_ctes(
    """
SELECT CNPJ, Segmento, Nome, total_reclamacoes, indice_medio, geral,
  CASE WHEN indice_medio IS NOT NULL THEN rank() OVER (PARTITION BY Segmento ORDER BY round(indice_medio, 6) ASC NULLS LAST) END AS index_rank,
  count(indice_medio) OVER (PARTITION BY Segmento) AS index_peers,
  CASE WHEN geral IS NOT NULL THEN rank() OVER (PARTITION BY Segmento ORDER BY round(geral, 6) DESC NULLS LAST) END AS rating_rank,
  count(geral) OVER (PARTITION BY Segmento) AS rating_peers
FROM scored
""",
    **DELIVERY_CTES,
    scored=f"""
SELECT CNPJ, Segmento, Nome, max(total_reclamacoes) AS total_reclamacoes, max(indice_medio) AS indice_medio, avg({_RATING}) AS geral
FROM delivery_banks WHERE CNPJ IS NOT NULL GROUP BY 1, 2, 3""",
)
