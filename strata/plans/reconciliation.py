"""The bank extract reconciled with the registry's responses, id by id."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from strata.functions.text import bank_name_key, strip
from strata.operators.aggregates import last_per_key
from strata.plans.crosswalk import flatten_responses, usable_records
from strata.plans.sql_common import TRUSTED_CTES, bank_key_sql, strip_sql, with_ctes


def official_records(pages: DataFrame) -> DataFrame:
    """The last usable record of each id: CNPJ, official_name, official_segment."""
    fields = ("codigoCNPJ8", "nomeEntidadeInteresse", "codigoSegmento")
    last = last_per_key(usable_records(flatten_responses(pages, fields)), "codigoCNPJ8", ["page_id", "position"], fields[1:])
    return last.toDF("CNPJ", "official_name", "official_segment")


def reconcile(banks: DataFrame, official: DataFrame) -> DataFrame:
    """One row per id of either side, and whether any bank row of that id has
    the official name and any the official segment.

    ``banks`` are trusted banks; rows without an id are left out. Repeated
    rows are counted together before the join, so an id that repeats often is
    joined once per distinct name and segment. A missing official segment
    agrees with nothing. Both answers are null for an id of one side only.
    """
    counted = banks.where(F.col("CNPJ").isNotNull()).groupBy("CNPJ", "Nome", "Segmento").agg(F.count(F.lit(1)).alias("n"))
    both = counted.join(official.withColumn("official", F.lit(True)), "CNPJ", "full")
    same_name = bank_name_key("Nome") == strip("official_name")
    same_segment = F.col("Segmento") == F.col("official_segment")
    found = both.groupBy("CNPJ").agg(
        F.coalesce(F.sum("n"), F.lit(0)).alias("bank_rows"),
        F.max("official").alias("official"),
        F.max("official_name").alias("official_name"),
        F.max("official_segment").alias("official_segment"),
        F.max(F.coalesce(same_name, F.lit(False))).alias("name_agrees"),
        F.max(F.coalesce(same_segment, F.lit(False))).alias("segment_agrees"),
    )
    status = F.when(F.col("official").isNull(), "extract_only").when(F.col("bank_rows") == 0, "registry_only").otherwise("both")
    return found.withColumn("status", status).select(
        "CNPJ", "status", "bank_rows", "official_name", "official_segment",
        F.when(F.col("status") == "both", F.col("name_agrees")).alias("name_agrees"),
        F.when(F.col("status") == "both", F.col("segment_agrees")).alias("segment_agrees"),
    )


REGISTRY_RECONCILIATION_SQL = with_ctes(
    f"""
SELECT CNPJ, CASE WHEN official_name IS NULL THEN 'extract_only' WHEN n IS NULL THEN 'registry_only' ELSE 'both' END AS status,
       coalesce(n, 0) AS bank_rows, official_name, official_segment,
       CASE WHEN n IS NOT NULL AND official_name IS NOT NULL THEN list_contains(names, {strip_sql('official_name')}) END AS name_agrees,
       CASE WHEN n IS NOT NULL AND official_name IS NOT NULL
            THEN coalesce(list_contains(segments, official_segment), false) END AS segment_agrees
FROM (SELECT CNPJ, count(*) AS n, list({bank_key_sql('Nome')}) AS names, list(Segmento) AS segments
      FROM trusted_banks WHERE CNPJ IS NOT NULL GROUP BY CNPJ) b
FULL JOIN official o USING (CNPJ)
""",
    **TRUSTED_CTES,
    official="""
SELECT r.codigoCNPJ8 AS CNPJ, arg_max(r.nomeEntidadeInteresse, [page_id, i]) AS official_name,
       arg_max([r.codigoSegmento], [page_id, i])[1] AS official_segment
FROM (SELECT page_id, i, value[i] AS r FROM registry_pages, generate_series(1, len(value)) AS t(i))
WHERE r.codigoCNPJ8 <> '' AND r.nomeEntidadeInteresse <> '' GROUP BY 1
""",
)
