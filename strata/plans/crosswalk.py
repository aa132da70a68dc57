"""Id -> official name crosswalk from saved registry responses."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from strata.operators.aggregates import last_per_key
from strata.operators.frames import require
from strata.plans.sql_common import REGISTRY_RECORDS_SQL


def flatten_responses(pages: DataFrame, fields: tuple[str, ...] = ("codigoCNPJ8", "nomeEntidadeInteresse")) -> DataFrame:
    """One row per record of each page's ``value`` array, with its page and
    0-based position. Records are copied unchanged; empty arrays give no rows.
    """
    records = pages.select("page_id", F.posexplode("value").alias("position", "rec"))
    return records.select("page_id", "position", *[F.col(f"rec.{f}").alias(f) for f in fields])


def usable_records(records: DataFrame) -> DataFrame:
    """Records with a non-empty id and name (a value of spaces is kept)."""
    return require(records, ["codigoCNPJ8", "nomeEntidadeInteresse"], non_empty=True)


def build_crosswalk(records: DataFrame) -> DataFrame:
    """The last usable record per id wins, in (page_id, position) order.

    ``max_by`` is combined map-side, so an id repeated on many pages sends
    one partial row per task through the shuffle.
    """
    last = last_per_key(usable_records(records), "codigoCNPJ8", ["page_id", "position"], ["nomeEntidadeInteresse"])
    return last.select(F.col("codigoCNPJ8").alias("CNPJ"), F.col("nomeEntidadeInteresse").alias("Nome_DePara"))


def registry_renames(records: DataFrame) -> DataFrame:
    """Ids whose official name changed across responses: first and final
    name, distinct names and records."""
    order = F.struct("page_id", "position")
    usable = usable_records(records)
    per_id = usable.groupBy("codigoCNPJ8").agg(
        F.min_by("nomeEntidadeInteresse", order).alias("first_name"),
        F.max_by("nomeEntidadeInteresse", order).alias("last_name"),
        F.count_distinct("nomeEntidadeInteresse").alias("name_count"),
        F.count(F.lit(1)).alias("record_count"),
    )
    return per_id.where(F.col("name_count") >= 2).select(
        F.col("codigoCNPJ8").alias("CNPJ"), "first_name", "last_name", "name_count", "record_count"
    )


REGISTRY_RENAMES_SQL = f"""
WITH r AS (
  SELECT * FROM ({REGISTRY_RECORDS_SQL}) x
  WHERE codigoCNPJ8 IS NOT NULL AND codigoCNPJ8 <> '' AND nomeEntidadeInteresse IS NOT NULL AND nomeEntidadeInteresse <> ''
)
SELECT codigoCNPJ8 AS CNPJ,
       arg_min(nomeEntidadeInteresse, page_id * 1000000 + position) AS first_name,
       arg_max(nomeEntidadeInteresse, page_id * 1000000 + position) AS last_name,
       count(DISTINCT nomeEntidadeInteresse) AS name_count, count(*) AS record_count
FROM r GROUP BY codigoCNPJ8 HAVING count(DISTINCT nomeEntidadeInteresse) >= 2
"""
