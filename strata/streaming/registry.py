"""Streaming crosswalk: registry response pages as they are saved.

Later records override earlier ones: the running state keeps, per id, the
name of the greatest (page_id, position) seen, and each batch upserts the
ids it changed.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from strata import schemas
from strata.plans.crosswalk import flatten_responses, usable_records
from strata.streaming import changelog


def read_pages(spark: SparkSession, landing: str, max_files_per_trigger: int | None = 1) -> DataFrame:
    reader = spark.readStream.schema(schemas.REGISTRY_RESPONSE)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    return reader.parquet(landing)


def crosswalk_updates(pages: DataFrame) -> DataFrame:
    records = usable_records(flatten_responses(pages))
    return records.groupBy(F.col("codigoCNPJ8").alias("CNPJ")).agg(
        F.max_by("nomeEntidadeInteresse", F.struct("page_id", "position")).alias("Nome_DePara")
    )


def run_crosswalk(spark: SparkSession, landing: str, table: str, checkpoint: str, max_files_per_trigger: int | None = 1) -> None:
    updates = crosswalk_updates(read_pages(spark, landing, max_files_per_trigger))
    query = (
        updates.writeStream.outputMode("update")
        .foreachBatch(changelog.upsert_writer(table))
        .option("checkpointLocation", checkpoint)
        .trigger(availableNow=True)
        .start()
    )
    query.awaitTermination()
    if query.exception() is not None:
        raise query.exception()


def crosswalk(spark: SparkSession, table: str) -> DataFrame:
    return changelog.current(spark, table, ["CNPJ"], "CNPJ string, Nome_DePara string")
