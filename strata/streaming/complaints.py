"""Streaming jobs over quarterly complaint files as they land.

The landing folder receives one Parquet file per complaint file, in the
order the files arrive; Spark's file source takes them oldest first, at
most ``max_files_per_trigger`` per micro-batch, and records its progress
in the checkpoint folder, so a restarted job resumes where it stopped.
"""

from __future__ import annotations

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from strata import schemas
from strata.functions.numbers import count_value, quarter_number
from strata.plans.raw import raw_complaints
from strata.plans.reports import identified_single_rows
from strata.plans.trusted import clean_complaints
from strata.streaming import changelog

LANDED_SCHEMA = T.StructType(
    [T.StructField(c, T.StringType()) for c in schemas.COMPLAINT_COLUMNS]
    + [
        T.StructField("_c14", T.StringType()),
        T.StructField(schemas.C_SOURCE, T.StringType()),
        T.StructField(schemas.C_LANDED, T.TimestampType()),
    ]
)


def read_landed(spark: SparkSession, landing: str, max_files_per_trigger: int | None = 1) -> DataFrame:
    reader = spark.readStream.schema(LANDED_SCHEMA)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    return reader.parquet(landing)


def _run(writer, checkpoint: str) -> None:
    query = writer.option("checkpointLocation", checkpoint).trigger(availableNow=True).start()
    query.awaitTermination()
    if query.exception() is not None:
        raise query.exception()


# ---------------------------------------------------------------- running quarterly totals

TOTAL_KEYS = ("CNPJ", schemas.C_YEAR, schemas.C_QUARTER)
TOTALS_SCHEMA = "CNPJ string, Ano string, Trimestre string, total double, indice_medio double, row_count bigint"


def quarter_total_updates(stream: DataFrame) -> DataFrame:
    """Running per-(id, year, quarter) sums kept in the state store; in
    update mode each batch emits the keys its rows changed, restated
    earlier quarters included."""
    rows = identified_single_rows(clean_complaints(raw_complaints(stream)))
    return rows.groupBy(F.col(schemas.C_ID).alias("CNPJ"), schemas.C_YEAR, schemas.C_QUARTER).agg(
        F.sum(count_value(schemas.C_TOTAL)).alias("total"),
        F.sum(schemas.C_INDEX).alias("index_sum"),
        F.count(schemas.C_INDEX).alias("index_n"),
        F.count(F.lit(1)).alias("row_count"),
    )


def run_quarter_totals(spark: SparkSession, landing: str, table: str, checkpoint: str, max_files_per_trigger: int | None = 1) -> None:
    """Process every landed file not yet processed, upserting the totals."""
    updates = quarter_total_updates(read_landed(spark, landing, max_files_per_trigger))
    _run(updates.writeStream.outputMode("update").foreachBatch(changelog.upsert_writer(table)), checkpoint)


def quarter_totals(spark: SparkSession, table: str) -> DataFrame:
    """The running table: total, mean index and rows per key."""
    cur = changelog.current(spark, table, TOTAL_KEYS, "CNPJ string, Ano string, Trimestre string, total double, index_sum decimal(28,2), index_n bigint, row_count bigint")
    return cur.select(
        *TOTAL_KEYS,
        "total",
        (F.col("index_sum").cast("double") / F.col("index_n")).alias("indice_medio"),
        "row_count",
    )


# ---------------------------------------------------------------- first-seen alerts

ALERT_SCHEMA = "CNPJ string, first_file string, first_seen_at timestamp, first_file_rows bigint"


def alert_writer(table: str):
    """A ``foreachBatch`` function emitting one alert per id never alerted.

    Within a batch each id takes its earliest file (ties: smallest name);
    ids alerted by earlier batches are left out. A replayed batch rewrites
    only its own alerts, so each id is alerted once across restarts.
    """

    def write(batch: DataFrame, batch_id: int) -> None:
        spark = batch.sparkSession
        lineage = (schemas.C_SOURCE, schemas.C_LANDED)
        rows = identified_single_rows(clean_complaints(raw_complaints(batch), keep=lineage))
        per_file = rows.groupBy(
            F.col(schemas.C_ID).alias("CNPJ"), F.col(schemas.C_SOURCE), F.col(schemas.C_LANDED)
        ).agg(F.count(F.lit(1)).alias("n"))
        first = per_file.groupBy("CNPJ").agg(
            F.min_by(F.struct(schemas.C_SOURCE, schemas.C_LANDED, "n"), F.struct(schemas.C_LANDED, schemas.C_SOURCE)).alias("f")
        ).select(
            "CNPJ",
            F.col(f"f.{schemas.C_SOURCE}").alias("first_file"),
            F.col(f"f.{schemas.C_LANDED}").alias("first_seen_at"),
            F.col("f.n").alias("first_file_rows"),
        )
        earlier = changelog.batches_before(spark, table, batch_id)
        if earlier is not None:
            first = first.join(earlier.select("CNPJ"), "CNPJ", "left_anti")
        changelog.write_batch(first, table, batch_id)

    return write


def run_new_institution_alerts(spark: SparkSession, landing: str, table: str, checkpoint: str, max_files_per_trigger: int | None = 1) -> None:
    _run(read_landed(spark, landing, max_files_per_trigger).writeStream.foreachBatch(alert_writer(table)), checkpoint)


def alerts(spark: SparkSession, table: str) -> DataFrame:
    if not changelog.has_batches(spark, table):
        return spark.createDataFrame([], ALERT_SCHEMA)
    return spark.read.parquet(table).drop(changelog.BATCH)


# ---------------------------------------------------------------- watermarked quarter counts

def quarter_start() -> F.Column:
    """Event time of a complaint row: the first instant of its quarter."""
    q = quarter_number(schemas.C_QUARTER)
    year = F.col(schemas.C_YEAR).try_cast("int")
    return F.make_timestamp(year, (q - 1) * 3 + 1, F.lit(1), F.lit(0), F.lit(0), F.lit(0))


def quarter_counts(stream: DataFrame, lateness: str = "180 days") -> DataFrame:
    """Rows and complaints per quarter, emitted once a quarter closes.

    A quarter closes when the watermark (latest quarter seen minus
    ``lateness``) passes its start; rows for closed quarters arriving later
    are dropped.
    """
    rows = clean_complaints(raw_complaints(stream)).withColumn("quarter_start", quarter_start())
    rows = rows.where(F.col("quarter_start").isNotNull()).withWatermark("quarter_start", lateness)
    return rows.groupBy("quarter_start", schemas.C_YEAR, schemas.C_QUARTER).agg(
        F.count(F.lit(1)).alias("row_count"),
        F.sum(count_value(schemas.C_TOTAL)).alias("total"),
    )


def run_quarter_counts(
    spark: SparkSession, landing: str, output: str, checkpoint: str, lateness: str = "180 days", max_files_per_trigger: int | None = 1
) -> None:
    """Append each closed quarter's counts to a Parquet output (the file
    sink's own log makes the appends exactly-once)."""
    counts = quarter_counts(read_landed(spark, landing, max_files_per_trigger), lateness)
    _run(counts.writeStream.outputMode("append").format("parquet").option("path", output), checkpoint)


def closed_quarters(spark: SparkSession, output: str) -> DataFrame:
    schema = "quarter_start timestamp, Ano string, Trimestre string, row_count bigint, total double"
    try:
        return spark.read.schema(schema).parquet(output).select(schemas.C_YEAR, schemas.C_QUARTER, "quarter_start", "row_count", "total")
    except AnalysisException as error:
        if error.getCondition() != "PATH_NOT_FOUND":
            raise
        return spark.createDataFrame([], schema).select(schemas.C_YEAR, schemas.C_QUARTER, "quarter_start", "row_count", "total")


def _first_seen_sql() -> str:
    from strata.plans.sql_common import TRUSTED_CTES, pad8_sql, with_ctes

    return with_ctes(
        f"""
SELECT CNPJ, arg_min(source_file, (file_modified_at, source_file)) AS first_file,
       min(file_modified_at) AT TIME ZONE 'UTC' AS first_seen_at,
       arg_min(n, (file_modified_at, source_file)) AS first_file_rows
FROM (
  SELECT coalesce({pad8_sql('CNPJ_IF')}, '{schemas.NOT_APPLICABLE}') AS CNPJ, source_file, file_modified_at, count(*) AS n
  FROM complaint_extracts
  WHERE Tipo = '{schemas.TYPE_SINGLE}' AND (source_file IS NULL OR NOT contains(source_file, '{schemas.PLACEHOLDER_MARKER}'))
  GROUP BY ALL
) WHERE CNPJ <> '{schemas.NOT_APPLICABLE}' GROUP BY CNPJ
""",
        **TRUSTED_CTES,
    )


FIRST_SEEN_SQL = _first_seen_sql()
