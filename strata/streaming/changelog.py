"""An upsert table for Structured Streaming built from plain Parquet.

Each micro-batch writes the rows it changed into its own ``batch_id=<n>``
folder with ``overwrite``, so a batch replayed after a failure replaces its
own output instead of adding to it (exactly-once with the query's
checkpoint). The current table is, per key, the row of the latest batch.

``compact`` merges all batches so far into a snapshot, so that reading doesn't
grow with the batches received. Readers take the latest complete snapshot and
the batches after it. A compaction that stops part way changes nothing they
see, and a replayed older batch only repeats what the snapshot holds.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from strata import settings

BATCH = "batch_id"
SNAPSHOTS = "_snapshots"  # hidden from readers of the folder


def batch_path(table: str, batch_id: int) -> str:
    return f"{table.rstrip('/')}/{BATCH}={batch_id}"


def snapshot_path(table: str, batch_id: int) -> str:
    return f"{table.rstrip('/')}/{SNAPSHOTS}/{BATCH}={batch_id}"


def write_batch(df: DataFrame, table: str, batch_id: int) -> None:
    """Store one micro-batch's changed rows, replacing a replay of it."""
    df.write.mode("overwrite").parquet(settings.own_folders.add(batch_path(table, batch_id)))


def upsert_writer(table: str):
    """A ``foreachBatch`` function that upserts each batch into ``table``."""

    def write(df: DataFrame, batch_id: int) -> None:
        write_batch(df, table, batch_id)

    return write


def _complete(spark: SparkSession, folder: str) -> list[int]:
    """Ids of the completely written batches or snapshots in a folder, ascending."""
    jvm = spark.sparkContext._jvm
    path = jvm.org.apache.hadoop.fs.Path(folder)
    fs = path.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    if not fs.exists(path):
        return []
    found = [s.getPath() for s in fs.listStatus(path) if s.getPath().getName().startswith(BATCH + "=")]
    return sorted(int(p.getName().split("=")[1]) for p in found if fs.exists(jvm.org.apache.hadoop.fs.Path(p, "_SUCCESS")))


def parts(spark: SparkSession, table: str) -> tuple[int | None, list[int]]:
    """What makes up the table: its latest snapshot and the batches after it."""
    snapshots = _complete(spark, f"{table.rstrip('/')}/{SNAPSHOTS}")
    last = snapshots[-1] if snapshots else None
    return last, [b for b in _complete(spark, table) if last is None or b > last]


def has_batches(spark: SparkSession, table: str) -> bool:
    snapshot, batches = parts(spark, table)
    return snapshot is not None or bool(batches)


def current(spark: SparkSession, table: str, keys: Sequence[str], schema: str | None = None) -> DataFrame:
    """The table as of the latest batch: per key, the row of the greatest
    batch id. Combined map-side, so a key updated in many batches costs one
    partial row per task."""
    snapshot, batches = parts(spark, table)
    folders = [batch_path(table, b) for b in batches] + ([] if snapshot is None else [snapshot_path(table, snapshot)])
    if not folders:
        if schema is None:
            raise FileNotFoundError(table)
        return spark.createDataFrame([], schema)
    # The id is read off each file's folder, a snapshot's being its last batch.
    df = spark.read.parquet(*folders).withColumn(BATCH, F.regexp_extract("_metadata.file_path", rf"/{BATCH}=(\d+)/[^/]*$", 1).cast("long"))
    values = [c for c in df.columns if c not in keys and c != BATCH]
    latest = df.groupBy(*keys).agg(F.max_by(F.struct(*values), F.col(BATCH)).alias("__row"))
    return latest.select(*keys, *[F.col(f"__row.`{v}`").alias(v) for v in values])


def compact(spark: SparkSession, table: str, keys: Sequence[str]) -> int | None:
    """Merge the batches so far into one snapshot; returns its last batch.

    The merged batches and the snapshot before fall out of use
    (``settings.own_folders``). Nothing is written if no batch came since the
    last snapshot. Only for tables read by ``current``.
    """
    snapshot, batches = parts(spark, table)
    if not batches:
        return snapshot
    last = batches[-1]
    path = settings.own_folders.add(snapshot_path(table, last))
    current(spark, table, keys).write.mode("overwrite").parquet(path)
    settings.own_folders.retire(*[batch_path(table, merged) for merged in _complete(spark, table) if merged <= last])
    settings.own_folders.retire_others(f"{table.rstrip('/')}/{SNAPSHOTS}/", path)
    return last


def batches_before(spark: SparkSession, table: str, batch_id: int) -> DataFrame | None:
    """Rows written by batches earlier than ``batch_id`` (None if none)."""
    if not has_batches(spark, table):
        return None
    return spark.read.parquet(table).where(F.col(BATCH) < batch_id)
