"""Clean-up after repeated loads: folders no table needs any more are removed.

Replacing a table writes a new folder and points the table there; the old one
stays for queries that still read it. A clean-up removes folders that fell out
of use some time ago, and only those that this process made itself.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from strata import settings
from strata.sinks.catalog import table_location

WAITING_SECONDS = 24 * 3600.0


def clean_up(spark: SparkSession, waiting_seconds: float = WAITING_SECONDS, below: str | None = None) -> list[str]:
    """Remove the folders that fell out of use at least ``waiting_seconds``
    ago; returns their paths. A clean-up that stops part way has removed some
    unused folders and leaves every table readable. ``below`` limits it to
    one folder, by default the session's storage."""
    return settings.own_folders.remove_retired(spark, below or settings.storage_root(spark), waiting_seconds)


def data_files(spark: SparkSession, pattern: str) -> set[str]:
    """Data files in all folders that match a pattern, below any depth."""
    jvm = spark.sparkContext._jvm
    path = jvm.org.apache.hadoop.fs.Path(pattern)
    fs = path.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    found = set()
    for folder in fs.globStatus(path) or []:
        files = fs.listFiles(folder.getPath(), True)
        while files.hasNext():
            file = files.next().getPath()
            if file.getName().startswith("part-"):
                found.add(file.toUri().getPath())
    return found


def _needed(spark: SparkSession, table: DataFrame) -> set[str]:
    path = spark.sparkContext._jvm.org.apache.hadoop.fs.Path
    return {path(f).toUri().getPath() for f in table.inputFiles()}


def unused_files(spark: SparkSession, table: DataFrame, pattern: str) -> int:
    """Data files in a table's folders that reading it doesn't need."""
    return len(data_files(spark, pattern) - _needed(spark, table))


def table_folders(spark: SparkSession, layer: str, name: str) -> str:
    """Pattern of the folders that a replaced table has had."""
    return f"{table_location(spark, layer, name)}-*"


def fingerprint(table: DataFrame) -> DataFrame:
    """How often each row occurs, rows told apart by two hashes."""
    row = [F.col(f"`{c}`") for c in table.columns]
    # A null and its neighbour's value hash alike in either place, so nulls are marked.
    marks = F.concat(*[F.when(c.isNull(), "0").otherwise("1") for c in row])
    return table.groupBy(F.xxhash64(*row, marks).alias("a"), F.hash(marks, *reversed(row)).alias("b")).agg(F.count(F.lit(1)).alias("n"))


def changed_rows(before: DataFrame, after: DataFrame) -> int:
    """Rows of only one of two fingerprints, each repeat counted."""
    both = before.join(after.withColumnRenamed("n", "m"), ["a", "b"], "full")
    return both.agg(F.sum(F.abs(F.coalesce("n", F.lit(0)) - F.coalesce("m", F.lit(0))))).first()[0] or 0
