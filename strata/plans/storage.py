"""Where the layers are stored, and how big they are.

Catalog tables live under ``<storage root>/tables/<schema>/<table>``;
Parquet layer datasets under ``<storage root>/lake/<layer>/<table>``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from strata import settings
from strata.sinks.catalog import save_table
from strata.sinks.files import write_layer


def lake_root(spark: SparkSession) -> str:
    return settings.storage_path(spark, "lake")


def path_bytes(spark: SparkSession, path: str) -> int:
    """Bytes stored under a path (0 when absent), from the file system."""
    jvm = spark.sparkContext._jvm
    p = jvm.org.apache.hadoop.fs.Path(path)
    fs = p.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    if not fs.exists(p):
        return 0
    return fs.getContentSummary(p).getLength()


def store(df: DataFrame, layer: str, name: str, mode: str = "overwrite", parquet: bool = False, parquet_files: int | None = None) -> DataFrame:
    """Load ``df`` into the catalog table ``<layer>.<name>`` and return the
    stored table. With ``parquet`` the table is also copied to a Parquet
    layer dataset, in the stored table's own splits or, when asked, in
    ``parquet_files`` files. The copy is taken from the stored table, so the
    upstream plan runs once.
    """
    spark = df.sparkSession
    table = save_table(df, layer, name, mode)
    spark.catalog.refreshTable(table)
    stored = spark.table(table)
    if parquet:
        write_layer(stored, lake_root(spark), layer, name, files=parquet_files)
    return stored
