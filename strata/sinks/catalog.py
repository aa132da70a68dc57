"""Catalog sink: layer schemas and tables in the session's catalog.

Tables are created with an explicit location under the storage root; a rerun
with ``overwrite`` replaces a table as a whole.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession

from strata import settings


def ensure_schema(spark: SparkSession, schema: str) -> None:
    spark.sql(f"CREATE SCHEMA IF NOT EXISTS `{schema}`")


def table_location(spark: SparkSession, schema: str, table: str) -> str:
    return settings.storage_path(spark, "tables", schema, table)


def ensure_table(spark: SparkSession, schema: str, table: str, ddl: str) -> None:
    """Create the schema, and the table from a column DDL, if absent."""
    ensure_schema(spark, schema)
    location = table_location(spark, schema, table)
    spark.sql(
        f"CREATE TABLE IF NOT EXISTS `{schema}`.`{table}` ({ddl}) USING parquet LOCATION '{location}'"
    )


def save_table(df: DataFrame, schema: str, table: str, mode: str = "overwrite") -> str:
    """Load a layer table, creating the schema and table if absent.

    ``overwrite`` writes the new rows to a folder of their own and then points
    the table there, so readers see all old rows or all new ones, also after
    a stopped load; earlier folders stay until a clean-up (see
    ``strata.plans.maintenance``).
    ``append`` adds rows, matching columns by name.
    """
    spark = df.sparkSession
    name = f"`{schema}`.`{table}`"
    if mode == "append":
        ensure_table(spark, schema, table, df.schema.toDDL())
        df.select([f"`{c}`" for c in spark.table(name).columns]).write.mode("append").insertInto(name)
        return name
    ensure_schema(spark, schema)
    folders = f"{table_location(spark, schema, table)}-"
    location = settings.own_folders.add(f"{folders}{uuid.uuid4().hex}")
    df.write.parquet(location)
    settings.refuse_unshared_folder(spark, location)
    columns = lambda frame: [(f.name, f.dataType) for f in frame.schema]
    if spark.catalog.tableExists(f"{schema}.{table}"):
        if columns(spark.table(name)) == columns(df):
            spark.sql(f"ALTER TABLE {name} SET LOCATION '{location}'")
            spark.catalog.refreshTable(name)
            settings.own_folders.retire_others(folders, location)
            return name
        # The table is external: only its definition goes, no file.
        spark.sql(f"DROP TABLE {name}")
    spark.sql(f"CREATE TABLE {name} ({df.schema.toDDL()}) USING parquet LOCATION '{location}'")
    settings.own_folders.retire_others(folders, location)
    return name
