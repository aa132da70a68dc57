"""JDBC sink."""

from __future__ import annotations

from pyspark.sql import DataFrame

from strata.sources.jdbc import Connection


def write_jdbc(
    df: DataFrame,
    conn: Connection,
    table: str,
    mode: str = "overwrite",
    batch: int = 1000,
    num_partitions: int | None = None,
    truncate: bool = False,
) -> None:
    """Load a table over JDBC.

    ``overwrite`` drops and recreates the table (or truncates it with
    ``truncate=True``); ``append`` adds rows. Rows are sent in batches of
    ``batch``; ``num_partitions`` caps the concurrent connections.
    """
    writer = (
        df.write.format("jdbc")
        .mode(mode)
        .option("url", conn.url)
        .option("dbtable", table)
        .option("batchsize", batch)
        .option("truncate", truncate)
    )
    if num_partitions:
        writer = writer.option("numPartitions", num_partitions)
    for k, v in conn.properties().items():
        writer = writer.option(k, v)
    writer.save()
