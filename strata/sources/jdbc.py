"""JDBC source. Connection settings come from the caller or from ``DB_*``
environment variables, with no defaults for credentials."""

from __future__ import annotations

import os
from dataclasses import dataclass, field

from pyspark.sql import DataFrame, SparkSession


@dataclass(frozen=True)
class Connection:
    url: str
    user: str | None = None
    password: str | None = None
    driver: str | None = None
    options: dict = field(default_factory=dict)

    @classmethod
    def from_env(cls, prefix: str = "DB_") -> "Connection":
        """Build from ``DB_URL`` (or ``DB_HOST``/``DB_PORT``/``DB_NAME``),
        ``DB_USER``, ``DB_PASSWORD`` and ``DB_DRIVER``."""
        env = os.environ
        url = env.get(prefix + "URL")
        if not url:
            host, port, name = env[prefix + "HOST"], env[prefix + "PORT"], env[prefix + "NAME"]
            url = f"jdbc:postgresql://{host}:{port}/{name}"
        return cls(url, env.get(prefix + "USER"), env.get(prefix + "PASSWORD"), env.get(prefix + "DRIVER"))

    def properties(self) -> dict:
        props = dict(self.options)
        if self.user is not None:
            props["user"] = self.user
        if self.password is not None:
            props["password"] = self.password
        if self.driver is not None:
            props["driver"] = self.driver
        return props


def read_jdbc(
    spark: SparkSession,
    conn: Connection,
    table: str | None = None,
    query: str | None = None,
    partition_column: str | None = None,
    lower_bound=None,
    upper_bound=None,
    num_partitions: int | None = None,
    fetch_size: int = 10_000,
) -> DataFrame:
    """Read a table, or the result of a ``SELECT``, over JDBC.

    A table read can be split into ``num_partitions`` range reads on a
    numeric ``partition_column`` so that the load runs in parallel.
    """
    if (table is None) == (query is None):
        raise ValueError("give exactly one of table or query")
    reader = spark.read.format("jdbc").option("url", conn.url).option("fetchsize", fetch_size)
    for k, v in conn.properties().items():
        reader = reader.option(k, v)
    if query is not None:
        return reader.option("query", query).load()
    reader = reader.option("dbtable", table)
    if partition_column is not None:
        reader = (
            reader.option("partitionColumn", partition_column)
            .option("lowerBound", lower_bound)
            .option("upperBound", upper_bound)
            .option("numPartitions", num_partitions or 8)
        )
    return reader.load()
