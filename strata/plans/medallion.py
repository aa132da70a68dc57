"""The medallion load: raw, trusted and delivery layers end to end.

Each layer is written once and the next layer is built from the stored
tables, so no layer's plan is recomputed and lineage stays short. Every
write replaces its table, which makes the whole load safe to rerun: after a
stop part way, running it again redoes each write in full and leaves exactly
the tables of one clean run. Spark's commit protocol keeps a failed write's
files out of readers' sight.
"""

from __future__ import annotations

import threading
from concurrent.futures import ThreadPoolExecutor
from dataclasses import dataclass, field

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from strata.plans import delivery, trusted
from strata.plans.inputs import Inputs
from strata.plans.storage import store
from strata.sinks.catalog import ensure_schema

LAYERS = ("raw", "trusted", "delivery")
TABLE_ORDER = (
    ("raw", "banks"),
    ("raw", "employers"),
    ("raw", "complaints"),
    ("raw", "crosswalk"),
    ("trusted", "banks"),
    ("trusted", "employers"),
    ("trusted", "complaints"),
    ("delivery", "banks"),
)


class StopRequested(RuntimeError):
    """Raised to stop a load part way (used to exercise restarts)."""


@dataclass
class LoadRun:
    """Bookkeeping of one run: which tables were written."""

    parquet_files: int | None = None
    stop_after: int | None = None
    written: list[tuple[str, str]] = field(default_factory=list)
    _lock: threading.Lock = field(default_factory=threading.Lock)
    _started: int = 0

    def write_all(self, specs: list[tuple[DataFrame, str, str, bool]]) -> list[DataFrame]:
        """Write independent tables concurrently; the first failure is raised
        once every submitted write has finished."""
        with ThreadPoolExecutor(max_workers=len(specs)) as pool:
            futures = [pool.submit(self.write, *spec) for spec in specs]
            return [f.result() for f in futures]

    def ordered(self) -> list[tuple[str, str]]:
        order = {(layer, name): i for i, (layer, name) in enumerate(TABLE_ORDER)}
        return sorted(self.written, key=lambda t: order.get(t, len(order)))

    def write(self, df: DataFrame, layer: str, name: str, parquet: bool) -> DataFrame:
        with self._lock:
            position = self._started
            self._started += 1
        if self.stop_after is not None and position >= self.stop_after:
            # Fail inside the write's own job, as a lost write would.
            df = df.where(F.raise_error(F.lit("load stopped")).isNull())
        try:
            out = store(df, layer, name, parquet=parquet, parquet_files=self.parquet_files)
        except Exception as exc:
            if self.stop_after is not None and position >= self.stop_after:
                raise StopRequested(f"stopped before completing {layer}.{name}") from exc
            raise
        with self._lock:
            self.written.append((layer, name))
        return out


def run_medallion(
    spark: SparkSession,
    root: str,
    parquet_files: int | None = None,
    stop_after: int | None = None,
) -> DataFrame:
    """Run the three layers over the extract tables under ``root``.

    Returns one row per stored table: layer, table_name and its row count,
    counted on the stored table. Any failure propagates, so there is no
    success report after a partial run. ``stop_after`` stops the run during
    the write that follows the first ``stop_after`` writes.
    """
    return run_layers(spark, Inputs(spark, root), parquet_files, stop_after)


def run_layers(
    spark: SparkSession,
    inputs: Inputs,
    parquet_files: int | None = None,
    stop_after: int | None = None,
) -> DataFrame:
    """Run the three layers over any inputs (extract tables or files)."""
    run = LoadRun(parquet_files=parquet_files, stop_after=stop_after)
    for layer in LAYERS:
        ensure_schema(spark, layer)
    # Tables of one layer do not depend on each other: their writes are
    # submitted together, so small tables load while the large one does.
    raw_banks, raw_employers, raw_complaints, raw_crosswalk = run.write_all(
        [
            (inputs.raw_banks, "raw", "banks", False),
            (inputs.raw_employers, "raw", "employers", False),
            (inputs.raw_complaints, "raw", "complaints", False),
            (inputs.crosswalk, "raw", "crosswalk", False),
        ]
    )
    banks, employers, complaints = run.write_all(
        [
            (trusted.clean_banks(raw_banks, raw_crosswalk), "trusted", "banks", True),
            (trusted.clean_employers(raw_employers), "trusted", "employers", True),
            (trusted.clean_complaints(raw_complaints), "trusted", "complaints", True),
        ]
    )
    run.write(delivery.deliver_banks(banks, employers, complaints), "delivery", "banks", parquet=True)
    return stored_counts(spark, run.ordered())


def stored_counts(spark: SparkSession, tables: list[tuple[str, str]]) -> DataFrame:
    """Row count of each stored table, counted on the table."""
    parts = [
        spark.table(f"`{layer}`.`{name}`").agg(F.count(F.lit(1)).alias("row_count")).select(
            F.lit(layer).alias("layer"), F.lit(name).alias("table_name"), "row_count"
        )
        for layer, name in tables
    ]
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def restart_medallion(spark: SparkSession, root: str, stop_after: int = 5, **kwargs) -> DataFrame:
    """Stop a load part way, then start it again on the same inputs and
    storage; returns the counts of the finished run."""
    try:
        run_medallion(spark, root, stop_after=stop_after, **kwargs)
    except StopRequested:
        pass
    return run_medallion(spark, root, **kwargs)



def _medallion_counts_sql() -> str:
    from strata.plans.delivery import DELIVERY_CTES
    from strata.plans.sql_common import with_ctes

    body = """
SELECT 'raw' AS layer, 'banks' AS table_name, (SELECT count(*) FROM bank_registry) AS row_count
UNION ALL SELECT 'raw', 'employers', (SELECT count(*) FROM employer_ratings)
UNION ALL SELECT 'raw', 'complaints', (SELECT count(*) FROM trusted_complaints)
UNION ALL SELECT 'raw', 'crosswalk', (SELECT count(*) FROM crosswalk)
UNION ALL SELECT 'trusted', 'banks', (SELECT count(*) FROM trusted_banks)
UNION ALL SELECT 'trusted', 'employers', (SELECT count(*) FROM trusted_employers)
UNION ALL SELECT 'trusted', 'complaints', (SELECT count(*) FROM trusted_complaints)
UNION ALL SELECT 'delivery', 'banks', (SELECT count(*) FROM delivery_banks)
"""
    return with_ctes(body, **DELIVERY_CTES)


MEDALLION_COUNTS_SQL = _medallion_counts_sql()
