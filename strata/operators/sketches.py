"""Approximate aggregates with stated error, all built on Spark's mergeable
sketches (HyperLogLog++ for distinct counts, Greenwald-Khanna summaries for
quantiles), so partial sketches are combined map-side and only they cross
the shuffle.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from strata.functions.text import col_of

# Relative standard deviation of the distinct-count sketch: 1% keeps
# estimates well inside a 5% bound (16K registers, about 12 KB per group).
DISTINCT_RSD = 0.01
# Quantile accuracy: rank error at most n / QUANTILE_ACCURACY.
QUANTILE_ACCURACY = 10_000


def approx_distinct_by(df: DataFrame, keys: Sequence[str], column, name: str, rsd: float = DISTINCT_RSD) -> DataFrame:
    """Estimated distinct values of ``column`` per key group."""
    return df.groupBy(*keys).agg(F.approx_count_distinct(col_of(column), rsd).alias(name))


def approx_quantiles_by(
    df: DataFrame,
    keys: Sequence[str],
    column,
    probabilities: Sequence[float],
    names: Sequence[str],
    accuracy: int = QUANTILE_ACCURACY,
    count_name: str = "n",
) -> DataFrame:
    """Exact non-null count and approximate quantiles of ``column`` per key
    group. Each quantile is one of the group's values, with rank error at
    most n / accuracy."""
    x = col_of(column)
    q = F.percentile_approx(x, list(probabilities), accuracy)
    out = df.where(x.isNotNull()).groupBy(*keys).agg(F.count(x).alias(count_name), q.alias("__q"))
    return out.select(
        *keys, count_name, *[F.col("__q")[i].cast("double").alias(n) for i, n in enumerate(names)]
    )


def frequent_items(df: DataFrame, item: Column, threshold: float, key_name: str = "key", share_name: str = "share") -> DataFrame:
    """Items holding at least ``threshold`` of all rows, with their share.

    Counts are combined map-side per item (a hot item sends one partial row
    per task), and the table total is the sum of these counts, taken from the
    same shuffle by a scalar subquery, so the table is read once. Shares
    are exact, which is within any stated error.
    """
    counts = df.groupBy(item.alias(key_name)).agg(F.count(F.lit(1)).alias("__n"))
    total = counts.select(F.sum("__n")).scalar()
    return counts.where(F.col("__n") >= F.lit(threshold) * total).select(
        key_name, (F.col("__n") / total).cast("double").alias(share_name)
    )
