"""Roll-ups and counts. Every aggregate here is algebraic (sum, count, min,
max, max_by), so Spark combines it map-side before the shuffle and a hot key
sends one partial row per task, not all of its rows."""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from strata.functions.numbers import count_value
from strata.functions.text import col_of
from strata.operators.frames import q


def mean_of(c) -> Column:
    """Mean of the non-null values as double: the exact sum divided by the count."""
    x = col_of(c)
    return F.sum(x).cast("double") / F.count(x)


def summarize(
    df: DataFrame,
    key: Column | str,
    total: str,
    index: str,
    period: str,
    key_name: str | None = None,
    extra_keys: Sequence[str] = (),
) -> DataFrame:
    """Complaint metrics per key: ``total_reclamacoes`` (sum of the count
    column read as plain digits; null when every value is null),
    ``indice_medio`` (mean of the non-null index) and
    ``trimestres_com_reclamacao`` (rows whose period is not null)."""
    k = col_of(key)
    if key_name:
        k = k.alias(key_name)
    return df.groupBy(k, *[F.col(q(c)) for c in extra_keys]).agg(
        F.sum(count_value(total)).alias("total_reclamacoes"),
        mean_of(index).alias("indice_medio"),
        F.count(col_of(period)).alias("trimestres_com_reclamacao"),
    )


def group_counts(df: DataFrame, keys: Sequence[str], name: str = "row_count") -> DataFrame:
    """Rows per key combination, null keys forming their own group, in key
    order (nulls first)."""
    cols = [F.col(q(k)) for k in keys]
    return df.groupBy(*cols).agg(F.count(F.lit(1)).alias(name)).orderBy(*[c.asc_nulls_first() for c in cols])


def last_per_key(df: DataFrame, key: str, order_by: Sequence[str], values: Sequence[str]) -> DataFrame:
    """The last row per key by ``order_by`` (ties are not expected)."""
    payload = F.struct(*[F.col(q(v)) for v in values])
    order = F.struct(*[F.col(q(o)) for o in order_by])
    return df.groupBy(F.col(q(key))).agg(F.max_by(payload, order).alias("__last")).select(
        F.col(q(key)), *[F.col(f"__last.{q(v)}").alias(v) for v in values]
    )


def distinct_of(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    return df.select([F.col(q(c)) for c in columns]).distinct()


def distinct_count(c) -> Column:
    """Exact count of distinct non-null values."""
    return F.count_distinct(col_of(c))


def count_where(df: DataFrame, conditions: Mapping[str, Column]) -> DataFrame:
    """One row counting the rows meeting each condition, in a single pass."""
    return df.agg(*[F.count_if(F.coalesce(cond, F.lit(False))).alias(name) for name, cond in conditions.items()])
