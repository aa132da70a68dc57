"""Entity joins: crosswalk repair, name joins, fallback joins, lookups.

No join is hinted to broadcast. Adaptive execution measures each side at run
time and turns a sort-merge join into a broadcast hash join only when the
measured side is under ``spark.sql.adaptive.autoBroadcastJoinThreshold``,
which is the size check the data needs: every dimension here grows with the
data.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from strata.functions.text import is_broken, prefer
from strata.operators.frames import q


def repair_from(
    df: DataFrame,
    crosswalk: DataFrame,
    on: str,
    column: str,
    crosswalk_key: str = "CNPJ",
    crosswalk_value: str = "Nome_DePara",
) -> DataFrame:
    """Replace broken text (holding U+FFFD) with the crosswalk's value for
    the row's key. A broken value with no entry, or with a null key, stays.

    Only broken rows take part in the join: the rest pass straight through,
    so the shuffle carries the few broken rows, not the whole table.
    """
    columns = df.columns
    broken = is_broken(column) & F.col(q(on)).isNotNull()
    fine = df.filter(~broken)
    lookup = crosswalk.select(
        F.col(q(crosswalk_key)).alias("__key"), F.col(q(crosswalk_value)).alias("__value")
    )
    fixed = (
        df.filter(broken)
        .join(lookup, F.col(q(on)) == F.col("__key"), "left")
        .withColumn(column, prefer("__value", column))
        .select([F.col(q(c)) for c in columns])
    )
    return fine.unionByName(fixed)


def join_on_name(
    left: DataFrame,
    right: DataFrame,
    left_key: Column,
    right_key: Column,
    columns: Sequence[str],
    key_name: str = "__name_key",
) -> DataFrame:
    """Left join on computed name keys, attaching ``columns`` of the right.

    A repeated key on the right multiplies left rows; null keys never match.
    """
    r = right.select(right_key.alias(key_name), *[F.col(q(c)) for c in columns])
    return left.withColumn(key_name, left_key).join(r, key_name, "left")


def join_with_fallback(
    df: DataFrame,
    primary: DataFrame,
    primary_on: str,
    fallback: DataFrame,
    fallback_on: str,
    metrics: Sequence[str],
    suffix: str = "__fallback",
) -> DataFrame:
    """Attach metrics joined by one key, falling back per column to metrics
    joined by another key. Rows matching neither keep nulls.

    Both metric tables must be unique on their key (roll-ups are), so the
    row count of ``df`` is preserved.
    """
    fb = fallback.select(
        F.col(q(fallback_on)), *[F.col(q(m)).alias(m + suffix) for m in metrics]
    )
    out = df.join(primary.select(F.col(q(primary_on)), *[F.col(q(m)) for m in metrics]), primary_on, "left")
    out = out.join(fb, fallback_on, "left")
    return out.withColumns({m: prefer(m, m + suffix) for m in metrics}).drop(*[m + suffix for m in metrics])


def last_rows(
    dim: DataFrame,
    key: Column,
    values: Mapping[str, str],
    order_by: Sequence[Column],
    key_name: str = "__k",
) -> DataFrame:
    """One row per non-null key of a dimension: the last by ``order_by``.

    ``values`` maps dimension columns to output names. Rows tied on
    ``order_by`` are ordered by their values, so
    the choice is deterministic and the same on every recomputation. It is
    an aggregate (``max_by``), combined map-side, so a repeated key costs
    one partial row per task.
    """
    payload = F.struct(*[F.col(q(src)).alias(dst) for src, dst in values.items()])
    order = F.struct(*order_by, payload)
    picked = dim.where(key.isNotNull()).select(key.alias(key_name), payload.alias("__v"), order.alias("__o"))
    last = picked.groupBy(key_name).agg(F.max_by("__v", "__o").alias("__v"))
    return last.select(key_name, *[F.col(f"__v.{q(dst)}").alias(dst) for dst in values.values()])


def lookup(
    df: DataFrame,
    dim: DataFrame,
    on: tuple[str, Column] | str,
    values: Mapping[str, str],
    order_by: Sequence[Column],
    defaults: Mapping[str, object] | None = None,
) -> DataFrame:
    """Attach values from at most one dimension row per key.

    ``on`` is a shared column name, or a pair (row column name, dimension
    key expression). ``values`` maps dimension columns to output names.
    When a key repeats in the dimension, the last row by ``order_by`` wins,
    so the input row count is preserved. Null keys match nothing; unmatched
    rows get ``defaults``.
    """
    if isinstance(on, str):
        row_col, dim_key = on, F.col(q(on))
    else:
        row_col, dim_key = on
    last = last_rows(dim, dim_key, values, order_by)
    out = df.join(last, F.col(q(row_col)) == F.col("__k"), "left").drop("__k")
    if defaults:
        out = out.withColumns({k: F.coalesce(F.col(q(k)), F.lit(v)) for k, v in defaults.items()})
    return out


def unmatched(left: DataFrame, right: DataFrame, left_key: Column, right_key: Column) -> DataFrame:
    """Rows of ``left`` whose key matches no row of ``right``.

    A null key never matches, so such rows are always returned.
    """
    keys = right.select(right_key.alias("__rkey")).where(F.col("__rkey").isNotNull())
    return (
        left.withColumn("__lkey", left_key)
        .join(keys, F.col("__lkey") == F.col("__rkey"), "left_anti")
        .drop("__lkey")
    )
