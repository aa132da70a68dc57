"""Data-quality reports, returned as DataFrames."""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from strata.functions.text import is_broken
from strata.operators.frames import q


def null_profile(df: DataFrame, table_name: str) -> DataFrame:
    """Null count of every top-level column next to the row count, from one
    aggregation pass. An array column is null only when the array is."""
    counts = [F.count_if(F.col(q(c)).isNull()).alias(f"n{i}") for i, c in enumerate(df.columns)]
    wide = df.agg(F.count(F.lit(1)).alias("row_count"), *counts)
    pairs = [F.struct(F.lit(c).alias("column_name"), F.col(f"n{i}").alias("null_count")) for i, c in enumerate(df.columns)]
    return wide.select(
        F.lit(table_name).alias("table_name"), F.inline(F.array(*pairs)), F.col("row_count")
    )


def shape(tables: Mapping[str, DataFrame]) -> DataFrame:
    """Row count, column count and column names of each table."""
    parts = []
    for name, df in tables.items():
        parts.append(
            df.agg(F.count(F.lit(1)).alias("row_count")).select(
                F.lit(name).alias("table_name"),
                F.col("row_count"),
                F.lit(len(df.columns)).alias("column_count"),
                F.array(*[F.lit(c) for c in df.columns]).alias("column_names"),
            )
        )
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def repair_audit(before: DataFrame, after: DataFrame, column: str) -> DataFrame:
    """Broken names (holding U+FFFD) before and after a repair.

    Both tables are tagged and counted in one aggregation pass.
    """
    tagged = before.select(F.lit(True).alias("__before"), is_broken(column).alias("__broken")).unionByName(
        after.select(F.lit(False).alias("__before"), is_broken(column).alias("__broken"))
    )
    out = tagged.agg(
        F.count_if("__before").alias("bank_rows"),
        F.count_if(F.col("__before") & F.col("__broken")).alias("broken_before"),
        F.count_if(~F.col("__before") & F.col("__broken")).alias("broken_after"),
    )
    return out.withColumn("repaired", F.col("broken_before") - F.col("broken_after"))


def key_coverage(a_keys: DataFrame, b_keys: DataFrame, names: Sequence[str] = ("a_ids", "b_ids", "common_ids")) -> DataFrame:
    """Distinct keys on each side and in both.

    Each input is a one-column frame of keys (nulls ignored). The keys of
    both sides are tagged and grouped once, so there is a single shuffle of
    already de-duplicated partial rows.
    """
    a = a_keys.select(F.col(a_keys.columns[0]).alias("k"), F.lit(True).alias("in_a"), F.lit(False).alias("in_b"))
    b = b_keys.select(F.col(b_keys.columns[0]).alias("k"), F.lit(False).alias("in_a"), F.lit(True).alias("in_b"))
    tagged = a.unionByName(b).where(F.col("k").isNotNull())
    per_key = tagged.groupBy("k").agg(F.bool_or("in_a").alias("in_a"), F.bool_or("in_b").alias("in_b"))
    return per_key.agg(
        F.count_if("in_a").alias(names[0]),
        F.count_if("in_b").alias(names[1]),
        F.count_if(F.col("in_a") & F.col("in_b")).alias(names[2]),
    )


def match_rate(joined: DataFrame, matched: Column) -> DataFrame:
    """Rows after a left join, those matched, and their ratio."""
    out = joined.agg(F.count(F.lit(1)).alias("joined_rows"), F.count_if(matched).alias("matched_rows"))
    return out.withColumn(
        "match_rate",
        F.when(F.col("joined_rows") > 0, F.col("matched_rows").cast("double") / F.col("joined_rows")),
    )


def probe_names(tables: Mapping[str, tuple[DataFrame, str, str]], terms: Sequence[str]) -> DataFrame:
    """How each term is spelled and keyed in each table, ignoring case.

    ``tables`` maps a source label to (frame, id column, name column). One
    distinct row per (term, source, id, name); a row matching two terms
    appears once per term.
    """
    parts = []
    term_array = F.array(*[F.lit(t) for t in terms])
    for source, (df, id_col, name_col) in tables.items():
        name = F.col(q(name_col))
        hits = F.filter(term_array, lambda t: F.coalesce(F.lower(name).contains(F.lower(t)), F.lit(False)))
        parts.append(
            df.select(
                F.explode(hits).alias("term"),
                F.lit(source).alias("source"),
                F.col(q(id_col)).alias("id"),
                name.alias("name"),
            )
        )
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out.distinct()
