"""Projections, filters, limits and set operations."""

from __future__ import annotations

import re
from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from strata.functions.text import col_of


def q(name: str) -> str:
    """Backtick-quote a column name (names may hold spaces, dots or '%')."""
    return "`" + name.replace("`", "``") + "`"


def project(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Keep and reorder the listed columns."""
    return df.select([F.col(q(c)) for c in columns])


def add_null_columns(df: DataFrame, types: Mapping[str, T.DataType | str]) -> DataFrame:
    """Add typed null columns."""
    return df.withColumns({name: F.lit(None).cast(t) for name, t in types.items()})


def reshape(df: DataFrame, drop: Sequence[str] = (), rename: Mapping[str, str] | None = None) -> DataFrame:
    """Drop helper columns and rename others."""
    out = df.drop(*drop) if drop else df
    return out.withColumnsRenamed(dict(rename)) if rename else out


_GHOST = re.compile(r"^(Unnamed: ?\d+|_c\d+)$")


def drop_ghost_columns(df: DataFrame) -> DataFrame:
    """Drop columns an empty header produced: Spark names them ``_c<N>``,
    other readers ``Unnamed: <N>``."""
    return df.select([F.col(q(c)) for c in df.columns if not _GHOST.match(c)])


def repair_headers(df: DataFrame, replacements: Mapping[str, str]) -> DataFrame:
    """Replace characters in column names (a misread dash, for example)."""
    names = []
    for c in df.columns:
        for bad, good in replacements.items():
            c = c.replace(bad, good)
        names.append(c)
    return df.toDF(*names)


def split_by(df: DataFrame, column: str, values: Sequence[str]) -> dict[str, DataFrame]:
    """One filtered frame per value, matched exactly; other values go nowhere."""
    return {v: df.filter(F.col(q(column)) == F.lit(v)) for v in values}


def exclude_values(df: DataFrame, column: str, values: Sequence[str]) -> DataFrame:
    """Remove rows whose value is listed; null values are kept."""
    c = F.col(q(column))
    return df.filter(c.isNull() | ~c.isin(list(values)))


def matches(c, pattern: str, case: bool = True) -> Column:
    """True when a regular expression matches anywhere; null is false.

    With ``case=False`` letters match regardless of Unicode case.
    """
    flags = "" if case else "(?iu)"
    return F.coalesce(col_of(c).rlike(flags + pattern), F.lit(False))


def search(df: DataFrame, column: str, pattern: str, case: bool = True) -> DataFrame:
    """Keep rows whose text matches a pattern anywhere."""
    return df.filter(matches(column, pattern, case))


def require(df: DataFrame, columns: Sequence[str], non_empty: bool = False) -> DataFrame:
    """Keep rows where every listed column is present (and non-empty)."""
    cond = F.lit(True)
    for c in columns:
        x = F.col(q(c))
        cond = cond & x.isNotNull()
        if non_empty:
            cond = cond & (x != F.lit(""))
    return df.filter(cond)


def preview(df: DataFrame, columns: Sequence[str], n: int, order_by: Sequence[Column]) -> DataFrame:
    """The first ``n`` rows of chosen columns under an explicit order.

    Spark plans ``orderBy(...).limit(n)`` as a top-k: each task keeps n rows
    and only those are merged, so no full sort or shuffle of the table.
    """
    return df.orderBy(*order_by).limit(n).select([F.col(q(c)) for c in columns])


def union_aligned(
    dfs: Sequence[DataFrame],
    columns: Sequence[str] | None = None,
    source_col: str | None = None,
) -> DataFrame:
    """Append tables by column name, filling missing columns with null and
    keeping duplicates. ``source_col`` records each row's input ordinal, so
    "head rows before tail rows" survives as data rather than row order."""
    parts = []
    for i, df in enumerate(dfs):
        parts.append(df.withColumn(source_col, F.lit(i)) if source_col else df)
    out = parts[0]
    for part in parts[1:]:
        out = out.unionByName(part, allowMissingColumns=True)
    if columns is not None:
        keep = list(columns) + ([source_col] if source_col else [])
        missing = {c: F.lit(None).cast("string") for c in keep if c not in out.columns}
        out = out.withColumns(missing) if missing else out
        out = project(out, keep)
    return out


def common_keys(a: DataFrame, b: DataFrame, a_key: str, b_key: str, name: str | None = None) -> DataFrame:
    """Distinct non-null keys present in both tables.

    Both sides are reduced to distinct keys first, so a frequent key crosses
    the shuffle once per task."""
    name = name or a_key
    left = a.select(F.col(q(a_key)).alias(name)).where(F.col(q(name)).isNotNull())
    right = b.select(F.col(q(b_key)).alias(name)).where(F.col(q(name)).isNotNull())
    return left.distinct().join(right.distinct(), name)


def key_set(df: DataFrame, key: str, minus: Sequence[str] | DataFrame = ()) -> DataFrame:
    """Distinct non-null keys, less literal values or the keys of another frame."""
    keys = df.select(F.col(q(key))).where(F.col(q(key)).isNotNull())
    if isinstance(minus, DataFrame):
        return keys.subtract(minus.select(minus.columns[0]))
    if minus:
        keys = keys.where(~F.col(q(key)).isin(list(minus)))
    return keys.distinct()
