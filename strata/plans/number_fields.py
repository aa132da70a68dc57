"""Number fields checked against their declared marks before a typed load.

The layouts of the staging flow say how each field's numbers are written.
Every table is read once for all its fields: values are grouped by field and,
if unreadable, by their text, which gives both the report and the quarantine.
"""

from __future__ import annotations

import re
import uuid
from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from strata import schemas, settings
from strata.functions.numbers import plain_number
from strata.functions.text import strip
from strata.plans.sql_common import strip_sql
from strata.plans.staging import COMPLAINT_LAYOUT, EMPLOYER_ALT_LAYOUT, EMPLOYER_LAYOUT
from strata.plans.storage import store
from strata.sources import extracts
from strata.sources.files import Field

LAYOUTS = {
    extracts.COMPLAINT_EXTRACTS: COMPLAINT_LAYOUT,
    extracts.EMPLOYER_RATINGS: EMPLOYER_LAYOUT,
    extracts.EMPLOYER_RATINGS_ALT: EMPLOYER_ALT_LAYOUT,
}
MISSING = ("", "-")


def number_fields(layout: Sequence[Field]) -> list[Field]:
    return [f for f in layout if f.kind != "string"]


def _reading(f: Field) -> Column:
    """A field's value: whether it is missing, its number, and its text if unreadable.

    Grouping marks count for nothing wherever they stand.
    """
    text = strip(f.name)
    missing = text.isNull() | text.isin(*MISSING)
    without = F.replace(text, F.lit(f.group), F.lit("")) if f.group else text
    readable = without.rlike(rf"^-?[0-9]+({re.escape(f.decimal)}[0-9]+)?\z")
    return F.struct(
        F.lit(f.name).alias("column_name"),
        F.coalesce(missing, F.lit(True)).alias("missing"),
        F.when(readable & ~missing, plain_number(text, f.decimal, f.group).try_cast("double")).alias("number"),
        F.when(~readable & ~missing, F.col(f.name)).alias("value"),
    )


def read_fields(table: DataFrame, name: str, layout: Sequence[Field]) -> DataFrame:
    """Rows per number field and unreadable text (null for all others), with
    how many are missing and the least and greatest number."""
    values = table.select(F.explode(F.array(*map(_reading, number_fields(layout)))).alias("v")).select("v.*")
    return values.groupBy(F.lit(name).alias("table_name"), "column_name", "value").agg(
        F.count(F.lit(1)).alias("row_count"), F.count_if("missing").alias("missing"), F.min("number").alias("min_value"), F.max("number").alias("max_value")
    )


def validate(tables: Mapping[str, DataFrame]) -> DataFrame:
    """One row per table and number field: rows, missing and unreadable values,
    and the range of the numbers.

    Null, blank and ``-`` are missing. Each distinct unreadable value goes to
    the table ``quarantine.number_fields`` with its table, field and row
    count, replacing those of the last run. A table without rows is not
    reported. ``tables`` maps names of ``LAYOUTS`` to their rows.
    """
    found = None
    for name, table in tables.items():
        part = read_fields(table, name, LAYOUTS[name])
        found = part if found is None else found.unionByName(part)
    found, _ = settings.materialize(found, f"number-fields-{uuid.uuid4().hex[:12]}")
    unreadable = F.col("value").isNotNull()
    store(found.where(unreadable).select("table_name", "column_name", "value", "row_count"), "quarantine", "number_fields")
    return found.groupBy("table_name", "column_name").agg(
        F.sum("row_count").alias("row_count"),
        F.sum("missing").alias("missing"),
        F.coalesce(F.sum(F.when(unreadable, F.col("row_count"))), F.lit(0)).alias("unreadable"),
        F.min("min_value").alias("min_value"),
        F.max("max_value").alias("max_value"),
    )


def _field_sql(table: str, f: Field) -> str:
    text = f"coalesce({strip_sql(f.name)}, '')"
    plain = f"replace({text}, '{f.group}', '')"
    readable = f"(regexp_full_match({plain}, '-?[0-9]+([{f.decimal}][0-9]+)?'))"
    number = f"CASE WHEN {readable} THEN CAST(replace({plain}, '{f.decimal}', '.') AS DOUBLE) END"
    where = f" WHERE NOT contains(source_file, '{schemas.PLACEHOLDER_MARKER}')" if table == extracts.COMPLAINT_EXTRACTS else ""
    return (
        f"SELECT '{table}' AS table_name, '{f.name}' AS column_name, count(*) AS row_count, "
        f"count(*) FILTER ({text} IN ('', '-')) AS missing, count(*) FILTER ({text} NOT IN ('', '-') AND NOT {readable}) AS unreadable, "
        f"min({number}) AS min_value, max({number}) AS max_value FROM {table}{where}"
    )


VALIDATE_NUMBER_FIELDS_SQL = "\nUNION ALL ".join(_field_sql(table, f) for table, layout in LAYOUTS.items() for f in number_fields(layout))
