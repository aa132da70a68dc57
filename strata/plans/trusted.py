"""Trusted layer: cleaned banks, employers and complaints. No row is dropped
except denied employers."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from strata import schemas
from strata.functions.numbers import parse_number
from strata.functions.text import blank_to, fill_missing, is_present, pad_key
from strata.operators.frames import drop_ghost_columns, exclude_values, project, repair_headers
from strata.operators.joins import repair_from


def clean_banks(raw: DataFrame, crosswalk: DataFrame) -> DataFrame:
    """Pad ids to 8, repair names holding U+FFFD from the crosswalk (by
    padded id), then fill a missing name or segment with ``NAO_INFORMADO``.

    Columns: CNPJ, Segmento, Nome.
    """
    padded = raw.select(pad_key("CNPJ").alias("CNPJ"), F.col("Segmento"), F.col("Nome"))
    repaired = repair_from(padded, crosswalk, on="CNPJ", column="Nome")
    return repaired.select(
        F.col("CNPJ"),
        fill_missing("Segmento", schemas.NOT_REPORTED).alias("Segmento"),
        fill_missing("Nome", schemas.NOT_REPORTED).alias("Nome"),
    )


def clean_employers(raw: DataFrame, denylist=schemas.EMPLOYER_DENYLIST) -> DataFrame:
    """Remove denied employer names (a null name is kept) and fill a missing
    founding year with ``NAO_INFORMADO``. All 23 columns stay strings."""
    kept = exclude_values(raw, "employer_name", denylist)
    return kept.withColumn("employer_founded", fill_missing("employer_founded", schemas.NOT_REPORTED))


def clean_complaints(raw: DataFrame, pad_id: bool = True, keep: tuple[str, ...] = ()) -> DataFrame:
    """Clean complaint rows; none is dropped.

    * the institution id is stripped and zero-padded to 8 (``pad_id``), and a
      missing id becomes ``NAO_SE_APLICA`` (banking groups have none);
    * ``indice_disponivel`` tells whether the index text is non-blank;
    * the index is parsed from ``1.234,56`` into ``decimal(18,2)``; junk
      such as ``n/d`` or ``NaN`` becomes null.

    Columns: the fourteen data columns, then ``indice_disponivel``, then
    any ``keep`` columns (such as the file lineage).
    """
    df = drop_ghost_columns(repair_headers(raw, schemas.HEADER_REPAIRS))
    key = pad_key(schemas.C_ID) if pad_id else F.col(schemas.C_ID)
    cleaned = df.withColumns(
        {
            schemas.C_ID: blank_to(key, schemas.NOT_APPLICABLE),
            schemas.C_INDEX: parse_number(schemas.C_INDEX),
            schemas.C_AVAILABLE: is_present(schemas.C_INDEX),
        }
    )
    return project(cleaned, [*schemas.COMPLAINT_COLUMNS, schemas.C_AVAILABLE, *keep])
