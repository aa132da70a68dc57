"""Raw layer: the extracts as received, with only structural fixes.

Each extract table stands for the files the ingestion receives: the bank
registry as tab-separated UTF-8 text, employer ratings as pipe-separated
text, quarterly complaints as semicolon-separated Latin-1 files (one per
quarter, with a ghost column from a trailing separator), registry responses
as saved JSON pages. The ``read_*_files`` functions read those files; the
``raw_*`` functions take the frames and apply the raw-layer rules.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from strata import schemas
from strata.operators.frames import drop_ghost_columns, project, repair_headers
from strata.sources.files import read_delimited


def raw_banks(extract: DataFrame) -> DataFrame:
    """The registry extract unchanged, as three strings in file order."""
    return extract.select([F.col(c).cast("string").alias(c) for c in schemas.BANK_COLUMNS])


def raw_employers(extract: DataFrame) -> DataFrame:
    """The main employer scrape unchanged (23 strings)."""
    return extract.select([F.col(c).cast("string").alias(c) for c in schemas.EMPLOYER_COLUMNS])


def raw_complaints(extract: DataFrame, source_column: str = schemas.C_SOURCE) -> DataFrame:
    """Quarterly complaint rows: ghost columns dropped, misread header
    characters repaired, rows of placeholder files skipped.

    The file name and landing time stay as lineage columns.
    """
    df = drop_ghost_columns(repair_headers(extract, schemas.HEADER_REPAIRS))
    if source_column in df.columns:
        name = F.col(source_column)
        df = df.filter(name.isNull() | ~name.contains(schemas.PLACEHOLDER_MARKER))
    return df


def read_bank_files(spark: SparkSession, paths, **options) -> DataFrame:
    """Read registry extracts: tab-separated UTF-8 with a header.

    UTF-8 (not Latin-1) keeps U+FFFD visible, which marks names to repair.
    """
    return read_delimited(spark, paths, sep="\t", encoding="UTF-8", **options)


def read_employer_files(spark: SparkSession, paths, **options) -> DataFrame:
    """Read employer scrapes: pipe-separated UTF-8 with a header."""
    return read_delimited(spark, paths, sep="|", encoding="UTF-8", **options)


def read_complaint_files(spark: SparkSession, paths, glob: str | None = "*.csv", **options) -> DataFrame:
    """Read quarterly complaint files: semicolon-separated Latin-1, one
    header each, placeholder files skipped, file name kept per row.

    Files of one layout are read positionally; read files with different
    column orders separately and stack them with ``union_aligned``.
    """
    df = read_delimited(
        spark,
        paths,
        sep=";",
        encoding="ISO-8859-1",
        glob=glob,
        exclude=schemas.PLACEHOLDER_MARKER,
        source_column=schemas.C_SOURCE,
        **options,
    )
    return drop_ghost_columns(repair_headers(df, schemas.HEADER_REPAIRS))


def complaint_data_columns(df: DataFrame) -> DataFrame:
    """The fourteen data columns of a complaint table, in file order."""
    return project(df, schemas.COMPLAINT_COLUMNS)


INGEST_RAW_BANKS_SQL = "SELECT CAST(Segmento AS VARCHAR) AS Segmento, CAST(CNPJ AS VARCHAR) AS CNPJ, CAST(Nome AS VARCHAR) AS Nome FROM bank_registry"

INGEST_RAW_EMPLOYERS_SQL = "SELECT " + ", ".join(schemas.EMPLOYER_COLUMNS) + " FROM employer_ratings"

INGEST_RAW_COMPLAINTS_SQL = (
    "SELECT "
    + ", ".join(schemas.COMPLAINT_COLUMNS)
    + ", source_file, file_modified_at AT TIME ZONE 'UTC' AS file_modified_at FROM complaint_extracts"
    + f" WHERE source_file IS NULL OR NOT contains(source_file, '{schemas.PLACEHOLDER_MARKER}')"
)
