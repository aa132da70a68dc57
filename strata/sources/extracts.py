"""The extract tables as delivered: one Parquet dataset per table under a
root folder, named ``<table>.parquet``."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

BANK_REGISTRY = "bank_registry"
REGISTRY_PAGES = "registry_pages"
EMPLOYER_RATINGS = "employer_ratings"
EMPLOYER_RATINGS_ALT = "employer_ratings_alt"
COMPLAINT_EXTRACTS = "complaint_extracts"

RAW_TABLES = (BANK_REGISTRY, REGISTRY_PAGES, EMPLOYER_RATINGS, EMPLOYER_RATINGS_ALT, COMPLAINT_EXTRACTS)


def extract_path(root: str, name: str) -> str:
    return f"{root.rstrip('/')}/{name}.parquet"


def read_extract(spark: SparkSession, root: str, name: str) -> DataFrame:
    """Read one extract table. Column pruning and filters reach the scan."""
    return spark.read.parquet(extract_path(root, name))
