"""Temporary views over the extracts and the cleaned layers, so analysts can
query them with ``spark.sql`` the way they queried the warehouse tables.

The views are lazy: each query plans the cleaning steps it needs, and
Catalyst prunes columns and pushes filters down to the extract scans.
"""

from __future__ import annotations

from pyspark.sql import SparkSession

from strata.plans.inputs import Inputs
from strata.sources import extracts

LAYER_VIEWS = {
    "raw_banks": "raw_banks",
    "raw_employers": "raw_employers",
    "raw_complaints": "raw_complaints",
    "registry_records": "registry_records",
    "crosswalk": "crosswalk",
    "trusted_banks": "banks",
    "trusted_employers": "employers",
    "trusted_complaints": "complaints",
    "complaints_by_institution": "by_institution",
    "complaints_by_group": "by_group",
    "delivery_banks": "delivery",
}


def register_views(spark: SparkSession, root: str, prefix: str = "") -> list[str]:
    """Create (or replace) temporary views of the extract tables and of
    every layer; returns the view names."""
    inputs = Inputs(spark, root)
    names = []
    for table in extracts.RAW_TABLES:
        inputs.extract(table).createOrReplaceTempView(prefix + table)
        names.append(prefix + table)
    for view, attr in LAYER_VIEWS.items():
        getattr(inputs, attr).createOrReplaceTempView(prefix + view)
        names.append(prefix + view)
    return names
