"""Sinks: Parquet layers, the JSON crosswalk, JDBC and catalog tables."""

from strata.sinks.catalog import ensure_schema, ensure_table, save_table
from strata.sinks.files import write_json_map, write_layer
from strata.sinks.jdbc import write_jdbc

__all__ = ["ensure_schema", "ensure_table", "save_table", "write_jdbc", "write_json_map", "write_layer"]
