"""Sources: extract tables, delimited text, JSON, stored layers and JDBC."""

from strata.sources.extracts import read_extract
from strata.sources.jdbc import Connection, read_jdbc

__all__ = [
    "Connection",
    "read_extract",
    "read_jdbc",
]
