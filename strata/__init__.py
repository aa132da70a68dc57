"""strata: layered (raw -> trusted -> delivery) ingestion of bank registry,
employer-rating and customer-complaint extracts on Apache Spark.

The package is organised by role:

* ``strata.functions`` - Column -> Column helpers (key padding, Unicode trim,
  locale-aware number parsing, name keys).
* ``strata.sources`` / ``strata.sinks`` - readers and writers for delimited
  text, JSON, Parquet layers, JDBC and catalog tables.
* ``strata.operators`` - reusable DataFrame -> DataFrame operators (filters,
  joins, roll-ups, data-quality reports, approximate sketches, graph
  components).
* ``strata.plans`` - the pipelines and reports composed from the operators.
* ``strata.streaming`` - Structured Streaming versions of the incremental jobs.
* ``strata.jobs`` - one callable per named job, taking ``(spark, root)`` where
  ``root`` is the folder holding the extract tables.
"""

__all__ = ["functions", "sources", "sinks", "operators", "plans", "streaming", "jobs"]
