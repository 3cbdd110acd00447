"""contrail: batch and streaming analytics on Spark for aircraft telemetry and tabular data.

The package is a set of plain functions over DataFrames:

* ``contrail.sources``   readers and writers (JSON Lines, CSV, Avro, Parquet)
* ``contrail.functions`` column expressions shared by the jobs
* ``contrail.operators`` reusable transformations (cleaning, grouping, sequences, graphs)
* ``contrail.tables``    versioned Parquet tables with a change history, and catalog tables
* ``contrail.plans``     the analytic jobs, one module per subject
* ``contrail.streaming`` Structured Streaming versions of the ingest and telemetry jobs
"""

__version__ = "0.1.0"
