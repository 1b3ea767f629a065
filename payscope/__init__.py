"""payscope: payment-transaction analytics and fraud modelling on Spark.

The package is a library of plain functions that take and return Spark
DataFrames.  Modules:

* ``sources``   - reading the transaction feed, score tables, card tables,
                  raw CSV score feeds and saved model bundles; sinks.
* ``functions`` - column expressions shared by the operators.
* ``operators`` - relational building blocks: fraud rates, per-user
                  sequences and sessions, splits, profiling, evaluation.
* ``plans``     - end-to-end jobs: model training, reports, batch scoring.
* ``streaming`` - Structured Streaming versions of the ingest and rates.
"""

__version__ = "0.1.0"
