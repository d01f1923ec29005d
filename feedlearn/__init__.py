"""Spark-native pipeline for a labelled digit-feature feed.

The package ingests JSON feature messages into a Parquet record table,
answers SQL over the records, reports pipeline health, and runs a
champion/challenger continual-learning loop for a small MLP classifier.
Every step is a DataFrame or Structured Streaming operator.

Layout:

* ``functions``  - column expressions: record layout, JSON codec, time.
* ``sources``    - table and topic readers.
* ``operators``  - DataFrame -> DataFrame building blocks.
* ``streaming``  - Structured Streaming jobs (ingest, rolling metrics).
* ``plans``      - end-to-end jobs of ``(spark, tables_dir)``.
"""

__all__ = ["functions", "operators", "plans", "sources", "streaming"]
