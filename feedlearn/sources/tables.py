"""Readers for the pipeline's Parquet tables.

Tables live as ``<tables_dir>/<name>.parquet`` on any Hadoop file system.
The record table is read with its schema, so a table that was never written
(or left empty by a reset) is an empty DataFrame rather than an error.
"""

from __future__ import annotations

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

from feedlearn.functions.records import RECORD_SCHEMA

RECORDS = "digit_records"
MESSAGES = "feed_messages"
RUNS = "model_runs"
VERSIONS = "model_versions"
TRANSITIONS = "stage_transitions"
TICKS = "monitor_ticks"

FEED_SCHEMA = T.StructType(
    [
        T.StructField("key", T.BinaryType()),
        T.StructField("value", T.BinaryType()),
        T.StructField("topic", T.StringType()),
        T.StructField("partition", T.IntegerType()),
        T.StructField("offset", T.LongType()),
        T.StructField("timestamp", T.TimestampType()),
        T.StructField("timestampType", T.IntegerType()),
    ]
)


def table_path(tables_dir: str, name: str) -> str:
    return f"{tables_dir.rstrip('/')}/{name}.parquet"


def read_table(
    spark: SparkSession, tables_dir: str, name: str, schema: T.StructType | None = None
) -> DataFrame:
    """Read one table. With a schema, a missing path gives an empty table."""
    path = table_path(tables_dir, name)
    reader = spark.read if schema is None else spark.read.schema(schema)
    try:
        return reader.parquet(path)
    except AnalysisException as exc:
        missing = "PATH_NOT_FOUND" in str(exc) or "UNABLE_TO_INFER_SCHEMA" in str(exc)
        if schema is not None and missing:
            return spark.createDataFrame([], schema)
        raise


def spread(df: DataFrame, min_partitions: int | None = None) -> DataFrame:
    """Spread a narrow input over the cluster before CPU-heavy row work.

    A table stored as a few large row groups scans as a few tasks; when the
    scan has fewer partitions than the cluster's default parallelism, rows
    are dealt round-robin over that many. Wide inputs are left as they are,
    so this adds no shuffle at scale.
    """
    try:
        target = min_partitions or df.sparkSession.sparkContext.defaultParallelism
        partitions = df.rdd.getNumPartitions()
    except Exception:
        # Sessions without RDD access cannot tell; leave the input as it is.
        return df
    if partitions < target:
        return df.repartition(target)
    return df


def read_records(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The stored record table (wide rows), empty when not yet written."""
    return read_table(spark, tables_dir, RECORDS, RECORD_SCHEMA)


def read_messages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Topic messages with the streaming source's columns."""
    return read_table(spark, tables_dir, MESSAGES, FEED_SCHEMA)
