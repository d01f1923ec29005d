"""Streaming sources: a message topic and the stored record table.

A topic is read either from Kafka (``format="kafka"`` with the usual
options) or from Parquet files that carry the Kafka source's columns
(key, value, topic, partition, offset, timestamp, timestampType), which is
how exported topics and tests deliver it. Both give the same DataFrame.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from feedlearn.sources.tables import FEED_SCHEMA


def _split_file(spark: SparkSession, path: str) -> tuple[str, str | None]:
    """A file stream source needs a directory; a single file is read as its
    directory filtered to that file name."""
    jvm = spark.sparkContext._jvm
    hpath = jvm.org.apache.hadoop.fs.Path(path)
    fs = hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    if fs.exists(hpath) and fs.getFileStatus(hpath).isFile():
        return hpath.getParent().toString(), hpath.getName()
    return path, None


def stream_parquet(
    spark: SparkSession,
    path: str,
    schema: T.StructType,
    max_files_per_trigger: int | None = None,
    spread_single_file: bool = False,
) -> DataFrame:
    """Parquet table (a directory or one file) as a streaming DataFrame.

    A single file is one task per micro-batch; with ``spread_single_file``
    its rows are dealt round-robin over the cluster before row work.
    """
    directory, name = _split_file(spark, path)
    reader = spark.readStream.schema(schema)
    if name is not None:
        reader = reader.option("pathGlobFilter", name)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", str(max_files_per_trigger))
    stream = reader.parquet(directory)
    if name is not None and spread_single_file:
        stream = stream.repartition(spark.sparkContext.defaultParallelism)
    return stream


def read_topic_stream(
    spark: SparkSession,
    topic: str,
    path: str | None = None,
    fmt: str = "parquet",
    options: dict[str, str] | None = None,
    max_files_per_trigger: int | None = None,
) -> DataFrame:
    """One topic as a stream from its earliest offsets.

    ``fmt="kafka"`` subscribes through the Kafka source (servers in
    ``options``); otherwise ``path`` holds topic files and rows of other
    topics are filtered out.
    """
    if fmt == "kafka":
        # Split topic partitions so a micro-batch uses the whole cluster.
        parallelism = str(spark.sparkContext.defaultParallelism)
        opts = {"subscribe": topic, "startingOffsets": "earliest", "minPartitions": parallelism, **(options or {})}
        return spark.readStream.format("kafka").options(**opts).load()
    if path is None:
        raise ValueError("a file topic needs a path")
    stream = stream_parquet(spark, path, FEED_SCHEMA, max_files_per_trigger, spread_single_file=True)
    return stream.where(F.col("topic") == F.lit(topic))
