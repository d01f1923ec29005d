"""Streaming aggregates kept current as rows arrive: rows per arrival
window, mean latency over sliding produce-time windows, running label
counts and message-defect counts.

The aggregates run in update mode with no watermark, so late rows (even
hours late) still update their window. Each micro-batch's changed groups
are written to a results table under their batch id (idempotent if a batch
is replayed); the current value of a group is its row from the latest
batch. State lives in the checkpointed state store, not on the driver.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.streaming import StreamingQuery

from feedlearn.functions.codec import validate_frame
from feedlearn.functions.records import INGEST_TS, LABEL, LATENCY, PRODUCE_TS

BATCH = "_batch"


def write_batch(batch: DataFrame, batch_id: int, path: str) -> None:
    """Write a micro-batch to a folder of its own, so that a replay takes its place."""
    batch.write.mode("overwrite").parquet(f"{path}/{BATCH}={batch_id}")


def start_batches(
    stream: DataFrame,
    handle: Callable[[DataFrame, int], None],
    checkpoint_path: str,
    mode: str,
    available_now: bool = False,
    processing_time: str | None = None,
) -> StreamingQuery:
    """Start a query that hands every micro-batch to ``handle``. It runs until stopped,
    or with ``available_now`` until the source is drained."""
    query = stream.writeStream.outputMode(mode).foreachBatch(handle).option("checkpointLocation", checkpoint_path)
    if available_now:
        query = query.trigger(availableNow=True)
    elif processing_time:
        query = query.trigger(processingTime=processing_time)
    return query.start()


def finish(query: StreamingQuery, drain: bool = False) -> None:
    """Wait until a query has ended, or with ``drain`` until it has read all there is, and pass on its error."""
    try:
        if drain:
            query.processAllAvailable()
        else:
            query.awaitTermination()
    finally:
        if query.isActive:
            query.stop()
    if query.exception() is not None:
        raise query.exception()


def run_update_aggregate(
    aggregate: DataFrame, results_path: str, checkpoint_path: str, available_now: bool = True
) -> None:
    """Run a streaming aggregate to the end of the available input."""
    write = lambda batch, batch_id: write_batch(batch, batch_id, results_path)
    finish(start_batches(aggregate, write, checkpoint_path, "update", available_now), drain=not available_now)


def read_batches(spark: SparkSession, path: str, schema: str | T.StructType) -> DataFrame:
    """The rows of all micro-batches written to ``path``."""
    empty = spark.createDataFrame([], schema)
    try:
        return spark.read.schema(empty.schema).parquet(path).select(*empty.columns)
    except AnalysisException as exc:
        if "PATH_NOT_FOUND" in str(exc):
            return empty
        raise


def current_values(spark: SparkSession, results_path: str, keys: list[str], values: list[str],
                   schema: str) -> DataFrame:
    """Latest value of every group from the per-batch results table."""
    try:
        results = spark.read.parquet(results_path)
    except Exception as exc:
        if "PATH_NOT_FOUND" in str(exc) or "UNABLE_TO_INFER_SCHEMA" in str(exc):
            return spark.createDataFrame([], schema)
        raise
    latest = results.groupBy(*keys).agg(F.max_by(F.struct(*values), F.col(BATCH)).alias("_v"))
    return latest.select(*keys, *[F.col(f"_v.{v}").alias(v) for v in values])


#: Epoch seconds that a timestamp can hold, with room for the windows around them.
LAST_SECOND = 9.2e12


def ingest_rate_windows(records: DataFrame, seconds: int = 10) -> DataFrame:
    """Rows per tumbling arrival-time window, aligned to the epoch."""
    w = F.window(INGEST_TS, f"{seconds} seconds")
    return records.groupBy(w.alias("w")).agg(F.count(F.lit(1)).alias("rows")).select(
        F.col("w.start").alias("window_start"),
        F.col("w.end").alias("window_end"),
        "rows",
        (F.col("rows") / F.lit(float(seconds))).alias("rate_per_s"),
    )


def recent_latency_windows(records: DataFrame, length_s: int = 30, slide_s: int = 10) -> DataFrame:
    """Rows and mean latency per sliding produce-time window.

    Produce times that are missing, not finite or beyond what a timestamp can
    hold (the year 290,000 or so) belong to no window and are left out.
    """
    produce = F.col(PRODUCE_TS)
    t = records.where(F.abs(produce) < F.lit(LAST_SECOND)).withColumn("_produced", F.timestamp_micros((produce * 1e6).cast("bigint")))
    w = F.window("_produced", f"{length_s} seconds", f"{slide_s} seconds")
    return t.groupBy(w.alias("w")).agg(F.count(F.lit(1)).alias("rows"), F.avg(LATENCY).alias("avg_latency_ms")).select(
        F.col("w.start").alias("window_start"), F.col("w.end").alias("window_end"), "rows", "avg_latency_ms"
    )


def running_label_counts(records: DataFrame) -> DataFrame:
    """Rows per label (null labels one group)."""
    return records.groupBy(LABEL).agg(F.count(F.lit(1)).alias("count"))


def defect_counts(messages: DataFrame) -> DataFrame:
    """Messages per (topic, validation status), every input row counted."""
    statuses = validate_frame(messages, "value", ["topic"])
    return statuses.groupBy("topic", "status").agg(F.count(F.lit(1)).alias("messages"))
