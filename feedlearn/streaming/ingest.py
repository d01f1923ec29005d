"""Ingest: topic messages -> typed wide records -> append-only Parquet table.

The same transform serves batch and streaming. A streaming run keeps its
source progress in a checkpoint and commits files through the sink's log, so
a restart resumes exactly after the last committed micro-batch: no message
is lost and none is stored twice.
"""

from __future__ import annotations

import json

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from feedlearn.functions.codec import decode_frame, validate_frame
from feedlearn.functions.records import (
    INGEST_DATE,
    INGEST_TS,
    LABEL,
    LATENCY,
    PRODUCE_TS,
    RECORD_COLUMNS,
    RECORD_SCHEMA,
    widen,
)
from feedlearn.functions.timefmt import latency_ms, utc_day
from feedlearn.sources.topic import read_topic_stream
from feedlearn.streaming.rolling import start_batches, write_batch


def to_records(
    messages: DataFrame, clock: Column | None = None, exact_latency: bool = False, keep: list[str] | None = None
) -> DataFrame:
    """Decode message values into the 66 fields, stamp the arrival time (one
    value per micro-batch by default) and derive the latency in ms. Columns
    of the message in ``keep`` follow."""
    keep = keep or []
    arrival = clock if clock is not None else F.current_timestamp()
    fields = decode_frame(messages.withColumn(INGEST_TS, arrival), "value", [INGEST_TS, *keep])
    wide = fields.select(*widen("features"), LABEL, PRODUCE_TS, INGEST_TS, *keep)
    return wide.withColumn(LATENCY, latency_ms(INGEST_TS, PRODUCE_TS, exact=exact_latency)).select(
        *RECORD_COLUMNS, *keep
    )


def start_ingest(
    messages: DataFrame,
    table_path: str,
    checkpoint_path: str,
    available_now: bool = False,
    processing_time: str | None = None,
    query_name: str | None = None,
    partition_by_date: bool = False,
    exact_latency: bool = False,
) -> StreamingQuery:
    """Start the ingest stream from a streaming message DataFrame.

    ``available_now`` processes what the source holds at start, then stops;
    otherwise the query runs until stopped, with the default trigger or
    ``processing_time``. Timestamps are written as TIMESTAMP_MICROS so
    readers can skip row groups on arrival-time filters. With
    ``partition_by_date`` the table is partitioned by the UTC arrival day
    (``ingest_date``), so cursor filters also prune whole partitions.
    ``exact_latency`` keeps the arrival time's microseconds in the latency
    instead of cutting it to whole seconds.
    """
    rows = to_records(messages, exact_latency=exact_latency)
    if partition_by_date:
        rows = rows.withColumn(INGEST_DATE, utc_day(INGEST_TS))
    by = INGEST_DATE if partition_by_date else None
    return start_store(rows, table_path, checkpoint_path, available_now, processing_time, query_name, by)


def start_store(
    rows: DataFrame,
    table_path: str,
    checkpoint_path: str,
    available_now: bool = False,
    processing_time: str | None = None,
    query_name: str | None = None,
    partition_by: str | None = None,
) -> StreamingQuery:
    """Start appending a stream of rows to a Parquet table, each exactly once."""
    rows.sparkSession.conf.set("spark.sql.parquet.outputTimestampType", "TIMESTAMP_MICROS")
    writer = (
        rows.writeStream.format("parquet")
        .outputMode("append")
        .option("path", table_path)
        .option("checkpointLocation", checkpoint_path)
    )
    if partition_by:
        writer = writer.partitionBy(partition_by)
    if query_name:
        writer = writer.queryName(query_name)
    if available_now:
        writer = writer.trigger(availableNow=True)
    elif processing_time:
        writer = writer.trigger(processingTime=processing_time)
    return writer.start()


def ingest_topic(
    spark: SparkSession,
    topic: str,
    source_path: str | None,
    table_path: str,
    checkpoint_path: str,
    fmt: str = "parquet",
    options: dict | None = None,
    available_now: bool = True,
    max_files_per_trigger: int | None = None,
    partition_by_date: bool = False,
) -> DataFrame:
    """Run the ingest of one topic until the source is drained and return the
    stored table. With ``available_now`` the query stops by itself; else it
    runs continuously and is stopped once all available input is processed."""
    stream = read_topic_stream(spark, topic, source_path, fmt, options, max_files_per_trigger)
    query = start_ingest(
        stream, table_path, checkpoint_path, available_now=available_now, partition_by_date=partition_by_date
    )
    try:
        if available_now:
            query.awaitTermination()
        else:
            query.processAllAvailable()
    finally:
        if query.isActive:
            query.stop()
    if query.exception() is not None:
        raise query.exception()
    return spark.read.schema(RECORD_SCHEMA).parquet(table_path)


QUARANTINE = "partition int, offset bigint, value binary, status string"


def start_ingest_once(
    messages: DataFrame, records_path: str, quarantine_path: str, checkpoint_path: str, available_now: bool = False,
    processing_time: str | None = None,
) -> StreamingQuery:
    """Start an ingest that stores each valid message once, and sets bad ones aside.

    Valid messages with the same bytes are one, however far apart they were sent. Bad
    ones are known by their position, and keep their value and first defect. The stream's
    state remembers a digest of every message, not the message; it grows with the topic,
    so set the RocksDB state store. Each micro-batch writes folders of its own in both
    tables, which a replay writes anew.
    """
    place = ["partition", "offset"]
    judged = validate_frame(messages, "value", [*place, "value"]).drop("bad_fields")
    valid = F.col("status") == "ok"
    position = F.concat_ws(":", *place)
    first = judged.withColumn("_name", F.when(valid, F.sha2("value", 256)).otherwise(position)).dropDuplicates(["_name"])

    def store(batch: DataFrame, batch_id: int) -> None:
        batch.persist()  # both tables come from one pass over the state
        write_batch(to_records(batch.where(valid)), batch_id, records_path)
        write_batch(batch.where(~valid).select(*place, "value", "status"), batch_id, quarantine_path)
        batch.unpersist()

    return start_batches(first, store, checkpoint_path, "append", available_now, processing_time)


def produced_from_progress(progress: dict | None) -> int:
    """Messages produced so far, from a running Kafka query's progress: the
    sum over topic partitions of the source's latest end offsets (0 before
    the first micro-batch)."""
    if not progress:
        return 0
    total = 0
    for source in progress.get("sources", []):
        latest = source.get("latestOffset")
        if isinstance(latest, str):
            latest = json.loads(latest)
        if isinstance(latest, dict):
            for partitions in latest.values():
                if isinstance(partitions, dict):
                    total += sum(int(v) for v in partitions.values())
    return total
