"""Streaming ingest and rolling aggregates: streams over several files and
micro-batches must equal the batch results, and restarts from a
checkpoint must neither lose nor repeat rows."""

import os
import tempfile

import pytest
from pyspark.sql import functions as F

from feedlearn.functions.records import RECORD_COLUMNS, RECORD_SCHEMA
from feedlearn.operators import quality
from feedlearn.sources.tables import FEED_SCHEMA
from feedlearn.sources.topic import stream_parquet
from feedlearn.streaming import ingest, rolling
from tests.conftest import tables


def scratch() -> str:
    return tempfile.mkdtemp(prefix="stream-test-")


def _fields(df):
    return df.select(F.array(*RECORD_COLUMNS[:64]).alias("f"), "label", "produce_timestamp")


def test_ingest_over_restarts_stores_each_message_once(spark):
    folder = tables("odd")
    messages = spark.read.parquet(f"{folder}/feed_messages.parquet")
    work = scratch()
    topic, table, ckpt = f"{work}/topic", f"{work}/records", f"{work}/ckpt"
    parts = messages.randomSplit([0.3, 0.3, 0.4], seed=1)
    for i, part in enumerate(parts):
        part.repartition(3).write.mode("append").parquet(topic)
        ingest.ingest_topic(spark, "pixel-feed", topic, table, ckpt, max_files_per_trigger=1)
    # A rerun with nothing new adds no rows.
    stored = ingest.ingest_topic(spark, "pixel-feed", topic, table, ckpt)
    expected = quality.decode_frame(messages.where(F.col("topic") == "pixel-feed"), "value")
    got = stored.select(F.array(*RECORD_COLUMNS[:64]).alias("features"), "label", "produce_timestamp")
    assert got.count() == expected.count()
    assert got.exceptAll(expected).count() == 0
    assert expected.exceptAll(got).count() == 0
    batches = stored.select("ingest_timestamp").distinct().count()
    assert batches >= 3
    check = stored.where(F.col("produce_timestamp").isNotNull()).select(
        "latency_ms",
        ((F.floor(F.unix_micros("ingest_timestamp") / 1e6) - F.col("produce_timestamp")) * 1000).alias("want"),
    )
    assert check.where(F.abs(F.col("latency_ms") - F.col("want")) > 1e-6).count() == 0
    assert stored.where(F.col("produce_timestamp").isNull() & F.col("latency_ms").isNotNull()).count() == 0


def _records_in_files(spark, folder: str, pieces: int) -> str:
    path = os.path.join(scratch(), "records")
    spark.read.parquet(f"{folder}/digit_records.parquet").repartition(pieces).write.parquet(path)
    return path


def _run(spark, agg, keys, values, schema):
    work = scratch()
    rolling.run_update_aggregate(agg, f"{work}/results", f"{work}/ckpt")
    return rolling.current_values(spark, f"{work}/results", keys, values, schema)


def test_rolling_aggregates_equal_batch_results(spark):
    folder = tables("odd")
    path = _records_in_files(spark, folder, 5)
    batch = spark.read.parquet(f"{folder}/digit_records.parquet")

    def stream():
        return stream_parquet(spark, path, RECORD_SCHEMA, max_files_per_trigger=1)

    rate = _run(spark, rolling.ingest_rate_windows(stream()), ["window_start"], ["window_end", "rows", "rate_per_s"],
                "window_start timestamp, window_end timestamp, rows bigint, rate_per_s double")
    want = rolling.ingest_rate_windows(batch)
    assert rate.count() == want.count()
    assert rate.exceptAll(want.select(*rate.columns)).count() == 0

    latency = _run(spark, rolling.recent_latency_windows(stream()), ["window_start"],
                   ["window_end", "rows", "avg_latency_ms"],
                   "window_start timestamp, window_end timestamp, rows bigint, avg_latency_ms double")
    want = rolling.recent_latency_windows(batch)
    joined = latency.join(want.withColumnRenamed("avg_latency_ms", "w").withColumnRenamed("rows", "r"),
                          ["window_start", "window_end"], "full")
    assert joined.where(F.col("rows").isNull() | F.col("r").isNull() | (F.col("rows") != F.col("r"))).count() == 0
    assert joined.where(F.abs(F.col("avg_latency_ms") - F.col("w")) > 1e-6).count() == 0

    labels = _run(spark, rolling.running_label_counts(stream()), ["label"], ["count"], "label int, count bigint")
    want = batch.groupBy("label").count()
    assert sorted(map(tuple, labels.collect()), key=repr) == sorted(map(tuple, want.collect()), key=repr)


def test_stream_validation_counts_every_row(spark):
    folder = tables("odd")
    path = os.path.join(scratch(), "topic")
    spark.read.parquet(f"{folder}/feed_messages.parquet").repartition(4).write.parquet(path)
    counts = _run(spark, rolling.defect_counts(stream_parquet(spark, path, FEED_SCHEMA, 1)), ["topic", "status"],
                  ["messages"], "topic string, status string, messages bigint")
    messages = spark.read.parquet(f"{folder}/feed_messages.parquet")
    assert counts.agg(F.sum("messages")).first()[0] == messages.count()
    per_position = quality.validate_messages(messages)
    statuses = {r["status"] for r in per_position.collect()}
    assert {r["status"] for r in counts.collect()} == statuses


def test_results_keep_latest_value_per_group(spark):
    work = scratch()
    sink = lambda batch, batch_id: rolling.write_batch(batch, batch_id, f"{work}/results")
    sink(spark.createDataFrame([(1, 5), (2, 7)], "label int, count bigint"), 0)
    sink(spark.createDataFrame([(1, 9)], "label int, count bigint"), 1)
    # Replaying a batch id rewrites it rather than adding to it.
    sink(spark.createDataFrame([(1, 9)], "label int, count bigint"), 1)
    got = rolling.current_values(spark, f"{work}/results", ["label"], ["count"], "label int, count bigint")
    assert sorted(map(tuple, got.collect())) == [(1, 9), (2, 7)]


@pytest.mark.parametrize("job", ["ingest_feed_stream", "ingest_available_now"])
def test_ingest_jobs_store_the_topic(spark, job):
    from feedlearn.plans import streams

    folder = tables("sf0.001")
    stored = getattr(streams, job)(spark, folder)
    messages = spark.read.parquet(f"{folder}/feed_messages.parquet").where(F.col("topic") == "pixel-feed")
    assert stored.count() == messages.count()
    assert stored.where(F.col("ingest_timestamp").isNull()).count() == 0


def test_late_rows_update_their_window(spark):
    """Rows made up for the test: the second micro-batch brings a row for a
    window the first batch already reported, plus a new window."""
    import datetime as dt

    t0 = dt.datetime(2025, 3, 4, 10, 0, 0, tzinfo=dt.timezone.utc)
    path = os.path.join(scratch(), "records")
    row = tuple([1.0] * 64)

    def batch(offsets):
        return spark.createDataFrame(
            [row + (3, 1741082400.0, t0 + dt.timedelta(seconds=s), 5.0) for s in offsets], RECORD_SCHEMA
        )

    work = scratch()
    batch([1, 2, 3]).coalesce(1).write.mode("append").parquet(path)
    stream = stream_parquet(spark, path, RECORD_SCHEMA, max_files_per_trigger=1)
    rolling.run_update_aggregate(rolling.ingest_rate_windows(stream), f"{work}/results", f"{work}/ckpt")
    batch([4, 25]).coalesce(1).write.mode("append").parquet(path)
    stream = stream_parquet(spark, path, RECORD_SCHEMA, max_files_per_trigger=1)
    rolling.run_update_aggregate(rolling.ingest_rate_windows(stream), f"{work}/results", f"{work}/ckpt")
    got = rolling.current_values(spark, f"{work}/results", ["window_start"], ["rows"],
                                 "window_start timestamp, rows bigint").orderBy("window_start").collect()
    assert [r["rows"] for r in got] == [4, 1]


def test_exact_latency_keeps_microseconds(spark):
    folder = tables("sf0.001")
    work = scratch()
    stream = stream_parquet(spark, f"{folder}/feed_messages.parquet", FEED_SCHEMA).where(F.col("topic") == "pixel-feed")
    q = ingest.start_ingest(stream, f"{work}/t", f"{work}/ckpt", available_now=True, exact_latency=True)
    q.awaitTermination()
    stored = spark.read.parquet(f"{work}/t").where(F.col("produce_timestamp").isNotNull())
    want = (F.unix_micros("ingest_timestamp") / 1e6 - F.col("produce_timestamp")) * 1000
    assert stored.count() > 0
    assert stored.where(F.abs(F.col("latency_ms") - want) > 1e-6).count() == 0


def test_oversized_produce_times_have_no_window(spark):
    from feedlearn.streaming.rolling import recent_latency_windows

    rows = [(1.0, 5.0), (1e14, 5.0), (float("nan"), 5.0), (float("inf"), 5.0), (None, 5.0)]
    windows = recent_latency_windows(spark.createDataFrame(rows, "produce_timestamp double, latency_ms double")).collect()
    assert len(windows) == 3 and {w.rows for w in windows} == {1}
