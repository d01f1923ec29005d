"""Streaming jobs: the ingest stream (continuous or bounded catch-up) and
the rolling monitor aggregates over the record table and the topic.

Outputs, checkpoints and result tables go to a new folder under the
cluster's shared folder (``spark.checkpoint.dir``) for every run.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from feedlearn.functions.records import RECORD_SCHEMA, record_view
from feedlearn.plans.feed import DEFAULT_TOPIC
from feedlearn.plans.increments import DEFAULT_MODEL
from feedlearn.plans.models import resolve_model
from feedlearn.session import run_dir
from feedlearn.sources.tables import FEED_SCHEMA, MESSAGES, RECORDS, table_path
from feedlearn.sources.topic import read_topic_stream, stream_parquet
from feedlearn.streaming import classify, ingest, monitor, rolling


def ingest_feed_stream(spark: SparkSession, tables_dir: str, topic: str = DEFAULT_TOPIC,
                       out_dir: str | None = None) -> DataFrame:
    """Run the continuous ingest of a topic until it has processed all the
    messages present, then stop; returns the stored table."""
    out = out_dir or run_dir(spark, "ingest")
    stored = ingest.ingest_topic(
        spark, topic, table_path(tables_dir, MESSAGES), f"{out}/records", f"{out}/checkpoint",
        available_now=False,
    )
    return record_view(stored)


def ingest_available_now(spark: SparkSession, tables_dir: str, topic: str = DEFAULT_TOPIC,
                         out_dir: str | None = None) -> DataFrame:
    """Bounded catch-up ingest: everything on the topic at start, then stop."""
    out = out_dir or run_dir(spark, "ingest")
    stored = ingest.ingest_topic(
        spark, topic, table_path(tables_dir, MESSAGES), f"{out}/records", f"{out}/checkpoint",
        available_now=True,
    )
    return record_view(stored)


def _records_stream(spark: SparkSession, tables_dir: str) -> DataFrame:
    return stream_parquet(spark, table_path(tables_dir, RECORDS), RECORD_SCHEMA)


ROLLING_INGEST_RATE_SQL = """
SELECT to_timestamp(w * 10) AS window_start, to_timestamp(w * 10 + 10) AS window_end,
       count(*) AS rows, count(*) / 10.0 AS rate_per_s
FROM (SELECT floor(epoch_us(ingest_timestamp) / 10000000)::BIGINT AS w FROM digit_records) GROUP BY w
"""


def rolling_ingest_rate(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Stored rows per 10-second arrival window, maintained as a stream."""
    out = run_dir(spark, "rolling-rate")
    agg = rolling.ingest_rate_windows(_records_stream(spark, tables_dir))
    rolling.run_update_aggregate(agg, f"{out}/results", f"{out}/checkpoint")
    return rolling.current_values(
        spark, f"{out}/results", ["window_start"], ["window_end", "rows", "rate_per_s"],
        "window_start timestamp, window_end timestamp, rows bigint, rate_per_s double",
    )


ROLLING_RECENT_LATENCY_SQL = """
WITH t AS (SELECT floor(floor(produce_timestamp * 1000000) / 10000000)::BIGINT AS w, latency_ms
           FROM digit_records WHERE isfinite(produce_timestamp)),
s AS (SELECT w - k AS start, latency_ms FROM t, (SELECT unnest([0, 1, 2]) AS k))
SELECT to_timestamp(start * 10) AS window_start, to_timestamp(start * 10 + 30) AS window_end,
       count(*) AS rows, avg(latency_ms) AS avg_latency_ms
FROM s GROUP BY start
"""


def rolling_recent_latency(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Mean latency over 30-second produce-time windows sliding by 10 s."""
    out = run_dir(spark, "rolling-latency")
    agg = rolling.recent_latency_windows(_records_stream(spark, tables_dir))
    rolling.run_update_aggregate(agg, f"{out}/results", f"{out}/checkpoint")
    return rolling.current_values(
        spark, f"{out}/results", ["window_start"], ["window_end", "rows", "avg_latency_ms"],
        "window_start timestamp, window_end timestamp, rows bigint, avg_latency_ms double",
    )


STREAM_LABEL_COUNTS_SQL = "SELECT label, count(*) AS count FROM digit_records GROUP BY label"


def stream_label_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Running label distribution maintained as stored rows stream in."""
    out = run_dir(spark, "label-counts")
    agg = rolling.running_label_counts(_records_stream(spark, tables_dir))
    rolling.run_update_aggregate(agg, f"{out}/results", f"{out}/checkpoint")
    return rolling.current_values(spark, f"{out}/results", ["label"], ["count"], "label int, count bigint")


def stream_validation_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Running counts of message defects per topic as messages arrive."""
    out = run_dir(spark, "validation-counts")
    messages = stream_parquet(spark, table_path(tables_dir, MESSAGES), FEED_SCHEMA, spread_single_file=True)
    agg = rolling.defect_counts(messages)
    rolling.run_update_aggregate(agg, f"{out}/results", f"{out}/checkpoint")
    return rolling.current_values(
        spark, f"{out}/results", ["topic", "status"], ["messages"], "topic string, status string, messages bigint"
    )


def classify_feed_stream(
    spark: SparkSession, tables_dir: str, topic: str = DEFAULT_TOPIC, model_name: str = DEFAULT_MODEL,
    out_dir: str | None = None, max_files_per_trigger: int | None = None,
) -> DataFrame:
    """Class of every message on a topic, by the model that is champion when it is read.

    Reads what the topic holds, then stops and returns all predictions in ``out_dir``
    (a new folder by default); a later call with the same folder goes on from there.
    ``classify.start_classifying`` keeps running instead. Without a champion that has
    weights, the job fails."""
    out = out_dir or run_dir(spark, "classify")
    champion = lambda: resolve_model(spark, tables_dir, model_name)
    champion()  # fail before the stream starts, also when the topic is empty
    messages = read_topic_stream(spark, topic, table_path(tables_dir, MESSAGES), max_files_per_trigger=max_files_per_trigger)
    rolling.finish(
        classify.start_classifying(messages, champion, f"{out}/predictions", f"{out}/checkpoint", available_now=True)
    )
    return rolling.read_batches(spark, f"{out}/predictions", classify.PREDICTIONS)


LIVE_MONITOR_REPORT_SQL = """
WITH m AS (SELECT "partition" AS p, "offset" AS o, ceil(epoch_us("timestamp") / 10000000)::BIGINT * 10 AS t
           FROM feed_messages WHERE topic = 'pixel-feed'),
r AS (SELECT ceil(epoch_us(ingest_timestamp) / 10000000)::BIGINT * 10 AS t, produce_timestamp AS made,
             CASE WHEN NOT isnan(latency_ms) THEN latency_ms END AS ms FROM digit_records),
ticks AS (SELECT t FROM m UNION SELECT t FROM r),
ends AS (SELECT t, sum(o + 1) AS produced FROM (
           SELECT k.t, p, max(o) AS o FROM ticks k JOIN m ON m.t <= k.t GROUP BY k.t, p) GROUP BY t),
rows AS (SELECT k.t, count(*) AS persisted, count(*) FILTER (r.t = k.t) / 10.0 AS rate, avg(ms) AS every,
                avg(ms) FILTER (made >= k.t - 30 AND NOT isnan(made)) AS recent
         FROM ticks k JOIN r ON r.t <= k.t GROUP BY k.t)
SELECT to_timestamp(t) AS tick, coalesce(produced, 0)::BIGINT AS produced, coalesce(persisted, 0) AS persisted,
       CASE WHEN produced > 0 THEN 100.0 * coalesce(persisted, 0) / produced END AS sync_pct,
       coalesce(rate, 0) AS rate_per_s, every AS avg_latency_all_ms, recent AS avg_latency_recent_ms
FROM ticks LEFT JOIN ends USING (t) LEFT JOIN rows USING (t)
"""


def live_monitor_report(spark: SparkSession, tables_dir: str, topic: str = DEFAULT_TOPIC) -> DataFrame:
    """Every 10 seconds: messages produced, rows stored, throughput and latency.

    Runs the monitor over what the topic and the record table hold, then returns its
    report. ``monitor.start_monitor`` keeps running and reporting until stopped."""
    out = run_dir(spark, "monitor")
    messages = read_topic_stream(spark, topic, table_path(tables_dir, MESSAGES))
    rolling.finish(
        monitor.start_monitor(
            messages, _records_stream(spark, tables_dir), f"{out}/results", f"{out}/checkpoint", available_now=True
        )
    )
    return monitor.read_report(spark, f"{out}/results")


def ingest_valid_messages_once(
    spark: SparkSession, tables_dir: str, topic: str = DEFAULT_TOPIC, out_dir: str | None = None
) -> DataFrame:
    """Store each valid message of a topic once, though producers retry and exports
    overlap, and set bad ones aside in ``out_dir``/quarantine with their defect."""
    out = out_dir or run_dir(spark, "ingest-once")
    messages = read_topic_stream(spark, topic, table_path(tables_dir, MESSAGES))
    paths = f"{out}/records", f"{out}/quarantine", f"{out}/checkpoint"
    rolling.finish(ingest.start_ingest_once(messages, *paths, available_now=True))
    return record_view(rolling.read_batches(spark, paths[0], RECORD_SCHEMA))
