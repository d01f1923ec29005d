"""Jobs over the message topic: decoding, validation, offsets, send delays,
repeated messages, and the one-row health report."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from feedlearn.functions.records import features_vector
from feedlearn.operators import health, publish, quality
from feedlearn.operators.recovery import recover
from feedlearn.session import run_dir
from feedlearn.sources.tables import read_messages, read_records, read_table

DEFAULT_TOPIC = "pixel-feed"
# Time the health report is taken at (epoch seconds): 2025-03-10 00:00:00 UTC.
DEFAULT_AS_OF = 1741564800.0


def decode_feed_messages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every topic message decoded into its typed fields, by position."""
    return quality.decode_messages(read_messages(spark, tables_dir))


def validate_feed_messages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every topic message classified as ok or by its first defect."""
    return quality.validate_messages(read_messages(spark, tables_dir))


TOPIC_PARTITION_OFFSETS_SQL = """
SELECT topic, "partition", min("offset") AS first_offset, max("offset") AS last_offset,
       max("offset") + 1 AS end_offset, count(DISTINCT "offset") AS retained,
       max("offset") + 1 - min("offset") - count(DISTINCT "offset") AS gaps
FROM feed_messages GROUP BY topic, "partition"
"""


def topic_partition_offsets(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Retained offset range, end offset and gaps per topic partition."""
    return quality.partition_offsets(read_messages(spark, tables_dir))


FEED_PARTITION_LAG_SQL = """
SELECT m.topic, m."partition", o.stored_offset, m.end_offset,
       m.end_offset - coalesce(o.stored_offset + 1, m.first_offset) AS lag
FROM (SELECT topic, "partition", min("offset") AS first_offset, max("offset") + 1 AS end_offset
      FROM feed_messages WHERE topic = 'pixel-feed' GROUP BY topic, "partition") m
LEFT JOIN (SELECT topic, "partition", max(last_offset) AS stored_offset
           FROM ingest_offsets WHERE committed_at IS NOT NULL GROUP BY topic, "partition") o
  ON m.topic = o.topic AND m."partition" = o."partition"
"""


def feed_partition_lag(spark: SparkSession, tables_dir: str, topic: str = DEFAULT_TOPIC) -> DataFrame:
    """Per partition of a topic: the newest offset stored, the end offset and the offsets still to store."""
    return health.partition_lag(read_messages(spark, tables_dir), read_table(spark, tables_dir, "ingest_offsets"), topic)


def send_delay_report(spark: SparkSession, tables_dir: str, delay_ms: float = 60000.0) -> DataFrame:
    """Per topic partition: messages sent long after they were produced."""
    return quality.send_delays(read_messages(spark, tables_dir), delay_ms)


REPEATED_MESSAGE_REPORT_SQL = """
WITH p AS (SELECT DISTINCT ON (topic, "partition", "offset") * FROM feed_messages)
SELECT topic, value, count(*) AS copies, min("timestamp") AS first_timestamp, max("timestamp") AS last_timestamp
FROM p WHERE value IS NOT NULL AND octet_length(value) > 0
GROUP BY topic, value HAVING count(*) >= 2
"""


def repeated_message_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Values sent to a topic at two or more positions."""
    return quality.repeated_messages(read_messages(spark, tables_dir))


INGEST_HEALTH_REPORT_SQL = f"""
WITH produced AS (
  SELECT coalesce(sum(end_offset), 0)::BIGINT AS produced FROM (
    SELECT "partition", max("offset") + 1 AS end_offset FROM feed_messages
    WHERE topic = '{DEFAULT_TOPIC}' GROUP BY "partition")),
stored AS (
  SELECT count(*) AS persisted, avg(latency_ms) AS avg_latency_all_ms,
         avg(latency_ms) FILTER (WHERE produce_timestamp >= {DEFAULT_AS_OF} - 30) AS avg_latency_recent_ms
  FROM digit_records)
SELECT produced, persisted,
       CASE WHEN produced > 0 THEN persisted * 100.0 / produced END AS sync_pct,
       avg_latency_all_ms, avg_latency_recent_ms
FROM produced, stored
"""


def ingest_health_report(
    spark: SparkSession,
    tables_dir: str,
    topic: str = DEFAULT_TOPIC,
    as_of: float = DEFAULT_AS_OF,
    window_s: float = 30.0,
) -> DataFrame:
    """Produced, persisted, sync % and mean latency, overall and recent."""
    return health.health_report(
        read_messages(spark, tables_dir), read_records(spark, tables_dir), topic, as_of, window_s
    )


def recover_unstored_messages(
    spark: SparkSession, tables_dir: str, topic: str = DEFAULT_TOPIC, out_dir: str | None = None
) -> DataFrame:
    """Store exactly the topic's messages that no committed micro-batch covers.

    They go to the record table in ``out_dir`` (a new folder by default), which also
    keeps what has been recovered: with the same folder, a second run finds nothing."""
    progress = read_table(spark, tables_dir, "ingest_offsets")
    found = recover(read_messages(spark, tables_dir), progress, topic, out_dir or f"{run_dir(spark, 'recovery')}/records")
    return found.select("partition", "offset", features_vector(), "label", "produce_timestamp")


def replay_store_to_topic(
    spark: SparkSession, tables_dir: str, topic: str = DEFAULT_TOPIC, topic_path: str | None = None
) -> DataFrame:
    """Send all stored rows back to the topic, behind the messages it holds.

    New messages go to the topic files at ``topic_path`` (a new folder by default); a
    second run with the same path goes on behind the first."""
    path = topic_path or f"{run_dir(spark, 'replay')}/topic"
    sent = publish.replay_rows(read_records(spark, tables_dir), topic, path, read_messages(spark, tables_dir))
    return sent.select("topic", "partition", "offset", "value", "ingest_timestamp")
