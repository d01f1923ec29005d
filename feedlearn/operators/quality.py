"""Data-quality views of the topic and the record table: decoding and
validating messages, topic offsets, send delays, and repeated content.

Rows that repeat a topic position (topic, partition, offset) are copies, so
per-message views keep one row per position. Messages are parsed first and
only the small parsed rows are de-duplicated, so the shuffle never carries
message bytes; the de-duplication is a hash aggregate with partial
combining, safe when one position or one partition holds a large share of
the rows.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from feedlearn.functions.codec import decode_frame, validate_frame
from feedlearn.sources.tables import spread
from feedlearn.functions.records import (
    FEATURES,
    INGEST_TS,
    LABEL,
    LATENCY,
    PRODUCE_TS,
    RECORD_COLUMNS,
    clean_records,
    features_vector,
)

POSITION = ["topic", "partition", "offset"]


def distinct_positions(messages: DataFrame) -> DataFrame:
    """One row per topic position; rows sharing a position are identical."""
    return messages.dropDuplicates(POSITION)


def decode_messages(messages: DataFrame) -> DataFrame:
    """Every message decoded into its 66 typed fields, keyed by position."""
    return distinct_positions(decode_frame(spread(messages), "value", POSITION))


def validate_messages(messages: DataFrame) -> DataFrame:
    """Status of every message (first defect, or ok) and its null fields."""
    return distinct_positions(validate_frame(spread(messages), "value", POSITION))


def partition_offsets(messages: DataFrame) -> DataFrame:
    """Per topic partition: retained offset range, end offset, retained count
    and gaps (offsets expired or never retained)."""
    per = messages.groupBy("topic", "partition").agg(
        F.min("offset").alias("first_offset"),
        F.max("offset").alias("last_offset"),
        F.count_distinct("offset").alias("retained"),
    )
    return per.select(
        "topic",
        "partition",
        "first_offset",
        "last_offset",
        (F.col("last_offset") + 1).alias("end_offset"),
        F.col("retained").cast("bigint").alias("retained"),
        (F.col("last_offset") + 1 - F.col("first_offset") - F.col("retained")).cast("bigint").alias("gaps"),
    )


def send_delays(messages: DataFrame, delay_ms: float = 60000.0) -> DataFrame:
    """Per topic partition: messages whose broker time trails the produce
    time inside the message by more than ``delay_ms``."""
    raw = distinct_positions(
        decode_frame(spread(messages), "value", POSITION + ["timestamp"]).select(*POSITION, "timestamp", PRODUCE_TS)
    )
    produce = F.col(PRODUCE_TS)
    finite = produce.isNotNull() & ~F.isnan(produce) & (F.abs(produce) != F.lit(float("inf")))
    delay = F.unix_millis("timestamp").cast("double") - produce * F.lit(1000.0)
    t = raw.select("topic", "partition", F.when(finite, delay).alias("delay"))
    return t.groupBy("topic", "partition").agg(
        F.count(F.lit(1)).alias("messages"),
        F.count(F.when(F.col("delay").isNull(), F.lit(1))).alias("unknown"),
        F.count(F.when(F.col("delay") > F.lit(float(delay_ms)), F.lit(1))).alias("delayed"),
        F.max("delay").alias("max_delay_ms"),
    )


def repeated_messages(messages: DataFrame) -> DataFrame:
    """Values sent to a topic at two or more positions (exact bytes)."""
    positions = distinct_positions(messages).where(
        F.col("value").isNotNull() & (F.length("value") > 0)
    )
    groups = positions.groupBy("topic", "value").agg(
        F.count(F.lit(1)).alias("copies"),
        F.min("timestamp").alias("first_timestamp"),
        F.max("timestamp").alias("last_timestamp"),
    )
    return groups.where(F.col("copies") >= 2)


def repeated_records(records: DataFrame) -> DataFrame:
    """Stored rows present more than once, equal in all columns (null equals
    null and NaN equals NaN, as in Spark grouping)."""
    groups = records.groupBy(*RECORD_COLUMNS).agg(F.count(F.lit(1)).alias("copies"))
    return groups.where(F.col("copies") >= 2).select(
        features_vector(), LABEL, PRODUCE_TS, INGEST_TS, LATENCY, "copies"
    )


def image_copy_groups(records: DataFrame) -> DataFrame:
    """Clean rows grouped by identical feature vectors, with label conflicts."""
    groups = clean_records(records).groupBy(*FEATURES).agg(
        F.count(F.lit(1)).alias("rows"),
        F.count_distinct(LABEL).alias("distinct_labels"),
        F.min(LABEL).alias("min_label"),
        F.max(LABEL).alias("max_label"),
    )
    return groups.select(
        features_vector(),
        "rows",
        F.col("distinct_labels").cast("bigint").alias("distinct_labels"),
        "min_label",
        "max_label",
    )
