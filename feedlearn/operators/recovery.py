"""Find the messages that an ingest has not stored, from its progress log."""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from feedlearn.functions.records import INGEST_TS, RECORD_SCHEMA
from feedlearn.sources.commits import commit, read_commits
from feedlearn.streaming.ingest import to_records

#: Messages and holes meet in slices of so many offsets, so that a long partition is no single task.
SLICE_BITS = 20


def holes(messages: DataFrame, progress: DataFrame) -> DataFrame:
    """Ranges of offsets (partition, first_offset, last_offset) that hold messages of one
    topic, and that no committed entry of its ``progress`` covers."""
    ends = messages.groupBy("partition").agg(F.min("offset").alias("low"), F.max("offset").alias("high"))
    stored = progress.where("committed_at IS NOT NULL").select("partition", "first_offset", "last_offset")
    # An entry behind the last message ends the last hole, also where nothing was stored.
    after = ends.select("partition", (F.col("high") + 1).alias("first_offset"), (F.col("high") + 1).alias("last_offset"))
    before = Window.partitionBy("partition").orderBy("first_offset").rowsBetween(Window.unboundedPreceding, -1)
    open_ = F.greatest(F.max("last_offset").over(before) + 1, F.col("low"))
    ranged = stored.unionByName(after).join(ends, "partition").select(
        "partition", open_.alias("first"), F.least(F.col("first_offset") - 1, F.col("high")).alias("last")
    )
    return ranged.where("first <= last").select(
        "partition", F.col("first").alias("first_offset"), F.col("last").alias("last_offset")
    )


def unstored_messages(messages: DataFrame, progress: DataFrame, topic: str) -> DataFrame:
    """Each message of ``topic`` that is not stored, once, with the hole that it lies in."""
    mine = messages.where(F.col("topic") == F.lit(topic))
    missing = holes(mine, progress.where(F.col("topic") == F.lit(topic)))
    part = lambda name: F.shiftright(F.col(name), SLICE_BITS)
    sliced = missing.withColumn("_slice", F.explode(F.sequence(part("first_offset"), part("last_offset"))))
    found = mine.withColumn("_slice", part("offset")).join(sliced, ["partition", "_slice"])
    return found.where("offset BETWEEN first_offset AND last_offset").dropDuplicates(["partition", "offset"]).drop("_slice")


_PLACE = ["topic", "partition", "offset", "first_offset", "last_offset"]
RECOVERED_SCHEMA = T.StructType(
    [
        *RECORD_SCHEMA.fields,
        T.StructField("topic", T.StringType()),
        T.StructField("partition", T.IntegerType()),
        *(T.StructField(name, T.LongType()) for name in _PLACE[2:]),
        T.StructField("recovery", T.StringType()),
    ]
)


def recovered_progress(spark: SparkSession, folder: str) -> DataFrame:
    """The offsets that recoveries have committed, as entries of the ingest's progress log."""
    ranges = read_commits(spark, folder, RECOVERED_SCHEMA).groupBy("topic", "partition", "first_offset", "last_offset")
    return ranges.agg(F.max(INGEST_TS).alias("committed_at"))


def recover(messages: DataFrame, progress: DataFrame, topic: str, folder: str) -> DataFrame:
    """Store the messages of ``topic`` that are not stored, and return them.

    A recovered row names the hole that it fills, so rows and progress are one commit:
    whatever happens, a later recovery finds both or neither.
    """
    spark, name = messages.sparkSession, uuid.uuid4().hex
    columns = ["topic", "partition", "first_offset", "last_offset", "committed_at"]

    def decide() -> DataFrame | None:
        known = progress.select(*columns).unionByName(recovered_progress(spark, folder))
        found = unstored_messages(messages, known, topic)
        rows = to_records(found, keep=_PLACE).withColumn("recovery", F.lit(name))
        return None if found.isEmpty() else rows

    commit(spark, folder, decide, one_file=False)
    return read_commits(spark, folder, RECOVERED_SCHEMA).where(F.col("recovery") == name)
