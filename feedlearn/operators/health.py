"""Pipeline health: produced versus persisted counts, sync progress, latency,
and the monitor's per-sample rates.

The monitor series are computed with window functions keyed by session.
Lags are taken inside (session, day) slices so no task holds a whole
session, and the carry across slices comes from a small per-slice summary.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from feedlearn.functions.records import LATENCY, PRODUCE_TS


def produced_count(messages: DataFrame, topic: str) -> DataFrame:
    """Messages ever written to a topic: the sum over partitions of the end
    offset (largest offset + 1). One row; 0 for an unknown topic."""
    per_partition = (
        messages.where(F.col("topic") == F.lit(topic))
        .groupBy("partition")
        .agg((F.max("offset") + 1).alias("end_offset"))
    )
    return per_partition.agg(F.coalesce(F.sum("end_offset"), F.lit(0)).cast("bigint").alias("produced"))


def health_report(messages: DataFrame, records: DataFrame, topic: str, as_of: float,
                  window_s: float = 30.0) -> DataFrame:
    """One row: produced, persisted, sync %, mean latency overall and over
    rows produced at or after ``as_of - window_s``.

    The record table is scanned once; the two one-row aggregates are merged
    by a union and a final aggregate rather than a join.
    """
    cutoff = F.lit(float(as_of) - float(window_s))
    stored = records.agg(
        F.count(F.lit(1)).alias("persisted"),
        F.avg(LATENCY).alias("avg_latency_all_ms"),
        F.avg(F.when(F.col(PRODUCE_TS) >= cutoff, F.col(LATENCY))).alias("avg_latency_recent_ms"),
    ).withColumn("produced", F.lit(None).cast("bigint"))
    produced = produced_count(messages, topic).select(
        F.lit(None).cast("bigint").alias("persisted"),
        F.lit(None).cast("double").alias("avg_latency_all_ms"),
        F.lit(None).cast("double").alias("avg_latency_recent_ms"),
        "produced",
    )
    merged = stored.unionByName(produced).agg(
        F.max("produced").alias("produced"),
        F.max("persisted").alias("persisted"),
        F.max("avg_latency_all_ms").alias("avg_latency_all_ms"),
        F.max("avg_latency_recent_ms").alias("avg_latency_recent_ms"),
    )
    return merged.select(
        "produced",
        "persisted",
        F.when(F.col("produced") > 0, F.col("persisted") * F.lit(100.0) / F.col("produced")).alias("sync_pct"),
        "avg_latency_all_ms",
        "avg_latency_recent_ms",
    )


def _slice(ts: str = "observed_at") -> F.Column:
    return F.floor(F.unix_micros(F.col(ts)) / F.lit(86_400_000_000))


def _ordered_ticks(ticks: DataFrame) -> DataFrame:
    """Distinct ticks with a per-session total order and a day slice."""
    return ticks.distinct().withColumn("slice", _slice())


ORDER = ["observed_at", "produced", "persisted"]


def _with_carry(ticks: DataFrame, measure: str, good: F.Column, name: str) -> DataFrame:
    """Add ``name``: the last good ``measure`` strictly before each row in its
    session, and ``prev_observed_at``: the previous row's time.

    Inside each (session, slice) the value comes from a window; the first
    rows of a slice take the carry from the latest earlier slice, found from
    one summary row per slice.
    """
    w = Window.partitionBy("session", "slice").orderBy(*ORDER)
    before = w.rowsBetween(Window.unboundedPreceding, -1)
    local = (
        ticks.withColumn("_good", F.when(good, F.col(measure)))
        .withColumn(name, F.last("_good", ignorenulls=True).over(before))
        .withColumn("prev_observed_at", F.lag("observed_at").over(w))
    )
    summary = ticks.groupBy("session", "slice").agg(
        F.max_by(F.col(measure), F.when(good, F.struct(*ORDER))).alias("_last_good"),
        F.max(F.struct(*ORDER)).alias("_last_row"),
    )
    sw = Window.partitionBy("session").orderBy("slice").rowsBetween(Window.unboundedPreceding, -1)
    carry = summary.select(
        "session",
        "slice",
        F.last("_last_good", ignorenulls=True).over(sw).alias("_carry_good"),
        F.lag(F.col("_last_row.observed_at")).over(Window.partitionBy("session").orderBy("slice")).alias(
            "_carry_time"
        ),
    )
    return (
        local.join(carry, ["session", "slice"], "left")
        .withColumn(name, F.coalesce(F.col(name), F.col("_carry_good")))
        .withColumn("prev_observed_at", F.coalesce(F.col("prev_observed_at"), F.col("_carry_time")))
        .drop("_good", "_carry_good", "_carry_time")
    )


def tick_rates(ticks: DataFrame) -> DataFrame:
    """Per distinct monitor sample: new rows since the last good stored count,
    rows per second since the previous sample, and sync %.

    -1 marks a failed read and is shown as null; a failed stored read adds 0
    new rows; the first sample of a session has no rate.
    """
    t = _ordered_ticks(ticks)
    good_persisted = F.col("persisted") != -1
    t = _with_carry(t, "persisted", good_persisted, "last_good_persisted")
    elapsed = F.when(
        F.col("prev_observed_at").isNotNull(),
        (F.unix_micros("observed_at") - F.unix_micros("prev_observed_at")) / F.lit(1_000_000.0),
    )
    new_rows = (
        F.when(F.col("prev_observed_at").isNull(), F.lit(None).cast("bigint"))
        .when(~good_persisted, F.lit(0).cast("bigint"))
        .when(F.col("last_good_persisted").isNull(), F.lit(None).cast("bigint"))
        .otherwise(F.greatest(F.lit(0).cast("bigint"), F.col("persisted") - F.col("last_good_persisted")))
    )
    produced = F.when(F.col("produced") != -1, F.col("produced"))
    persisted = F.when(good_persisted, F.col("persisted"))
    return (
        t.withColumn("new_rows", new_rows)
        .withColumn("elapsed", elapsed)
        .select(
            "session",
            "observed_at",
            produced.alias("produced"),
            persisted.alias("persisted"),
            "new_rows",
            F.when(F.col("new_rows").isNull(), F.lit(None).cast("double"))
            .when(F.col("elapsed") > 0, F.col("new_rows") / F.col("elapsed"))
            .otherwise(F.lit(0.0))
            .alias("rate_per_s"),
            F.when(
                (F.col("produced") > 0) & good_persisted,
                F.col("persisted") * F.lit(100.0) / F.col("produced"),
            ).alias("sync_pct"),
        )
    )


def reset_events(ticks: DataFrame) -> DataFrame:
    """Samples whose good count fell below the last earlier good count of the
    same measure in the session: resets of the topic or of the store."""
    t = _ordered_ticks(ticks)
    out = None
    for measure in ("produced", "persisted"):
        good = F.col(measure) != -1
        m = _with_carry(t, measure, good, "previous").where(good & (F.col(measure) < F.col("previous")))
        m = m.select(
            "session",
            "observed_at",
            F.lit(measure).alias("measure"),
            F.col("previous").cast("bigint").alias("previous"),
            F.col(measure).cast("bigint").alias("current"),
        )
        out = m if out is None else out.unionByName(m)
    return out


def partition_lag(messages: DataFrame, progress: DataFrame, topic: str) -> DataFrame:
    """How far the ingest trails each partition of ``topic``.

    ``progress`` has one row per micro-batch and partition; batches without
    ``committed_at`` were not stored. A partition never stored counts from its
    first message. The lag is negative when a topic was recreated.
    """
    ends = messages.where(F.col("topic") == topic).groupBy("topic", "partition").agg(
        F.min("offset").alias("first_offset"), (F.max("offset") + 1).alias("end_offset")
    )
    stored = (
        progress.where((F.col("topic") == topic) & F.col("committed_at").isNotNull())
        .groupBy("topic", "partition")
        .agg(F.max("last_offset").alias("stored_offset"))
    )
    next_offset = F.coalesce(F.col("stored_offset") + 1, F.col("first_offset"))
    return ends.join(stored, ["topic", "partition"], "left").select(
        "topic", "partition", "stored_offset", "end_offset", (F.col("end_offset") - next_offset).alias("lag")
    )
