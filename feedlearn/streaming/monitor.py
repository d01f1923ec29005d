"""The pipeline monitor as a stream: every 10 seconds, how much was produced and stored.

Messages and stored rows are two streams that share one state. It holds, for each tick,
what changed there: rows stored, the latency they add, and the latency of rows that stop
being recent. A late arrival thus changes one tick's entry, and the report adds up the
ticks before each. Latencies are added as decimals, so the same arrivals give the same
report in whatever order and batches they come.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from feedlearn.functions.records import INGEST_TS, LATENCY, PRODUCE_TS
from feedlearn.functions.timefmt import utc_day
from feedlearn.streaming.rolling import LAST_SECOND, current_values, start_batches, write_batch

TICK_S = 10
RECENT_S = 30

_SUMS = {
    "arrived": "bigint",
    "stored": "bigint",
    "latency": "decimal(38,9)",
    "timed": "bigint",
    "recent_latency": "decimal(38,9)",
    "recent_timed": "bigint",
}
_STATE = "tick timestamp, partition int, last_offset bigint, " + ", ".join(f"{k} {v}" for k, v in _SUMS.items())


def _tick(time: str) -> Column:
    """The first tick at or after a time."""
    us = F.unix_micros(F.col(time))
    return F.timestamp_micros(us + F.pmod(-us, F.lit(TICK_S * 1_000_000)))


def _entry(tick: Column, **values: Column) -> Column:
    zero = F.lit(0)
    return F.struct(tick.alias("tick"), *(values.get(name, zero).cast(kind).alias(name) for name, kind in _SUMS.items()))


def changes(messages: DataFrame, records: DataFrame) -> DataFrame:
    """What each message and stored row changes, and at which tick.

    A row is recent at its first tick and up to 30 s after it was produced; then its
    latency is taken out again. Latencies that are missing or not finite are left out.
    """
    produced = messages.select("partition", "offset", _entry(_tick("timestamp"), arrived=F.lit(1)).alias("e"))
    latency = F.when(~F.isnan(LATENCY), F.col(LATENCY)).try_cast("decimal(28,9)")
    timed = latency.isNotNull().cast("int")
    second = F.when(F.abs(PRODUCE_TS) < LAST_SECOND, F.floor(PRODUCE_TS))
    old = F.timestamp_seconds(second - F.pmod(second, F.lit(TICK_S)) + RECENT_S + TICK_S)  # first tick when not recent
    recent = F.col(PRODUCE_TS).isNotNull() & ~F.isnan(PRODUCE_TS) & latency.isNotNull()
    recent = recent & F.coalesce(old > _tick(INGEST_TS), F.col(PRODUCE_TS) > 0)
    here = _entry(
        _tick(INGEST_TS),
        arrived=F.lit(1),
        stored=F.lit(1),
        latency=F.coalesce(latency, F.lit(0)),
        timed=timed,
        recent_latency=F.when(recent, latency).otherwise(0),
        recent_timed=recent.cast("int"),
    )
    gone = F.when(recent & old.isNotNull(), _entry(old, recent_latency=-latency, recent_timed=F.lit(-1)))
    stored = records.select(F.explode(F.array_compact(F.array(here, gone))).alias("e"))
    none = [F.lit(None).cast("int").alias("partition"), F.lit(None).cast("bigint").alias("offset")]
    return produced.select("partition", "offset", "e.*").unionByName(stored.select(*none, "e.*"))


def per_tick(entries: DataFrame) -> DataFrame:
    return entries.groupBy("tick", "partition").agg(
        F.max("offset").alias("last_offset"), *(F.sum(name).cast(kind).alias(name) for name, kind in _SUMS.items())
    )


def report(ticks: DataFrame) -> DataFrame:
    """One row for each tick with an arrival, covering all that arrived up to it."""
    # A partition has produced as many messages as its largest offset so far says.
    before = Window.partitionBy("partition").orderBy("tick").rowsBetween(Window.unboundedPreceding, -1)
    grown = F.col("last_offset") - F.coalesce(F.max("last_offset").over(before), F.lit(-1))
    messages = ticks.where("partition IS NOT NULL").withColumn("produced", F.greatest(grown, F.lit(0)))
    rows = ticks.where("partition IS NULL").withColumn("produced", F.lit(0).cast("bigint"))
    names = ["produced", *_SUMS]
    summed = messages.unionByName(rows).groupBy("tick").agg(*(F.sum(name).alias(name) for name in names))
    summed = summed.withColumn("day", utc_day("tick"))
    # Running totals inside each day, and then the totals of the days before: one row a day.
    inside = Window.partitionBy("day").orderBy("tick")
    earlier = Window.orderBy("day").rowsBetween(Window.unboundedPreceding, -1)
    days = summed.groupBy("day").agg(*(F.sum(name).alias(name) for name in names))
    carried = days.select("day", *(F.coalesce(F.sum(name).over(earlier), F.lit(0)).alias(f"{name}_before") for name in names))
    # A sum of two decimals needs a digit more, which must not come from those behind the point.
    kind = lambda name: "decimal(36,9)" if "latency" in name else "bigint"
    total = lambda name: (
        F.sum(name).over(inside).cast(kind(name)) + F.col(f"{name}_before").cast(kind(name))
    ).alias(f"{name}_total")
    out = summed.join(carried, "day").select("tick", "arrived", "stored", *(total(name) for name in names))
    mean = lambda latency, n: F.when(F.col(n) > 0, F.col(latency).cast("double") / F.col(n))
    return out.where("arrived > 0").select(
        "tick",
        F.col("produced_total").alias("produced"),
        F.col("stored_total").alias("persisted"),
        F.when(F.col("produced_total") > 0, 100.0 * F.col("stored_total") / F.col("produced_total")).alias("sync_pct"),
        (F.col("stored") / F.lit(float(TICK_S))).alias("rate_per_s"),
        mean("latency_total", "timed_total").alias("avg_latency_all_ms"),
        mean("recent_latency_total", "recent_timed_total").alias("avg_latency_recent_ms"),
    )


def read_report(spark: SparkSession, results_path: str) -> DataFrame:
    """The report as of the last micro-batch; also while the monitor runs."""
    return report(current_values(spark, results_path, ["tick", "partition"], ["last_offset", *_SUMS], _STATE))


def start_monitor(
    messages: DataFrame,
    records: DataFrame,
    results_path: str,
    checkpoint_path: str,
    available_now: bool = False,
    processing_time: str = f"{TICK_S} seconds",
    tell: Callable[[DataFrame], None] | None = None,
) -> StreamingQuery:
    """Start the monitor on one topic's messages and the stored rows, both streams.

    It runs until stopped. After every micro-batch, ``tell`` gets the whole report.
    """
    spark = messages.sparkSession

    def store(batch: DataFrame, batch_id: int) -> None:
        write_batch(batch, batch_id, results_path)
        if tell:
            tell(read_report(spark, results_path))

    entries = per_tick(changes(messages, records))
    return start_batches(entries, store, checkpoint_path, "update", available_now, processing_time)
