"""Profiles of the stored record table: micro-batches, ingest gaps, late
arrivals, daily label mix, latency recomputation and approximate sketches.

All are grouped aggregates with map-side partial aggregation, so a hot
micro-batch (one arrival time holding a large share of the rows) is
combined inside each task before the shuffle.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from feedlearn.functions.records import (
    FEATURES,
    INGEST_TS,
    LABEL,
    LATENCY,
    PRODUCE_TS,
    clean_records,
    is_clean,
)
from feedlearn.functions.timefmt import latency_ms, seconds_between, utc_day, utc_floor

def micro_batch_profile(records: DataFrame) -> DataFrame:
    """One row per arrival time (a micro-batch): size, clean rows, latency and
    produce-time range, and its share of the table."""
    per_batch = records.groupBy(INGEST_TS).agg(
        F.count(F.lit(1)).alias("rows"),
        F.count(F.when(is_clean(), F.lit(1))).alias("clean_rows"),
        F.avg(LATENCY).alias("avg_latency_ms"),
        F.max(LATENCY).alias("max_latency_ms"),
        F.min(PRODUCE_TS).alias("min_produce"),
        F.max(PRODUCE_TS).alias("max_produce"),
    )
    total = records.agg(F.count(F.lit(1)).alias("_total"))
    return per_batch.crossJoin(F.broadcast(total)).select(
        INGEST_TS,
        "rows",
        "clean_rows",
        "avg_latency_ms",
        "max_latency_ms",
        "min_produce",
        "max_produce",
        (F.col("rows") / F.col("_total")).alias("share"),
    )


def ingest_gaps(records: DataFrame, threshold_s: float = 60.0) -> DataFrame:
    """Stops of the ingest stream: consecutive micro-batches more than
    ``threshold_s`` apart, with the size of the batch that followed.

    Works on one row per batch. The lag runs per arrival day, and each day's
    first batch takes its predecessor from the previous day's last batch.
    """
    batches = records.groupBy(INGEST_TS).agg(F.count(F.lit(1)).alias("rows"))
    batches = batches.withColumn("_day", F.floor(F.unix_micros(INGEST_TS) / F.lit(86_400_000_000)))
    w = Window.partitionBy("_day").orderBy(INGEST_TS)
    local = batches.withColumn("gap_start", F.lag(INGEST_TS).over(w))
    day_last = batches.groupBy("_day").agg(F.max(INGEST_TS).alias("_last"))
    carry = day_last.select(
        "_day", F.lag("_last").over(Window.orderBy("_day")).alias("_carry")
    )
    joined = local.join(carry, "_day", "left").withColumn(
        "gap_start", F.coalesce(F.col("gap_start"), F.col("_carry"))
    )
    gaps = joined.where(F.col("gap_start").isNotNull()).withColumn(
        "gap_seconds", seconds_between("gap_start", INGEST_TS)
    )
    return gaps.where(F.col("gap_seconds") > F.lit(float(threshold_s))).select(
        "gap_start",
        F.col(INGEST_TS).alias("gap_end"),
        "gap_seconds",
        F.col("rows").alias("rows_after"),
    )


def late_arrivals(records: DataFrame, late_ms: float = 60000.0) -> DataFrame:
    """Per UTC hour of arrival: rows, late rows, rows of unknown latency, and
    mean and largest latency."""
    return records.groupBy(utc_floor(INGEST_TS, 3600).alias("hour_start")).agg(
        F.count(F.lit(1)).alias("rows"),
        F.count(F.when(F.col(LATENCY) > F.lit(float(late_ms)), F.lit(1))).alias("late_rows"),
        F.count(F.when(F.col(LATENCY).isNull(), F.lit(1))).alias("unknown_rows"),
        F.avg(LATENCY).alias("avg_latency_ms"),
        F.max(LATENCY).alias("max_latency_ms"),
    )


def label_mix_by_day(records: DataFrame) -> DataFrame:
    """Label counts and shares per UTC day of arrival."""
    counts = records.groupBy(utc_day(INGEST_TS).alias("day"), LABEL).agg(F.count(F.lit(1)).alias("count"))
    day_total = F.sum("count").over(Window.partitionBy("day"))
    return counts.select("day", LABEL, "count", (F.col("count") / day_total).alias("share"))


def recompute_latency(records: DataFrame) -> DataFrame:
    """Latency as the ingest job computes it (arrival cut to whole seconds)
    and exactly, next to the stored value."""
    code = latency_ms(INGEST_TS, PRODUCE_TS)
    exact = latency_ms(INGEST_TS, PRODUCE_TS, exact=True)
    return records.select(
        PRODUCE_TS,
        INGEST_TS,
        LATENCY,
        code.alias("latency_code_ms"),
        exact.alias("latency_exact_ms"),
    ).withColumn(
        "matches",
        F.when(
            F.col(LATENCY).isNotNull() & F.col("latency_code_ms").isNotNull(),
            F.abs(F.col(LATENCY) - F.col("latency_code_ms")) <= F.lit(1e-6),
        ),
    )


def latency_quantiles(records: DataFrame, accuracy: int = 10000) -> DataFrame:
    """Approximate p50/p90/p99 of stored latency from a mergeable sketch
    (relative rank error about 1/accuracy); exact count of values."""
    qs = F.percentile_approx(LATENCY, [0.5, 0.9, 0.99], accuracy)
    agg = records.where(F.col(LATENCY).isNotNull()).agg(F.count(F.lit(1)).alias("n"), qs.alias("q"))
    return agg.select(
        F.col("n").cast("bigint").alias("n"),
        F.col("q")[0].alias("p50_ms"),
        F.col("q")[1].alias("p90_ms"),
        F.col("q")[2].alias("p99_ms"),
    )


def distinct_images(records: DataFrame, rsd: float = 0.01) -> DataFrame:
    """Approximate distinct feature vectors among clean rows, per label and
    overall (label null), with exact row counts. HyperLogLog++ sketches are
    merged across tasks; ``rsd`` is the relative standard deviation."""
    clean = clean_records(records)
    # One 64-bit hash per vector feeds the sketch; negative zero is folded
    # into zero so vectors equal as doubles hash alike.
    ident = F.xxhash64(*[F.col(c) + F.lit(0.0) for c in FEATURES])
    figures = [
        F.count(F.lit(1)).alias("rows"),
        F.approx_count_distinct(ident, rsd).cast("bigint").alias("distinct_images"),
    ]
    # An aggregate without groups gives its row even when there are no clean rows.
    overall = clean.agg(*figures).select(F.lit(None).cast("int").alias(LABEL), "rows", "distinct_images")
    return clean.groupBy(LABEL).agg(*figures).union(overall)
