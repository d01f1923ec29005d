"""Streams that stay up: live scoring and the monitor, in several batches, orders and runs."""

import time
from collections import Counter

import pytest
from pyspark.sql import functions as F

from feedlearn.functions.records import RECORD_COLUMNS, RECORD_SCHEMA, features_vector
from feedlearn.operators.compaction import compact_records
from feedlearn.operators.scoring import Model
from feedlearn.plans import feed, increments, records, streams
from feedlearn.sources.tables import FEED_SCHEMA
from feedlearn.sources.topic import stream_parquet
from feedlearn.streaming import ingest, monitor, rolling
from tests.compare import assert_same
from tests.conftest import tables


def in_files(spark, table: str, tmp_path, pieces: int, seed: int = 0, scale: str = "odd") -> list:
    """A table dealt to files in a random order; each piece is a DataFrame still to be written."""
    rows = spark.read.parquet(f"{tables(scale)}/{table}.parquet")
    return rows.randomSplit([1.0] * pieces, seed)


def test_scoring_fails_without_a_champion(spark):
    with pytest.raises(ValueError, match="no Production version"):
        streams.classify_feed_stream(spark, tables("sf0.001"), model_name="nobody")
    with pytest.raises(ValueError, match="no weights"):
        Model("lost", 1, [64, 10], None)


def test_monitor_report_equals_its_sql(spark):
    assert assert_same(streams.live_monitor_report(spark, tables("sf0.001")), tables("sf0.001"), streams.LIVE_MONITOR_REPORT_SQL, digits=6)


def test_monitor_keeps_running_and_order_makes_no_difference(spark, tmp_path):
    reports = []
    for seed in (1, 2):
        topic, stored, out = (f"{tmp_path}/{name}{seed}" for name in ("topic", "stored", "out"))
        messages, rows = (in_files(spark, t, tmp_path, 3, seed, "sf0.001") for t in ("feed_messages", "digit_records"))
        # Made up for the test: produce times ahead of the clock, and in milliseconds.
        ahead = rows[0].limit(0).union(spark.read.parquet(f"{tables('sf0.001')}/digit_records.parquet").orderBy(*RECORD_COLUMNS[-4:]).limit(2))
        ahead = ahead.withColumn("produce_timestamp", F.unix_micros("ingest_timestamp") / 1e3).withColumn("latency_ms", F.lit(-5.0))
        rows[seed] = rows[seed].union(ahead)
        messages[0].write.parquet(topic)
        rows[0].write.parquet(stored)
        told = []
        query = monitor.start_monitor(
            stream_parquet(spark, topic, FEED_SCHEMA).where("topic = 'pixel-feed'"), stream_parquet(spark, stored, RECORD_SCHEMA),
            f"{out}/results", f"{out}/checkpoint", processing_time="0 seconds", tell=lambda report: told.append(report.count()),
        )
        for i in (1, 2):
            query.processAllAvailable()
            assert query.isActive
            messages[i].write.mode("append").parquet(topic)
            rows[i].write.mode("append").parquet(stored)
        query.processAllAvailable()
        query.stop()
        assert len(told) >= 3 and told == sorted(told)
        reports.append(sorted(map(repr, monitor.read_report(spark, f"{out}/results").collect())))
    assert reports[0] == reports[1] and len(reports[0]) == told[-1]


def test_milliseconds_sent_for_seconds_get_their_windows(spark):
    # Made up for the test: a producer that stamps milliseconds.
    rows = spark.createDataFrame([(1741564800123.0, 5.0), (float("inf"), 1.0)], "produce_timestamp double, latency_ms double")
    assert rolling.recent_latency_windows(rows).selectExpr("sum(rows)", "min(avg_latency_ms)").first() == (3, 5.0)


def test_ingest_stopped_with_input_pending_goes_on(spark, tmp_path):
    topic, table, checkpoint = (f"{tmp_path}/{name}" for name in ("topic", "table", "checkpoint"))
    messages = spark.read.parquet(f"{tables('sf0.001')}/feed_messages.parquet").where("topic = 'pixel-feed'")
    messages.repartition(12).write.parquet(topic)
    query = ingest.start_ingest(stream_parquet(spark, topic, FEED_SCHEMA, max_files_per_trigger=1), table, checkpoint)
    while not query.recentProgress and query.isActive:
        time.sleep(0.05)
    query.stop()
    part = spark.read.schema(RECORD_SCHEMA).parquet(table).count()
    assert 0 < part < messages.count()
    stored = ingest.ingest_topic(spark, "pixel-feed", topic, table, checkpoint)
    assert stored.count() == messages.count()


def test_compaction_keeps_every_bit(spark, tmp_path):
    rows = spark.read.parquet(f"{tables('sf0.001')}/digit_records.parquet")
    # Made up for the test: a negative zero, and a day with very many copies.
    hot = rows.limit(1).withColumn("pixel_3", F.lit(-0.0)).withColumn("_i", F.explode(F.sequence(F.lit(1), F.lit(3000)))).drop("_i")
    rows.union(hot).repartition(40).write.parquet(f"{tmp_path}/many")
    many = spark.read.parquet(f"{tmp_path}/many")
    text = lambda df: Counter(map(repr, df.select(features_vector(), *RECORD_COLUMNS[-4:]).collect()))
    once = compact_records(many, f"{tmp_path}/once", file_bytes=60_000)
    twice = compact_records(once, f"{tmp_path}/twice", file_bytes=60_000)
    assert text(many) == text(once) == text(twice)
    per_day = once.select("ingest_date", "_metadata.file_path").distinct().groupBy("ingest_date").count().collect()
    assert max(r["count"] for r in per_day) > 1 and sum(r["count"] for r in per_day) < 25
    assert once.where("ingest_date != to_date(ingest_timestamp)").isEmpty()


def test_compaction_gives_each_file_a_task_of_its_own(spark, tmp_path):
    rows = spark.read.parquet(f"{tables('sf0.001')}/digit_records.parquet").limit(600)
    # Made up for the test: some rows never got an arrival time.
    rows = rows.union(rows.limit(50).withColumn("ingest_timestamp", F.lit(None).cast("timestamp")))
    rows.write.parquet(f"{tmp_path}/given")
    once = compact_records(spark.read.parquet(f"{tmp_path}/given"), f"{tmp_path}/once", most_rows=20)
    assert once.count() == 650 and once.where("ingest_date IS NULL").count() == 50
    files = [r["file_path"].rsplit("/", 1)[1] for r in once.select("_metadata.file_path").distinct().collect()]
    assert len({name.split("-")[1] for name in files}) == len(files) > 30


def test_compacted_store_equals_its_sql(spark):
    assert_same(records.compact_record_store(spark, tables("odd")), tables("odd"), records.COMPACT_RECORD_STORE_SQL)


def test_publishing_again_goes_on_behind_earlier_messages(spark, tmp_path):
    folder, topic = tables("sf0.001"), f"{tmp_path}/topic"
    first, second = (increments.publish_sampled_messages(spark, folder, 10, topic_path=topic, partitions=3, seed=s) for s in (1, 2))
    assert first.count() == second.count() == 10
    places = [{(r.partition, r.offset) for r in df.collect()} for df in (first, second)]
    assert len(places[0] | places[1]) == 20
    for p in range(3):
        assert max(o for q, o in places[0] if q == p) + 1 == min(o for q, o in places[1] if q == p)
