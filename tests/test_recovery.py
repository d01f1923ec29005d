"""Messages stored once, stored late, sent again and learned from, against brute-force versions."""

from collections import Counter

import numpy as np
import pytest
from pyspark.sql import functions as F

from feedlearn.functions.codec import decode_frame
from feedlearn.functions.records import features_vector
from feedlearn.operators.lineage import model_lineage
from feedlearn.operators.running import running_totals
from feedlearn.operators.runlog import RUN_SCHEMA, TRANSITION_SCHEMA, VERSION_SCHEMA
from feedlearn.plans import feed, streams
from tests.conftest import tables

TOPIC = "pixel-feed"


def test_valid_messages_are_stored_once_over_restarts(spark, tmp_path):
    source = spark.read.parquet(f"{tables('odd')}/feed_messages.parquet")
    judged = feed.validate_feed_messages(spark, tables("odd")).where(F.col("topic") == TOPIC)
    status = {(r.partition, r.offset): r.status for r in judged.collect()}
    rows = source.where(F.col("topic") == TOPIC).collect()
    valid = {bytes(r.value) for r in rows if status[r.partition, r.offset] == "ok"}
    bad = {(r.partition, r.offset) for r in rows if status[r.partition, r.offset] != "ok"}
    # Every part also repeats the one before.
    parts = source.randomSplit([1.0, 1.0, 1.0], 1)
    for i, part in enumerate(parts):
        part.union(parts[i - 1]).write.mode("append").parquet(f"{tmp_path}/tables/feed_messages.parquet")
        stored = streams.ingest_valid_messages_once(spark, f"{tmp_path}/tables", out_dir=f"{tmp_path}/out")
    assert stored.count() == len(valid) > 100
    want = decode_frame(spark.createDataFrame([(v,) for v in valid], "value binary"), "value")
    text = lambda df: Counter(map(repr, df.select("features", "label", "produce_timestamp").collect()))
    assert text(stored) == text(want)
    aside = spark.read.parquet(f"{tmp_path}/out/quarantine").collect()
    assert Counter((r.partition, r.offset) for r in aside) == Counter(bad)
    assert all(r.status == status[r.partition, r.offset] for r in aside)


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_recovery_finds_what_no_batch_covers(spark, tmp_path, scale):
    folder = tables(scale)
    entries = spark.read.parquet(f"{folder}/ingest_offsets.parquet").where(F.col("topic") == TOPIC).collect()
    messages = spark.read.parquet(f"{folder}/feed_messages.parquet").where(F.col("topic") == TOPIC)
    places = {(r.partition, r.offset) for r in messages.select("partition", "offset").collect()}
    spans = [(e.partition, e.first_offset, e.last_offset) for e in entries if e.committed_at is not None]
    missing = {(p, o) for p, o in places if not any(q == p and a <= o <= b for q, a, b in spans)}
    first = feed.recover_unstored_messages(spark, folder, out_dir=f"{tmp_path}/records")
    assert Counter((r.partition, r.offset) for r in first.collect()) == Counter(missing) and missing
    assert feed.recover_unstored_messages(spark, folder, out_dir=f"{tmp_path}/records").isEmpty()


def test_replayed_rows_follow_the_topic_and_decode_to_the_store(spark, tmp_path):
    folder = tables("sf0.001")
    held = spark.read.parquet(f"{folder}/feed_messages.parquet").where(F.col("topic") == TOPIC)
    ends = {r[0]: r[1] + 1 for r in held.groupBy("partition").agg(F.max("offset")).collect()}
    stored = spark.read.parquet(f"{folder}/digit_records.parquet")
    text = lambda df: Counter(map(repr, df.select("features", "label", "produce_timestamp", "ingest_timestamp").collect()))
    want = text(stored.select("*", features_vector()))
    for _ in range(2):
        sent = feed.replay_store_to_topic(spark, folder, topic_path=f"{tmp_path}/topic")
        assert text(decode_frame(sent, "value", ["ingest_timestamp"])) == want
        rows = sorted((r.partition, r.offset, r.ingest_timestamp) for r in sent.drop("value").collect())
        for p in ends:
            mine = [(o, t) for q, o, t in rows if q == p]
            assert [o for o, _ in mine] == list(range(ends[p], ends[p] + len(mine))) and mine
            assert [t for _, t in mine] == sorted(t for _, t in mine)
            ends[p] += len(mine)


def test_long_chains_of_champions(spark):
    # Made up for the test: each version starts from the one before.
    day = lambda i: F.timestamp_seconds(F.lit(86400) * i)
    n = spark.range(1, 40).withColumn("version", F.col("id").cast("int"))
    null = lambda schema, **made: [made.get(f.name, F.lit(None)).cast(f.dataType).alias(f.name) for f in schema]
    name, run = F.lit("m"), F.col("id").cast("string")
    versions = n.select(*null(VERSION_SCHEMA, model_name=name, version=F.col("version"), run_id=run))
    runs = n.select(*null(RUN_SCHEMA, run_id=run, start_time=day(F.col("id")), new_samples_trained=F.col("id")))
    changes = n.where("id % 3 != 0").select(
        *null(TRANSITION_SCHEMA, model_name=name, version=F.col("version"), to_stage=F.lit("Production"), changed_at=day(F.col("id") + 0.5))
    )
    spark.sparkContext.getCheckpointDir()
    got = {r.version: r for r in model_lineage(versions, changes, runs).collect()}
    parent = lambda v: max((p for p in range(1, v) if p % 3), default=None)
    for v, r in got.items():
        chain = [v]
        while parent(chain[-1]):
            chain.append(parent(chain[-1]))
        assert (r.parent, r.ancestors, r.root, r.samples_learned) == (parent(v), len(chain) - 1, 1, float(sum(chain)))
        assert r.in_champion == (v % 3 != 0)


def test_running_totals_equal_a_sum_by_hand(spark):
    rows = [("hot", i, i % 7) for i in range(500)] + [("one", 1, 5), (None, 1, 2), (None, 2, 3)]
    got = running_totals(spark.createDataFrame(rows, "g string, i int, v long").repartition(5), "g", ["i"], ["v"])
    want = {(g, i): sum(v for h, j, v in rows if h == g and j <= i) for g, i, _ in rows if g}
    assert {(r.g, r.i): r.v_total for r in got.where("g IS NOT NULL").collect()} == want
