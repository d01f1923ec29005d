"""Jobs without a plain-SQL statement, checked against exact or brute-force
computations over the same tables."""

import json
import math
from collections import Counter

import numpy as np
import pandas as pd
import pyarrow.parquet as pq

from feedlearn.functions.codec import decode_frame
from feedlearn.plans import feed, increments, records
from tests.conftest import tables


def test_latency_quantiles_within_rank_error(spark):
    folder = tables("sf0.01")
    row = records.approx_latency_quantiles(spark, folder).first()
    values = pq.read_table(f"{folder}/digit_records.parquet", columns=["latency_ms"]).column(0).to_pylist()
    values = sorted(v for v in values if v is not None)
    n = len(values)
    assert row["n"] == n
    for q, got in [(0.5, row["p50_ms"]), (0.9, row["p90_ms"]), (0.99, row["p99_ms"])]:
        target = math.ceil(q * n)
        ranks = [i + 1 for i, v in enumerate(values) if v == got or (math.isnan(v) and math.isnan(got))]
        assert ranks, got
        assert min(abs(r - target) for r in ranks) <= 0.01 * n


def test_distinct_images_within_five_percent(spark):
    folder = tables("sf0.01")
    out = {r["label"]: r for r in records.approx_distinct_images(spark, folder).collect()}
    clean = pq.read_table(f"{folder}/digit_records.parquet").to_pandas().dropna()
    exact_all = len({tuple(r) for r in clean[[f"pixel_{i}" for i in range(64)]].to_numpy()})
    assert out[None]["rows"] == len(clean)
    assert abs(out[None]["distinct_images"] - exact_all) <= 0.05 * exact_all
    for label, group in clean.groupby("label"):
        exact = len({tuple(r) for r in group[[f"pixel_{i}" for i in range(64)]].to_numpy()})
        assert out[int(label)]["rows"] == len(group)
        assert abs(out[int(label)]["distinct_images"] - exact) <= max(1, 0.05 * exact)


def test_send_delays_match_brute_force(spark):
    folder = tables("odd")
    got = {(r["topic"], r["partition"]): r for r in feed.send_delay_report(spark, folder).collect()}
    seen, want = set(), {}
    for r in pq.read_table(f"{folder}/feed_messages.parquet").to_pylist():
        pos = (r["topic"], r["partition"], r["offset"])
        if pos in seen:
            continue
        seen.add(pos)
        produce = None
        try:
            obj = json.loads(r["value"].decode("utf-8")) if r["value"] else None
            if isinstance(obj, dict):
                x = obj.get("produce_timestamp")
                if isinstance(x, (int, float)) and not isinstance(x, bool):
                    produce = float(x)
        except (ValueError, UnicodeDecodeError):
            pass
        w = want.setdefault((r["topic"], r["partition"]), [0, 0, 0, None])
        w[0] += 1
        if produce is None or not math.isfinite(produce):
            w[1] += 1
            continue
        broker_ms = r["timestamp"].timestamp() * 1000
        delay = round(broker_ms) - produce * 1000
        w[2] += delay > 60000
        w[3] = delay if w[3] is None else max(w[3], delay)
    assert set(got) == set(want)
    for key, (messages, unknown, delayed, max_delay) in want.items():
        r = got[key]
        assert (r["messages"], r["unknown"], r["delayed"]) == (messages, unknown, delayed)
        if max_delay is None:
            assert r["max_delay_ms"] is None
        else:
            assert r["max_delay_ms"] == max_delay or abs(r["max_delay_ms"] - max_delay) < 1e-3


def test_preview_rows_come_from_the_table(spark):
    folder = tables("odd")
    preview = records.record_preview(spark, folder, n=25).collect()
    assert len(preview) == 25
    table = Counter(repr(tuple(r)) for r in records.assemble_feature_vectors(spark, folder).collect())
    got = Counter(repr((r["features"], r["label"], r["produce_timestamp"], r["ingest_timestamp"])) for r in preview)
    assert all(table[k] >= c for k, c in got.items())


def test_published_messages_decode_to_drawn_rows(spark):
    folder = tables("sf0.001")
    published = increments.publish_sampled_messages(spark, folder, n=300, seed=9, partitions=3)
    rows = published.collect()
    assert len(rows) == 300
    for part in range(3):
        offsets = sorted(r["offset"] for r in rows if r["partition"] == part)
        assert offsets == list(range(len(offsets)))
    assert all(r["key"] is None for r in rows)
    decoded = decode_frame(published, "value").select("features", "label")
    drawn = increments.sample_with_replacement(spark, folder, n=300, seed=9).select("features", "label")
    assert decoded.exceptAll(drawn).count() == 0 and drawn.exceptAll(decoded).count() == 0


def test_ingest_health_defaults(spark):
    folder = tables("sf0.01")
    row = feed.ingest_health_report(spark, folder).first()
    n = spark.read.parquet(f"{folder}/digit_records.parquet").count()
    assert row["persisted"] == n
    assert row["sync_pct"] == row["persisted"] * 100.0 / row["produced"]


def test_distinct_images_of_no_clean_rows_give_the_overall_row(spark):
    from feedlearn.functions.records import RECORD_SCHEMA
    from feedlearn.operators.profiles import distinct_images

    assert [tuple(r) for r in distinct_images(spark.createDataFrame([], RECORD_SCHEMA)).collect()] == [(None, 0, 0)]
