"""Small hand-built histories for the monitor, promotion and health rules."""

import datetime as dt

import pytest
from pyspark.sql import functions as F

from feedlearn.functions.records import RECORD_SCHEMA
from feedlearn.functions.timefmt import parse_cursor
from feedlearn.operators import health, registry
from feedlearn.sources.tables import FEED_SCHEMA, read_records

T0 = dt.datetime(2025, 3, 4, 10, 0, 0, tzinfo=dt.timezone.utc)


def at(seconds: float) -> dt.datetime:
    return T0 + dt.timedelta(seconds=seconds)


def test_tick_rates_follow_the_monitor_rules(spark):
    # Samples made up for the test: a first tick, a normal one, a failed
    # stored read, recovery, no time elapsed, a reset and a repeated row.
    ticks = [
        ("s", at(0), 1220, 1082),
        ("s", at(10), 1240, 1105),
        ("s", at(20), 1260, -1),
        ("s", at(30), 1280, 1155),
        ("s", at(30), 1280, 1160),
        ("s", at(40), 0, 0),
        ("s", at(40), 0, 0),
        ("s", at(50), -1, 10),
    ]
    df = spark.createDataFrame(ticks, "session string, observed_at timestamp, produced bigint, persisted bigint")
    out = health.tick_rates(df).orderBy("observed_at", "persisted").collect()
    got = [(r["new_rows"], r["rate_per_s"], None if r["sync_pct"] is None else round(r["sync_pct"], 1))
           for r in out]
    assert got == [
        (None, None, 88.7),
        (23, 2.3, 89.1),
        (0, 0.0, None),
        (50, 5.0, 90.2),
        (5, 0.0, 90.6),
        (0, 0.0, None),
        (10, 1.0, None),
    ]
    assert [r["persisted"] for r in out][2] is None
    resets = health.reset_events(df).collect()
    assert sorted((r["measure"], r["previous"], r["current"]) for r in resets) == [
        ("persisted", 1160, 0),
        ("produced", 1280, 0),
    ]


def test_tick_carry_crosses_day_slices(spark):
    # Samples made up for the test, either side of midnight UTC.
    midnight = dt.datetime(2025, 3, 5, tzinfo=dt.timezone.utc)
    ticks = [
        ("s", midnight - dt.timedelta(seconds=5), 10, 100),
        ("s", midnight + dt.timedelta(seconds=5), 12, -1),
        ("s", midnight + dt.timedelta(seconds=15), 14, 130),
    ]
    df = spark.createDataFrame(ticks, "session string, observed_at timestamp, produced bigint, persisted bigint")
    out = health.tick_rates(df).orderBy("observed_at").collect()
    assert [(r["new_rows"], r["rate_per_s"]) for r in out] == [(None, None), (0, 0.0), (30, 3.0)]


def test_promotion_replay_margin_and_force(spark):
    # A run history made up for the test.
    rows = [
        (1, 0.01, "False"),
        (2, 0.90, "False"),
        (3, 0.905, "false"),
        (4, 0.91, None),
        (5, 0.80, " TRUE "),
        (6, 0.805, "False"),
        (7, None, "True"),
    ]
    versions = spark.createDataFrame(
        [("m", v, f"r{v}", T0, [64, 32, 16, 10], None) for v, _, _ in rows],
        "model_name string, version int, run_id string, created_at timestamp, layers array<int>, "
        "weights array<double>",
    )
    runs = spark.createDataFrame([(f"r{v}", a, f) for v, a, f in rows], "run_id string, accuracy double, force string")
    out = registry.promotion_replay(versions, runs).orderBy("version").collect()
    assert [(r["version"], r["promoted"], r["final_stage"]) for r in out] == [
        (1, False, "None"),
        (2, True, "Archived"),
        (3, False, "None"),
        (4, True, "Archived"),
        (5, True, "Production"),
        (6, False, "None"),
    ]
    assert [r["champion_before"] for r in out] == [0.0, 0.0, 0.9, 0.9, 0.91, 0.8]


def test_champion_from_latest_stage_event(spark):
    versions = spark.createDataFrame(
        [("m", 1, "r1", T0, [64, 10], [0.0] * 650), ("m", 2, "r2", T0, [64, 10], None), ("n", 1, "r3", T0, [1], None)],
        "model_name string, version int, run_id string, created_at timestamp, layers array<int>, "
        "weights array<double>",
    )
    # Stage changes made up for the test, one logged twice and out of order.
    transitions = spark.createDataFrame(
        [
            ("m", 2, "None", "Production", at(20), "trainer"),
            ("m", 1, "None", "Production", at(0), "trainer"),
            ("m", 1, "Production", "Archived", at(19), "trainer"),
            ("m", 1, "Production", "Archived", at(19), "trainer"),
        ],
        "model_name string, version int, from_stage string, to_stage string, changed_at timestamp, actor string",
    )
    runs = spark.createDataFrame(
        [("r1", 0.5, "2025-03-04 07:46:10.9"), ("r2", None, None)],
        "run_id string, accuracy double, last_timestamp string",
    )
    out = {r["model_name"]: r for r in registry.champions(versions, transitions, runs).collect()}
    assert out["m"]["champion_version"] == 2
    assert out["m"]["champion_accuracy"] == 0.0
    assert out["m"]["has_weights"] is False
    assert out["n"]["champion_version"] is None
    stages = {(r["model_name"], r["version"]): (r["stage"], r["changes"])
              for r in registry.current_stages(versions, transitions).collect()}
    assert stages == {("m", 1): ("Archived", 2), ("m", 2): ("Production", 1), ("n", 1): ("None", 0)}
    tenure = registry.production_tenure(transitions).orderBy("version").collect()
    assert [(r["version"], r["seconds"], r["left_to"]) for r in tenure] == [(1, 19.0, "Archived"), (2, None, None)]


@pytest.mark.parametrize(
    "text,micros",
    [
        ("1970-01-01 00:00:00", 0),
        ("2025-03-04 07:46:10.949945", 1741074370949945),
        ("2025-03-04 07:46:10.9", 1741074370900000),
        ("2025-03-04 07:46:10", 1741074370000000),
        (None, None),
    ],
)
def test_cursor_text_is_utc(spark, text, micros):
    got = spark.createDataFrame([(text,)], "t string").select(F.unix_micros(parse_cursor("t"))).first()[0]
    assert got == micros


def test_health_report_without_a_record_table(spark, tmp_path):
    records = read_records(spark, str(tmp_path))
    messages = spark.createDataFrame(
        [(None, b"{}", "pixel-feed", 0, 9, T0, 0), (None, b"{}", "pixel-feed", 1, 4, T0, 0),
         (None, b"{}", "other", 0, 99, T0, 0)],
        FEED_SCHEMA,
    )
    row = health.health_report(messages, records, "pixel-feed", as_of=0.0).first()
    assert (row["produced"], row["persisted"], row["sync_pct"], row["avg_latency_all_ms"]) == (15, 0, 0.0, None)
    empty = health.health_report(messages.limit(0), spark.createDataFrame([], RECORD_SCHEMA), "x", 0.0).first()
    assert (empty["produced"], empty["sync_pct"]) == (0, None)


def test_produced_count_from_stream_progress():
    from feedlearn.streaming.ingest import produced_from_progress

    # A query progress record made up for the test, in the Kafka source's layout.
    progress = {"sources": [{"description": "KafkaV2[Subscribe[pixel-feed]]",
                             "latestOffset": '{"pixel-feed":{"0":1240,"1":17}}'}]}
    assert produced_from_progress(progress) == 1257
    assert produced_from_progress(None) == 0


def test_ordered_preview_is_a_top_k(spark):
    from feedlearn.operators.analytics import preview

    df = spark.createDataFrame([(i % 7, i) for i in range(50)], "label int, x int")
    top = preview(df, 5, [F.col("x").desc()]).collect()
    assert [r["x"] for r in top] == [49, 48, 47, 46, 45]
