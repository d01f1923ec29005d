"""Message decoding, validation and encoding, checked against a brute-force
reading with Python's json module and by exact round trips."""

import json
import math

import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from feedlearn.functions.codec import decode_frame, encode_message, validate_frame
from feedlearn.functions.records import FEATURES, MESSAGE_FIELDS
from feedlearn.plans import feed, records
from tests.conftest import tables

FIELDS = MESSAGE_FIELDS


def brute(value: bytes | None):
    """Expected (status, bad_fields, 66 values) of one message value."""
    if value is None or len(value) == 0:
        return "not_json", 66, [None] * 66
    try:
        obj = json.loads(value.decode("utf-8"))
    except (ValueError, UnicodeDecodeError):
        return "not_json", 66, [None] * 66
    if not isinstance(obj, dict):
        return "not_object", 66, [None] * 66
    vals, codes = [], []
    for f in FIELDS:
        if obj.get(f) is None:
            vals.append(None)
            codes.append("missing")
            continue
        x = obj[f]
        if f == "label":
            if isinstance(x, int) and not isinstance(x, bool) and -(2**31) <= x < 2**31:
                vals.append(x)
                codes.append("ok" if 0 <= x <= 9 else "range")
            else:
                vals.append(None)
                codes.append("bad")
        elif isinstance(x, (int, float)) and not isinstance(x, bool):
            vals.append(float(x))
            codes.append("ok" if math.isfinite(float(x)) else "nonfinite")
        else:
            vals.append(None)
            codes.append("bad")
    status = "ok"
    for code, name in [("missing", "missing_field"), ("bad", "bad_type"), ("nonfinite", "non_finite"),
                       ("range", "label_range")]:
        if code in codes:
            status = name
            break
    return status, sum(c in ("missing", "bad") for c in codes), vals


def same(a, b):
    if a is None or b is None:
        return a is None and b is None
    if isinstance(a, float) and math.isnan(a):
        return isinstance(b, float) and math.isnan(b)
    return a == b


def message(**fields):
    base = {f"pixel_{i}": float(i % 17) for i in range(64)}
    base.update({"label": 3, "produce_timestamp": 1741000000.25})
    base.update(fields)
    return json.dumps(base)


# Messages made up for the test: well-formed ones and every defect the feed shows.
EDGE = [
    message(),
    message(label=12),
    message(label=-1),
    message(label=3.0),
    message(label="3"),
    message(label=2**40),
    message(pixel_5="x"),
    message(pixel_5="NaN"),
    message(pixel_5=True),
    message(pixel_7=None),
    message(pixel_2="3.0"),
    message(produce_timestamp="1.5"),
    message(pixel_2=[1]),
    message(pixel_2={"a": 1}),
    message(pixel_2=1.7976931348623157e308),
    message().replace('"label": 3', '"label": -0'),
    message(extra="é" * 3000),
    message().replace('"pixel_1"', '"pixel\\u005f1"'),
    "  " + message() + "\n",
    message().replace("0.0", "0"),
    message().replace('"pixel_3": 3.0', '"pixel_3": NaN'),
    message().replace('"pixel_3": 3.0', '"pixel_3": Infinity'),
    message().replace('"produce_timestamp": 1741000000.25', '"produce_timestamp": -Infinity'),
    json.dumps({k: v for k, v in json.loads(message()).items() if k != "produce_timestamp"}),
    message()[:40],
    "[" + message() + "]",
    "{}",
    "",
    "42",
    None,
]


@pytest.fixture(scope="module")
def edge_frame(spark):
    rows = [(i, None if v is None else v.encode("utf-8")) for i, v in enumerate(EDGE)]
    return spark.createDataFrame(rows, "id int, value binary")


def test_edge_messages_validate_like_json_module(edge_frame):
    got = {r["id"]: (r["status"], r["bad_fields"]) for r in validate_frame(edge_frame, "value", ["id"]).collect()}
    for i, v in enumerate(EDGE):
        want = brute(None if v is None else v.encode("utf-8"))
        assert got[i] == want[:2], (i, v and v[:80], got[i], want[:2])


def test_edge_messages_decode_like_json_module(edge_frame):
    for r in decode_frame(edge_frame, "value", ["id"]).collect():
        v = EDGE[r["id"]]
        want = brute(None if v is None else v.encode("utf-8"))[2]
        got = list(r["features"]) + [r["label"], r["produce_timestamp"]]
        assert all(same(a, b) for a, b in zip(got, want)), (r["id"], v and v[:80])


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_feed_messages_match_brute_force(spark, scale):
    folder = tables(scale)
    expected = {}
    for r in pq.read_table(f"{folder}/feed_messages.parquet").to_pylist():
        expected[(r["topic"], r["partition"], r["offset"])] = brute(r["value"])
    statuses = feed.validate_feed_messages(spark, folder).collect()
    assert len(statuses) == len(expected)
    for r in statuses:
        assert (r["status"], r["bad_fields"]) == expected[(r["topic"], r["partition"], r["offset"])][:2]
    decoded = feed.decode_feed_messages(spark, folder).collect()
    assert len(decoded) == len(expected)
    for r in decoded:
        want = expected[(r["topic"], r["partition"], r["offset"])][2]
        got = list(r["features"]) + [r["label"], r["produce_timestamp"]]
        assert all(same(a, b) for a, b in zip(got, want))


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_encode_round_trips_exactly(spark, scale):
    folder = tables(scale)
    encoded = records.encode_records_json(spark, folder).withColumn("id", F.monotonically_increasing_id())
    decoded = decode_frame(encoded, "value", ["id", "ingest_timestamp"])
    original = spark.read.parquet(f"{folder}/digit_records.parquet")
    again = decoded.select(*[F.col("features")[i].alias(c) for i, c in enumerate(FEATURES)], "label",
                           "produce_timestamp", "ingest_timestamp")
    cols = FIELDS + ["ingest_timestamp"]
    assert again.count() == original.count()
    assert again.select(*cols).exceptAll(original.select(*cols)).count() == 0
    assert original.select(*cols).exceptAll(again.select(*cols)).count() == 0


def test_encoded_values_are_json_objects(spark):
    folder = tables("sf0.001")
    for r in records.encode_records_json(spark, folder).limit(50).collect():
        obj = json.loads(bytes(r["value"]).decode("utf-8"))
        assert list(obj) == FIELDS


def test_encode_writes_non_finite_literals(spark):
    df = spark.createDataFrame(
        [(float("nan"), float("inf"), float("-inf"), None)], "pixel_0 double, pixel_1 double, pixel_2 double, label int"
    )
    text = bytes(df.select(encode_message(["pixel_0", "pixel_1", "pixel_2", "label"])).first()[0]).decode()
    assert text == '{"pixel_0":NaN,"pixel_1":Infinity,"pixel_2":-Infinity,"label":null}'


def test_only_one_json_object_in_valid_text_decodes(spark):
    from feedlearn.functions.codec import decode_frame, validate_frame

    # Deliberately corrupted messages, made up for the test.
    good = b'{"label": 3}'
    bad = {
        good + b" x": "not_json",
        good + good: "not_json",
        good + b"," + good: "not_json",
        b"{'label': 3}": "not_json",
        b'{"label": 3, "x": "\xff"}': "not_json",
        b"\n42\n": "not_object",
        b"[1]": "not_object",
        b" ": "not_json",
    }
    df = spark.createDataFrame([(bytearray(v),) for v in [good, *bad]], "value binary")
    labels = {bytes(r.value): r.label for r in decode_frame(df, keep=["value"]).collect()}
    assert labels == {good: 3} | dict.fromkeys(bad)
    statuses = {bytes(r.value): r.status for r in validate_frame(df, keep=["value"]).collect()}
    assert statuses == {good: "missing_field"} | bad


def test_plain_messages_are_parsed_once(spark):
    from feedlearn.functions.codec import with_parses

    # Messages made up for the test; all but the first need a second look.
    odd = [message(pixel_5="NaN"), message(label="3"), message(extra="}"), message() + " {}", message() + "\n"]
    df = spark.createDataFrame([(i, v.encode()) for i, v in enumerate([message(), *odd])], "id int, value binary")
    parsed = {r["id"]: r for r in with_parses(df, keep=["id"]).selectExpr("id", "_typed.label", "_raw.label AS raw").collect()}
    assert (parsed[0]["label"], parsed[0]["raw"]) == (3, None)
    assert [parsed[i]["raw"] for i in range(1, 6)] == ["3", "3", "3", None, "3"]
    assert [parsed[i]["label"] for i in range(1, 6)] == [3, None, 3, None, 3]
