"""Splits, epoch batches, draws with replacement and training increments:
their laws, checked on small rows built here (with repeated and odd rows)
and on the record tables, against brute-force versions."""

import math
from collections import Counter

import pyarrow.parquet as pq
import pytest

from feedlearn.functions.records import FEATURES, RECORD_COLUMNS, clean_records
from feedlearn.plans import increments as jobs
from tests.conftest import tables


@pytest.fixture(scope="module")
def small(spark):
    """Rows made up for the test: one heavily repeated row, a few distinct
    ones, negative zero and infinities."""
    rows = [(1.0, 2.0, 1)] * 40 + [(float(i), -1.0, i % 3) for i in range(37)]
    rows += [(-0.0, float("inf"), 2), (float("-inf"), 0.5, 0)]
    return spark.createDataFrame(rows, "a double, b double, label int")


def test_train_test_split_job(spark):
    folder = tables("sf0.01")
    split = jobs.train_test_split(spark, folder).collect()
    n = clean_records(spark.read.parquet(f"{folder}/digit_records.parquet")).count()
    assert len(split) == n > 5000
    assert sum(r["split"] == "train" for r in split) == math.floor(0.8 * n)


def test_copy_aware_split_keeps_images_together(spark):
    folder = tables("sf0.01")
    rows = jobs.copy_aware_split(spark, folder).collect()
    sides = {}
    for r in rows:
        sides.setdefault(tuple(r["features"]), set()).add(r["split"])
    assert all(len(s) == 1 for s in sides.values())
    share = sum(r["split"] == "train" for r in rows) / len(rows)
    assert 0.7 < share < 0.9
    again = jobs.copy_aware_split(spark, folder).collect()
    assert Counter((tuple(r["features"]), r["split"]) for r in rows) == Counter(
        (tuple(r["features"]), r["split"]) for r in again
    )


def test_sample_with_replacement_laws(spark):
    folder = tables("sf0.001")
    draws = jobs.sample_with_replacement(spark, folder, n=3000, seed=5).collect()
    assert sorted(r["draw"] for r in draws) == list(range(3000))
    clean = clean_records(spark.read.parquet(f"{folder}/digit_records.parquet"))
    pool = Counter(tuple(r) for r in clean.select(*RECORD_COLUMNS).collect())
    drawn = Counter(tuple(r["features"]) + (r["label"], r["produce_timestamp"], r["ingest_timestamp"],
                                             r["latency_ms"]) for r in draws)
    assert set(drawn) <= set(pool)
    # Each copy is drawn with chance 1/count: a chi-square test over rows.
    total = sum(pool.values())
    expected = {k: 3000 * c / total for k, c in pool.items()}
    chi2 = sum((drawn.get(k, 0) - e) ** 2 / e for k, e in expected.items())
    dof = len(pool) - 1
    assert chi2 < dof + 5 * math.sqrt(2 * dof)
    again = jobs.sample_with_replacement(spark, folder, n=3000, seed=5).collect()
    assert sorted(map(repr, draws)) == sorted(map(repr, again))


def greedy_schedule(batch_sizes: list[tuple], max_rows: int) -> list[tuple]:
    """Brute force: walk batches in time order and close at max_rows."""
    out, rows, n_batches, prev_last = [], 0, 0, None
    start = None
    for ts, n in sorted(batch_sizes):
        if rows == 0:
            start = prev_last
        rows += n
        n_batches += 1
        if rows >= max_rows:
            out.append((start, ts, rows, n_batches))
            rows, n_batches = 0, 0
        prev_last = ts
    if rows:
        out.append((start, prev_last, rows, n_batches))
    return out


def test_records_after_cursor_text(spark):
    folder = tables("sf0.01")
    text = "2025-03-05 05:07:52.5"
    got = jobs.capped_training_increment(spark, folder, cursor=text, max_rows=None).count()
    records = pq.read_table(f"{folder}/digit_records.parquet").to_pandas()
    import pandas as pd

    cut = pd.Timestamp(text, tz="UTC")
    clean = records.dropna()
    clean = clean[~clean[FEATURES].isna().any(axis=1)]
    assert got == int((clean["ingest_timestamp"] > cut).sum())
