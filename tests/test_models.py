"""Scoring, training and the champion/challenger cycle."""
from datetime import datetime

import numpy as np
import pandas as pd
import pyarrow.parquet as pq
import pytest

from feedlearn.functions.records import FEATURES
from feedlearn.operators import mlp, scoring
from feedlearn.plans.increments import champion_of
from tests.conftest import tables


def layer_by_layer(weights, layers, x):
    """Independent forward pass: explicit unit-by-unit dot products."""
    pos, h = 0, x
    for li, (fan_in, fan_out) in enumerate(zip(layers[:-1], layers[1:])):
        w = np.array(weights[pos: pos + fan_in * fan_out]).reshape(fan_out, fan_in)
        pos += fan_in * fan_out
        b = np.array(weights[pos: pos + fan_out])
        pos += fan_out
        out = np.empty((h.shape[0], fan_out))
        for j in range(fan_out):
            out[:, j] = h @ w[j] + b[j]
        h = np.maximum(out, 0) if li < len(layers) - 2 else out
    return h


@pytest.fixture(scope="module")
def scored(spark):
    folder = tables("sf0.01")
    champ = champion_of(spark, folder, "digit-mlp")
    versions = pq.read_table(f"{folder}/model_versions.parquet").to_pandas()
    row = versions[(versions.model_name == "digit-mlp") & (versions.version == champ["version"])].iloc[0]
    records = pq.read_table(f"{folder}/digit_records.parquet").to_pandas()
    x = records[FEATURES].to_numpy()
    ok = np.isfinite(x).all(axis=1)
    z = layer_by_layer(list(row.weights), list(row.layers), x[ok])
    return folder, records[ok].reset_index(drop=True), z


def test_scores_keep_produce_times_that_are_not_numbers(spark):
    """Rows made up for the test."""
    fields = ", ".join(f"{c} double" for c in FEATURES) + ", label int, produce_timestamp double, ingest_timestamp timestamp"
    arrived = datetime(2025, 3, 3)
    rows = [(*[0.5] * 64, label, sent, arrived) for label, sent in ((1, float("nan")), (None, None), (77, 2.5))]
    model = scoring.Model("made-up", 1, [64, 10], np.append(np.zeros(640), np.eye(10)[1]))
    records = spark.createDataFrame(rows, fields).coalesce(1)
    for scored in (scoring.score_logits(records, model), scoring.predict_labels(records, model)):
        times = [r["produce_timestamp"] for r in scored.collect()]
        assert np.isnan(times[0]) and times[1:] == [None, 2.5]
    assert [r["correct"] for r in scored.collect()] == [True, False, False]


def test_models_that_learn_together_equal_those_that_learn_alone():
    rng = np.random.default_rng(1)
    layers, rates = [6, 5, 4, 3], [0.001, 0.02]
    flat = np.stack([mlp.init_params(layers, rng)] * 2)
    x, y = rng.normal(size=(70, 6)), rng.integers(0, 3, size=70)
    zero = np.zeros_like(flat)
    *both, steps, losses = mlp.adam_epoch(layers, flat, zero, zero, 0, x, y, np.arange(70), lr=np.array(rates)[:, None])
    for k, rate in enumerate(rates):
        *alone, n, own = mlp.adam_epoch(layers, flat[k], zero[k], zero[k], 0, x, y, np.arange(70), lr=rate)
        assert n == steps == 3 and np.allclose([loss[k] for loss in losses], own, rtol=1e-12)
        assert all(np.allclose(a[k], b, rtol=1e-12, atol=1e-15) for a, b in zip(both, alone, strict=True))


def test_gradient_matches_finite_differences():
    rng = np.random.default_rng(0)
    layers = [6, 5, 4, 3]
    flat = mlp.init_params(layers, rng)
    x = rng.normal(size=(9, 6))
    y = rng.integers(0, 3, size=9)
    _, g = mlp.loss_and_grad(layers, flat, x, y)
    eps = 1e-6
    for i in rng.choice(flat.size, 25, replace=False):
        up, down = flat.copy(), flat.copy()
        up[i] += eps
        down[i] -= eps
        numeric = (mlp.loss_and_grad(layers, up, x, y)[0] - mlp.loss_and_grad(layers, down, x, y)[0]) / (2 * eps)
        assert g[i] == pytest.approx(numeric, rel=1e-4, abs=1e-7)
