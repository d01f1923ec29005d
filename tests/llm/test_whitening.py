"""Whitened vectors against a plain eigendecomposition, on small made-up rows."""

import numpy as np
import pytest

from feedlearn.llm.whitening import leading_components, whiten


def by_hand(vectors: np.ndarray, count: int, grid: int, shift: int) -> tuple[np.ndarray, np.ndarray, list[int]]:
    x = np.floor(vectors * grid).astype(np.int64) + shift
    n, total = len(x), x.sum(axis=0)
    far = [[int(v) for v in row] for row in n * x - total]
    centred = x - x.mean(axis=0)
    values, parts = np.linalg.eigh(centred.T @ centred / n)
    values, parts = values[::-1][:count], parts[:, ::-1][:, :count]
    return values / np.square(centred).sum() * n, centred @ parts / np.sqrt(values), [sum(v * v for v in row) for row in far]


@pytest.mark.parametrize(("width", "decay"), [(24, 0.9), (5, 0.5), (60, 0.99)])
def test_equals_an_eigendecomposition(spark, width, decay):
    rng = np.random.default_rng(width)
    vectors = rng.normal(size=(700, width)) * decay ** np.arange(width) @ np.linalg.qr(rng.normal(size=(width, width)))[0] + 5
    odd = [None, [], [None] * width, [float("nan"), *[0.0] * (width - 1)], [float("inf")] * width, [1.0, 2.0], [1e13] * width]
    rows = [(i, v, 0) for i, v in enumerate([*vectors.tolist(), *odd, vectors[0].tolist()])]
    df = spark.createDataFrame(rows, "key long, v array<double>, n int").repartition(3)
    got = {r.key: r for r in whiten(df, "key", "v", shift=100_000).collect()}
    explained, white, deviation = by_hand(np.vstack([vectors, vectors[:1]]), 8, 1024, 100_000)
    assert sorted(got) == [*range(700), 707]
    found = np.array([got[k].whitened for k in sorted(got)])
    np.testing.assert_allclose(found * np.sign(found[0] * white[0]), white, atol=1e-8)
    np.testing.assert_allclose(got[0].explained, explained, rtol=1e-10)
    assert [int(got[k].deviation) for k in sorted(got)] == deviation
    assert got[0].n == 701 and got[0].identity_error < 1e-10


def test_components_of_equal_size_are_all_found():
    x = np.diag([5.0, 5, 5, 5, 2, 2, 1, 1, 1, 0, 0, 0])
    parts, squares = leading_components(lambda c: x.T @ (x @ c), 12, 6)
    np.testing.assert_allclose(squares, [25, 25, 25, 25, 4, 4])
    np.testing.assert_allclose(x @ x @ parts, parts * squares, atol=1e-10)


@pytest.mark.parametrize(("vectors", "components"), [([[1.0, 2.0]], 0), ([[1.0, 2.0]] * 3, 0), ([[1.0, 1.0], [2.0, 2.0]], 1)])
def test_fewer_directions_give_fewer_components(spark, vectors, components):
    got = whiten(spark.createDataFrame([(i, v) for i, v in enumerate(vectors)], "id long, v array<float>"), "id", "v").collect()
    assert [len(r.whitened) for r in got] == [components] * len(vectors)


def test_an_empty_table_gives_none(spark):
    assert whiten(spark.createDataFrame([], "id long, v array<float>"), "id", "v").collect() == []
