"""Scoring stored rows with a registered model version.

A version's parameters (a few thousand doubles) are read once and shipped to
every task in the UDF closure; rows stream through ``mapInPandas`` in Arrow
batches and NumPy does the dense products. Aggregates (accuracy, loss,
confusion counts) are reduced per batch inside the task, so only small
partial rows are shuffled.
"""

from __future__ import annotations

import sys
from collections.abc import Iterable, Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import cloudpickle
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from feedlearn.functions.records import FEATURES, INGEST_TS, LABEL, PRODUCE_TS, finite_features
from feedlearn.operators import mlp

# Functions of this module run inside Python workers; ship them by value so
# workers need no installed copy of the package.
cloudpickle.register_pickle_by_value(mlp)
cloudpickle.register_pickle_by_value(sys.modules[__name__])


# Largest total of model parameters scored in one pass over the rows (16 MB of
# doubles shipped with each task; more versions take more passes).
MAX_PARAMS_PER_PASS = 2_000_000


class Model:
    """A registered version: name, number, layer widths and flat weights."""

    def __init__(self, name: str, version: int | None, layers, weights):
        self.name = name
        self.version = version
        self.layers = [int(x) for x in layers]
        if weights is None:
            raise ValueError(f"model {name} version {version} has no weights")
        self.weights = np.asarray(weights, dtype=np.float64)
        mlp.unpack(self.layers, self.weights)


def load_model(versions: DataFrame, model_name: str, version: int) -> Model:
    """Read one version's parameters (one row) from the versions table."""
    row = (
        versions.where((F.col("model_name") == F.lit(model_name)) & (F.col("version") == F.lit(int(version))))
        .select("layers", "weights")
        .first()
    )
    if row is None:
        raise ValueError(f"model {model_name} has no version {version}")
    return Model(model_name, int(version), row["layers"], row["weights"])


def scorable(records: DataFrame) -> DataFrame:
    """Rows whose features are all present and finite."""
    return records.where(finite_features())


def _features(pdf: pd.DataFrame) -> np.ndarray:
    return pdf[FEATURES].to_numpy(dtype=np.float64)


def _feature_columns(batch: pa.RecordBatch) -> np.ndarray:
    return np.column_stack([batch.column(name).to_numpy(zero_copy_only=False) for name in FEATURES])


def _labels_in_range(pdf: pd.DataFrame, n_classes: int) -> tuple[np.ndarray, np.ndarray]:
    lab = pdf[LABEL]
    ok = lab.notna().to_numpy() & lab.fillna(-1).between(0, n_classes - 1).to_numpy()
    return ok, lab.fillna(-1).astype(np.int64).to_numpy()


# Copied as Arrow columns: pandas would turn a NaN produce time into null.
COPIED = [LABEL, PRODUCE_TS, INGEST_TS]

LOGITS_SCHEMA = T.StructType(
    [
        T.StructField(LABEL, T.IntegerType()),
        T.StructField(PRODUCE_TS, T.DoubleType()),
        T.StructField(INGEST_TS, T.TimestampType()),
        T.StructField("logits", T.ArrayType(T.DoubleType())),
    ]
)


def score_logits(records: DataFrame, model: Model) -> DataFrame:
    """The model's raw class scores for every scorable row."""
    layers, weights = model.layers, model.weights

    def run(batches):
        for batch in batches:
            z = mlp.logits(layers, weights, _feature_columns(batch))
            bounds = np.arange(len(z) + 1, dtype=np.int32) * layers[-1]
            scores = pa.ListArray.from_arrays(pa.array(bounds, pa.int32()), pa.array(z.ravel()))
            yield pa.RecordBatch.from_arrays([*map(batch.column, COPIED), scores], names=[*COPIED, "logits"])

    return scorable(records).select(*FEATURES, *COPIED).mapInArrow(run, LOGITS_SCHEMA)


PREDICTION_SCHEMA = T.StructType(
    [
        T.StructField(LABEL, T.IntegerType()),
        T.StructField(PRODUCE_TS, T.DoubleType()),
        T.StructField(INGEST_TS, T.TimestampType()),
        T.StructField("prediction", T.IntegerType()),
        T.StructField("correct", T.BooleanType()),
    ]
)


def predict_labels(records: DataFrame, model: Model) -> DataFrame:
    """Predicted class (lowest index among the largest logits) per scorable row."""
    layers, weights = model.layers, model.weights

    def run(batches):
        for batch in batches:
            predicted = mlp.predict(mlp.logits(layers, weights, _feature_columns(batch))).astype(np.int32)
            correct = predicted == pc.fill_null(batch.column(LABEL), -1).to_numpy()
            made = [pa.array(predicted), pa.array(correct)]
            yield pa.RecordBatch.from_arrays([*map(batch.column, COPIED), *made], names=[*COPIED, "prediction", "correct"])

    return scorable(records).select(*FEATURES, *COPIED).mapInArrow(run, PREDICTION_SCHEMA)


def classify(rows: DataFrame, model: Model, schema: str) -> DataFrame:
    """Every row with the model's version and predicted class, which is null
    where a feature is missing or not finite. ``schema`` lists the columns to
    keep, then ``model_version`` and ``prediction``."""
    layers, weights, version = model.layers, model.weights, model.version
    names = T.StructType.fromDDL(schema).names

    def run(batches):
        for batch in batches:
            x = _feature_columns(batch)
            good = np.isfinite(x).all(axis=1)
            predicted = mlp.predict(mlp.logits(layers, weights, np.where(good[:, None], x, 0.0)))
            made = [pa.array(np.full(len(x), version, np.int32)), pa.array(predicted.astype(np.int32), mask=~good)]
            yield pa.RecordBatch.from_arrays([*(batch.column(name) for name in names[:-2]), *made], names=names)

    return rows.select(*names[:-2], *FEATURES).mapInArrow(run, schema)


def passes(models: Iterable[Model]) -> Iterator[list[Model]]:
    """The models that are scored together, taken from ``models`` as they are needed."""
    cur, size = [], 0
    for m in models:
        if cur and size + m.weights.size > MAX_PARAMS_PER_PASS:
            yield cur
            cur, size = [], 0
        cur.append(m)
        size += m.weights.size
    if cur:
        yield cur


ACCURACY_SCHEMA = "version int, rows bigint, correct bigint"


def version_accuracy(records: DataFrame, models: list[Model]) -> DataFrame:
    """Rows scored and correct predictions of every model on the same
    scorable rows; labels outside the class range count as wrong.

    All versions are scored in one pass per chunk of at most
    ``MAX_PARAMS_PER_PASS`` parameters, with per-batch partial counts."""
    rows = scorable(records).select(*FEATURES, LABEL)
    parts = []
    for chunk in passes(models):
        specs = [(m.version, m.layers, m.weights) for m in chunk]

        def run(batches, specs=specs):
            for pdf in batches:
                x = _features(pdf)
                labels = {n: _labels_in_range(pdf, n) for n in {layers[-1] for _, layers, _ in specs}}
                out = []
                for version, layers, weights in specs:
                    ok, lab = labels[layers[-1]]
                    pred = mlp.predict(mlp.logits(layers, weights, x))
                    out.append((version, len(pdf), int(np.sum(ok & (pred == lab)))))
                yield pd.DataFrame(out, columns=["version", "rows", "correct"])

        parts.append(rows.mapInPandas(run, ACCURACY_SCHEMA))
    if not parts:
        return records.sparkSession.createDataFrame([], ACCURACY_SCHEMA)
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out.groupBy("version").agg(F.sum("rows").alias("rows"), F.sum("correct").alias("correct"))


def accuracy_in_spans(records: DataFrame, champion: Model, spans: list[tuple[Model | None, int, int, int]]) -> DataFrame:
    """For each (model, version, after, until): the rows that arrived in that
    span of epoch microseconds, and how many of them the model and the
    ``champion`` predict right. Spans may overlap; without a model only the
    champion counts. All are scored in one pass over the rows."""
    best = champion.layers, champion.weights
    specs = [(m and m.layers, m and m.weights, version, after, until) for m, version, after, until in spans]

    def run(batches):
        for pdf in batches:
            x, us, label = _features(pdf), pdf["_us"].to_numpy(), pdf[LABEL].to_numpy()
            right = mlp.predict(mlp.logits(*best, x)) == label
            out = []
            for layers, weights, version, after, until in specs:
                own = (us > after) & (us <= until)
                if own.any():
                    mine = int((mlp.predict(mlp.logits(layers, weights, x[own])) == label[own]).sum()) if layers else None
                    out.append((version, int(own.sum()), mine, int(right[own].sum())))
            made = pd.DataFrame(out, columns=["version", "rows", "own_correct", "champion_correct"])
            yield made.astype({"own_correct": "Int64"})

    rows = records.select(*FEATURES, LABEL, F.unix_micros(INGEST_TS).alias("_us"))
    counts = rows.mapInPandas(run, "version int, rows bigint, own_correct bigint, champion_correct bigint")
    return counts.groupBy("version").agg(*(F.sum(c).alias(c) for c in ("rows", "own_correct", "champion_correct")))


def accuracy_by(records: DataFrame, model: Model, key: Column, name: str) -> DataFrame:
    """Rows and correct predictions of a model per value of ``key``; the key
    is computed JVM-side, and each Arrow batch is reduced to one row per key
    before the shuffle."""
    layers, weights = model.layers, model.weights
    n_classes = layers[-1]

    def run(batches):
        for pdf in batches:
            ok, lab = _labels_in_range(pdf, n_classes)
            pred = mlp.predict(mlp.logits(layers, weights, _features(pdf)))
            part = pd.DataFrame({"_k": pdf["_k"], "rows": 1, "correct": (ok & (pred == lab)).astype(np.int64)})
            yield part.groupby("_k", dropna=False, as_index=False).sum()

    rows = scorable(records).select(*FEATURES, LABEL, key.alias("_k"))
    schema = T.StructType(
        [T.StructField("_k", rows.schema["_k"].dataType), T.StructField("rows", T.LongType()),
         T.StructField("correct", T.LongType())]
    )
    partial = rows.mapInPandas(run, schema)
    return partial.groupBy(F.col("_k").alias(name)).agg(
        F.sum("rows").alias("rows"), F.sum("correct").alias("correct")
    )


def confusion_counts(records: DataFrame, model: Model) -> DataFrame:
    """Counts of (label, prediction) over all scorable rows, null and
    out-of-range labels kept as their own values."""
    layers, weights = model.layers, model.weights

    def run(batches):
        for pdf in batches:
            pred = mlp.predict(mlp.logits(layers, weights, _features(pdf)))
            part = pd.DataFrame({LABEL: pdf[LABEL].astype("Int32"), "prediction": pred.astype(np.int32)})
            counts = part.groupby([LABEL, "prediction"], dropna=False).size().reset_index(name="count")
            yield counts

    partial = scorable(records).select(*FEATURES, LABEL).mapInPandas(
        run, "label int, prediction int, count bigint"
    )
    return partial.groupBy(LABEL, "prediction").agg(F.sum("count").alias("count"))


def mean_loss(records: DataFrame, model: Model) -> DataFrame:
    """Rows and mean softmax cross-entropy over scorable rows with a label in
    the class range (one row; mean null when there are none)."""
    layers, weights = model.layers, model.weights
    n_classes = layers[-1]

    def run(batches):
        for pdf in batches:
            ok, lab = _labels_in_range(pdf, n_classes)
            if not ok.any():
                continue
            z = mlp.logits(layers, weights, _features(pdf)[ok])
            loss = mlp.cross_entropy(z, lab[ok])
            yield pd.DataFrame({"rows": [int(ok.sum())], "loss_sum": [float(loss.sum())]})

    partial = scorable(records).select(*FEATURES, LABEL).mapInPandas(run, "rows bigint, loss_sum double")
    return partial.agg(
        F.coalesce(F.sum("rows"), F.lit(0)).cast("bigint").alias("rows"),
        (F.sum("loss_sum") / F.sum("rows")).alias("mean_loss"),
    )


def accuracy_on(records: DataFrame, model: Model) -> DataFrame:
    """One row: rows, correct and accuracy of a model on scorable rows."""
    agg = version_accuracy(records, [model])
    return agg.select(
        "rows", "correct", F.when(F.col("rows") > 0, F.col("correct") / F.col("rows")).alias("accuracy")
    )
