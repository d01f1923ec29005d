"""Layout of feed messages and stored records, and the column expressions
that move between the wide (one column per feature) and vector forms."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

N_FEATURES = 64
FEATURE_PREFIX = "pixel_"
LABEL = "label"
PRODUCE_TS = "produce_timestamp"
INGEST_TS = "ingest_timestamp"
LATENCY = "latency_ms"
# Optional partition column of the stored table: the UTC day of arrival.
INGEST_DATE = "ingest_date"
N_CLASSES = 10


def feature_names(n_features: int = N_FEATURES, prefix: str = FEATURE_PREFIX) -> list[str]:
    """Feature column names in numeric order (pixel_2 before pixel_10)."""
    return [f"{prefix}{i}" for i in range(n_features)]


FEATURES = feature_names()
MESSAGE_FIELDS = FEATURES + [LABEL, PRODUCE_TS]
RECORD_COLUMNS = MESSAGE_FIELDS + [INGEST_TS, LATENCY]


def message_schema(n_features: int = N_FEATURES, prefix: str = FEATURE_PREFIX) -> T.StructType:
    """Typed message: n doubles, an integer label and a produce time."""
    fields = [T.StructField(c, T.DoubleType()) for c in feature_names(n_features, prefix)]
    fields.append(T.StructField(LABEL, T.IntegerType()))
    fields.append(T.StructField(PRODUCE_TS, T.DoubleType()))
    return T.StructType(fields)


def record_schema(n_features: int = N_FEATURES, prefix: str = FEATURE_PREFIX) -> T.StructType:
    """Stored record: the message plus arrival time and latency."""
    schema = message_schema(n_features, prefix)
    schema = schema.add(T.StructField(INGEST_TS, T.TimestampType()))
    return schema.add(T.StructField(LATENCY, T.DoubleType()))


RECORD_SCHEMA = record_schema()


def features_vector(names: list[str] = FEATURES) -> Column:
    """Gather wide feature columns into one array<double>, nulls and NaN kept."""
    return F.array(*[F.col(c).cast("double") for c in names]).alias("features")


def widen(vector: str | Column = "features", names: list[str] = FEATURES) -> list[Column]:
    """Split a feature array into wide columns named from index 0."""
    v = F.col(vector) if isinstance(vector, str) else vector
    return [v[i].alias(name) for i, name in enumerate(names)]


def record_view(df: DataFrame, extra: list[str] | None = None) -> DataFrame:
    """Show stored rows with the features gathered into one vector."""
    cols = [features_vector(), F.col(LABEL), F.col(PRODUCE_TS), F.col(INGEST_TS), F.col(LATENCY)]
    return df.select(*cols, *(extra or []))


def clean_records(df: DataFrame, columns: list[str] = RECORD_COLUMNS) -> DataFrame:
    """Rows with no null and no NaN in any record column.

    Infinities and out-of-range labels stay; training filters them later.
    """
    return df.na.drop(how="any", subset=columns)


def no_nulls(names: list[str]) -> Column:
    """No null among the columns."""
    return F.size(F.array_compact(F.array(*[F.col(c) for c in names]))) == F.lit(len(names))


def finite_features(names: list[str] = FEATURES) -> Column:
    """All features present and finite: the rows a model can score.

    One check over the feature array rather than a predicate per column, so
    the generated code stays small; NaN sorts above infinity, and a null
    element makes the check null, which counts as false.
    """
    vector = F.array(*[F.col(c) for c in names])
    return F.coalesce(F.forall(vector, lambda x: F.abs(x) < F.lit(float("inf"))), F.lit(False))


def is_clean(columns: list[str] = RECORD_COLUMNS, doubles: list[str] | None = None) -> Column:
    """No null and no NaN in any record column, as a column expression (the
    row filter ``clean_records`` uses Spark's own null/NaN count)."""
    doubles = doubles or [c for c in columns if c not in (LABEL, INGEST_TS)]
    others = [F.col(c).isNotNull() for c in columns if c not in doubles]
    cond = no_nulls(doubles) & ~F.isnan(F.greatest(*[F.col(c) for c in doubles]))
    return reduce(lambda a, b: a & b, others, cond)


def valid_label(n_classes: int = N_CLASSES) -> Column:
    """Label inside the model's class range."""
    return F.col(LABEL).isNotNull() & F.col(LABEL).between(0, n_classes - 1)


def trainable(names: list[str] = FEATURES, n_classes: int = N_CLASSES) -> Column:
    """Finite features and an in-range label."""
    return finite_features(names) & valid_label(n_classes)
