"""The model registry's memory: given history tables plus a log of later events.

Given tables are read in place and never rewritten. Runs, versions with their weights
and stage changes that jobs add are committed together to a log folder. Every registry
job reads both.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Callable
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from feedlearn.session import run_dir
from feedlearn.sources.commits import commit, read_commits
from feedlearn.sources.tables import RUNS, TRANSITIONS, VERSIONS, read_table

#: Session setting that names the lasting log folder for all jobs.
REGISTRY_DIR = "spark.feedlearn.registry.dir"

RUN_SCHEMA = T.StructType(
    [
        T.StructField("run_id", T.StringType()),
        T.StructField("experiment_name", T.StringType()),
        T.StructField("run_name", T.StringType()),
        T.StructField("status", T.StringType()),
        T.StructField("start_time", T.TimestampType()),
        T.StructField("end_time", T.TimestampType()),
        T.StructField("framework", T.StringType()),
        T.StructField("force", T.StringType()),
        T.StructField("resume_from", T.StringType()),
        T.StructField("last_timestamp", T.StringType()),
        T.StructField("accuracy", T.DoubleType()),
        T.StructField("new_samples_trained", T.DoubleType()),
    ]
)
VERSION_SCHEMA = T.StructType(
    [
        T.StructField("model_name", T.StringType()),
        T.StructField("version", T.IntegerType()),
        T.StructField("run_id", T.StringType()),
        T.StructField("created_at", T.TimestampType()),
        T.StructField("layers", T.ArrayType(T.IntegerType())),
        T.StructField("weights", T.ArrayType(T.DoubleType())),
    ]
)
TRANSITION_SCHEMA = T.StructType(
    [
        T.StructField("model_name", T.StringType()),
        T.StructField("version", T.IntegerType()),
        T.StructField("from_stage", T.StringType()),
        T.StructField("to_stage", T.StringType()),
        T.StructField("changed_at", T.TimestampType()),
        T.StructField("actor", T.StringType()),
    ]
)
SCHEMAS = {RUNS: RUN_SCHEMA, VERSIONS: VERSION_SCHEMA, TRANSITIONS: TRANSITION_SCHEMA}


def cursor_text(us: int) -> str:
    """Epoch microseconds as cursor text, YYYY-MM-DD HH:MM:SS.ffffff (UTC)."""
    t = dt.datetime(1970, 1, 1) + dt.timedelta(microseconds=int(us))
    return t.strftime("%Y-%m-%d %H:%M:%S.%f")


def utc(us: int) -> dt.datetime:
    """Epoch microseconds as an aware UTC datetime."""
    return dt.datetime(1970, 1, 1, tzinfo=dt.timezone.utc) + dt.timedelta(microseconds=int(us))


EVENT_SCHEMA = T.StructType([T.StructField(name, schema) for name, schema in SCHEMAS.items()])


class RegistryLog:
    """History tables in ``base_dir`` (optional) plus the commits in ``log_dir`` (optional for reading)."""

    def __init__(self, spark: SparkSession, base_dir: str | None, log_dir: str | None):
        self.spark = spark
        self.base_dir = base_dir
        self.log_dir = log_dir and log_dir.rstrip("/")

    def _appended(self, name: str) -> DataFrame:
        if self.log_dir is None:
            return self.spark.createDataFrame([], SCHEMAS[name])
        events = read_commits(self.spark, self.log_dir, EVENT_SCHEMA)
        return events.where(F.col(name).isNotNull()).select(f"{name}.*")

    def table(self, name: str) -> DataFrame:
        appended = self._appended(name)
        if self.base_dir is None:
            return appended
        base = read_table(self.spark, self.base_dir, name, SCHEMAS[name])
        return base.select(*SCHEMAS[name].names).unionByName(appended)

    def runs(self) -> DataFrame:
        return self.table(RUNS)

    def versions(self) -> DataFrame:
        return self.table(VERSIONS)

    def transitions(self) -> DataFrame:
        return self.table(TRANSITIONS)

    def appended_runs(self) -> DataFrame:
        return self._appended(RUNS)

    def commit(self, decide: Callable[[], dict[str, DataFrame]]) -> None:
        """Append the rows that ``decide`` returns for each table, all at once or not at all.

        ``decide`` reads this registry. It is called again when another writer has
        committed since, so what it decides always follows from the latest state.
        """

        def events() -> DataFrame | None:
            parts = [
                rows.select(
                    *(F.struct(*s.names).alias(n) if n == name else F.lit(None).cast(s).alias(n) for n, s in SCHEMAS.items())
                )
                for name, rows in decide().items()
            ]
            return reduce(DataFrame.unionByName, parts) if parts else None

        commit(self.spark, self.log_dir, events)

    def log_run(self, model_name: str, run: dict, layers: list[int], weights: list[float]) -> tuple[dict[str, DataFrame], int]:
        """The rows that log a run and register its model, and the version it gets: the largest so far + 1."""
        versions = self.versions().where(F.col("model_name") == model_name)
        version = (versions.agg(F.max("version")).first()[0] or 0) + 1
        made = (model_name, version, run["run_id"], run["end_time"], layers, weights)
        return {
            RUNS: self.spark.createDataFrame([tuple(run[name] for name in RUN_SCHEMA.names)], RUN_SCHEMA),
            VERSIONS: self.spark.createDataFrame([made], VERSION_SCHEMA),
        }, version


def open_registry(spark: SparkSession, tables_dir: str, registry_dir: str | None = None, append: bool = False) -> RegistryLog:
    """The registry of ``tables_dir`` with the log in ``registry_dir``.

    Without one, the session's ``spark.feedlearn.registry.dir`` names the log. Where
    neither is given, readers see the tables alone and writers get a new folder.
    """
    folder = registry_dir or spark.conf.get(REGISTRY_DIR, None)
    return RegistryLog(spark, tables_dir, folder or (run_dir(spark, "registry") if append else None))
