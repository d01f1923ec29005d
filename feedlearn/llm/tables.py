"""Intermediate tables, written below the cluster's shared folder."""

from __future__ import annotations

from pyspark.sql import DataFrame

from feedlearn.session import run_dir

_CLEANUP = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"


class Workspace:
    """A fresh folder of one run; ``keep`` writes a table there and reads it back.

    Reading the files back cuts the lineage: a lost executor costs no more than
    the tasks that it was running. Once a table is written, nothing needs its shuffle
    files any more. They go at once, or those of a long job would pile up on the disks
    until the driver happens to collect its garbage.
    """

    def __init__(self, df: DataFrame, job: str):
        self.spark = df.sparkSession
        self.folder = run_dir(self.spark, job)
        self.tables = 0

    def keep(self, df: DataFrame) -> DataFrame:
        path = f"{self.folder}/{self.tables}"
        self.tables += 1
        before = self.spark.conf.get(_CLEANUP, None)
        self.spark.conf.set(_CLEANUP, "true")
        try:
            df.write.parquet(path)
        finally:
            if before is None:
                self.spark.conf.unset(_CLEANUP)
            else:
                self.spark.conf.set(_CLEANUP, before)
        return self.spark.read.schema(df.schema).parquet(path)
