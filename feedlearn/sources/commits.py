"""Append to a table in commits that are atomic and follow each other.

A commit is one numbered folder of the table. It is written under a hidden name and
then renamed, which only one writer can do for a number. Readers see it whole or not at
all, and a writer that comes second decides anew from what the first has added. This
holds where renaming a folder is atomic, as on HDFS and local disks.
"""

from __future__ import annotations

import uuid
from collections.abc import Callable

from py4j.protocol import Py4JJavaError
from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T


def read_commits(spark: SparkSession, folder: str, schema: T.StructType) -> DataFrame:
    """All rows committed so far; a folder that was never written is empty."""
    try:
        return spark.read.schema(schema).parquet(folder).select(*schema.names)
    except AnalysisException as exc:
        if "PATH_NOT_FOUND" in str(exc):
            return spark.createDataFrame([], schema)
        raise


def commit(spark: SparkSession, folder: str, decide: Callable[[], DataFrame | None], one_file: bool = True) -> None:
    """Append the rows that ``decide`` returns, or nothing if it returns None.
    Small commits go to ``one_file``; without it, every task writes its own.

    ``decide`` reads the table, and is called again if another writer has committed since.
    """
    hadoop = spark.sparkContext._jvm.org.apache.hadoop.fs
    conf = spark.sparkContext._jsc.hadoopConfiguration()
    root = hadoop.Path(folder)
    files = root.getFileSystem(conf)
    context = hadoop.FileContext.getFileContext(files.getUri(), conf)
    no_overwrite = spark.sparkContext._gateway.new_array(getattr(hadoop, "Options$Rename"), 0)
    while True:
        names = [s.getPath().getName() for s in files.listStatus(root)] if files.exists(root) else []
        number = max((int(name.split("=")[1]) for name in names if name.startswith("commit=")), default=0) + 1
        rows = decide()
        if rows is None:
            return
        written = hadoop.Path(root, f"_{uuid.uuid4().hex}")
        (rows.coalesce(1) if one_file else rows).write.parquet(written.toString())
        try:
            context.rename(written, hadoop.Path(root, f"commit={number}"), no_overwrite)
            return
        except Py4JJavaError as exc:
            files.delete(written, True)  # written above, by this call
            if "FileAlreadyExistsException" not in str(exc.java_exception):
                raise
