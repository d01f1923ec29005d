"""Rewrite a record table of many small files into few large ones, apart by arrival day."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from feedlearn.functions.records import INGEST_DATE, INGEST_TS, RECORD_COLUMNS
from feedlearn.functions.timefmt import utc_day


def stored_bytes(records: DataFrame) -> int:
    """Size of the files behind a table read from files."""
    files = records.select("_metadata.file_path", "_metadata.file_size").distinct()
    return files.agg(F.coalesce(F.sum("file_size"), F.lit(0))).first()[0]


def compact_records(
    records: DataFrame, path: str, file_bytes: int = 256 << 20, most_rows: int = 1 << 20
) -> DataFrame:
    """Write the stored rows of ``records`` to ``path`` by UTC arrival day, and return the new table.

    A day gets one file for every ``file_bytes`` that it takes up, by the size of the
    files at hand, and at least one for every ``most_rows``. Its rows are dealt to these
    in turn, so repeated rows and a large micro-batch spread evenly. In a file they are
    sorted by arrival, so that filters on it skip most of the file. One task sorts one
    file; a million rows, which are small on disk, take it some 600 MB. No value changes;
    rows without an arrival time stay, and an empty table gives an empty one.
    """
    spark = records.sparkSession
    spark.conf.set("spark.sql.parquet.outputTimestampType", "TIMESTAMP_MICROS")
    dated = records.select(*RECORD_COLUMNS, utc_day(INGEST_TS).alias(INGEST_DATE))
    days = dated.groupBy(INGEST_DATE).agg(F.count("*").alias("rows"))
    total = days.agg(F.coalesce(F.sum("rows"), F.lit(0))).first()[0]
    rows_per_file = min(most_rows, max(1, total * file_bytes // max(1, stored_bytes(records)))) if total else 1
    n_files, per_day = 0, []
    for day in days.collect():
        per_day.append((day[INGEST_DATE], n_files, -(-day["rows"] // rows_per_file)))
        n_files += per_day[-1][-1]
    files = spark.createDataFrame(per_day, "_day date, _first int, _files int")
    # The number of a row follows from its place in the input files, so a repeated task deals it alike.
    dealt = dated.withColumn("_row", F.monotonically_increasing_id()).join(
        F.broadcast(files), F.col(INGEST_DATE).eqNullSafe(F.col("_day"))
    )
    (
        dealt.repartitionById(max(1, n_files), (F.col("_first") + F.pmod("_row", "_files")).cast("int"))
        .sortWithinPartitions(INGEST_DATE, INGEST_TS)
        .select(*RECORD_COLUMNS, INGEST_DATE)
        .write.partitionBy(INGEST_DATE)
        .parquet(path)
    )
    return spark.read.schema(dated.schema).parquet(path)
