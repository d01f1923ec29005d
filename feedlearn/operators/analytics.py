"""SQL analytics over stored records: the label distribution, a preview, and
any SQL text against the records registered as a view."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from feedlearn.functions.records import LABEL

RECORDS_VIEW = "digit_records"


def label_counts(records: DataFrame) -> DataFrame:
    """Rows per label, null labels as one group, ordered with nulls first."""
    return (
        records.groupBy(LABEL)
        .agg(F.count(F.lit(1)).alias("count"))
        .orderBy(F.col(LABEL).asc_nulls_first())
    )


def preview(records: DataFrame, n: int = 20, order_by: list | None = None) -> DataFrame:
    """Any ``n`` rows, unchanged and unordered (a bare limit); with
    ``order_by``, the first ``n`` in that order (a distributed top-k)."""
    if order_by:
        return records.orderBy(*order_by).limit(n)
    return records.limit(n)


def run_sql(records: DataFrame, query: str = "summary", n: int = 20, view: str = RECORDS_VIEW,
            args: dict | None = None) -> DataFrame:
    """Register the records as ``view`` and run a named or ad-hoc query.

    ``"summary"`` is the label distribution and ``"sample"`` the preview;
    any other text is passed to Spark SQL unchanged (named parameters in
    ``args``). Errors propagate to the caller.
    """
    records.createOrReplaceTempView(view)
    spark = records.sparkSession
    if query == "summary":
        return label_counts(spark.table(view))
    if query == "sample":
        return preview(spark.table(view), n)
    return spark.sql(query, args or None)
