"""Running totals over tables of any size."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from feedlearn.session import shared_dir


def running_totals(df: DataFrame, group: str, order: list[str], values: list[str]) -> DataFrame:
    """``df`` with ``<value>_total`` for each value: its sum in the group up to and with this row.

    Rows are sorted into ranges, each of which adds up its own rows; the totals of the
    ranges before come from one small row per range and group. A group that holds most
    rows is thus spread over many tasks. Rows alike in ``order`` come in any order,
    and those without a group are left out.
    """
    shared_dir(df.sparkSession)
    # Written once: ranges come from a sample, and must not change between the two passes.
    ranged = df.repartitionByRange(group, *order).withColumn("_range", F.spark_partition_id()).checkpoint()
    parts = ranged.groupBy(group, "_range").agg(*(F.sum(v).alias(v) for v in values))
    earlier = Window.partitionBy(group).orderBy("_range").rowsBetween(Window.unboundedPreceding, -1)
    carried = parts.select(group, "_range", *(F.coalesce(F.sum(v).over(earlier), F.lit(0)).alias(f"_{v}") for v in values))
    inside = Window.partitionBy(group, "_range").orderBy(*order).rowsBetween(Window.unboundedPreceding, 0)
    totals = [(F.sum(v).over(inside) + F.col(f"_{v}")).alias(f"{v}_total") for v in values]
    return ranged.join(carried, [group, "_range"]).select(*df.columns, *totals)
