"""How far the distribution of each feature has moved between two sets of rows."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from feedlearn.functions.records import FEATURES
from feedlearn.operators.running import running_totals


def feature_drift(rows: DataFrame, is_new: Column, features: list[str] = FEATURES) -> DataFrame:
    """One row per feature: rows and mean of the old and the new side, and ``drift``.

    Drift is the largest difference, over all numbers, between the shares of old and of
    new rows up to that number (the two-sample Kolmogorov-Smirnov statistic). It comes
    from counts of the exact values, so repeated values are counted where they lie.
    """
    sides = rows.select(F.array(*(F.col(f) + 0.0 for f in features)).alias("v"), is_new.cast("int").alias("new"))
    values = (
        sides.select("new", F.posexplode("v").alias("feature", "value"))
        .groupBy("feature", "value")
        .agg(F.sum(1 - F.col("new")).alias("old"), F.sum("new").alias("new"))
    )
    summed = running_totals(values, "feature", ["value"], ["old", "new"])
    sizes = sides.agg(F.coalesce(F.sum(1 - F.col("new")), F.lit(0)), F.coalesce(F.sum("new"), F.lit(0))).first()
    n_old, n_new = (F.lit(int(n)) for n in sizes)
    mean = lambda side, n: (F.sum(F.col("value") * F.col(side)) / n if n else F.lit(None).cast("double"))
    apart = F.max(F.abs(F.col("old_total") / n_old - F.col("new_total") / n_new)) if all(sizes) else F.lit(None).cast("double")
    found = summed.groupBy("feature").agg(
        mean("old", sizes[0]).alias("old_mean"), mean("new", sizes[1]).alias("new_mean"), apart.alias("drift")
    )
    every = rows.sparkSession.range(len(features)).select(F.col("id").cast("int").alias("feature"))
    return every.join(found, "feature", "left").select(
        "feature", n_old.cast("bigint").alias("old_rows"), n_new.cast("bigint").alias("new_rows"), "old_mean", "new_mean", "drift"
    )
