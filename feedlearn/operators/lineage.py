"""Trace model versions back through the champions that they were fine-tuned from."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from feedlearn.operators.registry import VERSION_KEY, champions, distinct_versions, production_tenure


def parents(versions: DataFrame, transitions: DataFrame, runs: DataFrame) -> DataFrame:
    """Each version with ``parent``: the champion that its run started from, or null.

    That is the highest version in Production when the run started, of those whose own
    run had started before.
    """
    v = distinct_versions(versions).select(*VERSION_KEY, "run_id")
    started = v.join(runs.select("run_id", "start_time", "new_samples_trained"), "run_id", "left").drop("run_id")
    held = production_tenure(transitions).join(started, VERSION_KEY).select(
        "model_name", F.col("version").alias("parent"), "entered_at", "left_at", F.col("start_time").alias("parent_start")
    )
    child = F.col("start_time")
    then = (F.col("entered_at") <= child) & (F.col("left_at").isNull() | (child < F.col("left_at"))) & (F.col("parent_start") < child)
    found = started.join(held, "model_name").where(then).groupBy(*VERSION_KEY).agg(F.max("parent").alias("parent"))
    samples = F.coalesce(F.nanvl("new_samples_trained", F.lit(0.0)), F.lit(0.0)).alias("samples")
    return started.select(*VERSION_KEY, samples).join(found, VERSION_KEY, "left")


def model_lineage(versions: DataFrame, transitions: DataFrame, runs: DataFrame) -> DataFrame:
    """Every version's parent, number of ancestors, first ancestor and rows learned from,
    and whether the model's champion descends from it.

    Each step joins every version with the one that its chain has come to, which doubles
    the length covered, so long chains take few steps.
    """
    direct = parents(versions, transitions, runs).checkpoint()
    best = champions(versions, transitions, runs).select("model_name", F.col("champion_version").alias("version"))
    marked = best.where("version IS NOT NULL").withColumn("in_champion", F.lit(True))
    # From each version, ``hops`` steps lead to ``root``; ``next`` is the step after, if any.
    chain = direct.select(
        *VERSION_KEY, "samples", F.col("parent").alias("next"), F.lit(0).alias("hops"), F.col("version").alias("root")
    )
    while not chain.where("next IS NOT NULL").isEmpty():
        onward = chain.select(
            "model_name",
            F.col("version").alias("next"),
            F.col("samples").alias("more"),
            F.col("next").alias("after"),
            F.col("hops").alias("further"),
            F.col("root").alias("end"),
        )
        # The champion's ancestors at this distance, and those at twice the distance from these.
        reached = marked.join(chain.select(*VERSION_KEY, "next"), VERSION_KEY).where("next IS NOT NULL")
        marked = marked.union(reached.select("model_name", F.col("next").alias("version"), "in_champion")).distinct().checkpoint()
        chain = chain.join(onward, ["model_name", "next"], "left").select(
            *VERSION_KEY,
            (F.col("samples") + F.coalesce("more", F.lit(0.0))).alias("samples"),
            F.col("after").alias("next"),
            F.when(F.col("end").isNull(), F.col("hops")).otherwise(F.col("hops") + F.col("further") + 1).alias("hops"),
            F.coalesce("end", "root").alias("root"),
        ).checkpoint()
    return (
        direct.select(*VERSION_KEY, "parent")
        .join(chain, VERSION_KEY)
        .join(marked, VERSION_KEY, "left")
        .select(
            *VERSION_KEY,
            "parent",
            F.col("hops").alias("ancestors"),
            "root",
            F.col("samples").alias("samples_learned"),
            F.coalesce("in_champion", F.lit(False)).alias("in_champion"),
        )
    )
