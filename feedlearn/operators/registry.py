"""Model registry views over three append-only tables.

* runs: one row per training run (metrics, parameters, text cursors);
* versions: registered model versions with their weights;
* transitions: stage changes (None, Staging, Production, Archived).

The current stage of a version is the target of its latest stage change, so
a promotion is an append and the registry needs no updates in place.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from feedlearn.functions.timefmt import EPOCH_CURSOR, parse_cursor, seconds_between

PRODUCTION = "Production"
ARCHIVED = "Archived"
NO_STAGE = "None"
VERSION_KEY = ["model_name", "version"]


def distinct_versions(versions: DataFrame) -> DataFrame:
    """One row per (model_name, version); rows sharing it are copies."""
    return versions.dropDuplicates(VERSION_KEY)


def forced_flag(text: str = "force") -> F.Column:
    """A logged boolean text: true when it reads true in any case."""
    return F.coalesce(F.lower(F.trim(F.col(text))) == F.lit("true"), F.lit(False))


def current_stages(versions: DataFrame, transitions: DataFrame) -> DataFrame:
    """Stage of every registered version: the target of its latest stage
    change (identical events once), None without events."""
    events = transitions.distinct()
    latest = events.groupBy(VERSION_KEY).agg(
        F.max(F.struct("changed_at", "to_stage")).alias("_last"),
        F.count(F.lit(1)).alias("changes"),
    )
    v = distinct_versions(versions).select(*VERSION_KEY)
    return v.join(latest, VERSION_KEY, "left").select(
        *VERSION_KEY,
        F.coalesce(F.col("_last.to_stage"), F.lit(NO_STAGE)).alias("stage"),
        F.col("_last.changed_at").alias("last_changed_at"),
        F.coalesce(F.col("changes"), F.lit(0)).cast("bigint").alias("changes"),
    )


def champions(versions: DataFrame, transitions: DataFrame, runs: DataFrame) -> DataFrame:
    """For every model: its Production version (highest if several), that
    run's accuracy (0.0 when none) and cursor (the epoch when none), and
    whether its weights exist."""
    stages = current_stages(versions, transitions)
    prod = stages.where(F.col("stage") == F.lit(PRODUCTION)).groupBy("model_name").agg(
        F.max("version").alias("champion_version")
    )
    v = distinct_versions(versions)
    models = v.select("model_name").distinct()
    champ = (
        models.join(prod, "model_name", "left")
        .join(
            v.select(
                "model_name",
                F.col("version").alias("champion_version"),
                "run_id",
                F.col("weights").isNotNull().alias("_has_weights"),
            ),
            ["model_name", "champion_version"],
            "left",
        )
    )
    r = runs.select("run_id", "accuracy", "last_timestamp")
    joined = champ.join(r, "run_id", "left")
    epoch = parse_cursor(F.lit(EPOCH_CURSOR))
    return joined.select(
        "model_name",
        "champion_version",
        "run_id",
        F.when(F.col("champion_version").isNull(), F.lit(0.0))
        .otherwise(F.coalesce(F.col("accuracy"), F.lit(0.0)))
        .alias("champion_accuracy"),
        F.when(F.col("champion_version").isNull(), epoch)
        .otherwise(F.coalesce(parse_cursor("last_timestamp"), epoch))
        .alias("cursor"),
        F.coalesce(F.col("_has_weights"), F.lit(False)).alias("has_weights"),
    )


def challengers(versions: DataFrame, transitions: DataFrame, runs: DataFrame, force: bool, margin: float) -> DataFrame:
    """For every model: champion, newest version without a stage, both
    accuracies, and whether that version should take the champion's place:
    when forced, or when it is better by more than ``margin``."""
    stages = current_stages(versions, transitions)
    newest = stages.where(F.col("stage") == F.lit(NO_STAGE)).groupBy("model_name").agg(
        F.max("version").alias("challenger_version")
    )
    v = distinct_versions(versions).select("model_name", F.col("version").alias("challenger_version"), "run_id")
    accuracy = newest.join(v, ["model_name", "challenger_version"]).join(
        runs.select("run_id", F.col("accuracy").alias("challenger_accuracy")), "run_id", "left"
    )
    both = champions(versions, transitions, runs).drop("run_id").join(accuracy, "model_name", "left")
    gain = F.col("challenger_accuracy") - F.col("champion_accuracy")
    better = F.coalesce((gain > F.lit(margin)) & ~F.isnan(gain), F.lit(False))
    return both.select(
        "model_name",
        "champion_version",
        "champion_accuracy",
        "challenger_version",
        "challenger_accuracy",
        (F.col("challenger_version").isNotNull() & (F.lit(force) | better)).alias("promoted"),
    )


def promotion_events(promoted: DataFrame, versions: DataFrame, transitions: DataFrame, actor: str) -> DataFrame:
    """Stage changes that make ``promoted`` (model_name, version) Production and
    archive all that were. They are later than any change of the model so far."""
    latest = transitions.groupBy("model_name").agg(F.max("changed_at").alias("_last"))
    now = F.greatest(F.current_timestamp(), F.col("_last") + F.expr("INTERVAL 1 MICROSECOND"))
    timed = promoted.select("model_name", F.col("version").alias("_new")).join(latest, "model_name", "left")
    timed = timed.select("model_name", "_new", now.alias("_now"))
    old = current_stages(versions, transitions).where(F.col("stage") == F.lit(PRODUCTION)).join(timed, "model_name")

    def change(rows: DataFrame, version: str, before: str, after: str, at) -> DataFrame:
        return rows.select(
            "model_name",
            F.col(version).cast("int").alias("version"),
            F.lit(before).alias("from_stage"),
            F.lit(after).alias("to_stage"),
            at.alias("changed_at"),
            F.lit(actor).alias("actor"),
        )

    return change(old.where("version <> _new"), "version", PRODUCTION, ARCHIVED, F.col("_now")).unionByName(
        change(timed, "_new", NO_STAGE, PRODUCTION, F.col("_now") + F.expr("INTERVAL 1 MICROSECOND"))
    )


def next_versions(versions: DataFrame) -> DataFrame:
    """The version the next logged run of each model receives."""
    return versions.groupBy("model_name").agg((F.max("version") + 1).cast("int").alias("next_version"))


PROMOTION_STEP = """
aggregate(
  array_sort(collect_list(struct(version, accuracy, forced))),
  named_struct('champ', CAST(0.0 AS DOUBLE),
               'out', CAST(array() AS ARRAY<STRUCT<version: INT, accuracy: DOUBLE, forced: BOOLEAN,
                                                   champion_before: DOUBLE, promoted: BOOLEAN>>)),
  (acc, x) -> named_struct(
    'champ', IF(x.forced OR x.accuracy - acc.champ > {margin}D, x.accuracy, acc.champ),
    'out', concat(acc.out, array(named_struct(
        'version', x.version, 'accuracy', x.accuracy, 'forced', x.forced,
        'champion_before', acc.champ,
        'promoted', x.forced OR x.accuracy - acc.champ > {margin}D)))),
  acc -> acc.out)
"""


def promotion_replay(versions: DataFrame, runs: DataFrame, margin: float = 0.01) -> DataFrame:
    """Replay the promotion rule over each model's versions in version order.

    A version is promoted when forced, or when its accuracy beats the
    champion's by more than ``margin`` (in doubles); it then becomes the
    champion. The fold runs JVM-side over one model's version list, which is
    bounded by the number of training runs, not by the data.
    """
    v = distinct_versions(versions).join(runs.select("run_id", "accuracy", "force"), "run_id", "left")
    v = v.where(F.col("accuracy").isNotNull()).select(
        "model_name", F.col("version").cast("int").alias("version"), "accuracy", forced_flag().alias("forced")
    )
    replay = v.groupBy("model_name").agg(F.expr(PROMOTION_STEP.format(margin=repr(float(margin)))).alias("steps"))
    steps = replay.select("model_name", F.explode("steps").alias("s")).select("model_name", "s.*")
    last_promoted = F.max(F.when(F.col("promoted"), F.col("version"))).over(Window.partitionBy("model_name"))
    return steps.select(
        "model_name",
        "version",
        "accuracy",
        "forced",
        "champion_before",
        "promoted",
        F.when(F.col("promoted") & (F.col("version") == last_promoted), F.lit(PRODUCTION))
        .when(F.col("promoted"), F.lit(ARCHIVED))
        .otherwise(F.lit(NO_STAGE))
        .alias("final_stage"),
    )


def production_tenure(transitions: DataFrame) -> DataFrame:
    """Every period a version spent in Production: from the event that made
    it Production to its next event with another target stage."""
    events = transitions.distinct()
    w = Window.partitionBy(*VERSION_KEY).orderBy("changed_at").rowsBetween(1, Window.unboundedFollowing)
    leave = F.when(F.col("to_stage") != F.lit(PRODUCTION), F.struct("changed_at", "to_stage"))
    t = events.withColumn("_leave", F.first(leave, ignorenulls=True).over(w))
    prod = t.where(F.col("to_stage") == F.lit(PRODUCTION))
    return prod.select(
        *VERSION_KEY,
        F.col("changed_at").alias("entered_at"),
        F.col("_leave.changed_at").alias("left_at"),
        F.col("_leave.to_stage").alias("left_to"),
        F.when(F.col("_leave").isNotNull(), seconds_between("changed_at", "_leave.changed_at")).alias("seconds"),
    )


def registry_view(runs: DataFrame, versions: DataFrame, transitions: DataFrame) -> DataFrame:
    """The registry listing: one row per run with its version, current stage
    and logged metrics."""
    stages = current_stages(versions, transitions).select(*VERSION_KEY, "stage")
    v = distinct_versions(versions).select("run_id", *VERSION_KEY).join(stages, VERSION_KEY, "left")
    joined = runs.join(v, "run_id", "left")
    return joined.select(
        "run_id",
        "model_name",
        "version",
        "stage",
        "status",
        "start_time",
        forced_flag().alias("forced"),
        F.lower(F.trim(F.col("framework"))).alias("framework"),
        "accuracy",
        "new_samples_trained",
    )


def run_outcomes(runs: DataFrame, versions: DataFrame) -> DataFrame:
    """Per model and run status: runs, rows used and accuracy range."""
    v = distinct_versions(versions).select("run_id", "model_name")
    joined = runs.join(v, "run_id", "left")
    return joined.groupBy("model_name", "status").agg(
        F.count(F.lit(1)).alias("runs"),
        F.sum("new_samples_trained").alias("samples"),
        F.min("accuracy").alias("min_accuracy"),
        F.max("accuracy").alias("max_accuracy"),
        F.avg("accuracy").alias("avg_accuracy"),
    )


def accuracy_trend(versions: DataFrame, runs: DataFrame) -> DataFrame:
    """Each version's accuracy against the best earlier version of its model."""
    v = distinct_versions(versions).select(*VERSION_KEY, "run_id").join(
        runs.select("run_id", "accuracy"), "run_id"
    )
    v = v.where(F.col("accuracy").isNotNull())
    w = Window.partitionBy("model_name").orderBy("version").rowsBetween(Window.unboundedPreceding, -1)
    t = v.withColumn("best_before", F.max("accuracy").over(w))
    return t.select(
        *VERSION_KEY,
        "accuracy",
        "best_before",
        (F.col("accuracy") - F.col("best_before")).alias("improvement"),
        (F.col("best_before").isNull() | (F.col("accuracy") > F.col("best_before"))).alias("is_best"),
    )


def run_cursors(runs: DataFrame) -> DataFrame:
    """Each run's text cursors as UTC timestamps and the time they span."""
    t = runs.select(
        "run_id",
        parse_cursor("resume_from").alias("resume_from_ts"),
        parse_cursor("last_timestamp").alias("last_timestamp_ts"),
    )
    return t.withColumn(
        "covered_seconds",
        F.when(
            F.col("resume_from_ts").isNotNull() & F.col("last_timestamp_ts").isNotNull(),
            seconds_between("resume_from_ts", "last_timestamp_ts"),
        ),
    )
