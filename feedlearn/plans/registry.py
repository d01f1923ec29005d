"""Jobs over the model registry: stages, champions, versions, promotion
replay, Production tenure, the registry listing and run summaries."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from feedlearn.operators import registry
from feedlearn.operators.lineage import model_lineage as trace
from feedlearn.operators.runlog import open_registry
from feedlearn.plans.sqltext import CHAMPIONS_CTE, STAGES_CTE, cursor
from feedlearn.session import shared_dir
from feedlearn.sources.tables import TRANSITIONS

#: A challenger must beat the champion's accuracy by more than this.
PROMOTION_MARGIN = 0.01


def _tables(spark: SparkSession, tables_dir: str) -> tuple[DataFrame, DataFrame, DataFrame]:
    log = open_registry(spark, tables_dir)
    return log.runs(), log.versions(), log.transitions()


REGISTRY_CURRENT_STAGES_SQL = f"WITH {STAGES_CTE} SELECT * FROM stages"


def registry_current_stages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Current stage of every registered version."""
    _, versions, transitions = _tables(spark, tables_dir)
    return registry.current_stages(versions, transitions)


CHAMPION_LOOKUP_SQL = f"WITH {CHAMPIONS_CTE} SELECT * FROM champions"


def champion_lookup(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every model's Production version, its accuracy and training cursor."""
    runs, versions, transitions = _tables(spark, tables_dir)
    return registry.champions(versions, transitions, runs)


NEXT_MODEL_VERSION_SQL = (
    "SELECT model_name, (max(version) + 1)::INTEGER AS next_version FROM model_versions GROUP BY model_name"
)


def next_model_version(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The version number the next logged run of each model receives
    (``RegistryLog.log_run`` appends the run under it)."""
    return registry.next_versions(open_registry(spark, tables_dir).versions())


PROMOTION_REPLAY_SQL = """
WITH RECURSIVE v AS (
  SELECT mv.model_name, mv.version, r.accuracy::DOUBLE AS accuracy,
         coalesce(lower(trim(r.force)) = 'true', false) AS forced,
         row_number() OVER (PARTITION BY mv.model_name ORDER BY mv.version) AS rn
  FROM (SELECT DISTINCT ON (model_name, version) * FROM model_versions) mv
  JOIN model_runs r ON r.run_id = mv.run_id
  WHERE r.accuracy IS NOT NULL),
walk AS (
  SELECT model_name, rn, version, accuracy, forced, 0.0::DOUBLE AS champion_before,
         forced OR accuracy - 0.0::DOUBLE > 0.01::DOUBLE AS promoted,
         CASE WHEN forced OR accuracy - 0.0::DOUBLE > 0.01::DOUBLE THEN accuracy ELSE 0.0::DOUBLE END AS champ
  FROM v WHERE rn = 1
  UNION ALL
  SELECT v.model_name, v.rn, v.version, v.accuracy, v.forced, w.champ,
         v.forced OR v.accuracy - w.champ > 0.01::DOUBLE,
         CASE WHEN v.forced OR v.accuracy - w.champ > 0.01::DOUBLE THEN v.accuracy ELSE w.champ END
  FROM walk w JOIN v ON v.model_name = w.model_name AND v.rn = w.rn + 1)
SELECT model_name, version, accuracy, forced, champion_before, promoted,
       CASE WHEN promoted AND version = max(CASE WHEN promoted THEN version END) OVER (PARTITION BY model_name)
            THEN 'Production' WHEN promoted THEN 'Archived' ELSE 'None' END AS final_stage
FROM walk
"""


def promotion_replay(spark: SparkSession, tables_dir: str, margin: float = 0.01) -> DataFrame:
    """Replay the promotion rule over each model's versions in order."""
    runs, versions, _ = _tables(spark, tables_dir)
    return registry.promotion_replay(versions, runs, margin)


PRODUCTION_TENURE_SQL = """
WITH e AS (SELECT DISTINCT * FROM stage_transitions),
n AS (
  SELECT *, first_value(CASE WHEN to_stage <> 'Production' THEN {'c': changed_at, 's': to_stage} END IGNORE NULLS)
            OVER (PARTITION BY model_name, version ORDER BY changed_at
                  ROWS BETWEEN 1 FOLLOWING AND UNBOUNDED FOLLOWING) AS nxt
  FROM e)
SELECT model_name, version, changed_at AS entered_at, nxt.c AS left_at, nxt.s AS left_to,
       (epoch_us(nxt.c) - epoch_us(changed_at)) / 1000000.0 AS seconds
FROM n WHERE to_stage = 'Production'
"""


def production_tenure(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every period a version spent in Production."""
    return registry.production_tenure(open_registry(spark, tables_dir).transitions())


MODEL_REGISTRY_VIEW_SQL = f"""
WITH {STAGES_CTE}
SELECT r.run_id, v.model_name, v.version, s.stage, r.status, r.start_time,
       coalesce(lower(trim(r.force)) = 'true', false) AS forced, lower(trim(r.framework)) AS framework,
       r.accuracy, r.new_samples_trained
FROM model_runs r
LEFT JOIN versions v ON v.run_id = r.run_id
LEFT JOIN stages s ON s.model_name = v.model_name AND s.version = v.version
"""


def model_registry_view(spark: SparkSession, tables_dir: str) -> DataFrame:
    """One row per run with its version, current stage and metrics."""
    runs, versions, transitions = _tables(spark, tables_dir)
    return registry.registry_view(runs, versions, transitions)


RUN_OUTCOME_SUMMARY_SQL = """
SELECT v.model_name, r.status, count(*) AS runs, sum(r.new_samples_trained) AS samples,
       min(r.accuracy) AS min_accuracy, max(r.accuracy) AS max_accuracy, avg(r.accuracy) AS avg_accuracy
FROM model_runs r
LEFT JOIN (SELECT DISTINCT ON (model_name, version) * FROM model_versions) v ON v.run_id = r.run_id
GROUP BY v.model_name, r.status
"""


def run_outcome_summary(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per model and status: runs, rows used and accuracy range."""
    runs, versions, _ = _tables(spark, tables_dir)
    return registry.run_outcomes(runs, versions)


MODEL_ACCURACY_TREND_SQL = """
WITH v AS (SELECT DISTINCT ON (model_name, version) * FROM model_versions),
j AS (SELECT v.model_name, v.version, r.accuracy FROM v JOIN model_runs r ON r.run_id = v.run_id
      WHERE r.accuracy IS NOT NULL),
b AS (SELECT *, max(accuracy) OVER (PARTITION BY model_name ORDER BY version
                                    ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS best_before FROM j)
SELECT model_name, version, accuracy, best_before, accuracy - best_before AS improvement,
       best_before IS NULL OR accuracy > best_before AS is_best
FROM b
"""


def model_accuracy_trend(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each version's accuracy against the best earlier version."""
    runs, versions, _ = _tables(spark, tables_dir)
    return registry.accuracy_trend(versions, runs)


PARSE_RUN_CURSORS_SQL = f"""
SELECT run_id, resume_from_ts, last_timestamp_ts,
       (epoch_us(last_timestamp_ts) - epoch_us(resume_from_ts)) / 1000000.0 AS covered_seconds
FROM (SELECT run_id, {cursor('resume_from')} AS resume_from_ts, {cursor('last_timestamp')} AS last_timestamp_ts
      FROM model_runs)
"""


def parse_run_cursors(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each run's text cursors as UTC timestamps."""
    return registry.run_cursors(open_registry(spark, tables_dir).runs())


PROMOTE_LATEST_CHALLENGER_SQL = f"""
WITH {CHAMPIONS_CTE},
n AS (SELECT model_name, max(version) AS challenger_version FROM stages WHERE stage = 'None' GROUP BY model_name),
b AS (SELECT c.model_name, c.champion_version, c.champion_accuracy, n.challenger_version,
             r.accuracy AS challenger_accuracy,
             n.challenger_version IS NOT NULL AND NOT isnan(coalesce(r.accuracy, 'nan') - c.champion_accuracy)
             AND coalesce(r.accuracy - c.champion_accuracy > 0.01::DOUBLE, false) AS promoted
      FROM champions c
      LEFT JOIN n USING (model_name)
      LEFT JOIN versions v ON v.model_name = n.model_name AND v.version = n.challenger_version
      LEFT JOIN model_runs r ON r.run_id = v.run_id)
SELECT *, CASE WHEN promoted THEN challenger_version ELSE champion_version END AS new_champion FROM b
"""


def promote_latest_challenger(
    spark: SparkSession, tables_dir: str, force: bool = False, registry_dir: str | None = None
) -> DataFrame:
    """Make each model's newest version without a stage the champion if it is better.

    The stage changes are appended to the registry's log (``registry_dir``, or the
    session's ``spark.feedlearn.registry.dir``), where later lookups and training
    cycles find them. ``new_champion`` is looked up there after the changes.
    """
    log = open_registry(spark, tables_dir, registry_dir, append=True)
    decided: list[DataFrame] = []

    def decide() -> dict[str, DataFrame]:
        runs, versions, transitions = log.runs(), log.versions(), log.transitions()
        # These tables list their files now, so the rows stay those of before the changes.
        rows = registry.challengers(versions, transitions, runs, force, PROMOTION_MARGIN)
        decided[:] = [rows]
        promoted = rows.where("promoted").select("model_name", F.col("challenger_version").alias("version"))
        if promoted.isEmpty():
            return {}
        return {TRANSITIONS: registry.promotion_events(promoted, versions, transitions, "trainer")}

    log.commit(decide)
    after = registry.champions(log.versions(), log.transitions(), log.runs())
    return decided[0].join(after.select("model_name", F.col("champion_version").alias("new_champion")), "model_name")


MODEL_LINEAGE_SQL = f"""
WITH RECURSIVE {CHAMPIONS_CTE},
v AS (SELECT model_name, version, r.start_time,
             CASE WHEN isnan(new_samples_trained) THEN 0 ELSE coalesce(new_samples_trained, 0) END AS samples
      FROM versions LEFT JOIN model_runs r USING (run_id)),
p AS (SELECT v.model_name, v.version, v.samples, max(w.version) AS parent
      FROM v LEFT JOIN v w ON w.model_name = v.model_name AND w.start_time < v.start_time
        AND (SELECT arg_max(to_stage, changed_at) FROM events e WHERE e.model_name = w.model_name
             AND e.version = w.version AND e.changed_at <= v.start_time) = 'Production'
      GROUP BY ALL),
walk AS (SELECT model_name, version, version AS at, 0 AS step FROM p
         UNION ALL
         SELECT k.model_name, k.version, p.parent, k.step + 1 FROM walk k
         JOIN p ON p.model_name = k.model_name AND p.version = k.at WHERE p.parent IS NOT NULL),
t AS (SELECT k.model_name, k.version, max(step)::INTEGER AS ancestors, arg_max(k.at, step) AS root,
             sum(p.samples) AS samples_learned
      FROM walk k JOIN p ON p.model_name = k.model_name AND p.version = k.at GROUP BY ALL)
SELECT t.model_name, t.version, p.parent, ancestors, root, samples_learned,
       EXISTS (SELECT 1 FROM walk k JOIN champions c ON c.model_name = k.model_name AND c.champion_version = k.version
               WHERE k.model_name = t.model_name AND k.at = t.version) AS in_champion
FROM t JOIN p USING (model_name, version)
"""


def model_lineage(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each version's chain of champions that it was fine-tuned from, to see whose
    training data the current champion carries."""
    shared_dir(spark)
    runs, versions, transitions = _tables(spark, tables_dir)
    return trace(versions, transitions, runs)
