"""Fragments of the SQL kept beside each job that states its result.

That SQL says, in plain SQL over the tables registered as views under their
names, what a job returns; tests run it in DuckDB and compare.
"""

from __future__ import annotations

from feedlearn.functions.records import FEATURES, RECORD_COLUMNS

# The 64 feature columns gathered into one list, in numeric order.
FEATURE_LIST = "[" + ", ".join(FEATURES) + "]"

# A clean record: no null and no NaN in any of the 68 columns.
CLEAN = " AND ".join(
    [f"{c} IS NOT NULL" for c in RECORD_COLUMNS]
    + [f"NOT isnan({c})" for c in RECORD_COLUMNS if c not in ("label", "ingest_timestamp")]
)

# All 64 features present and finite.
FINITE = " AND ".join(f"isfinite({c})" for c in FEATURES)

# Stored rows shown with the feature vector.
RECORD_VIEW = f"{FEATURE_LIST} AS features, label, produce_timestamp, ingest_timestamp, latency_ms"

# Cursor text read as a UTC timestamp.
def cursor(text: str) -> str:
    return f"TRY_CAST(trim({text}) || '+00' AS TIMESTAMPTZ)"


EPOCH = "TIMESTAMPTZ '1970-01-01 00:00:00+00'"

# Current stage of every version: target of its latest distinct event.
STAGES_CTE = """
events AS (SELECT DISTINCT * FROM stage_transitions),
latest AS (
  SELECT model_name, version, max({'c': changed_at, 's': to_stage}) AS last, count(*) AS changes
  FROM events GROUP BY model_name, version),
versions AS (SELECT DISTINCT ON (model_name, version) * FROM model_versions),
stages AS (
  SELECT v.model_name, v.version, coalesce(l.last.s, 'None') AS stage, l.last.c AS last_changed_at,
         coalesce(l.changes, 0)::BIGINT AS changes
  FROM versions v LEFT JOIN latest l USING (model_name, version))
"""

# The champion of every model: its Production version (highest), accuracy and cursor.
CHAMPIONS_CTE = STAGES_CTE + f""",
prod AS (SELECT model_name, max(version) AS champion_version FROM stages WHERE stage = 'Production'
         GROUP BY model_name),
champions AS (
  SELECT m.model_name, p.champion_version, v.run_id,
         CASE WHEN p.champion_version IS NULL THEN 0.0 ELSE coalesce(r.accuracy, 0.0) END AS champion_accuracy,
         CASE WHEN p.champion_version IS NULL THEN {EPOCH}
              ELSE coalesce({cursor('r.last_timestamp')}, {EPOCH}) END AS cursor,
         coalesce(v.weights IS NOT NULL, false) AS has_weights
  FROM (SELECT DISTINCT model_name FROM versions) m
  LEFT JOIN prod p USING (model_name)
  LEFT JOIN versions v ON v.model_name = m.model_name AND v.version = p.champion_version
  LEFT JOIN model_runs r ON r.run_id = v.run_id)
"""
