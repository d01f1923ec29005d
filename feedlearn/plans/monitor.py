"""Jobs over the monitor's samples: per-sample rates and reset events."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from feedlearn.operators import health
from feedlearn.sources.tables import TICKS, read_table

_ORDERED_TICKS = """
t AS (SELECT DISTINCT * FROM monitor_ticks),
o AS (
  SELECT *,
    lag(observed_at) OVER w AS prev_at,
    last_value(CASE WHEN persisted <> -1 THEN persisted END IGNORE NULLS)
      OVER (w ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS last_good_persisted,
    last_value(CASE WHEN produced <> -1 THEN produced END IGNORE NULLS)
      OVER (w ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS last_good_produced
  FROM t WINDOW w AS (PARTITION BY session ORDER BY observed_at, produced, persisted))
"""

MONITOR_TICK_RATES_SQL = f"""
WITH {_ORDERED_TICKS},
r AS (
  SELECT *,
    CASE WHEN prev_at IS NULL THEN NULL
         WHEN persisted = -1 THEN 0
         WHEN last_good_persisted IS NULL THEN NULL
         ELSE greatest(0, persisted - last_good_persisted) END AS new_rows,
    (epoch_us(observed_at) - epoch_us(prev_at)) / 1000000.0 AS elapsed
  FROM o)
SELECT session, observed_at,
  CASE WHEN produced <> -1 THEN produced END AS produced,
  CASE WHEN persisted <> -1 THEN persisted END AS persisted,
  new_rows::BIGINT AS new_rows,
  CASE WHEN new_rows IS NULL THEN NULL WHEN elapsed > 0 THEN new_rows / elapsed ELSE 0.0 END AS rate_per_s,
  CASE WHEN produced > 0 AND persisted <> -1 THEN persisted * 100.0 / produced END AS sync_pct
FROM r
"""


def monitor_tick_rates(spark: SparkSession, tables_dir: str) -> DataFrame:
    """New stored rows, throughput and sync % per monitor sample."""
    return health.tick_rates(read_table(spark, tables_dir, TICKS))


MONITOR_RESET_EVENTS_SQL = f"""
WITH {_ORDERED_TICKS}
SELECT session, observed_at, 'produced' AS measure, last_good_produced AS previous, produced AS current
FROM o WHERE produced <> -1 AND produced < last_good_produced
UNION ALL
SELECT session, observed_at, 'persisted', last_good_persisted, persisted
FROM o WHERE persisted <> -1 AND persisted < last_good_persisted
"""


def monitor_reset_events(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Samples whose good count fell below the previous good count."""
    return health.reset_events(read_table(spark, tables_dir, TICKS))
