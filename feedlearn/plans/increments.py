"""Jobs that select and shape training data: rows since the champion's
cursor, capped increments and their schedule, splits, epoch batches, draws
with replacement and publishing drawn rows as messages."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from feedlearn.functions.records import RECORD_COLUMNS, clean_records, record_view, features_vector
from feedlearn.functions.timefmt import EPOCH_CURSOR, cursor_literal
from feedlearn.operators import increments, publish, registry, sampling
from feedlearn.operators.runlog import RegistryLog, open_registry
from feedlearn.plans.sqltext import CHAMPIONS_CTE, CLEAN, EPOCH, RECORD_VIEW
from feedlearn.session import run_dir
from feedlearn.sources.tables import FEED_SCHEMA, read_records

DEFAULT_MODEL = "digit-mlp"


def champion_in(log: RegistryLog, model_name: str) -> dict:
    """The champion of one model as a small dict (version, accuracy, cursor
    in epoch microseconds, weights present, run id). A model without versions
    has no champion and the epoch cursor."""
    row = (
        registry.champions(log.versions(), log.transitions(), log.runs())
        .where(F.col("model_name") == F.lit(model_name))
        .select("champion_version", "champion_accuracy", F.unix_micros("cursor").alias("cursor_us"), "has_weights",
                "run_id")
        .first()
    )
    if row is None:
        return {"version": None, "accuracy": 0.0, "cursor_us": 0, "has_weights": False, "run_id": None}
    return {
        "version": row["champion_version"],
        "accuracy": float(row["champion_accuracy"]),
        "cursor_us": int(row["cursor_us"]),
        "has_weights": bool(row["has_weights"]),
        "run_id": row["run_id"],
    }


def champion_of(spark: SparkSession, tables_dir: str, model_name: str) -> dict:
    """``champion_in`` the registry of ``tables_dir``."""
    return champion_in(open_registry(spark, tables_dir), model_name)


def cursor_of_champion_sql(model: str) -> str:
    return f"coalesce((SELECT max(cursor) FROM champions WHERE model_name = '{model}'), {EPOCH})"


NEW_ROWS_SINCE_CHAMPION_SQL = f"""
WITH {CHAMPIONS_CTE},
c AS (SELECT {cursor_of_champion_sql(DEFAULT_MODEL)} AS cursor),
n AS (SELECT count(*) AS new_rows FROM digit_records, c WHERE {CLEAN} AND ingest_timestamp > c.cursor)
SELECT '{DEFAULT_MODEL}' AS model_name, c.cursor, n.new_rows, n.new_rows > 0 AND n.new_rows >= 1 AS run_allowed
FROM c, n
"""


def new_rows_since_champion(
    spark: SparkSession, tables_dir: str, model_name: str = DEFAULT_MODEL, min_samples: int = 1,
    force: bool = False,
) -> DataFrame:
    """Clean rows stored after the champion's cursor, and whether a training
    run may start (some rows, and at least ``min_samples`` unless forced)."""
    champ = champion_of(spark, tables_dir, model_name)
    cursor = increments.micros(champ["cursor_us"])
    rows = increments.new_clean_rows(read_records(spark, tables_dir), cursor)
    counted = rows.agg(F.count(F.lit(1)).alias("new_rows"))
    allowed = (F.col("new_rows") > 0) & (F.lit(bool(force)) | (F.col("new_rows") >= F.lit(int(min_samples))))
    return counted.select(
        F.lit(model_name).alias("model_name"), cursor.alias("cursor"), "new_rows", allowed.alias("run_allowed")
    )


CAPPED_TRAINING_INCREMENT_SQL = f"""
WITH e AS (SELECT * FROM digit_records WHERE {CLEAN} AND ingest_timestamp > {EPOCH}),
b AS (SELECT ingest_timestamp, count(*) AS n FROM e GROUP BY ingest_timestamp),
c AS (SELECT ingest_timestamp,
             coalesce(sum(n) OVER (ORDER BY ingest_timestamp ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING), 0)
             AS before FROM b)
SELECT {RECORD_VIEW} FROM e WHERE ingest_timestamp <= (SELECT max(ingest_timestamp) FROM c WHERE before < 3000)
"""


def capped_training_increment(
    spark: SparkSession, tables_dir: str, cursor=EPOCH_CURSOR, max_rows: int | None = 3000
) -> DataFrame:
    """Clean rows after ``cursor``, whole micro-batches oldest first until at
    least ``max_rows`` rows are taken."""
    rows = increments.new_clean_rows(read_records(spark, tables_dir), cursor_literal(cursor))
    taken, _ = increments.capped_increment(rows, max_rows)
    return record_view(taken)


INCREMENT_SCHEDULE_SQL = f"""
WITH RECURSIVE b AS (
  SELECT ingest_timestamp, count(*) AS n, row_number() OVER (ORDER BY ingest_timestamp) AS rn
  FROM digit_records WHERE {CLEAN} GROUP BY ingest_timestamp),
walk AS (
  SELECT rn, ingest_timestamp, n, 1 AS step, n AS acc FROM b WHERE rn = 1
  UNION ALL
  SELECT b.rn, b.ingest_timestamp, b.n,
         CASE WHEN w.acc >= 3000 THEN w.step + 1 ELSE w.step END,
         CASE WHEN w.acc >= 3000 THEN b.n ELSE w.acc + b.n END
  FROM walk w JOIN b ON b.rn = w.rn + 1),
s AS (SELECT step, max(ingest_timestamp) AS last_timestamp, sum(n) AS rows, count(*) AS batches
      FROM walk GROUP BY step)
SELECT step::INTEGER AS step, coalesce(lag(last_timestamp) OVER (ORDER BY step), {EPOCH}) AS resume_from,
       last_timestamp, rows::BIGINT AS rows, batches
FROM s
"""


def increment_schedule(spark: SparkSession, tables_dir: str, max_rows: int = 3000) -> DataFrame:
    """Successive capped increments from the epoch covering every clean row."""
    return increments.increment_schedule(clean_records(read_records(spark, tables_dir)), max_rows)


INCREMENT_LABEL_BALANCE_SQL = f"""
WITH {CHAMPIONS_CTE},
c AS (SELECT {cursor_of_champion_sql(DEFAULT_MODEL)} AS cursor),
r AS (SELECT label FROM digit_records, c WHERE {CLEAN} AND ingest_timestamp > c.cursor)
SELECT label, count(*) AS count, count(*) / sum(count(*)) OVER () AS share FROM r GROUP BY label
"""


def increment_label_balance(spark: SparkSession, tables_dir: str, model_name: str = DEFAULT_MODEL) -> DataFrame:
    """Label mix of the clean rows stored since the champion's cursor."""
    champ = champion_of(spark, tables_dir, model_name)
    rows = increments.new_clean_rows(read_records(spark, tables_dir), increments.micros(champ["cursor_us"]))
    return increments.label_balance(rows)


def _clean(spark: SparkSession, tables_dir: str) -> DataFrame:
    return clean_records(read_records(spark, tables_dir)).select(*RECORD_COLUMNS)


def train_test_split(spark: SparkSession, tables_dir: str, seed: int = 42, fraction: float = 0.8) -> DataFrame:
    """Clean rows with split train/test; exactly floor(0.8 n) train."""
    split = sampling.exact_split(_clean(spark, tables_dir), fraction, seed, RECORD_COLUMNS)
    return record_view(split, ["split"])


def copy_aware_split(spark: SparkSession, tables_dir: str, seed: int = 42, fraction: float = 0.8) -> DataFrame:
    """Clean rows split about 80/20 so identical images stay on one side."""
    return record_view(sampling.copy_aware_split(_clean(spark, tables_dir), fraction, seed), ["split"])


def epoch_batches(
    spark: SparkSession, tables_dir: str, epochs: int = 5, batch_size: int = 32, seed: int = 42
) -> DataFrame:
    """Clean rows assigned to mini-batches for each epoch."""
    batches = sampling.epoch_batches(_clean(spark, tables_dir), epochs, batch_size, seed, RECORD_COLUMNS)
    return record_view(batches, ["epoch", "batch"])


def sample_with_replacement(spark: SparkSession, tables_dir: str, n: int = 1000, seed: int = 42) -> DataFrame:
    """Exactly ``n`` uniform draws with replacement from the clean rows."""
    draws = sampling.sample_with_replacement(_clean(spark, tables_dir), n, seed, RECORD_COLUMNS)
    return draws.select("draw", features_vector(), "label", "produce_timestamp", "ingest_timestamp", "latency_ms")


def publish_sampled_messages(
    spark: SparkSession,
    tables_dir: str,
    n: int = 1000,
    topic: str = "pixel-feed",
    seed: int = 42,
    topic_path: str | None = None,
    partitions: int = 1,
) -> DataFrame:
    """Publish ``n`` drawn clean rows as messages to a topic and return the
    messages as written (read back from the topic files). Publishing again to
    the same ``topic_path`` goes on behind the messages there."""
    draws = sampling.sample_with_replacement(_clean(spark, tables_dir), n, seed, RECORD_COLUMNS)
    if draws.isEmpty():
        n = 0
    path = topic_path or f"{run_dir(spark, 'publish')}/topic"
    sizes = {p: len(range(p, n, partitions)) for p in range(min(n, partitions))}
    first = publish.claim_offsets(spark, path, topic, sizes)
    publish.write_topic(publish.to_messages(draws, topic, order="draw", partitions=partitions, first_offsets=first), path)
    mine = publish.written_in(first, sizes)
    return spark.read.schema(FEED_SCHEMA).parquet(path).where((F.col("topic") == F.lit(topic)) & mine).select(
        "key", "value", "topic", "partition", "offset", "timestamp"
    )


RETRAINING_BACKLOG_SQL = f"""
WITH {CHAMPIONS_CTE},
b AS (SELECT ingest_timestamp, count(*) AS n FROM digit_records WHERE {CLEAN} GROUP BY ingest_timestamp)
SELECT c.model_name, c.champion_version, c.cursor,
       coalesce(sum(b.n), 0)::BIGINT AS waiting_rows, count(b.ingest_timestamp) AS waiting_batches,
       min(b.ingest_timestamp) AS oldest_waiting
FROM champions c LEFT JOIN b ON b.ingest_timestamp > c.cursor
GROUP BY c.model_name, c.champion_version, c.cursor
"""


def retraining_backlog(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per registered model: the clean rows and micro-batches stored after its
    champion's cursor, and the oldest of them, to decide when a cycle is due."""
    log = open_registry(spark, tables_dir)
    champs = registry.champions(log.versions(), log.transitions(), log.runs()).select(
        "model_name", "champion_version", "cursor"
    )
    cursors = [r[0] for r in champs.select(F.unix_micros("cursor")).distinct().collect()]
    waiting = increments.waiting_after(clean_records(read_records(spark, tables_dir)), cursors)
    found = spark.createDataFrame(waiting, "_us bigint, waiting_rows bigint, waiting_batches bigint, _oldest bigint")
    return champs.join(F.broadcast(found), F.unix_micros("cursor") == F.col("_us")).select(
        *champs.columns, "waiting_rows", "waiting_batches", F.timestamp_micros("_oldest").alias("oldest_waiting")
    )
