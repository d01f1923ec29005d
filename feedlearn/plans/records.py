"""Jobs over the stored record table: the default analytics query, previews,
ad-hoc SQL, row views and profiles.

Every job takes ``(spark, tables_dir)``, where ``tables_dir`` holds the
tables as ``<name>.parquet``, and returns a DataFrame.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from feedlearn.functions.codec import encode_message
from feedlearn.functions.records import INGEST_DATE, INGEST_TS, RECORD_COLUMNS, clean_records, features_vector, record_view
from feedlearn.functions.timefmt import EPOCH_CURSOR
from feedlearn.operators import analytics, increments, profiles, quality
from feedlearn.operators.compaction import compact_records
from feedlearn.plans.sqltext import CLEAN, EPOCH, FEATURE_LIST, RECORD_VIEW
from feedlearn.session import run_dir
from feedlearn.sources.tables import read_records, spread

LABEL_DISTRIBUTION_SQL = (
    "SELECT label, count(*) AS count FROM digit_records GROUP BY label ORDER BY label NULLS FIRST"
)


def label_distribution(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Rows per label over the whole table, null labels first."""
    return analytics.run_sql(read_records(spark, tables_dir), "summary")


def record_preview(spark: SparkSession, tables_dir: str, n: int = 20) -> DataFrame:
    """Any ``n`` stored rows, unchanged."""
    return record_view(analytics.run_sql(read_records(spark, tables_dir), "sample", n))


# An example of user SQL against the registered view: per-label latency.
ADHOC_QUERY = (
    "SELECT label, count(*) AS rows, avg(latency_ms) AS avg_latency_ms, "
    "max(ingest_timestamp) AS last_ingest FROM digit_records GROUP BY label"
)
ADHOC_SQL_OVER_RECORDS_SQL = ADHOC_QUERY


def adhoc_sql_over_records(spark: SparkSession, tables_dir: str, query: str = ADHOC_QUERY) -> DataFrame:
    """Register the records as ``digit_records`` and run any SQL text."""
    return analytics.run_sql(read_records(spark, tables_dir), query)


ASSEMBLE_FEATURE_VECTORS_SQL = (
    f"SELECT {FEATURE_LIST} AS features, label, produce_timestamp, ingest_timestamp FROM digit_records"
)


def assemble_feature_vectors(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each row's 64 features as one vector in numeric order, with its label."""
    return read_records(spark, tables_dir).select(features_vector(), "label", "produce_timestamp", INGEST_TS)


DROP_INCOMPLETE_RECORDS_SQL = f"SELECT {RECORD_VIEW} FROM digit_records WHERE {CLEAN}"


def drop_incomplete_records(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Rows with no null and no NaN in any column, as training requires."""
    return record_view(clean_records(read_records(spark, tables_dir)))


RECORDS_AFTER_CURSOR_SQL = f"SELECT {RECORD_VIEW} FROM digit_records WHERE ingest_timestamp > {EPOCH}"


def records_after_cursor(spark: SparkSession, tables_dir: str, cursor=EPOCH_CURSOR) -> DataFrame:
    """Rows stored strictly after a cursor (timestamp or cursor text)."""
    return record_view(increments.rows_after(read_records(spark, tables_dir), cursor))


RECOMPUTE_LATENCY_SQL = """
SELECT produce_timestamp, ingest_timestamp, latency_ms, latency_code_ms, latency_exact_ms,
       CASE WHEN latency_ms IS NULL OR latency_code_ms IS NULL THEN NULL
            ELSE abs(latency_ms - latency_code_ms) <= 1e-6 END AS matches
FROM (SELECT produce_timestamp, ingest_timestamp, latency_ms,
             (floor(epoch_us(ingest_timestamp) / 1000000) - produce_timestamp) * 1000.0 AS latency_code_ms,
             (epoch_us(ingest_timestamp) / 1000000.0 - produce_timestamp) * 1000.0 AS latency_exact_ms
      FROM digit_records)
"""


def recompute_latency(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Stored latency next to the ingest job's and the exact formula."""
    return profiles.recompute_latency(read_records(spark, tables_dir))


def encode_records_json(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each row's 66 message fields as the publisher's UTF-8 JSON object."""
    return spread(read_records(spark, tables_dir)).select(INGEST_TS, encode_message().alias("value"))


MICRO_BATCH_PROFILE_SQL = f"""
SELECT ingest_timestamp, count(*) AS rows, count(*) FILTER (WHERE {CLEAN}) AS clean_rows,
       avg(latency_ms) AS avg_latency_ms, max(latency_ms) AS max_latency_ms,
       min(produce_timestamp) AS min_produce, max(produce_timestamp) AS max_produce,
       count(*) / (SELECT count(*) FROM digit_records) AS share
FROM digit_records GROUP BY ingest_timestamp
"""


def micro_batch_profile(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Size and latency of every stored micro-batch."""
    return profiles.micro_batch_profile(read_records(spark, tables_dir))


INGEST_GAP_REPORT_SQL = """
WITH b AS (SELECT ingest_timestamp, count(*) AS rows FROM digit_records GROUP BY ingest_timestamp),
l AS (SELECT ingest_timestamp, rows, lag(ingest_timestamp) OVER (ORDER BY ingest_timestamp) AS prev FROM b)
SELECT prev AS gap_start, ingest_timestamp AS gap_end,
       (epoch_us(ingest_timestamp) - epoch_us(prev)) / 1000000.0 AS gap_seconds, rows AS rows_after
FROM l WHERE prev IS NOT NULL AND (epoch_us(ingest_timestamp) - epoch_us(prev)) / 1000000.0 > 60
"""


def ingest_gap_report(spark: SparkSession, tables_dir: str, threshold_s: float = 60.0) -> DataFrame:
    """Gaps over ``threshold_s`` between consecutive micro-batches."""
    return profiles.ingest_gaps(read_records(spark, tables_dir), threshold_s)


LATE_ARRIVAL_REPORT_SQL = """
SELECT to_timestamp(floor(epoch_us(ingest_timestamp) / 3600000000) * 3600) AS hour_start,
       count(*) AS rows, count(*) FILTER (WHERE latency_ms > 60000) AS late_rows,
       count(*) FILTER (WHERE latency_ms IS NULL) AS unknown_rows,
       avg(latency_ms) AS avg_latency_ms, max(latency_ms) AS max_latency_ms
FROM digit_records GROUP BY 1
"""


def late_arrival_report(spark: SparkSession, tables_dir: str, late_ms: float = 60000.0) -> DataFrame:
    """Per arrival hour: rows, late rows, unknown latency, latency summary."""
    return profiles.late_arrivals(read_records(spark, tables_dir), late_ms)


LABEL_MIX_BY_DAY_SQL = """
WITH c AS (SELECT DATE '1970-01-01' + CAST(floor(epoch_us(ingest_timestamp) / 86400000000) AS INTEGER) AS day,
                  label, count(*) AS count
           FROM digit_records GROUP BY 1, 2)
SELECT day, label, count, count / sum(count) OVER (PARTITION BY day) AS share FROM c
"""


def label_mix_by_day(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Label distribution per UTC day of arrival."""
    return profiles.label_mix_by_day(read_records(spark, tables_dir))


REPEATED_RECORD_REPORT_SQL = f"""
SELECT {RECORD_VIEW}, copies
FROM (SELECT *, count(*) AS copies FROM digit_records GROUP BY ALL) g
WHERE copies >= 2
"""


def repeated_record_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Stored rows present more than once, equal in every column."""
    return quality.repeated_records(read_records(spark, tables_dir))


IMAGE_COPY_GROUPS_SQL = f"""
SELECT {FEATURE_LIST} AS features, count(*) AS rows, count(DISTINCT label) AS distinct_labels,
       min(label) AS min_label, max(label) AS max_label
FROM digit_records WHERE {CLEAN} GROUP BY {", ".join(c for c in RECORD_COLUMNS[:64])}
"""


def image_copy_groups(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Clean rows grouped by identical feature vectors."""
    return quality.image_copy_groups(read_records(spark, tables_dir))


def approx_latency_quantiles(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Approximate p50/p90/p99 latency from a mergeable sketch."""
    return profiles.latency_quantiles(read_records(spark, tables_dir))


def approx_distinct_images(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Approximate distinct feature vectors among clean rows, per label and overall."""
    return profiles.distinct_images(read_records(spark, tables_dir))


COMPACT_RECORD_STORE_SQL = f"""
SELECT (ingest_timestamp AT TIME ZONE 'UTC')::DATE AS ingest_date, {RECORD_VIEW} FROM digit_records
"""


def compact_record_store(
    spark: SparkSession, tables_dir: str, out_dir: str | None = None, file_bytes: int = 256 << 20
) -> DataFrame:
    """Rewrite the many small files that the ingest leaves into few large ones per
    arrival day, in ``out_dir`` (a new folder by default); returns the new table."""
    path = out_dir or f"{run_dir(spark, 'compacted')}/records"
    stored = compact_records(read_records(spark, tables_dir), path, file_bytes)
    return record_view(stored, [INGEST_DATE]).select(INGEST_DATE, "features", "label", "produce_timestamp", INGEST_TS, "latency_ms")
