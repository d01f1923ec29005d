"""Publishing rows as topic messages: one unkeyed UTF-8 JSON message per
row, stamped with its produce time, written to Kafka or to a topic-shaped
Parquet sink (key, value, topic, partition, offset, timestamp).

Kafka gives each message its offset. For the Parquet sink, a publisher first claims
a range of offsets in each partition, in a commit that only one publisher can make
at a time. Offsets are therefore unique and rise from one publish to the next."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from feedlearn.functions.codec import encode_message
from feedlearn.functions.records import INGEST_TS, MESSAGE_FIELDS, PRODUCE_TS
from feedlearn.operators.running import running_totals
from feedlearn.sources.commits import commit, read_commits
from feedlearn.sources.tables import FEED_SCHEMA

CLAIM_SCHEMA = T.StructType(
    [
        T.StructField("topic", T.StringType()),
        T.StructField("partition", T.IntegerType()),
        T.StructField("first_offset", T.LongType()),
        T.StructField("end_offset", T.LongType()),
    ]
)


def claim_offsets(
    spark: SparkSession, path: str, topic: str, sizes: dict[int, int], held: DataFrame | None = None
) -> dict[int, int]:
    """Reserve ``sizes[partition]`` offsets in each partition of a topic kept in the files
    at ``path``; returns where each range starts: behind all messages and earlier claims,
    and behind those that the topic ``held`` elsewhere."""
    folder = f"{path.rstrip('/')}/_offsets"
    first: dict[int, int] = {}

    def decide() -> DataFrame:
        claims = read_commits(spark, folder, CLAIM_SCHEMA)
        written = read_commits(spark, path, FEED_SCHEMA)
        if held is not None:
            written = written.unionByName(held.select(*FEED_SCHEMA.names))
        written = written.select("topic", "partition", (F.col("offset") + 1).alias("end_offset"))
        known = claims.select("topic", "partition", "end_offset").unionByName(written).where(F.col("topic") == topic)
        ends = {r["partition"]: r["end"] for r in known.groupBy("partition").agg(F.max("end_offset").alias("end")).collect()}
        first.update({p: ends.get(p, 0) for p in sizes})
        return spark.createDataFrame([(topic, p, first[p], first[p] + n) for p, n in sizes.items()], CLAIM_SCHEMA)

    if sizes:
        commit(spark, folder, decide)
    return first


def to_messages(
    rows: DataFrame,
    topic: str,
    order: str = "draw",
    partitions: int = 1,
    clock: Column | None = None,
    interval_s: float = 0.0,
    first_offsets: dict[int, int] | None = None,
) -> DataFrame:
    """Topic messages for ``rows``, sent in ``order``.

    Unkeyed messages go round-robin over ``partitions``; the offset within a
    partition grows with send order, from ``first_offsets`` (see
    ``claim_offsets``) or 0. The produce time is the publish clock
    (one value per query) plus ``interval_s`` per message sent before.
    """
    now = clock if clock is not None else F.current_timestamp()
    seq = F.col(order).cast("bigint")
    produce = F.unix_micros(now) / F.lit(1_000_000.0) + seq * F.lit(float(interval_s))
    stamped = rows.withColumn(PRODUCE_TS, produce)
    partition = F.pmod(seq, F.lit(int(partitions))).cast("int")
    starts = [F.lit(int((first_offsets or {}).get(p, 0))) for p in range(int(partitions))]
    return stamped.select(
        F.lit(None).cast("binary").alias("key"),
        encode_message(MESSAGE_FIELDS).alias("value"),
        F.lit(topic).alias("topic"),
        partition.alias("partition"),
        (F.get(F.array(*starts), partition) + F.floor(seq / F.lit(int(partitions)))).cast("bigint").alias("offset"),
        F.timestamp_millis(F.floor(F.col(PRODUCE_TS) * F.lit(1000.0)).cast("bigint")).alias("timestamp"),
    )


def written_in(first: dict[int, int], sizes: dict[int, int]) -> Column:
    """Whether a message lies in the claimed ranges."""
    mine = F.lit(False)
    for p, size in sizes.items():
        mine |= (F.col("partition") == p) & F.col("offset").between(first[p], first[p] + size - 1)
    return mine


def replay_rows(records: DataFrame, topic: str, path: str, held: DataFrame) -> DataFrame:
    """Send stored rows to a topic again, behind what it ``held``; returns the messages as written.

    Rows are dealt in turn to the partitions that the topic has. In each, offsets follow
    the order of arrival; they are counted in ranges, so no partition is sorted by one task.
    A message keeps the arrival time of its row in a column of its own.
    """
    spark = records.sparkSession
    known = held.where(F.col("topic") == F.lit(topic)).select("partition").distinct().collect()
    partitions = sorted(r["partition"] for r in known) or [0]
    turn = F.pmod(F.monotonically_increasing_id(), F.lit(len(partitions))).cast("int")
    dealt = records.select(*MESSAGE_FIELDS, INGEST_TS, F.get(F.array(*map(F.lit, partitions)), turn).alias("partition"))
    placed = running_totals(dealt.withColumn("place", F.lit(1).cast("bigint")), "partition", [INGEST_TS], ["place"])
    placed = placed.checkpoint()  # rows that arrived together keep the places they got
    sizes = {r["partition"]: r["n"] for r in placed.groupBy("partition").agg(F.count("*").alias("n")).collect()}
    first = claim_offsets(spark, path, topic, sizes, held)
    starts = spark.createDataFrame(list(first.items()), "partition int, _first bigint")
    messages = placed.join(F.broadcast(starts), "partition").select(
        F.lit(None).cast("binary").alias("key"),
        encode_message(MESSAGE_FIELDS).alias("value"),
        F.lit(topic).alias("topic"),
        "partition",
        (F.col("_first") + F.col("place_total") - 1).alias("offset"),
        F.current_timestamp().alias("timestamp"),
        F.lit(0).alias("timestampType"),
        INGEST_TS,
    )
    write_topic(messages, path)
    written = spark.read.schema(messages.schema).parquet(path)
    return written.where((F.col("topic") == F.lit(topic)) & written_in(first, sizes))


def write_topic(messages: DataFrame, path: str | None = None, fmt: str = "parquet",
                options: dict | None = None) -> None:
    """Append messages to Kafka (``fmt="kafka"``) or to Parquet topic files."""
    if fmt == "kafka":
        messages.select("key", "value", "topic").write.format("kafka").options(**(options or {})).save()
        return
    if path is None:
        raise ValueError("a file topic needs a path")
    messages.write.mode("append").parquet(path)
