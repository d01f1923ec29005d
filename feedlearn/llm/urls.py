"""Allow or block URLs by rules on hosts and path prefixes, as a sorted range join.

A host is written with its labels reversed, so a rule covers an interval of keys:
``org.example/es/`` and all that begins with it. The intervals of two rules are
nested or apart. URL keys and the ends of the intervals are sorted together and
swept once. The sweep needs the innermost rule open at each key, the top of a
stack of open rules: an interval's start puts its rule on top, its end brings
back the rule around it. That rule is worked out beforehand, so the top of the
stack is what the last end before a key says.

URLs are dealt to the sweeps at random and each sweep gets all ends, so neither a
host nor a rule with most of the URLs makes one sweep long.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

#: A byte above all that UTF-8 uses: a prefix followed by it sorts after everything that begins with the prefix.
_ABOVE = "X'FF'"


def with_host_and_path(df: DataFrame, url: str) -> DataFrame:
    """``df`` with ``host`` (lower-case) and ``path``; both empty for null or without ``://``."""
    text = F.coalesce(F.col(url).cast("string"), F.lit(""))
    host = F.regexp_extract(text, r"^(?s).*?://([^/?#]*)", 1)
    path = F.regexp_extract(text, r"^(?s).*?://[^/?#]*([^?#]*)", 1)
    capitals, small = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"
    return df.withColumns({"host": F.translate(host, capitals, small), "path": path})


def _key(labels: Column, path: Column) -> Column:
    """Sort key of a host, given as reversed labels, and a path."""
    return F.encode(F.concat(F.array_join(labels, "."), path), "UTF-8")


def interval_ends(rules: DataFrame) -> DataFrame:
    """(key, rule, verdict) at each point where the innermost open rule changes.

    ``rules`` has host, path and verdict. Of equal rules the one with the larger
    verdict stands, so block wins over allow.
    """
    own = (
        rules.dropna(subset=["host", "path", "verdict"])
        .groupBy(_key(F.reverse(F.split("host", r"\.")), F.col("path")).alias("key"))
        .agg(F.max(F.struct("verdict", F.concat("host", "path").alias("rule"))).alias("top"))
    )
    prefixes = own.select("key", F.explode(F.expr("sequence(1, length(key))")).alias("n")).select(
        "key", F.expr("substring(key, 1, n)").alias("prefix")
    )
    around = (
        prefixes.where("prefix != key")
        .join(own.select(F.col("key").alias("prefix"), "top"), "prefix")
        .groupBy("key")
        .agg(F.max_by("top", F.length("prefix")).alias("outer"))
    )
    ends = own.join(around, "key", "left").select(F.expr(f"concat(key, {_ABOVE})").alias("key"), F.col("outer").alias("top"))
    return own.union(ends)


def judge_urls(df: DataFrame, rules: DataFrame, url: str = "url", default: str = "allow", sweeps: int | None = None) -> DataFrame:
    """Every row of ``df`` with host, path, the ``rule`` that fits its URL, and the ``verdict``.

    A rule fits its host and all subdomains if the path begins with the rule's path;
    of several the longest wins. Without one, ``rule`` is null and the verdict is
    ``default``. Null URLs and those without ``://`` have an empty host and path.
    Columns named like the new ones are replaced; repeated rows each give a row.
    ``sweeps`` is the number of parts that URLs are dealt to, by default the session's
    number of shuffle partitions.
    """
    sweeps = sweeps or int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    new = ["host", "path", "rule", "verdict"]
    kept = [name for name in df.columns if name not in new]
    rows = with_host_and_path(df.withColumn("__url", F.col(url)), "__url").select(
        F.struct(*kept, "host", "path").alias("row"), F.monotonically_increasing_id().alias("id")
    )
    rows = rows.withColumn("sweep", F.pmod(F.xxhash64("id"), F.lit(sweeps)))
    labels = F.reverse(F.split("row.host", r"\."))
    # One key for the host and one for each domain above it.
    keys = rows.select("*", F.explode(F.sequence(F.lit(1), F.size(labels))).alias("depth")).select(
        "sweep",
        _key(F.slice(labels, 1, F.col("depth")), F.col("row.path")).alias("key"),
        F.lit(1).alias("kind"),
        "id",
        "row",
    )
    ends = interval_ends(rules).select(
        F.explode(F.sequence(F.lit(0).cast("long"), F.lit(sweeps - 1).cast("long"))).alias("sweep"),
        "key",
        F.lit(0).alias("kind"),
        F.struct("top.verdict", "top.rule").alias("top"),  # not null where no rule is left open
    )
    swept = keys.unionByName(ends, allowMissingColumns=True)
    passed = Window.partitionBy("sweep").orderBy("key", "kind").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    open_rule = swept.withColumn("top", F.last("top", ignorenulls=True).over(passed)).where("kind = 1")
    best = open_rule.groupBy("sweep", "id").agg(
        F.first("row").alias("row"),
        F.max(F.when(F.col("top.rule").isNotNull(), F.struct(F.length("top.rule"), F.col("top")))).alias("best"),
    )
    return best.select(
        "row.*", F.col("best.top.rule").alias("rule"), F.coalesce("best.top.verdict", F.lit(default)).alias("verdict")
    )
