"""Find credentials in texts and tell owners' own ones from widely copied examples.

Patterns find candidates. Their values are then counted over the whole corpus:
by how many owners, in how many repositories, each value is used. A value that
many owners have comes from documentation or a template; one that few have looks
live. A live value also counts as a find where it stands without the keyword
that gave it away elsewhere.

Everything is built-in column functions. Texts are read once; what follows works
on the spans found, counted per owner before they are shuffled by value.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from feedlearn.llm.tables import Workspace

#: Kind, pattern, group of the pattern that is the value, and the value's least length.
KINDS = [
    (
        "assign",
        r"""((?i:password|passwd|secret|token|api_?key))["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""",
        2,
        6,
    ),
    ("access", r"AKIA[A-Z0-9]{16,}", 0, 20),
    ("hex", r"[0-9a-f]{24,}", 0, 24),
]
#: Words of 16 or more characters with a digit, which may be a value known from elsewhere.
BARE = ("value", r"(?<![A-Za-z0-9_-])(?=[A-Za-z_-]*[0-9])[A-Za-z0-9_-]{16,}", 0, 16)


def spans(text: Column, kind: str, pattern: str, group: int, least: int) -> Column:
    """Array of (start, rank, kind, end, value) for the pattern's matches with a long enough value.

    Positions count code points. A match begins where the text before it, which
    splitting at the matches gives, and the matches before it end.
    """
    rank = [k[0] for k in [*KINDS, BARE]].index(kind)
    matches = F.regexp_extract_all(text, F.lit(pattern), F.lit(0))
    gaps = F.transform(F.split(text, pattern, -1), F.length)
    pairs = F.arrays_zip(matches.alias("match"), F.slice(gaps, 1, F.size(matches)).alias("gap"))
    none = F.expr("CAST(array() AS array<struct<start:int,rank:int,kind:string,end:int,value:string>>)")

    def add(done: Column, pair: Column) -> Column:
        start = done["at"] + pair["gap"]
        end = start + F.length(pair["match"])
        found = F.struct(
            start.alias("start"),
            F.lit(rank).alias("rank"),
            F.lit(kind).alias("kind"),
            end.alias("end"),
            F.regexp_extract(pair["match"], pattern, group).alias("value"),
        )
        return F.struct(end.alias("at"), F.concat(done["found"], F.array(found)).alias("found"))

    every = F.aggregate(pairs, F.struct(F.lit(0).alias("at"), none.alias("found")), add)["found"]
    return F.when(text.rlike(pattern), F.filter(every, lambda x: F.length(x["value"]) >= least)).otherwise(none)


def find_credentials(
    docs: DataFrame,
    text: str = "text",
    repository: str = "source",
    owner: str | None = None,
    keep: list[str] | None = None,
    most_owners: int = 9,
) -> DataFrame:
    """The columns ``keep`` of every row (all but the text by default) and ``secrets``.

    ``secrets`` is an array of (start, rank, kind, end, value, owners, repositories,
    live), by start and then kind. A value is live if at most ``most_owners`` owners
    have it. The owner is the part of ``repository`` before a slash unless a column is
    named; a null one counts as one owner. Matches of the kinds in ``KINDS`` are given
    live or not; those of kind ``value`` are live values outside them. Null and
    empty texts have none. Repeated rows each give a row, and a column named
    ``secrets`` is replaced.
    """
    work = Workspace(docs, "credentials")
    kept = [c for c in (keep if keep is not None else [c for c in docs.columns if c != text]) if c != "secrets"]
    source = docs.select(
        F.struct(*kept).alias("row"),
        F.coalesce(F.col(text).cast("string"), F.lit("")).alias("text"),
        F.coalesce(F.col(repository).cast("string"), F.lit("")).alias("repository"),
        (F.coalesce(F.col(owner).cast("string"), F.lit("")) if owner else F.lit(None)).alias("owner"),
    )
    body = F.col("text")
    found = work.keep(
        source.select(
            "row",
            F.monotonically_increasing_id().alias("id"),
            "repository",
            F.coalesce("owner", F.split("repository", "/")[0]).alias("owner"),
            F.concat(*(spans(body, *kind) for kind in KINDS)).alias("sure"),
            spans(body, *BARE).alias("bare"),
        )
    )
    apart = F.filter(
        "bare", lambda b: ~F.exists("sure", lambda s: (s["start"] < b["end"]) & (b["start"] < s["end"]))
    )
    each = found.select("id", "repository", "owner", F.explode(F.concat("sure", apart)).alias("span"))
    value = F.sha2("span.value", 256).alias("value_hash")
    owners = (
        each.where(F.col("span.kind") != BARE[0])
        .groupBy(value, "owner", "repository")
        .agg(F.lit(1).alias("one"))
        .groupBy("value_hash", "owner")
        .agg(F.count("*").alias("repositories"))
        .groupBy("value_hash")
        .agg(F.count("*").alias("owners"), F.sum("repositories").alias("repositories"))
        .withColumn("live", F.col("owners") <= most_owners)
    )
    judged = (
        each.select("id", "span", value)
        .join(owners, "value_hash")
        .where((F.col("span.kind") != BARE[0]) | F.col("live"))
        .groupBy("id")
        .agg(F.array_sort(F.collect_list(F.struct("span.*", "owners", "repositories", "live"))).alias("secrets"))
    )
    return found.select("row", "id").join(judged, "id", "left").select(
        "row.*", F.coalesce("secrets", F.expr(f"CAST(array() AS {judged.schema['secrets'].dataType.simpleString()})")).alias("secrets")
    )


def mask_credentials(text: Column, secrets: Column, mask: str = "<secret>") -> Column:
    """``text`` with every live credential replaced by ``mask``; overlapping ones by one."""
    live = F.filter(secrets, lambda s: s["live"])

    def add(done: Column, s: Column) -> Column:
        gap = F.substring(text, done["at"] + 1, s["start"] - done["at"])
        more = F.when(s["start"] >= done["at"], F.concat(done["text"], gap, F.lit(mask))).otherwise(done["text"])
        return F.struct(F.greatest(done["at"], s["end"]).alias("at"), more.alias("text"))

    start = F.struct(F.lit(0).alias("at"), F.lit("").alias("text"))
    return F.when(F.size(live) == 0, text).otherwise(
        F.aggregate(live, start, add, lambda done: F.concat(done["text"], F.substring(text, done["at"] + 1, F.length(text))))
    )
