"""The operators applied to the tables of a training corpus, with the parameters used in production.

Each function takes (spark, tables_dir) and returns its result for the whole table:
``documents`` (doc_id, text, lang, source, n_chars), ``labels`` (doc_id, quality),
``benchmark`` (item_id, text), ``pages`` (page_id, url, html), ``embeddings``
(vec_id, embedding). Texts and spans are summed up by digests, so that two runs can
be compared without keeping the texts.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from feedlearn.llm.contamination import find_contamination
from feedlearn.llm.credentials import KINDS, find_credentials
from feedlearn.llm.html_text import extract_main_text
from feedlearn.llm.language_model import score_texts
from feedlearn.llm.near_duplicates import near_duplicate_classes
from feedlearn.llm.packing import pack_documents
from feedlearn.llm.quality import score_quality, train_quality_net
from feedlearn.llm.repeated_lines import drop_repeated_lines
from feedlearn.llm.repeats import remove_repeats
from feedlearn.llm.urls import judge_urls
from feedlearn.llm.vectors import link_vectors
from feedlearn.llm.whitening import whiten
from feedlearn.sources.tables import read_table

#: A document is kept from this quality score on.
LEAST_QUALITY = 0.3

#: Host, path and verdict of the URL rules in force.
URL_RULES = [
    ("org", "/", "allow"),
    ("example.org", "/es/", "block"),
    ("example.org", "/en/1", "block"),
    ("com", "/fr/", "allow"),
    ("com", "/de/", "block"),
]


def fold(doc_id: str = "doc_id") -> Column:
    """One of five folds, 0 to 4, that a document belongs to for good."""
    return F.crc32(F.col(doc_id).cast("string")) % 5


def is_contaminated(n_hit: Column, n_words: Column) -> Column:
    """Whether at least a twentieth of a document's words come from a benchmark."""
    return (n_hit > 0) & (20 * n_hit >= n_words)


def run_lengths(runs: str) -> Column:
    return F.aggregate(runs, F.lit(0).cast("long"), lambda total, run: total + run["length"])


def document_classes(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Near-duplicate class of each document: 90 % of their three-word shingles in common."""
    docs = read_table(spark, tables_dir, "documents")
    return near_duplicate_classes(docs, width=3, share=(90, 100))


def packed_sequences(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Where each piece of each document lies in training sequences of 2,048 tokens."""
    pieces = pack_documents(read_table(spark, tables_dir, "documents"))
    return pieces.select(
        "doc_id", "start", "length", F.crc32("ids").alias("ids_crc32"), "doc_tokens", "sequence_id", "offset"
    )


def document_quality(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Quality score of each document; fold 0 is held out from training."""
    docs, labels = (read_table(spark, tables_dir, name) for name in ("documents", "labels"))
    scored = score_quality(docs, train_quality_net(docs, labels.where(fold() != 0)), keep=["doc_id"])
    return scored.select(
        "doc_id", (fold() == 0).alias("held_out"), "score", (F.col("score") >= LEAST_QUALITY).cast("int").alias("predicted")
    )


def benchmark_contamination(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How much of each document comes from benchmark items, and from which."""
    docs, benchmark = (read_table(spark, tables_dir, name) for name in ("documents", "benchmark"))
    found = find_contamination(docs, benchmark, keep=["doc_id"])
    names = F.array_sort(F.transform("items", lambda item: item.cast("string")))
    n_hit = run_lengths("matches")
    return found.select(
        "doc_id",
        "n_words",
        n_hit.alias("n_hit"),
        F.size("items").cast("long").alias("n_items"),
        F.sha2(F.array_join(names, ","), 256).alias("items_sha256"),
        is_contaminated(n_hit, F.col("n_words")).alias("contaminated"),
    )


def page_texts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Main text of each page."""
    pages = read_table(spark, tables_dir, "pages")
    texts = extract_main_text(pages, keep=["page_id", "url"])
    return texts.withColumn("n_chars", F.length("text").cast("long"))


def text_probabilities(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Log probability of each document; fold 1 is held out from training."""
    scored = score_texts(read_table(spark, tables_dir, "documents"), learns=fold() != 1)
    return scored.select("doc_id", (fold() == 1).alias("held_out"), *scored.columns[1:])


def url_verdicts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Whether each page's URL is allowed, and by which rule."""
    rules = spark.createDataFrame(URL_RULES, "host string, path string, verdict string")
    return judge_urls(read_table(spark, tables_dir, "pages").select("page_id", "url"), rules).drop("url")


def vector_classes(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Near-duplicate class of each embedding: cosine of 0.9 or more."""
    return link_vectors(read_table(spark, tables_dir, "embeddings"), least=0.9)


def span_names(spans: Column) -> Column:
    """``kind:start:end`` of each span, joined by commas."""
    return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")


def of_kinds(kinds: list[str]) -> Column:
    return F.filter("secrets", lambda s: s["kind"].isin(kinds))


def document_secrets(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Credentials in each document: how many of each kind, and where."""
    found = find_credentials(read_table(spark, tables_dir, "documents"), keep=["doc_id"])
    kinds = [kind[0] for kind in KINDS]
    counts = [F.size(of_kinds([kind])).cast("long").alias(f"n_{kind}") for kind in kinds]
    return found.select(
        "doc_id", *counts, F.sha2(span_names(of_kinds(kinds)), 256).alias("base_sha256"), span_names(F.col("secrets")).alias("spans")
    )


def repeated_passages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How much of each document an earlier one has already, and a digest of the rest."""
    cleaned = remove_repeats(read_table(spark, tables_dir, "documents"))
    return cleaned.select(
        "doc_id",
        "n_bytes",
        run_lengths("removed").alias("n_removed"),
        F.size("removed").cast("long").alias("n_spans"),
        F.sha2("kept", 256).alias("kept_sha256"),
    )


def repeated_lines(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How many lines of each document at least three documents have, and a digest of the others."""
    kept = drop_repeated_lines(read_table(spark, tables_dir, "documents"))
    return kept.select("doc_id", "n_lines", "n_dropped", F.sha2("kept", 256).alias("kept_sha256"))


def whitened_vectors(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Coordinates of each embedding on the eight leading components, at variance 1."""
    rows = whiten(read_table(spark, tables_dir, "embeddings"), "vec_id", "embedding", count=8, grid=1024, shift=100_000)
    each = rows.select("*", F.posexplode("whitened").alias("place", "coordinate"))
    return each.select(
        "vec_id",
        (F.col("place") + 1).alias("component"),
        "n",
        F.col("deviation").cast("long").alias("deviation"),
        F.col("coordinate").alias("whitened"),
        F.get("explained", F.col("place")).alias("explained"),
        "identity_error",
    )
