"""JSON message codec.

Messages are UTF-8 JSON objects with members pixel_0 ... pixel_63, label and
produce_timestamp. Decoding is strict about types:

* features and produce_timestamp: any JSON number as a double, the literals
  NaN, Infinity and -Infinity as such, anything else null;
* label: an integer literal within 32 bits, anything else (3.0, "3") null;
* a value that is not one JSON object gives null in every field.

Spark's typed JSON reader gives exactly this, except that it also reads the
strings "NaN" and "Infinity" as numbers, and stops after the first value. A
plain message, as producers send it, has neither such strings nor further
text, so one typed parse is enough to decode it. Any other is first tested
for being one JSON value, then parsed twice: typed, and as raw member text,
where a JSON string comes back unquoted while the JSON reader writes the
non-finite literals back quoted. A non-finite value whose raw text is
unquoted came from a string and is dropped.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql import types as T

from feedlearn.functions.records import FEATURES, LABEL, MESSAGE_FIELDS, PRODUCE_TS, message_schema

# Words the typed reader accepts as non-finite numbers when given as strings.
NON_FINITE_WORDS = ["NaN", "+NaN", "-NaN", "Infinity", "+Infinity", "-Infinity", "+INF", "-INF", "INF"]

CORRUPT = "_corrupt_record"
TYPED_SCHEMA = message_schema().add(CORRUPT, T.StringType())
RAW_SCHEMA = T.StructType(
    [T.StructField(f, T.StringType()) for f in MESSAGE_FIELDS] + [T.StructField(CORRUPT, T.StringType())]
)

# Validation statuses, in the order they are tested.
STATUSES = ["not_json", "not_object", "missing_field", "bad_type", "non_finite", "label_range", "ok"]


STRICT = {"allowSingleQuotes": "false"}


def message_text(value: str | Column = "value") -> Column:
    """Message bytes as text, or null unless they are valid UTF-8 and exactly one JSON value.

    The JSON reader stops after the first value. Inside an array, with a
    mark after it, text that follows the value shows as further elements.
    """
    v = F.col(value) if isinstance(value, str) else value
    text = v.cast("string")
    elements = F.from_json(F.concat(F.lit("["), text, F.lit(',"~"]')), T.ArrayType(T.StringType()), STRICT)
    single = F.is_valid_utf8(text) & (F.size(elements) == 2) & (F.try_element_at(elements, F.lit(2)) == "~")
    return F.when(single, text)


def is_plain(text: str | Column) -> Column:
    """Whether a text that parses as an object has nothing after it, and no string
    that the typed reader takes for a number.

    Its only closing brace is the last character. Strings that are non-finite words
    end in N, F or y, unless they are escaped. Some texts that fail are sound too.
    """
    t = F.col(text) if isinstance(text, str) else text
    words = t.contains('N"') | t.contains('F"') | t.contains('y"') | t.contains("\\")
    return t.startswith("{") & (F.locate("}", t) == F.length(t)) & ~words


def typed_fields(text: str | Column) -> Column:
    """Struct of the 66 fields as read by the typed JSON reader. Its
    ``_corrupt_record`` is set when the text or any field could not be read."""
    return F.from_json(text, TYPED_SCHEMA, {**STRICT, "columnNameOfCorruptRecord": CORRUPT})


def raw_fields(text: str | Column) -> Column:
    """Struct of the raw JSON text of each field (null when absent or null).
    Its ``_corrupt_record`` is set when the value is not an object."""
    return F.from_json(text, RAW_SCHEMA, {**STRICT, "columnNameOfCorruptRecord": CORRUPT})


def strict_double(typed: Column, raw: Column) -> Column:
    """A typed double, or null when it was read from a JSON string."""
    return F.when(~raw.isin(*NON_FINITE_WORDS), typed)


def strict_doubles(typed: Column, raw: Column, names: list[str]) -> Column:
    """The named double fields as one array, strings dropped.

    Only a message holding a non-finite word as a string needs the
    per-element rule; every other message keeps the typed array as is.
    """
    t = F.array(*[typed[c] for c in names])
    r = F.array(*[raw[c] for c in names])
    words = F.array(*[F.lit(w) for w in NON_FINITE_WORDS])
    fix = F.transform(F.arrays_zip(t.alias("t"), r.alias("r")), lambda p: strict_double(p["t"], p["r"]))
    found = raw.isNotNull() & F.coalesce(F.arrays_overlap(r, words), F.lit(False))
    return F.when(found, fix).otherwise(t)


def decode_columns() -> list[Column]:
    """Decoded ``features`` array, ``label`` and ``produce_timestamp`` from
    the ``_typed`` and ``_raw`` parse columns."""
    typed, raw = F.col("_typed"), F.col("_raw")
    produced = F.when(raw.isNull(), typed[PRODUCE_TS]).otherwise(strict_double(typed[PRODUCE_TS], raw[PRODUCE_TS]))
    return [
        strict_doubles(typed, raw, FEATURES).alias("features"),
        typed[LABEL].alias(LABEL),
        produced.alias(PRODUCE_TS),
    ]


def with_parses(df, value: str = "value", keep: list | None = None):
    """Project the typed and raw parses of ``value`` as ``_typed``/``_raw``.
    Plain messages need no raw parse; theirs is null."""
    keep = keep or []
    text = F.col(value).cast("string")
    first = df.select(*keep, F.when(F.is_valid_utf8(text), text).alias("_text")).select(
        *keep, "_text", typed_fields("_text").alias("_first")
    )
    sound = F.coalesce(is_plain("_text") & F.col("_first").isNotNull() & F.col("_first")[CORRUPT].isNull(), F.lit(False))
    tested = first.select(*keep, "_first", sound.alias("_sound"), F.when(~sound, message_text("_text")).alias("_text"))
    typed = F.when(F.col("_sound"), F.col("_first")).otherwise(typed_fields("_text"))
    return tested.select(*keep, typed.alias("_typed"), raw_fields("_text").alias("_raw"))


def decode_frame(df, value: str = "value", keep: list[str] | None = None):
    """``keep`` columns plus the decoded features, label and produce time.
    Each parse is projected once, before the fields are read."""
    keep = keep or []
    return with_parses(df, value, keep).select(*keep, *decode_columns())


def validate_frame(df, value: str = "value", keep: list[str] | None = None):
    """``keep`` columns plus ``status`` (the first defect, or ok) and
    ``bad_fields`` (fields that decode to null) of every message.

    Defects are found with whole-array functions over the 66 fields, no
    per-field lambda: a field is missing when its raw text is null, badly
    typed when present but decoded null.
    """
    keep = keep or []
    parsed = df.select(*keep, message_text(value).alias("_text")).select(
        *keep, "_text", typed_fields("_text").alias("_typed"), raw_fields("_text").alias("_raw")
    )
    typed, raw = F.col("_typed"), F.col("_raw")
    doubles = strict_doubles(typed, raw, FEATURES + [PRODUCE_TS])
    fields = parsed.select(
        *keep,
        "_text",
        (raw.isNotNull() & raw[CORRUPT].isNull()).alias("_object"),
        F.size(F.array_compact(F.array(*[raw[c] for c in MESSAGE_FIELDS]))).alias("_present"),
        doubles.alias("_doubles"),
        typed[LABEL].alias("_label"),
    )
    n_doubles = F.size(F.array_compact("_doubles"))
    n_decoded = n_doubles + F.col("_label").isNotNull().cast("int")
    non_finite = F.coalesce(
        F.arrays_overlap("_doubles", F.array(*[F.lit(float(x)) for x in ("nan", "inf", "-inf")])), F.lit(False)
    )
    text, is_object = F.col("_text"), F.col("_object")
    n_fields = len(MESSAGE_FIELDS)
    status = (
        F.when(text.isNull(), F.lit("not_json"))
        .when(~is_object, F.lit("not_object"))
        .when(F.col("_present") < F.lit(n_fields), F.lit("missing_field"))
        .when(n_decoded < F.col("_present"), F.lit("bad_type"))
        .when(non_finite, F.lit("non_finite"))
        .when(~F.col("_label").between(0, 9), F.lit("label_range"))
        .otherwise(F.lit("ok"))
    )
    bad_fields = F.when(is_object, F.lit(n_fields) - n_decoded).otherwise(F.lit(n_fields))
    return fields.select(*keep, status.alias("status"), bad_fields.cast("int").alias("bad_fields"))


def encode_message(fields: list[str] = MESSAGE_FIELDS) -> Column:
    """One flat UTF-8 JSON object per row; nulls as null, non-finite numbers
    as the bare literals NaN, Infinity and -Infinity."""
    text = F.to_json(F.struct(*[F.col(f) for f in fields]), {"ignoreNullFields": "false"})
    # Only numeric members are written, so a quoted non-finite word is always
    # a number that the writer quoted.
    text = F.regexp_replace(text, r':"(NaN|Infinity|-Infinity)"', ":$1")
    return F.encode(text, "UTF-8")
