"""Time expressions that do not depend on the session time zone."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

EPOCH_CURSOR = "1970-01-01 00:00:00"


def _col(c: str | Column) -> Column:
    return F.col(c) if isinstance(c, str) else c


def parse_cursor(text: str | Column) -> Column:
    """Cursor text ``YYYY-MM-DD HH:MM:SS`` with 0-6 fractional digits, read as
    UTC. Null or unreadable text gives null."""
    t = F.trim(_col(text))
    return F.when(t.isNotNull(), F.concat(t, F.lit("Z")).try_cast("timestamp"))


def cursor_literal(cursor) -> Column:
    """A cursor given as a datetime, a timestamp column or cursor text."""
    if isinstance(cursor, Column):
        return cursor
    if isinstance(cursor, str):
        return parse_cursor(F.lit(cursor))
    return F.lit(cursor).cast("timestamp")


def epoch_seconds(ts: str | Column) -> Column:
    """Timestamp as fractional epoch seconds (microsecond precision)."""
    return F.unix_micros(_col(ts)) / F.lit(1_000_000.0)


def whole_epoch_seconds(ts: str | Column) -> Column:
    """Timestamp as whole epoch seconds, the fraction dropped."""
    return F.floor(F.unix_micros(_col(ts)) / F.lit(1_000_000)).cast("double")


def latency_ms(ingest: str | Column, produce: str | Column, exact: bool = False) -> Column:
    """(arrival - produce) in ms. The ingest job cuts arrival to whole seconds;
    ``exact=True`` keeps its microseconds."""
    arrival = epoch_seconds(ingest) if exact else whole_epoch_seconds(ingest)
    return (arrival - _col(produce)) * F.lit(1000.0)


def utc_day(ts: str | Column) -> Column:
    """UTC calendar day of a timestamp."""
    return F.date_from_unix_date(F.floor(F.unix_micros(_col(ts)) / F.lit(86_400_000_000)).cast("int"))


def utc_floor(ts: str | Column, seconds: int) -> Column:
    """Start of the ``seconds``-long slot holding ``ts``, aligned to the epoch."""
    slot = F.lit(seconds * 1_000_000)
    return F.timestamp_micros(F.floor(F.unix_micros(_col(ts)) / slot) * slot)


def seconds_between(start: str | Column, end: str | Column) -> Column:
    """end - start in seconds as a double."""
    return (F.unix_micros(_col(end)) - F.unix_micros(_col(start))) / F.lit(1_000_000.0)
