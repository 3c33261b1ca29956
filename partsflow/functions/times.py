"""Text timestamps of the store.

Request and ledger times are stored as text in the store's local wall
clock (UTC+05:30).  Accepted shapes: ``YYYY-MM-DD``, a blank or ``T``,
``HH:MM``, an optional ``:SS`` with an optional fraction, and an optional
``+05:30`` suffix, which is dropped because the text already is local time.
Anything else (the word ``None`` included) is NULL.

Everything here works on zone-free TIMESTAMP_NTZ values; instants are made
with the explicit +05:30 offset, so no result depends on the session's or
the machine's time zone.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from partsflow.functions.text import trim_ws

# Shape of an accepted time text, after surrounding blanks are removed.
TIME_TEXT_PATTERN = (
    r"^[0-9]{4}-[0-9]{2}-[0-9]{2}[ T][0-9]{2}:[0-9]{2}(:[0-9]{2}(\.[0-9]+)?)?(\+05:30)?$"
)

# Offset of the store's wall clock from UTC.
LOCAL_OFFSET = "+05:30"


def _col(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def parse_local_time(col) -> Column:
    """Text time to TIMESTAMP_NTZ (local wall clock), NULL when malformed."""
    text = trim_ws(col)
    body = F.regexp_replace(text, r"\+05:30$", "")
    return F.when(text.rlike(TIME_TEXT_PATTERN), body.try_cast("timestamp_ntz"))


def report_day(ts) -> Column:
    """Calendar date of a local time shifted back to UTC (time minus 5 h 30 min)."""
    return F.to_date(_col(ts) - F.expr("INTERVAL '05:30' HOUR TO MINUTE"))


def seconds_text(ts) -> Column:
    """A timestamp as 'YYYY-MM-DD HH:MM:SS' (fraction dropped)."""
    return F.date_format(_col(ts), "yyyy-MM-dd HH:mm:ss")


def wall_clock_instant(ts) -> Column:
    """The instant (TIMESTAMP) of a local wall-clock TIMESTAMP_NTZ.

    The wall clock is written out with the store's offset and parsed back,
    so the instant does not depend on the session time zone.
    """
    text = F.concat(F.date_format(_col(ts), "yyyy-MM-dd HH:mm:ss.SSSSSS"), F.lit(LOCAL_OFFSET))
    return F.to_timestamp(text, "yyyy-MM-dd HH:mm:ss.SSSSSSXXX")


def epoch_seconds(ts) -> Column:
    """Whole seconds since 1970-01-01 00:00 UTC of a local wall-clock time."""
    return F.unix_seconds(wall_clock_instant(ts))


def text_on_or_after(col: str, day) -> Column:
    """A superset of ``parse_local_time(col) >= day 00:00`` on the raw text,
    simple enough to reach the Parquet scan as a pushed filter.

    A parseable text starts with its date, so it compares as a string
    against the day; texts with leading blanks sort before '0' and are kept
    for the exact test that follows.
    """
    c = F.col(col)
    return (c >= F.lit(day.isoformat())) | (c < F.lit("0"))


def text_before(col: str, day) -> Column:
    """A pushable superset of ``parse_local_time(col) < day 00:00``."""
    return F.col(col) < F.lit(day.isoformat())


def wall_clock(value) -> Column:
    """A TIMESTAMP_NTZ literal for a naive datetime (or date), built from
    its text so neither the machine's nor the session's time zone shifts it."""
    return F.lit(value.isoformat(sep=" ") if hasattr(value, "hour") else f"{value.isoformat()} 00:00:00") \
        .cast("timestamp_ntz")
