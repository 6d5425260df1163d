"""UTC time handling independent of the session time zone."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def utc_date(ts: Column | str) -> Column:
    """Calendar date of a timestamp in UTC, whatever the session time zone is."""
    wall_clock = _col(ts).cast("timestamp_ntz")
    return F.to_date(F.convert_timezone(F.current_timezone(), F.lit("UTC"), wall_clock))


def parse_utc_timestamp(text: Column | str) -> Column:
    """Parse ``yyyy-MM-dd HH:mm:ss`` (space or ``T`` separator) meant as UTC.

    The offset is appended before parsing, so the instant does not depend on the
    session time zone. Unparseable text gives NULL.
    """
    normalized = F.regexp_replace(F.trim(_col(text)), "T", " ")
    return F.try_to_timestamp(F.concat(normalized, F.lit(" +0000")),
                              F.lit("yyyy-MM-dd HH:mm:ss Z"))


def utc_hour(ts: Column | str) -> Column:
    """Hour of day (0-23) of a timestamp in UTC."""
    seconds = F.unix_seconds(_col(ts))
    return F.floor(F.pmod(seconds, F.lit(86_400)) / 3_600).cast("int")


def seconds_between(later: Column | str, earlier: Column | str) -> Column:
    """Whole seconds from ``earlier`` to ``later``, rounded down."""
    micros = F.unix_micros(_col(later)) - F.unix_micros(_col(earlier))
    return F.floor(micros / F.lit(1_000_000)).cast("bigint")
