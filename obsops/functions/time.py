"""Time conversions as Column expressions (no Python per row)."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# MJD of the Unix epoch 1970-01-01T00:00:00.
MJD_UNIX_EPOCH = 40587.0
SECONDS_PER_DAY = 86400.0


def utc_timestamp(text: Column) -> Column:
    """Parse ISO date-time text (``T`` or space separated) as a UTC instant.

    Appending ``Z`` pins the zone, so the result does not depend on the
    session time zone; unparseable text gives NULL.
    """
    return F.concat(F.trim(text), F.lit("Z")).try_cast("timestamp")


def mjd_from_timestamp(ts: Column) -> Column:
    """Fractional MJD of a timestamp: seconds since 1970 / 86400 + 40587."""
    return F.unix_micros(ts) / F.lit(1e6) / F.lit(SECONDS_PER_DAY) + F.lit(MJD_UNIX_EPOCH)


def mjd_from_text(text: Column) -> Column:
    """Fractional MJD of ISO date-time text read as UTC."""
    return mjd_from_timestamp(utc_timestamp(text))


def mjd_day(mjd: Column) -> Column:
    """The integer MJD (UTC day) holding an instant."""
    return F.floor(mjd).cast("int")
