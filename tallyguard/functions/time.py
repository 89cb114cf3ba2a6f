"""Epoch arithmetic on timestamps.

Everything here works on microseconds since the epoch, so results do not
depend on the session time zone.
"""

from pyspark.sql import Column
from pyspark.sql import functions as F

US_PER_SECOND = 1_000_000
US_PER_HOUR = 3_600 * US_PER_SECOND
US_PER_DAY = 86_400 * US_PER_SECOND
# Epoch seconds of the first and last second that ISO-8601 text can name.
YEARS_1_TO_9999 = (-62_135_596_800, 253_402_300_799)


def micros(ts) -> Column:
    return F.unix_micros(F.col(ts) if isinstance(ts, str) else ts)


def floor_to(us: Column, size_us: int) -> Column:
    """Largest multiple of ``size_us`` at or below ``us`` (epoch aligned)."""
    return us - F.pmod(us, F.lit(size_us))


def window_start(ts, size_us: int) -> Column:
    """Start of the half-open, epoch-aligned tumbling window holding ``ts``."""
    return F.timestamp_micros(floor_to(micros(ts), size_us))


def utc_date(ts) -> Column:
    """UTC calendar date of ``ts``."""
    return F.date_from_unix_date(F.floor(micros(ts) / F.lit(US_PER_DAY)).cast("int"))


def utc_hour(ts) -> Column:
    """``ts`` truncated to the UTC hour."""
    return F.timestamp_micros(floor_to(micros(ts), US_PER_HOUR))


def seconds_to_timestamp(seconds: Column) -> Column:
    """Epoch seconds (a decimal) to a timestamp, truncated to the microsecond; null outside the years 1 to 9999."""
    known = seconds.between(*YEARS_1_TO_9999)
    return F.when(known, F.timestamp_micros(F.floor(F.when(known, seconds) * F.lit(US_PER_SECOND)).try_cast("long")))


def iso_instant(ts) -> Column:
    """ISO-8601 UTC text ending in ``Z``.

    Seconds are always shown; a fraction only when nonzero, as milliseconds
    or microseconds (2026-03-02T10:10:00Z, 2026-03-02T10:10:00.250Z).
    """
    us = micros(ts)
    day_us = F.pmod(us, F.lit(US_PER_DAY))
    date = F.date_format(F.date_from_unix_date(F.floor(us / F.lit(US_PER_DAY)).cast("int")), "yyyy-MM-dd")

    def two(c):
        return F.lpad(c.cast("string"), 2, "0")

    hh = two(F.floor(day_us / F.lit(US_PER_HOUR)))
    mm = two(F.floor(F.pmod(day_us, F.lit(US_PER_HOUR)) / F.lit(60 * US_PER_SECOND)))
    ss = two(F.floor(F.pmod(day_us, F.lit(60 * US_PER_SECOND)) / F.lit(US_PER_SECOND)))
    frac_us = F.pmod(us, F.lit(US_PER_SECOND))
    frac = (
        F.when(frac_us == 0, F.lit(""))
        .when(F.pmod(frac_us, F.lit(1000)) == 0, F.concat(F.lit("."), F.lpad((frac_us / 1000).cast("long").cast("string"), 3, "0")))
        .otherwise(F.concat(F.lit("."), F.lpad(frac_us.cast("string"), 6, "0")))
    )
    return F.when(
        us.isNotNull(),
        F.concat(date, F.lit("T"), hh, F.lit(":"), mm, F.lit(":"), ss, frac, F.lit("Z")),
    )
