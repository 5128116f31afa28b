"""UTC date and time helpers that are independent of the session time zone."""

from datetime import UTC, date, datetime, time, timedelta

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    date_from_unix_date,
    floor,
    format_string,
    lit,
    month,
    pmod,
    unix_micros,
    when,
    year,
)

from pitchledger.functions.quoting import quote_literal

SECOND = timedelta(seconds=1)
MINUTE = timedelta(minutes=1)
HOUR = timedelta(hours=1)
DAY = timedelta(days=1)


def to_micros(duration: timedelta) -> int:
    """Convert ``duration`` to microseconds."""
    return duration // timedelta(microseconds=1)


def utc_midnight(day: date) -> datetime:
    """Return midnight UTC at the start of ``day``."""
    return datetime.combine(day, time.min, UTC)


def period_number(instant: Column | str, period: timedelta) -> Column:
    """Return the number of whole periods between the Unix epoch and ``instant``."""
    return floor(unix_micros(instant) / to_micros(period))


def utc_date(instant: Column | str) -> Column:
    """Return the UTC calendar date of ``instant``."""
    return date_from_unix_date(period_number(instant, DAY).cast("int"))


def micros_between(start: Column | str, end: Column | str) -> Column:
    """Return the microseconds from ``start`` to ``end``, negative if ``end`` is earlier."""
    return unix_micros(end) - unix_micros(start)


def elapsed_units(start: Column | str, end: Column | str, unit: timedelta) -> Column:
    """Return the whole units from ``start`` to ``end``, rounded toward negative infinity."""
    return floor(micros_between(start, end) / to_micros(unit))


def format_snapshot_timestamp(instant: Column | str) -> Column:
    """The stamp of a snapshot name, such as ``20241001T050709Z``."""
    day = utc_date(instant)
    hour, minute, second = (
        pmod(period_number(instant, unit), lit(modulus))
        for unit, modulus in ((HOUR, 24), (MINUTE, 60), (SECOND, 60))
    )
    parts = (year(day), month(day), F.day(day), hour, minute, second)
    return when(day.isNotNull(), format_string("%04d%02d%02dT%02d%02d%02dZ", *parts))


def parse_stamp(stamp: str) -> str:
    """Build SQL to parse the expression ``stamp`` as a snapshot timestamp; null if invalid."""
    pattern = quote_literal(r"^(\d{4})(\d\d)(\d\d)T(\d\d)(\d\d)(\d\d)Z\z")
    iso_sql = f"regexp_replace({stamp}, {pattern}, '$1-$2-$3T$4:$5:$6Z')"
    return f"if({stamp} rlike {pattern}, try_cast({iso_sql} as timestamp), null)"
