"""UTC calendar values from Unix milliseconds, computed arithmetically to be independent of the session time zone."""

from pyspark.sql import Column
from pyspark.sql.functions import (
    col,
    concat,
    date_from_unix_date,
    floor,
    lit,
    lpad,
    pmod,
    replace,
    timestamp_add,
    timestamp_millis,
)

SECOND_MS = 1000
MINUTE_MS = 60 * SECOND_MS
HOUR_MS = 60 * MINUTE_MS
DAY_MS = 24 * HOUR_MS


def _to_millis_column(ms: Column | str) -> Column:
    return col(ms) if isinstance(ms, str) else ms


def period(length_ms: int, ms: Column | str = "timestamp_ms") -> Column:
    """Return the index of the ``length_ms`` period containing the timestamp, counted from the Unix epoch."""
    return floor(_to_millis_column(ms) / length_ms)


def period_start(length_ms: int, ms: Column | str = "timestamp_ms") -> Column:
    """Return the start of the ``length_ms`` period containing ``ms``, as a timestamp."""
    return timestamp_millis(period(length_ms, ms) * length_ms)


def day(ms: Column | str = "timestamp_ms") -> Column:
    """Return the UTC date."""
    return date_from_unix_date(period(DAY_MS, ms).cast("int"))


def hour_of_day(ms: Column | str = "timestamp_ms") -> Column:
    """Return the UTC hour, from 0 to 23."""
    return pmod(period(HOUR_MS, ms), lit(24))


def format_iso_timestamp(ms: Column | str = "timestamp_ms") -> Column:
    """Format the timestamp as ISO 8601, e.g. ``2020-01-31T23:59:59.000Z``."""
    timestamp_ntz = timestamp_add(
        "SECOND", period(SECOND_MS, ms), lit("1970-01-01").cast("timestamp_ntz")
    )
    millis_str = lpad(
        pmod(_to_millis_column(ms), lit(SECOND_MS)).cast("string"), 3, "0"
    )
    datetime_str = replace(timestamp_ntz.cast("string"), lit(" "), lit("T"))
    return concat(datetime_str, lit("."), millis_str, lit("Z"))
