"""Event-time and UTC date helpers. They use epoch arithmetic, so results do not depend on the session time zone."""

from pyspark.sql import Column
from pyspark.sql.functions import date_sub, expr, weekday, when

MINUTE_MS = 60_000
HOUR_MS = 60 * MINUTE_MS
DAY_MS = 24 * HOUR_MS

# The last millisecond of the year 9999. Later device timestamps are outside the supported date range.
MAX_VALID_EPOCH_MS = 253_402_300_799_999

# An event is on time if its event time is at most this far behind or ahead of its arrival time.
MAX_LATENESS_MS = 10 * MINUTE_MS
MAX_CLOCK_AHEAD_MS = MINUTE_MS


def is_valid_epoch_ms(epoch_ms_col: str = "time_ms") -> Column:
    """Check whether a device timestamp, in epoch milliseconds, is within the supported date range."""
    return expr(f"{epoch_ms_col} BETWEEN 0 AND {MAX_VALID_EPOCH_MS}")


def is_on_time(arrival_col: str) -> Column:
    """Check whether ``time_ms`` is close enough to the arrival timestamp to be safe for watermarking."""
    arrival_us = f"unix_micros({arrival_col})"
    return when(
        is_valid_epoch_ms(),
        expr(
            f"time_ms * 1000 - {arrival_us} BETWEEN -{MAX_LATENESS_MS * 1000} AND {MAX_CLOCK_AHEAD_MS * 1000}"
        ),
    ).otherwise(False)


def utc_date(ts_col: str) -> Column:
    """Return the UTC date of a timestamp column."""
    return expr(f"date_from_unix_date(int(floor(unix_seconds({ts_col}) / 86400)))")


def week_start(ts_col: str) -> Column:
    """Return the Monday that starts the timestamp's UTC week."""
    date = utc_date(ts_col)
    return date_sub(date, weekday(date))


def floor_time(ts_col: str, interval_ms: int) -> Column:
    """Round a timestamp column down to the start of its epoch-aligned interval."""
    return expr(
        f"timestamp_millis(unix_millis({ts_col}) - pmod(unix_millis({ts_col}), {interval_ms}))"
    )


def millis_between(start_col: str, end_col: str) -> Column:
    """Return the elapsed time between two timestamp columns in whole milliseconds."""
    return expr(f"(unix_micros({end_col}) - unix_micros({start_col})) DIV 1000")
