"""Date and time expressions that are independent of the session time zone.

The log stores UTC instants as epoch milliseconds; submissions and posts store the platform's local time as
`timestamp_ntz`. `date_trunc`, `date_format` and `timestampdiff` convert `timestamp_ntz` values through the session
time zone and shift those that fall in a daylight-saving gap, so this module avoids them.
"""

import re
from datetime import date, datetime

from pyspark.sql import Column
from pyspark.sql import functions as F

from coursemill.functions.numbers import floor_div

PLATFORM_ZONE = "+08:00"
DAY_MS = 86_400_000


def date_to_epoch_ms(text: str) -> int:
    """Convert a date such as '2021-1-1' or '2021-01-01' to epoch ms at midnight UTC. Raise ValueError on other input."""
    if not re.fullmatch(r"[0-9]{4}-[0-9]{1,2}-[0-9]{1,2}", text):
        raise ValueError(f"{text!r} is not a year-month-day date")
    return (datetime.strptime(text, "%Y-%m-%d").date() - date(1970, 1, 1)).days * DAY_MS


def _epoch() -> Column:
    return F.expr("TIMESTAMP_NTZ '1970-01-01 00:00:00'")


def _to_local_ms(epoch_ms: Column, zone: str) -> Column:
    return F.unix_millis(F.from_utc_timestamp(F.timestamp_millis(epoch_ms), zone))


def seconds_to_timestamp_ntz(seconds: Column) -> Column:
    """Convert whole `seconds` since 1970-01-01 00:00 to a `timestamp_ntz`."""
    return _epoch() + seconds.cast("interval second")


def timestamp_ntz_to_epoch_ms(local_ts: Column, zone: str = PLATFORM_ZONE) -> Column:
    """Convert a local timestamp in `zone` to epoch milliseconds, rounding down."""
    micros = ((local_ts - _epoch()).cast("decimal(20,6)") * 1_000_000).cast("long")
    return F.unix_millis(F.to_utc_timestamp(F.timestamp_micros(micros), zone))


def truncate_to_seconds(local_ts: Column) -> Column:
    """Drop the fractional seconds of a `timestamp_ntz`."""
    return local_ts - F.make_dt_interval(secs=F.extract(F.lit("SECOND"), local_ts) % 1)


def local_date(epoch_ms: Column, zone: str = PLATFORM_ZONE) -> Column:
    """Convert epoch milliseconds to the calendar date in `zone`."""
    return F.date_from_unix_date(
        floor_div(_to_local_ms(epoch_ms, zone), DAY_MS).cast("int")
    )


def format_local_iso(epoch_ms: Column, zone: str = PLATFORM_ZONE) -> Column:
    """An instant as text like '2021-03-30T23:30:19' in `zone`; the fraction is dropped, never rounded."""
    local_ts = seconds_to_timestamp_ntz(floor_div(_to_local_ms(epoch_ms, zone), 1000))
    return F.replace(local_ts.cast("string"), F.lit(" "), F.lit("T"))


def week_start(day: Column) -> Column:
    """Return the Monday of the week containing a date or `timestamp_ntz`."""
    return F.trunc(day.cast("date"), "week")


def iso_week(day: Column) -> list[Column]:
    """Return the ISO 8601 `iso_year` and `iso_week` columns for a date or `timestamp_ntz`."""
    day = day.cast("date")
    return [
        F.extract(F.lit("YEAROFWEEK"), day).alias("iso_year"),
        F.weekofyear(day).alias("iso_week"),
    ]
