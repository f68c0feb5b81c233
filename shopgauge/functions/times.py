"""Expressions for epoch seconds, local dates and delays, independent of the session time zone."""

from shopgauge.functions.sql import literal, value_if
from shopgauge.rules import DAY

_TIMESTAMP_PATTERN = r"^\d{4}-\d\d-\d\d \d\d:\d\d:\d\d"
_TIMESTAMP_LENGTH = len("yyyy-MM-dd HH:mm:ss")


def to_local_date(seconds: str, zone: str) -> str:
    """Convert epoch seconds to a date in `zone`."""
    if zone != "UTC":
        seconds = f"unix_seconds(from_utc_timestamp(timestamp_seconds({seconds}), {literal(zone)}))"
    return f"date_from_unix_date(CAST(floor(({seconds}) / {DAY}) AS INT))"


def day_id(day: str, zone: str) -> str:
    """Return a date's report row key: its midnight in `zone`, as epoch seconds."""
    parts = f"year({day}), month({day}), day({day}), 0, 0, 0"
    return f"unix_seconds(make_timestamp_ltz({parts}, {literal(zone)}))"


def format_epoch(seconds: str, zone: str) -> str:
    """Format epoch seconds as `yyyy-MM-dd HH:mm:ss` in `zone`."""
    utc = f"timestampadd(SECOND, {seconds}, TIMESTAMP_NTZ '1970-01-01 00:00:00')"
    return f"CAST(convert_timezone('UTC', {literal(zone)}, {utc}) AS STRING)"


def parse_epoch(text: str, zone: str) -> str:
    """Parse a leading `yyyy-MM-dd HH:mm:ss` in `zone` as epoch seconds; null if invalid."""
    with_zone = f"concat(substr({text}, 1, {_TIMESTAMP_LENGTH}), {literal(' ' + zone)})"
    return value_if(
        f"{text} RLIKE {literal(_TIMESTAMP_PATTERN)}",
        f"unix_seconds(try_cast({with_zone} AS TIMESTAMP_LTZ))",
    )


def delay(start: str, end: str) -> str:
    """Return the seconds from `start` to `end`; null unless `end` is later."""
    return value_if(f"{end} > {start}", f"{end} - {start}")


def elapsed_days(start: str, end: str) -> str:
    """Return the fractional days from `start` to `end`; null unless `end` is later."""
    return f"({delay(start, end)} / {DAY})"


def within_deadline(start: str, end: str, max_seconds: int) -> str:
    """Check whether `end` is after `start` by at most `max_seconds`."""
    return f"({end} > {start} AND {end} - {start} <= {max_seconds})"
