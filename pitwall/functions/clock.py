"""Arithmetic and formatting for TIMESTAMP_NTZ values and millisecond durations.

`unix_millis`, `timestampdiff` and `date_format` convert a TIMESTAMP_NTZ through the session time
zone, which shifts values that fall in a daylight-saving gap. These helpers avoid that conversion.
Arguments are column names or SQL expressions; the `_sql` variants return strings for use in SQL
function bodies.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

MS_PER_DAY = 86_400_000


def _since_epoch_sql(timestamp: str) -> str:
    return f"{timestamp} - TIMESTAMP_NTZ '1970-01-01 00:00:00'"


def time_bucket_sql(timestamp: str, seconds: int) -> str:
    """Return SQL for the index of a time bucket of width `seconds`. The index is non-decreasing in time."""
    return f"(CAST({_since_epoch_sql(timestamp)} AS BIGINT) DIV {seconds})"


def millis_between_sql(end: str, start: str) -> str:
    def to_epoch_millis(timestamp: str) -> str:
        return f"CAST(floor(CAST({_since_epoch_sql(timestamp)} AS DECIMAL(18, 6)) * 1000) AS BIGINT)"

    return f"({to_epoch_millis(end)} - {to_epoch_millis(start)})"


def millis_between(end: str, start: str) -> Column:
    """Return the signed difference `end - start` in milliseconds, flooring each timestamp first."""
    return F.expr(millis_between_sql(end, start))


def format_duration_sql(millis: str) -> str:
    ticks = f"((3 * pmod({millis}, {MS_PER_DAY}) + 5) DIV 10)"
    rounded_ms = f"((10 * {ticks} + 1) DIV 3)"

    def format_part(unit_ms: int, modulus: int, width: int) -> str:
        return f"lpad(CAST({rounded_ms} DIV {unit_ms} % {modulus} AS STRING), {width}, '0')"

    hours = format_part(3_600_000, 24, 2)
    minutes = format_part(60_000, 60, 2)
    seconds = format_part(1000, 60, 2)
    return f"concat({hours}, ':', {minutes}, ':', {seconds}, '.', {format_part(1, 1000, 3)})"


def clock_reading(millis: str) -> Column:
    """Format a duration as `HH:mm:ss.SSS`, rounded to 1/300 of a second.

    The last digit is therefore 0, 3 or 7. Negative durations and those of 24 hours or more wrap around.
    """
    return F.expr(format_duration_sql(millis))


def format_timestamp(timestamp: str) -> Column:
    """Format a timestamp like `Mar  5 2024  9:07AM`, with a space-padded day and hour."""
    return F.expr(f"""format_string('%s %2d %04d %2d:%02d%s',
            monthname({timestamp}), day({timestamp}), year({timestamp}),
            (hour({timestamp}) + 11) % 12 + 1, minute({timestamp}),
            if(hour({timestamp}) < 12, 'AM', 'PM'))""")


def truncate_to_day(timestamp: str) -> Column:
    return F.expr(f"CAST({timestamp} AS DATE)")


def truncate_to_month(timestamp: str) -> Column:
    """Return the first day of the timestamp's month."""
    return F.expr(f"trunc(CAST({timestamp} AS DATE), 'MONTH')")
