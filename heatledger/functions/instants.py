"""Timestamp and date expressions that are independent of the session time zone."""

from pyspark.sql import Column
from pyspark.sql import functions as F

from heatledger.functions.numbers import floor_divide

MINUTE_US = 60_000_000
HOUR_US = 60 * MINUTE_US
DAY_US = 24 * HOUR_US

RFC_3339 = (
    r"\A((?!0000)\d{4}-\d\d-\d\d[Tt ](?:[01]\d|2[0-3]):[0-5]\d:[0-5]\d(?:\.\d+)?)"
    r"(?:[Zz]|[+-](?:[01]\d|2[0-3]):[0-5]\d)\z"
)


def time_bucket(instant: Column | str, width_us: Column | int) -> Column:
    """Return the index of the timestamp's fixed-width bucket, counted from the epoch."""
    return floor_divide(F.unix_micros(instant), width_us)


def in_time_buckets(instant: str, buckets: list[int], width_us: int) -> Column:
    """Check whether the timestamp falls in one of ``buckets``, which must be sorted ascending.

    Uses range predicates so that scans can apply data skipping.
    """
    if not buckets:
        return F.lit(False)
    if buckets[-1] - buckets[0] >= len(buckets):
        mid = len(buckets) // 2
        return in_time_buckets(instant, buckets[:mid], width_us) | in_time_buckets(
            instant, buckets[mid:], width_us
        )
    start, end = (
        F.timestamp_micros(F.lit(bucket * width_us))
        for bucket in (buckets[0], buckets[-1] + 1)
    )
    return (F.col(instant) >= start) & (F.col(instant) < end)


def micros_between(start: Column | str, end: Column | str) -> Column:
    """Return the elapsed microseconds, negative if ``end`` precedes ``start``."""
    return F.unix_micros(end) - F.unix_micros(start)


def cycle_phase_index(num_phases: int) -> Column:
    """Return the reading's phase index within a closed cycle split into equal-length phases.

    A reading at the cycle's end belongs to the last phase.
    """
    elapsed_us = micros_between("inicio", "fecha_hora")
    duration_us = micros_between("inicio", "fin")
    return F.least(
        F.call_function("div", elapsed_us * num_phases, duration_us),
        F.lit(num_phases - 1),
    ).cast("int")


def utc_day(instant: Column | str) -> Column:
    """Return the timestamp's date in UTC."""
    return F.date_from_unix_date(time_bucket(instant, DAY_US).cast("int"))


def month_start(instant: Column | str, zone: str = "UTC") -> Column:
    """Return the first day of the month in ``zone`` (a ``[+-]hh:mm`` offset or a region name)."""
    if zone[0] in "+-":
        instant = F.timestamp_micros(F.unix_micros(instant) + _offset_us(F.lit(zone)))
    elif zone != "UTC":
        instant = F.from_utc_timestamp(instant, zone)
    return F.trunc(utc_day(instant), "month")


def format_month(month: Column | str) -> Column:
    """Format a date as ``YYYY-MM``."""
    return F.substring(month, 1, 7)


def parse_rfc3339(text: Column) -> Column:
    """Parse an RFC 3339 string into a timestamp, returning null for any other input.

    Spark's parser accepts many non-RFC 3339 formats but rejects lowercase letters and offsets
    beyond 18 hours. In those cases, the local time is parsed as UTC and shifted by the offset.
    """
    wall_clock = F.concat(F.upper(F.regexp_extract(text, RFC_3339, 1)), F.lit("Z"))
    utc_us = F.unix_micros(wall_clock.try_cast("timestamp")) - _offset_us(
        extract_zone_offset(text)
    )
    parsed = F.coalesce(text.try_cast("timestamp"), F.timestamp_micros(utc_us))
    return F.when(text.rlike(RFC_3339), parsed)


def extract_zone_offset(text: Column) -> Column:
    """Extract the zone offset (``Z`` or ``[+-]hh:mm``) from an RFC 3339 string."""
    return F.when(F.substring(text, -3, 1) == ":", F.substring(text, -6, 6)).otherwise(
        "Z"
    )


def offset_minutes(zone: Column) -> Column:
    """Convert an offset from ``extract_zone_offset`` to minutes ahead of UTC."""
    hours, minutes = (F.substring(zone, start, 2).try_cast("int") for start in (2, 5))
    sign = F.when(zone.startswith("-"), -1).otherwise(1)
    return F.when(zone.startswith("Z"), 0).otherwise(sign * (hours * 60 + minutes))


def format_rfc3339(instant: Column, zone: Column) -> Column:
    """Format a timestamp as RFC 3339, using an offset from ``extract_zone_offset``.

    A zero offset is written as ``Z``. Fractional seconds have six digits, or are omitted if zero.
    """
    local_us = F.unix_micros(instant) + _offset_us(zone)
    wall_clock = F.timestamp_add(
        "MICROSECOND", local_us, F.expr("TIMESTAMP_NTZ '1970-01-01'")
    )
    fraction_us = F.pmod(F.unix_micros(instant), F.lit(1_000_000))
    fraction_text = F.concat(F.lit("."), F.lpad(fraction_us.cast("string"), 6, "0"))
    return F.concat(
        F.replace(
            F.substring(wall_clock.cast("string"), 1, 19), F.lit(" "), F.lit("T")
        ),
        F.when(fraction_us > 0, fraction_text).otherwise(""),
        F.when(zone.endswith("00:00"), "Z").otherwise(zone),
    )


def _offset_us(zone: Column) -> Column:
    return offset_minutes(zone).cast("bigint") * MINUTE_US
