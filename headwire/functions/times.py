"""Event-time expressions.

All results are computed from the instant itself, so they are UTC values no
matter which session time zone the caller runs with.
"""

from pyspark.sql import Column
from pyspark.sql import functions as F

MICROS_PER_HOUR = 3_600_000_000
MICROS_PER_DAY = 86_400_000_000

# The years 1 to 9999, in microseconds since 1970.
FIRST_MICROS, LAST_MICROS = -62_135_596_800_000_000, 253_402_300_799_999_999

# Epoch values at or above this magnitude are read as milliseconds.
EPOCH_MILLIS_FROM = 2e10

# ISO-8601 date-time: date, 'T', time with seconds and an optional fraction,
# then an optional zone (Z or +hh:mm / -hh:mm).  No zone means UTC.
ISO_DATETIME = r"^\d{4}-\d{2}-\d{2}T\d{2}:\d{2}:\d{2}(\.\d+)?(Z|[+-]\d{2}:\d{2})?\z"
ISO_HAS_ZONE = r"(Z|[+-]\d{2}:\d{2})\z"
# Text holding only a decimal number (epoch seconds or milliseconds).
DECIMAL_NUMBER = r"^[+-]?(\d+(\.\d*)?|\.\d+)\z"
# A JSON number as written, exponent allowed.
JSON_NUMBER = r"^-?(0|[1-9]\d*)(\.\d+)?([eE][+-]?\d+)?\z"


def iso_instant(text: Column) -> Column:
    """Instant named by an ISO-8601 date-time string, or NULL.

    The shape is checked first because a plain cast also accepts partial
    forms such as a bare year.  Impossible dates give NULL.
    """
    return F.when(text.rlike(ISO_DATETIME), zoned_instant(text))


def zoned_instant(date_time: Column) -> Column:
    """Instant of a text that has the ISO-8601 shape; UTC if it names no zone."""
    return F.when(date_time.rlike(ISO_HAS_ZONE), date_time).otherwise(F.concat(date_time, F.lit("Z"))).try_cast("timestamp")


def epoch_instant(number_text: Column) -> Column:
    """Instant for an epoch number given as text.

    Magnitudes below 2e10 are seconds, larger ones milliseconds; fractions
    are kept to the microsecond.  NULL outside the years 1 to 9999.
    """
    n = number_text.try_cast("decimal(30,9)")
    micros = F.when(F.abs(n) < F.lit(EPOCH_MILLIS_FROM), n * F.lit(1_000_000)).otherwise(n * F.lit(1_000))
    micros = micros.try_cast("bigint")
    return F.when(micros.between(FIRST_MICROS, LAST_MICROS), F.timestamp_micros(micros))


def parse_event_time(text: Column, *, numbers: Column | None = None) -> Column:
    """Event time from the text of a JSON member.

    ``text`` is a JSON string's value or a JSON number as written.  ISO-8601
    date-times become their instant; a decimal number (or, when ``numbers``
    is true for the row, any JSON number) is an epoch value; anything else is
    NULL.
    """
    is_number = text.rlike(DECIMAL_NUMBER)
    if numbers is not None:
        is_number = is_number | (numbers & text.rlike(JSON_NUMBER))
    # No text is both.  Most are date-times, and Spark then skips the tests for numbers.
    return (F.when(text.rlike(ISO_DATETIME), zoned_instant(text))
             .when(is_number, epoch_instant(text)))


def _units(ts: Column, micros: int) -> Column:
    """Whole units since the epoch, rounded down, in integer arithmetic."""
    at = F.unix_micros(ts)
    return F.call_function("div", at - F.pmod(at, F.lit(micros)), F.lit(micros))


def utc_date(ts: Column) -> Column:
    """Calendar date of an instant in UTC."""
    return F.date_from_unix_date(_units(ts, MICROS_PER_DAY).cast("int"))


def utc_hour(ts: Column) -> Column:
    """Hour of day, 0 to 23, of an instant in UTC."""
    return F.pmod(_units(ts, MICROS_PER_HOUR), F.lit(24)).cast("int")


def utc_hour_start(ts: Column) -> Column:
    """The instant truncated to the start of its UTC hour."""
    return F.timestamp_micros(_units(ts, MICROS_PER_HOUR) * F.lit(MICROS_PER_HOUR))


def utc_iso_text(ts: Column, session_time_zone: str) -> Column:
    """ISO-8601 UTC text with six fraction digits and a 'Z', e.g. 2024-01-01T10:00:00.000000Z.

    ``date_format`` renders in the session zone, so the instant is first
    shifted by that zone.
    """
    wall = ts if session_time_zone in ("UTC", "Etc/UTC", "Z", "+00:00") else F.to_utc_timestamp(ts, session_time_zone)
    return F.date_format(wall, "yyyy-MM-dd'T'HH:mm:ss.SSSSSS'Z'")
