"""Date and timestamp helpers. All values are in UTC, the session time zone."""

from datetime import UTC, datetime, timedelta

from pyspark.sql import Column
from pyspark.sql import functions as F

MINUTE = 60
HOUR = 60 * MINUTE
DAY = 24 * HOUR
WEEK = 7 * DAY

EPOCH = datetime(1970, 1, 1, tzinfo=UTC)

# Timestamps are 64-bit microsecond counts, so they span this many seconds either side of the epoch.
MAX_EPOCH_SECONDS = 2**63 // 10**6

ISO_FORMAT = "yyyy-MM-dd'T'HH:mm:ss.SSSSSSxxx"

_ISO_TIMESTAMP_PATTERN = (
    r"^(?!0000)\d{4}-\d\d-\d\d[T ]\d\d:\d\d(:\d\d(\.\d+)?)?(Z|[+-]\d\d(:?\d\d)?)?\z"
)
_MISSING_SECONDS_PATTERN = r"^(.{16})(?!:)"


def as_utc(moment: datetime) -> datetime:
    """Convert a datetime to UTC. Naive datetimes are assumed to be in UTC already."""
    return moment.astimezone(UTC) if moment.tzinfo else moment.replace(tzinfo=UTC)


def epoch_seconds(moment: datetime) -> int:
    """Convert a datetime to whole seconds since the Unix epoch."""
    return (as_utc(moment) - EPOCH) // timedelta(seconds=1)


def instant(moment: datetime) -> Column:
    """Create a timestamp literal that is independent of the system time zone."""
    return F.lit(as_utc(moment))


def epoch_to_date(seconds: Column | str) -> Column:
    """Convert epoch seconds to a date."""
    return F.to_date(F.timestamp_seconds(seconds))


def time_bucket(seconds: Column | str, bucket_seconds: int) -> Column:
    """Return the index of the fixed-width time bucket that contains the given epoch seconds."""
    return F.floor(
        (F.col(seconds) if isinstance(seconds, str) else seconds) / bucket_seconds
    )


def elapsed_minutes(start: Column | str, end: Column | str) -> Column:
    """Return the minutes from `start` to `end`, truncated toward zero."""
    return F.timestamp_diff("MINUTE", start, end)


def format_iso_timestamp(moment: Column | str) -> Column:
    """Format a timestamp as ISO 8601, e.g. `2025-07-02T06:03:11.482100+00:00`."""
    return F.date_format(moment, ISO_FORMAT)


def format_compact_timestamp(moment: Column | str) -> Column:
    """Format a timestamp in ISO 8601 basic format, e.g. `20250702T060311Z`."""
    return F.date_format(moment, "yyyyMMdd'T'HHmmss'Z'")


def parse_iso(text: Column) -> Column:
    """Parse an ISO timestamp. Other strings give null, even those a cast accepts, such as `2025`."""
    with_seconds = F.regexp_replace(text, _MISSING_SECONDS_PATTERN, "$1:00")
    return F.when(
        text.rlike(_ISO_TIMESTAMP_PATTERN), with_seconds.try_cast("timestamp")
    )
