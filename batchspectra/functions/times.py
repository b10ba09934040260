"""UTC timestamp arithmetic, independent of the system clock and the session time zone.

``ts`` arguments accept a timestamp column name or a SQL expression.
"""

from datetime import UTC, datetime, timedelta

from pyspark.sql import Column
from pyspark.sql import functions as F

from batchspectra.functions.scalars import as_column

SECOND = timedelta(seconds=1)

# The plant's sampling period, job schedule interval and per-job lookback windows.
SAMPLE_PERIOD = timedelta(milliseconds=60)
CYCLE = timedelta(minutes=5)
LOAD_LOOKBACK = timedelta(minutes=7)
SCORE_LOOKBACK = timedelta(minutes=5)
BACKFILL_LOOKBACK = timedelta(days=2)

_EPOCH = datetime(1970, 1, 1, tzinfo=UTC)


def to_micros(duration: timedelta) -> int:
    """Convert a duration to whole microseconds."""
    return duration // timedelta(microseconds=1)


def from_micros(micros: int) -> datetime:
    """Convert microseconds since the Unix epoch to a UTC datetime."""
    return _EPOCH + timedelta(microseconds=micros)


def as_utc(dt: datetime) -> datetime:
    """Convert a datetime to UTC. Naive datetimes are assumed to be UTC already."""
    return dt.astimezone(UTC) if dt.tzinfo else dt.replace(tzinfo=UTC)


def utc_date(ts: str) -> Column:
    """Return the UTC calendar date of a timestamp column."""
    return F.expr(f"date_from_unix_date(int(floor(unix_seconds({ts}) / 86400)))")


def floor_to(ts: str, step: timedelta) -> Column:
    """Round a timestamp column down to a multiple of ``step``."""
    return F.expr(
        f"timestamp_micros(unix_micros({ts}) - pmod(unix_micros({ts}), {to_micros(step)}))"
    )


def ceil_to(ts: str, step: timedelta) -> Column:
    """Round a timestamp column up to a multiple of ``step``."""
    return F.expr(
        f"timestamp_micros(unix_micros({ts}) + pmod(-unix_micros({ts}), {to_micros(step)}))"
    )


def earlier_by(ts: str, duration: timedelta) -> Column:
    """Subtract ``duration`` from a timestamp column. A day is always 24 hours."""
    return F.expr(f"timestamp_micros(unix_micros({ts}) - {to_micros(duration)})")


def within(value: Column | str, low: object | None, high: object | None) -> Column:
    """Build ``low <= value <= high`` with literals for predicate pushdown. None means unbounded."""
    condition = F.lit(True)
    if low is not None:
        condition &= as_column(value) >= F.lit(low)
    if high is not None:
        condition &= as_column(value) <= F.lit(high)
    return condition


def date_within(date: str, since: datetime | None, until: datetime | None) -> bool:
    """Check if an ISO date is within the bounds' UTC dates, inclusive. None means unbounded."""
    start_date, end_date = (
        str(as_utc(bound).date()) if bound else date for bound in (since, until)
    )
    return start_date <= date <= end_date


def fixed_rate_timestamp(
    sample_id: Column | str,
    anchor_id: int,
    anchor_time: datetime,
    step: timedelta = SAMPLE_PERIOD,
) -> Column:
    """Compute a sample's timestamp in a fixed-rate series with ``anchor_id`` at ``anchor_time``."""
    anchor_micros = to_micros(as_utc(anchor_time) - _EPOCH)
    return F.timestamp_micros(
        (as_column(sample_id) - anchor_id) * to_micros(step) + anchor_micros
    )
