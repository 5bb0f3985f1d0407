"""Event-time parsing and calendar helpers.

Event times arrive as text: ``yyyy-MM-ddTHH:mm:ss`` followed directly by a zone, which is one of

- ``Z``, or ``UTC`` or ``GMT`` alone or before an offset;
- an offset ``+HH:MM`` or ``-HH:MM``;
- a region id such as ``America/New_York``;
- an English short name such as ``EDT`` or ``CET``. It stands for its region, with that region's
  offset on that date, so ``EST`` and ``EDT`` both mean -05:00 in winter and -04:00 in summer.

A local time that a clock change skips moves forward by the skipped hour; one that occurs twice is
the first occurrence. Any other text (fractional seconds, no zone, an offset without colon, a
space for ``T``, epoch digits, impossible dates, lower-case zones, surrounding spaces) gives NULL.

Every helper is independent of ``spark.sql.session.timeZone``.
"""

from pyspark.sql import Column
from pyspark.sql import functions as F

# Every digit of a text mapped to 0, so a shape check is one translate and one compare.
_DIGITS, _ZEROS = "0123456789", "0000000000"
_LOCAL_SHAPE = "0000-00-00T00:00:00"
# Zones that Spark's cast reads: a stated offset, or a region id. Short names other than those of UTC need a pattern.
_STATED_ZONE = r"^(?:(?:Z|UTC|GMT|(?:UTC|GMT)?[+-][0-9]{2}:[0-9]{2})|[A-Z][\w~/.+-]*[a-z][\w~/.+-]*)\z"
_SHORT_NAME = r"^(?!(?:UTC|GMT)\z)[A-Z][A-Z0-9]+\z"


def _col(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def event_time(text) -> Column:
    """Parse event-time text into a TIMESTAMP instant; NULL when unreadable.

    Spark's cast reads texts that state an offset or a region, once their shape is known to be allowed. It
    is one short call: Java leaves very long generated methods uncompiled, and these run many times slower.
    """
    text = _col(text)
    zone = F.substring(text, 20, 1 << 16)
    is_local = F.translate(F.substring(text, 1, 19), _DIGITS, _ZEROS) == _LOCAL_SHAPE
    return F.when(is_local & zone.rlike(_SHORT_NAME), F.try_to_timestamp(text, F.lit("yyyy-MM-dd'T'HH:mm:ssz"))).when(
        is_local & zone.rlike(_STATED_ZONE), text.try_cast("timestamp"))


def epoch_seconds(ts) -> Column:
    """Whole seconds since 1970-01-01T00:00:00Z of a TIMESTAMP."""
    return F.unix_seconds(_col(ts))


def utc_date(ts) -> Column:
    """The UTC calendar date of a TIMESTAMP, whatever the session zone."""
    return F.date_from_unix_date(F.floor(F.unix_seconds(_col(ts)) / 86400).cast("int"))


def tick_start(ts, seconds: int = 10) -> Column:
    """Start of the ``seconds``-long tick holding ``ts``, aligned to the epoch."""
    return F.timestamp_seconds(F.floor(F.unix_micros(_col(ts)) / (seconds * 1_000_000)) * seconds)


def hours_half_up(total_seconds, count) -> Column:
    """``total / count / 3600`` rounded half up to 2 decimals, NULL if count is 0.

    Computed in exact integer arithmetic, ``(total + 18n) div 36n / 100``, so the
    rounding never depends on how a double happens to represent the quotient.
    Durations are never negative, so integer division is floor division.
    """
    total = _col(total_seconds).cast("long")
    n = _col(count).cast("long")
    scaled = total + n * 18
    whole = (scaled - scaled % (n * 36)) / (n * 36)
    return F.when(n > 0, whole / 100.0)
