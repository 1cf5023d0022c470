"""Time conversions and epoch-aligned window bounds.

The unit of an epoch number is always an explicit choice: a long is never
cast to a timestamp without saying whether it holds seconds or milliseconds.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def _c(col: Column | str) -> Column:
    return F.col(col) if isinstance(col, str) else col


def epoch_millis_to_ts(col: Column | str) -> Column:
    """Epoch milliseconds (long) to a timestamp."""
    return F.timestamp_millis(_c(col))


def epoch_seconds_to_ts(col: Column | str) -> Column:
    """Epoch seconds (long) to a timestamp."""
    return F.timestamp_seconds(_c(col))


def to_epoch_millis(col: Column | str) -> Column:
    """Timestamp to epoch milliseconds."""
    return F.unix_millis(_c(col))


def window_bounds(ts: Column | str, size_seconds: int) -> tuple[Column, Column]:
    """Start and end of the epoch-aligned, half-open tumbling window of ``ts``.

    Equivalent to ``F.window(ts, f"{size} seconds")`` but as two plain
    columns, which also works on a long epoch value without a conversion.
    """
    micros = F.unix_micros(_c(ts))
    size = size_seconds * 1_000_000
    start = F.timestamp_micros(micros - F.pmod(micros, F.lit(size)))
    return start, start + F.make_dt_interval(secs=F.lit(size_seconds))
