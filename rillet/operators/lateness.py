"""Lateness of rows against an event-time watermark, in batch form.

A watermark that trails the largest event time seen so far by ``delay``
makes a tumbling window fire once it passes the window's end. Replaying a
recorded feed in arrival order, a row is late when the largest event time of
all *earlier* rows minus the delay has reached its window's end; such a row
would be dropped by a stream. A row behind the watermark still counts while
its window is open.

The largest-earlier-event-time is a global running maximum in arrival order.
It is computed with :func:`rillet.operators.scan.keyed_scan` without keys, so
the input is cut into arrival-time chunks and no task holds the whole feed;
only the per-chunk maxima are folded, and those are folded once more per
hour of chunks (``carry_factor``), so one place folds one row per hour of
feed rather than one per second.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from rillet.operators.scan import Running, keyed_scan, time_chunk


def label_late(df: DataFrame, event_ms: str, arrival_order: Sequence[Column | str],
               arrival_ts: str, window_ms: int, delay_ms: int,
               chunk_seconds: float = 1.0, carry_factor: int | None = 3600,
               **split) -> DataFrame:
    """Add ``window_start`` (timestamp) and ``is_late`` (boolean) to each row.

    ``event_ms`` is the event time in epoch milliseconds; rows where it is
    null get null for both columns and do not move the watermark.
    """
    scanned = keyed_scan(df, [], arrival_order,
                         [Running("__max_before", "max", F.col(event_ms), inclusive=False)],
                         time_chunk(arrival_ts, chunk_seconds), carry_factor=carry_factor, **split)
    start_ms = F.col(event_ms) - F.pmod(F.col(event_ms), F.lit(window_ms))
    watermark = F.col("__max_before") - F.lit(delay_ms)
    late = (F.when(F.col(event_ms).isNull(), F.lit(None).cast("boolean"))
            .when(watermark.isNull(), F.lit(False))
            .otherwise(watermark >= start_ms + F.lit(window_ms)))
    return scanned.select(*df.columns, F.timestamp_millis(start_ms).alias("window_start"),
                          late.alias("is_late"))
