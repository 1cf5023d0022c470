"""Per-row running aggregates on a stream, with keyed state.

Spark's update mode emits one row per key per micro-batch, and streams reject
``OVER`` windows. When every input row needs its own result (the running
count at this token, the total before and after this order), the fold runs
in ``applyInPandasWithState``: per key and micro-batch, the key's rows are
gathered, sorted by the order columns (Spark does not order them), folded
starting from the stored state, and the state is updated. Across
micro-batches the order is the arrival order of the batches, so the output
does not depend on where the stream is cut.

Folds: ``count`` (rows), ``sum`` (null-skipping, null until the first
value), ``max`` (null-skipping). ``inclusive=False`` gives the value before
the row. Values are 64-bit integers; nullable columns are kept as pandas
nullable integers so they never turn into floats.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.streaming.state import GroupStateTimeout


@dataclass(frozen=True)
class StreamRunning:
    """One running aggregate over input column ``column`` (ignored by count).

    ``kind="reduce"`` folds non-null values with the user's binary function
    ``fn(acc, value) -> acc`` on 64-bit integers, the state starting unset.
    """

    name: str
    kind: str
    column: str | None = None
    inclusive: bool = True
    fn: object = None


def _fold(kind: str, values: pd.Series | None, n: int, prior, fn=None):
    """Inclusive running values of one fold and the new state."""
    if kind == "reduce":
        acc = None if prior is None else int(prior)
        run = []
        for v in pd.array(values, dtype="Int64"):
            if not pd.isna(v):
                acc = int(v) if acc is None else int(fn(acc, int(v)))
            run.append(acc)
        return pd.array(run, dtype="Int64"), acc
    if kind == "count":
        base = 0 if prior is None else int(prior)
        run = base + np.arange(1, n + 1, dtype="int64")
        return pd.array(run, dtype="Int64"), int(run[-1])
    v = pd.array(values, dtype="Int64")
    present = ~np.asarray(v.isna())
    filled = np.where(present, v.fillna(0).to_numpy(dtype="int64"), 0)
    if kind == "sum":
        run = np.cumsum(filled) + (0 if prior is None else int(prior))
        has = np.cumsum(present) > 0
        if prior is not None:
            has[:] = True
    elif kind == "max":
        lowest = np.iinfo("int64").min
        run = np.maximum.accumulate(np.where(present, filled, lowest))
        if prior is not None:
            run = np.maximum(run, int(prior))
        has = run != lowest
        if prior is not None:
            has[:] = True
    else:
        raise ValueError(f"unknown fold {kind!r}")
    out = pd.array(run, dtype="Int64")
    out[~has] = pd.NA
    last = out[-1]
    return out, (None if pd.isna(last) else int(last))


def _shift(run: pd.arrays.IntegerArray, prior) -> pd.arrays.IntegerArray:
    """Values before each row: the prior state, then the inclusive run shifted."""
    before = pd.array([prior], dtype="Int64")
    return pd.array(np.concatenate([before, run[:-1]]), dtype="Int64") if len(run) else run


def keyed_running_stream(df: DataFrame, keys: Sequence[str], order: Sequence[str],
                         measures: Sequence[StreamRunning], carry: Sequence[str]) -> DataFrame:
    """Per-row running aggregates of ``measures`` per key, in ``order``.

    Returns ``carry`` columns plus one long column per measure, as an
    append-mode stream. The batch form of the same result is
    :func:`rillet.operators.scan.keyed_scan`.
    """
    fields = {f.name: f for f in df.schema.fields}
    out_schema = T.StructType([fields[c] for c in carry]
                              + [T.StructField(m.name, T.LongType()) for m in measures])
    state_schema = T.StructType([T.StructField(f"s{i}", T.LongType()) for i in range(len(measures))])
    order = list(order)
    carry = list(carry)
    specs = list(measures)

    def fold(key, pdfs, state):
        pdf = pd.concat(list(pdfs), ignore_index=True)
        if pdf.empty:
            return
        pdf = pdf.sort_values(order, kind="stable").reset_index(drop=True)
        prior = list(state.get) if state.exists else [None] * len(specs)
        out = pdf[carry].copy()
        new_state = []
        for i, m in enumerate(specs):
            vals = pdf[m.column] if m.column else None
            run, last = _fold(m.kind, vals, len(pdf), prior[i], m.fn)
            start = prior[i] if prior[i] is not None else (0 if m.kind == "count" else None)
            out[m.name] = run if m.inclusive else _shift(run, start)
            new_state.append(last)
        state.update(tuple(new_state))
        yield out

    cols = list(dict.fromkeys([*keys, *order, *carry, *[m.column for m in specs if m.column]]))
    return df.select(*cols).groupBy(*keys).applyInPandasWithState(
        fold, out_schema, state_schema, "append", GroupStateTimeout.NoTimeout)


def count_windows_stream(df: DataFrame, keys: Sequence[str], order: Sequence[str], value: str,
                         size: int, slide: int, at_col: str = "k",
                         carry: Sequence[str] = ()) -> DataFrame:
    """Count windows on a stream with keyed state.

    On every ``slide``-th row of a key, emit the 64-bit sum of non-null
    ``value`` over its last ``size`` rows (null if all are null), with the
    row number ``at_col`` and the ``carry`` columns of the firing row.
    ``slide == size`` gives tumbling windows whose unfinished last group
    never emits. The state holds the key's row count and its last
    ``size - 1`` values, so it stays bounded. One task takes all rows that a key has in a
    micro-batch; :func:`rillet.streaming.scan.count_windows_writer` spreads them.
    """
    if at_col in keys or at_col in carry:
        raise ValueError(f"{at_col!r} is already an input column; pick another at_col")
    fields = {f.name: f for f in df.schema.fields}
    carry = list(carry)
    out_schema = T.StructType([fields[k] for k in keys] + [T.StructField(at_col, T.LongType()),
                               T.StructField("total", T.LongType())] + [fields[c] for c in carry])
    keep = size - 1
    state_schema = T.StructType([T.StructField("n", T.LongType()),
                                 T.StructField("tail", T.ArrayType(T.LongType()))])
    order = list(order)

    def fold(key, pdfs, state):
        pdf = pd.concat(list(pdfs), ignore_index=True)
        if pdf.empty:
            return
        pdf = pdf.sort_values(order, kind="stable").reset_index(drop=True)
        n0, tail = (state.get[0], list(state.get[1] or [])) if state.exists else (0, [])
        vals = [None if pd.isna(v) else int(v) for v in pdf[value]]
        window = [None if v is None else v for v in tail] + vals
        offset = len(tail)
        rows = []
        for i in range(len(pdf)):
            k = n0 + i + 1
            if k % slide == 0:
                lo = offset + i - (size - 1)
                part = [v for v in window[max(lo, 0):offset + i + 1] if v is not None]
                rows.append([*key, k, sum(part) if part else None,
                             *[pdf[c].iloc[i] for c in carry]])
        new_tail = window[-keep:] if keep else []
        state.update((n0 + len(pdf), new_tail))
        if rows:
            out = pd.DataFrame(rows, columns=[*keys, at_col, "total", *carry])
            out["total"] = pd.array(out["total"], dtype="Int64")
            yield out

    cols = list(dict.fromkeys([*keys, *order, value, *carry]))
    return df.select(*cols).groupBy(*keys).applyInPandasWithState(
        fold, out_schema, state_schema, "append", GroupStateTimeout.NoTimeout)


def _session_pieces(keys: Sequence[str], gap_us: int):
    """Merge a task's rows into sessions, so that a frequent key reaches its state as a few rows.

    Rows of one piece are never further apart than the gap, so pieces merge like rows.
    """
    def pieces(batches):
        for batch in batches:
            if not batch.num_rows:
                continue
            order = pc.sort_indices(batch, sort_keys=[(c, "ascending") for c in [*keys, "__first"]])
            batch = pa.Table.from_batches([batch]).take(order).combine_chunks()
            columns = [batch.column(k).combine_chunks() for k in keys]
            at = batch.column("__first").to_numpy()
            new = np.append(True, np.diff(at) > gap_us)
            for c in columns:
                new[1:] |= np.diff(c.dictionary_encode("encode").indices.to_numpy()) != 0
            start = np.flatnonzero(new)
            end = np.append(start[1:], len(at))
            yield pa.RecordBatch.from_arrays(
                [*[c.take(pa.array(start)) for c in columns], pa.array(at[start]), pa.array(at[end - 1]), pa.array(end - start)],
                names=[*keys, "__first", "__last", "__n"])
    return pieces


def sessions_stream(df: DataFrame, keys: Sequence[str], ts: str, gap_seconds: float,
                    timeout: str = "processing", backlog: bool = False) -> DataFrame:
    """Gap-closed sessions per key on a stream, closed while the source idles.

    A session ends when no row of its key arrives for ``gap_seconds``
    (exactly the gap still joins). ``timeout="processing"`` closes it after
    that much wall-clock time without rows, also when no new data arrives at
    all; ``timeout="event"`` closes it when the watermark on ``ts`` passes
    its end (the input must carry ``withWatermark``). Emits keys,
    session_start, session_end (last row + gap) and count. Rows without ``ts`` are left out.

    While a job catches up with a ``backlog`` of recorded rows, the clock doesn't tell
    whether a session has ended: its next row may still wait to be read. Timers then start anew,
    and only later rows close sessions. Start the job without ``backlog`` for the newest rows; Spark
    checks timers from the first micro-batch with rows on.
    """
    fields = {f.name: f for f in df.schema.fields}
    out_schema = T.StructType([fields[k] for k in keys] + [
        T.StructField("session_start", T.TimestampType()),
        T.StructField("session_end", T.TimestampType()),
        T.StructField("count", T.LongType())])
    state_schema = T.StructType([T.StructField("start_us", T.LongType()),
                                 T.StructField("last_us", T.LongType()),
                                 T.StructField("n", T.LongType())])
    gap_us = int(gap_seconds * 1_000_000)
    gap_ms = int(gap_seconds * 1000)
    mode = (GroupStateTimeout.ProcessingTimeTimeout if timeout == "processing"
            else GroupStateTimeout.EventTimeTimeout)

    def row(key, start_us, last_us, n):
        return [*key, pd.Timestamp(start_us, unit="us"), pd.Timestamp(last_us + gap_us, unit="us"), n]

    def fold(key, pdfs, state):
        cols = [*keys, "session_start", "session_end", "count"]
        if state.hasTimedOut:
            if backlog:
                state.setTimeoutDuration(gap_ms)
                return
            start_us, last_us, n = state.get
            state.remove()
            yield pd.DataFrame([row(key, start_us, last_us, n)], columns=cols)
            return
        pdf = pd.concat(list(pdfs), ignore_index=True).sort_values("__first")
        start_us, last_us, n = state.get if state.exists else (None, None, 0)
        closed = []
        for first, last, rows in zip(pdf["__first"].tolist(), pdf["__last"].tolist(), pdf["__n"].tolist()):
            if start_us is None:
                start_us, last_us, n = first, last, rows
            elif first - last_us > gap_us:
                closed.append(row(key, start_us, last_us, n))
                start_us, last_us, n = first, last, rows
            else:
                start_us, last_us, n = min(start_us, first), max(last_us, last), n + rows
        state.update((start_us, last_us, n))
        if timeout == "processing":
            state.setTimeoutDuration(gap_ms)
        else:
            state.setTimeoutTimestamp(int((last_us + gap_us) // 1000))
        if closed:
            yield pd.DataFrame(closed, columns=cols)

    at, kept = F.unix_micros(ts), df.where(F.col(ts).isNotNull())
    if timeout == "processing":
        schema = T.StructType([fields[k] for k in keys] + [T.StructField(c, T.LongType()) for c in ("__first", "__last", "__n")])
        rows = kept.select(*keys, at.alias("__first")).mapInArrow(_session_pieces(list(keys), gap_us), schema)
    else:  # a watermark belongs to the column that declares it
        rows = kept.select(*keys, ts, at.alias("__first"), at.alias("__last"), F.lit(1).cast("long").alias("__n"))
    return rows.groupBy(*keys).applyInPandasWithState(fold, out_schema, state_schema, "append", mode)
