"""Compare a Spark result with the same query run by DuckDB."""

from __future__ import annotations

import duckdb
import pandas as pd

TABLES = ["order_events", "text_lines", "card_swipes", "url_visits", "user_csv_lines",
          "people", "topic_records", "word_hash"]


def _normalise(pdf: pd.DataFrame) -> pd.DataFrame:
    out = pdf.copy()
    for c in out.columns:
        s = out[c]
        if isinstance(s.dtype, pd.DatetimeTZDtype):
            out[c] = s.dt.tz_convert("UTC").dt.tz_localize(None).astype("datetime64[us]")
        elif pd.api.types.is_datetime64_any_dtype(s):
            out[c] = s.astype("datetime64[us]")
        elif s.dtype == object:
            out[c] = s.map(lambda v: tuple(sorted(v.items())) if isinstance(v, dict) else v)
    out = out.astype(object).where(out.notna(), None)
    key = out.map(lambda v: (v is None, repr(v)) if not isinstance(v, (int, float)) else (False, v))
    order = sorted(range(len(out)), key=lambda i: tuple(key.iloc[i]))
    return out.iloc[order].reset_index(drop=True)


def duck(sql: str, tables_dir: str) -> pd.DataFrame:
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for t in TABLES:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{tables_dir}/{t}.parquet')")
    return con.execute(sql).df()


def assert_same(spark_df, sql: str, tables_dir: str) -> int:
    got = spark_df.toPandas()
    want = duck(sql, tables_dir)
    assert list(got.columns) == list(want.columns), (list(got.columns), list(want.columns))
    g, w = _normalise(got), _normalise(want)
    assert len(g) == len(w), (len(g), len(w))
    pd.testing.assert_frame_equal(g, w, check_dtype=False)
    return len(g)
