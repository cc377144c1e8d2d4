"""Shared test helpers: comparing DataFrames with DuckDB results, building logs."""


import duckdb
import pandas as pd

from cachelens.schema import LOG_SCHEMA

TABLES = ["capture_lines", "capture_files", "pool_file", "export_store", "session_lines"]


def duck(root: str):
    con = duckdb.connect()
    for t in TABLES:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM '{root}/{t}.parquet'")
    return con


def norm(df: pd.DataFrame) -> pd.DataFrame:
    df = df.copy()
    for c in df.columns:
        if pd.api.types.is_datetime64_any_dtype(df[c]):
            s = df[c]
            if getattr(s.dt, "tz", None) is not None:
                s = s.dt.tz_convert("UTC").dt.tz_localize(None)
            df[c] = s.astype("datetime64[us]").astype("int64")
        elif df[c].dtype == object or pd.api.types.is_bool_dtype(df[c]):
            df[c] = df[c].astype(object).map(lambda v: None if v is None or pd.isna(v) else str(v))
        elif pd.api.types.is_float_dtype(df[c]):
            df[c] = df[c].round(9)
    df = df.astype(object).where(pd.notna(df), None)
    return df.sort_values(list(df.columns), key=lambda s: s.map(lambda v: (v is None, str(v)))).reset_index(drop=True)


def assert_same(got: pd.DataFrame, ref: pd.DataFrame):
    assert list(got.columns) == list(ref.columns)
    a, b = norm(got), norm(ref)
    assert len(a) == len(b), (len(a), len(b))
    diff = pd.concat([a, b]).drop_duplicates(keep=False)
    assert a.equals(b), diff.head(20)


def log_frame(spark, rows):
    """Typed log rows from (time, command, key, len, value, expire, result) tuples."""
    full = []
    for i, (t, cmd, key, length, value, expire, result) in enumerate(rows):
        full.append((i + 1, float(t), "p", "10.0.0.1", 11211, "10.1.0.1", 40000, cmd, 0, expire,
                     length, value, key, result))
    return spark.createDataFrame(full, LOG_SCHEMA)


def lines_frame(spark, lines, file_id=0):
    return spark.createDataFrame(
        [(i + 1, file_id, i + 1, ln) for i, ln in enumerate(lines)],
        "line_id bigint, file_id bigint, line_no bigint, line string")
