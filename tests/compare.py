"""Compare a Spark result with a DuckDB statement over the same Parquet tables."""

from __future__ import annotations

import datetime as dt
import math
from pathlib import Path

import duckdb

TABLES = ["feed_messages", "post_feed", "tweet_feed", "keyword_rules", "sentiment_lexicon",
          "lang_samples", "stored_records", "post_ratings"]


def duckdb_rows(folder: str, sql: str) -> list[tuple]:
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for name in TABLES:
        path = Path(folder) / f"{name}.parquet"
        if path.exists():
            con.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{path}')")
    return [tuple(r) for r in con.execute(sql).fetchall()]


def _norm(v):
    if isinstance(v, dt.datetime):
        if v.tzinfo is not None:
            v = v.astimezone(dt.timezone.utc).replace(tzinfo=None)
        return ("ts", v.isoformat())
    if isinstance(v, float):
        return ("f", None if math.isnan(v) else round(v, 9))
    if isinstance(v, (bytes, bytearray, memoryview)):
        return ("b", bytes(v))
    return (type(v).__name__ if v is not None else "none", v)


def normalized(rows) -> list[tuple]:
    return sorted((tuple(_norm(v) for v in r) for r in rows), key=repr)


def assert_same_rows(spark_df, folder: str, sql: str) -> None:
    got = normalized(tuple(r) for r in spark_df.collect())
    want = normalized(duckdb_rows(folder, sql))
    assert len(got) == len(want), (len(got), len(want))
    for g, w in zip(got, want):
        assert g == w, (g, w)
