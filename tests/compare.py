"""Row-multiset comparison of a Spark DataFrame with a DuckDB statement over the same tables."""

from __future__ import annotations

import datetime as dt
import decimal
import math
from pathlib import Path

TABLES = [
    "order_rows", "order_head_rows", "movement_rows", "movement_codes", "movement_types",
    "attribute_rows", "article_rows", "snapshot_files", "item_sheets", "page_index",
    "ocr_pages", "model_replies",
]


def duckdb_rows(data_dir: str, sql: str) -> tuple[list[str], list[tuple]]:
    """Run ``sql`` with every input table registered as a view under its own name."""
    import duckdb

    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for name in TABLES:
        path = Path(data_dir) / f"{name}.parquet"
        if path.exists():
            con.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{path}')")
    rel = con.sql(sql)
    return list(rel.columns), rel.fetchall()


def _norm(v):
    if v is None:
        return None
    if isinstance(v, float):
        return None if math.isnan(v) else round(v, 6)
    if isinstance(v, decimal.Decimal):
        return round(float(v), 6)
    if isinstance(v, dt.datetime):
        if v.tzinfo is not None:
            v = v.astimezone(dt.timezone.utc).replace(tzinfo=None)
        return v
    if hasattr(v, "asDict"):
        v = v.asDict()
    if isinstance(v, dict):
        return tuple(sorted((str(k), _norm(x)) for k, x in v.items()))
    if isinstance(v, (list, tuple)):
        return tuple(_norm(x) for x in v)
    return v


def normalized(rows) -> list[tuple]:
    out = [tuple(_norm(v) for v in r) for r in rows]
    return sorted(out, key=repr)


def diff(spark_df, data_dir: str, sql: str, limit: int = 5) -> str | None:
    """None when the rows agree as multisets (columns by name), else a short report."""
    cols, expected = duckdb_rows(data_dir, sql)
    got_cols = spark_df.columns
    if sorted(c.lower() for c in cols) != sorted(c.lower() for c in got_cols):
        return f"columns differ: spark {got_cols} duckdb {cols}"
    order = {c.lower(): i for i, c in enumerate(got_cols)}
    expected = [tuple(r[cols.index(c)] for c in sorted(cols, key=lambda c: order[c.lower()])) for r in expected]
    got = normalized(spark_df.collect())
    exp = normalized(expected)
    if got == exp:
        return None
    from collections import Counter

    g, e = Counter(got), Counter(exp)
    extra = list((g - e).elements())[:limit]
    missing = list((e - g).elements())[:limit]
    return (f"{len(got)} spark rows vs {len(exp)} duckdb rows; "
            f"only in spark: {extra}; only in duckdb: {missing}")
