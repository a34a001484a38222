"""Row comparison between Spark results and DuckDB results."""

import contextlib
import datetime as dt
import io
import math

import duckdb

TABLES = ["queue_log", "outbox", "customer_accounts", "event_types", "queue_bindings", "consumer_offsets", "consumer_batches", "events"]
EPOCH = dt.datetime(1970, 1, 1, tzinfo=dt.timezone.utc)


def norm(v):
    if v is None:
        return None
    if isinstance(v, dt.datetime):
        if v.tzinfo is None:
            v = v.replace(tzinfo=dt.timezone.utc)
        return ("ts", round((v - EPOCH).total_seconds() * 1_000_000))
    if isinstance(v, float):
        return None if math.isnan(v) else round(v, 6)
    if isinstance(v, dict):
        return tuple(norm(x) for x in v.values())
    if hasattr(v, "asDict"):
        return tuple(norm(x) for x in v)
    if isinstance(v, (list, tuple)):
        return tuple(norm(x) for x in v)
    if hasattr(v, "tolist"):
        return tuple(norm(x) for x in v.tolist())
    return v


def duck(tables_dir: str, sql: str, columns: list[str]):
    con = duckdb.connect()
    con.execute("SET TimeZone='UTC'")
    for t in TABLES:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM '{tables_dir}/{t}.parquet'")
    rel = con.execute(sql)
    names = [d[0] for d in rel.description]
    rows = rel.fetchall()
    idx = [names.index(c) for c in columns]
    return sorted((tuple(norm(r[i]) for i in idx) for r in rows), key=repr)


def spark_rows(df, columns: list[str]):
    with contextlib.redirect_stdout(io.StringIO()):
        rows = df.select(*columns).collect()
    return sorted((tuple(norm(x) for x in r) for r in rows), key=repr)
