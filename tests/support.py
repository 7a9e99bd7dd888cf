"""Test support: a local Spark session, DuckDB views over a table folder, row comparison."""

from __future__ import annotations

import datetime as dt
import glob
import math
import os
import sys
import tempfile
import time

ROOT = os.path.dirname(os.path.dirname(os.path.abspath(__file__)))
if ROOT not in sys.path:
    sys.path.insert(0, ROOT)

os.environ["TZ"] = "UTC"
time.tzset()
os.environ.setdefault("OPENBLAS_NUM_THREADS", "1")


def duck(folder: str):
    import duckdb

    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for path in glob.glob(os.path.join(folder, "*.parquet")):
        name = os.path.basename(path)[: -len(".parquet")]
        con.execute(f"CREATE VIEW {name} AS SELECT * FROM '{path}'")
    return con


def _norm(v):
    if isinstance(v, float):
        return ("nan",) if math.isnan(v) else v
    if isinstance(v, dt.datetime):
        if v.tzinfo is not None:
            v = v.astimezone(dt.timezone.utc).replace(tzinfo=None)
        return v
    if isinstance(v, dict):
        return tuple(_norm(x) for x in v.values())
    if isinstance(v, (list, tuple)):
        return tuple(_norm(x) for x in v)
    if hasattr(v, "asDict"):
        return tuple(_norm(x) for x in v.asDict().values())
    return v


def _sort_key(row):
    def k(v):
        if isinstance(v, float):
            return (1, round(v, 6))
        if v is None:
            return (0, 0)
        if isinstance(v, tuple):
            return (2, tuple(k(x) for x in v[:4]))
        return (3, str(v))

    return tuple(k(v) for v in row)


def _close(a, b) -> bool:
    if isinstance(a, float) and isinstance(b, float):
        return math.isclose(a, b, rel_tol=1e-9, abs_tol=1e-9)
    if isinstance(a, (int, float)) and isinstance(b, (int, float)) and not isinstance(a, bool) and not isinstance(b, bool):
        return math.isclose(float(a), float(b), rel_tol=1e-9, abs_tol=1e-9)
    if isinstance(a, tuple) and isinstance(b, tuple):
        return len(a) == len(b) and all(_close(x, y) for x, y in zip(a, b))
    return a == b


def assert_same_rows(spark_rows, duck_rows):
    left = sorted((_norm(tuple(r)) for r in spark_rows), key=_sort_key)
    right = sorted((_norm(tuple(r)) for r in duck_rows), key=_sort_key)
    assert len(left) == len(right), f"{len(left)} rows vs {len(right)} expected"
    bad = [(a, b) for a, b in zip(left, right) if not _close(a, b)]
    assert not bad, f"{len(bad)} rows differ, first: {str(bad[0])[:600]}"


def make_session():
    from pyspark.sql import SparkSession

    scratch = tempfile.mkdtemp(prefix="vecsearch-tests-")
    session = (
        SparkSession.builder.master("local[*]")
        .appName("vecsearch-tests")
        .config("spark.sql.shuffle.partitions", "8")
        .config("spark.ui.enabled", "false")
        .config("spark.ui.showConsoleProgress", "false")
        .config("spark.sql.session.timeZone", "UTC")
        .config("spark.driver.memory", "8g")
        .config("spark.checkpoint.dir", os.path.join(scratch, "checkpoints"))
        .getOrCreate()
    )
    session.sparkContext.setLogLevel("ERROR")
    return session
