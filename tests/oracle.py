"""Comparing a Spark result with reference SQL run by DuckDB over the same Parquet tables."""

from __future__ import annotations

import datetime as dt
import math
import os

import duckdb

TABLES = ["graph_catalog", "edge_pairs", "edge_lines", "edge_feed", "run_log_lines", "listener_events"]


def duckdb_rows(sql: str, data_dir: str) -> tuple[list[str], list[tuple]]:
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for t in TABLES:
        path = os.path.join(data_dir, f"{t}.parquet")
        if os.path.exists(path):
            con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{path}')")
    cur = con.execute(sql)
    names = [d[0] for d in cur.description]
    return names, cur.fetchall()


def _norm(v):
    if v is None:
        return None
    if isinstance(v, bool):
        return v
    if isinstance(v, float):
        return "nan" if math.isnan(v) else v
    if hasattr(v, "as_integer_ratio") and not isinstance(v, int):
        return float(v)
    if isinstance(v, dt.datetime):
        if v.tzinfo is not None:
            v = v.astimezone(dt.timezone.utc).replace(tzinfo=None)
        return v.isoformat()
    if isinstance(v, (list, tuple)):
        return tuple(_norm(x) for x in v)
    if isinstance(v, dict):
        return tuple(sorted((k, _norm(x)) for k, x in v.items()))
    return v


def _split(row):
    """(non-float part, float part) of a normalized row."""
    exact = tuple("<f>" if isinstance(v, float) else v for v in row)
    floats = tuple(v for v in row if isinstance(v, float))
    return exact, floats


def normalized(rows, columns_in_order) -> list[tuple]:
    out = [tuple(_norm(r[c]) for c in columns_in_order) for r in rows]
    return sorted(out, key=lambda r: repr(r))


def _close(a: tuple, b: tuple, rel: float = 1e-9, abs_tol: float = 1e-6) -> bool:
    return len(a) == len(b) and all(math.isclose(x, y, rel_tol=rel, abs_tol=abs_tol) for x, y in zip(a, b))


def _same(got: list[tuple], want: list[tuple]) -> tuple[bool, list, list]:
    """Multiset equality with floats compared within a tolerance."""
    from collections import defaultdict

    g, w = defaultdict(list), defaultdict(list)
    for r in got:
        k, f = _split(r)
        g[k].append(f)
    for r in want:
        k, f = _split(r)
        w[k].append(f)
    only_g, only_w = [], []
    for k in set(g) | set(w):
        a, b = sorted(g.get(k, [])), sorted(w.get(k, []))
        if len(a) != len(b) or not all(_close(x, y) for x, y in zip(a, b)):
            only_g.extend((k, x) for x in a)
            only_w.extend((k, x) for x in b)
    return not only_g and not only_w, only_g, only_w


def compare(df, sql: str, data_dir: str, max_diffs: int = 5) -> list[str]:
    """Differences between the Spark DataFrame and the SQL result, as messages (empty: equal)."""
    names, rows = duckdb_rows(sql, data_dir)
    spark_cols = df.columns
    problems = []
    if [c.lower() for c in names] != [c.lower() for c in spark_cols]:
        problems.append(f"columns differ: spark {spark_cols} sql {names}")
        return problems
    got = normalized([r.asDict(recursive=True) for r in df.collect()], spark_cols)
    want = normalized([dict(zip(spark_cols, r)) for r in rows], spark_cols)
    same, only_g, only_w = _same(got, want)
    if not same:
        problems.append(f"rows differ: spark {len(got)} sql {len(want)}")
        for r in sorted(only_g, key=repr)[:max_diffs]:
            problems.append(f"  only spark: {r}")
        for r in sorted(only_w, key=repr)[:max_diffs]:
            problems.append(f"  only sql:   {r}")
    return problems
