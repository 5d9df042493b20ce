"""Shared test helpers: DuckDB over the Parquet tables, row comparison and
plain-Python reference implementations."""

from __future__ import annotations

import math
import os

import duckdb


def duck(base_dir: str, sql: str, tables=("song_catalog", "asset_export", "pair_reviews", "catalog_sources", "file_lines")):
    con = duckdb.connect()
    for t in tables:
        path = os.path.join(base_dir, f"{t}.parquet")
        if os.path.exists(path):
            con.execute(f"CREATE VIEW {t} AS SELECT * FROM '{path}'")
    con.execute("SET TimeZone = 'UTC'")
    return con.sql(sql).fetchall()


def norm(v):
    if isinstance(v, float):
        return round(v, 9)
    if isinstance(v, (list, tuple)):
        return tuple(norm(x) for x in v)
    return v


def rows_of(df):
    return sorted((tuple(norm(x) for x in r) for r in df.collect()), key=repr)


def sorted_rows(rows):
    return sorted((tuple(norm(x) for x in r) for r in rows), key=repr)


def levenshtein(a: str, b: str) -> int:
    prev = list(range(len(b) + 1))
    for i, ca in enumerate(a, 1):
        cur = [i]
        for j, cb in enumerate(b, 1):
            cur.append(min(prev[j] + 1, cur[j - 1] + 1, prev[j - 1] + (ca != cb)))
        prev = cur
    return prev[-1]


def lcs_dp(a: str, b: str) -> int:
    prev = [0] * (len(b) + 1)
    for ca in a:
        cur = [0]
        for j, cb in enumerate(b, 1):
            cur.append(prev[j - 1] + 1 if ca == cb else max(prev[j], cur[j - 1]))
        prev = cur
    return prev[-1]


def tokens(s: str) -> set[str]:
    import re

    s = "".join(ch for ch in s if ord(ch) < 128).lower()
    return {t for t in re.split(r"[^a-z0-9_]+", s) if t}


def token_set_score(a: str, b: str) -> int:
    """Straightforward reference of the token-set score."""
    ta, tb = tokens(a), tokens(b)
    if not ta or not tb:
        return 0
    inter = " ".join(sorted(ta & tb))
    x = (inter + " " + " ".join(sorted(ta - tb))).strip()
    y = (inter + " " + " ".join(sorted(tb - ta))).strip()

    def ratio(u, v):
        if not u or not v:
            return 0.0
        return 200.0 * lcs_dp(u, v) / (len(u) + len(v))

    best = max(ratio(inter, x), ratio(inter, y), ratio(x, y))
    return int(round(best))  # Python rounds half to even


def is_close(a, b):
    return math.isclose(a, b, rel_tol=1e-9, abs_tol=1e-12)
