"""Comparison helpers: run reference SQL in DuckDB over the same Parquet tables and compare row multisets."""

from __future__ import annotations

import json
import math
import os
from collections import Counter

import duckdb

TABLES = ["ad_requests", "ad_impressions", "ad_actions", "raw_log_lines", "crm_lines", "tag_lines",
          "payment_lines", "member_lines", "feed_messages", "keyword_daily"]


def duck(tables_dir: str) -> duckdb.DuckDBPyConnection:
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for t in TABLES:
        path = os.path.join(tables_dir, f"{t}.parquet")
        if os.path.exists(path):
            con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{path}')")
    return con


def _norm(v):
    if isinstance(v, float):
        return None if math.isnan(v) else round(v, 6)
    if isinstance(v, (list, tuple)):
        return tuple(_norm(x) for x in v)
    if isinstance(v, bytearray):
        return bytes(v)
    return v


def rows_of_spark(df) -> Counter:
    return Counter(tuple(_norm(v) for v in r) for r in df.collect())


def rows_of_sql(con, sql: str) -> Counter:
    return Counter(tuple(_norm(v) for v in r) for r in con.execute(sql).fetchall())


def assert_same_rows(actual: Counter, expected: Counter, limit: int = 5):
    if actual == expected:
        return
    missing = list((expected - actual).items())[:limit]
    extra = list((actual - expected).items())[:limit]
    raise AssertionError(
        f"rows differ: {sum(actual.values())} actual vs {sum(expected.values())} expected\n"
        f"missing: {missing}\nextra: {extra}")


def python_json_split(lines):
    """The (path, line) pairs that a strict JSON parser accepts as ad-log objects with well-typed known fields."""
    ints = {"matchOrder", "logType", "matchType", "isMatched", "isImpression", "isClick", "actionType", "isHome",
            "isDownload", "isInstall", "cheatType"}
    from funnelkit.schemas import LOG_FIELDS
    strings = {j for _, t, j in LOG_FIELDS if t.typeName() == "string"}
    ok = []
    for path, line in lines:
        try:
            d = json.loads(line)
        except ValueError:
            continue
        if not isinstance(d, dict):
            continue
        good = True
        for k, v in d.items():
            if v is None or k not in {j for _, _, j in LOG_FIELDS}:
                continue
            if k in strings:
                good &= isinstance(v, str)
            else:
                good &= type(v) is int and (k not in ints or -2**31 <= v < 2**31)
        if good:
            ok.append((path, line))
    return ok
