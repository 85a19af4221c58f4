"""Deterministic one-row-per-key reduction.

Spark's ``dropDuplicates`` and ``first`` keep whichever row a shuffle delivers first. These operators keep the
first row under an explicit total order instead, so reruns, retries and repartitioned inputs give the same rows.
A ``row_number() == 1`` filter is planned with a partial ``WindowGroupLimit`` before the shuffle, so a key that
holds a large share of the rows is cut to one row per input partition before it is exchanged.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from funnelkit.schemas import LOG_COLUMNS
from funnelkit.session import checkpoint_root


def first_per_key(df: DataFrame, keys: Sequence[str], order: Sequence[Column]) -> DataFrame:
    """Keep one whole row per ``keys`` value: the first under ``order`` (nulls in keys are values)."""
    rank = F.row_number().over(Window.partitionBy(*keys).orderBy(*order))
    return df.withColumn("_rank", rank).where(F.col("_rank") == 1).drop("_rank")


def _order_columns(keys: Sequence[str], needed: Sequence[str] | None) -> list[str]:
    rest = [c for c in LOG_COLUMNS if c != "log_ts" and c not in keys]
    if needed is not None:
        wanted = set(needed)
        last = max((i for i, c in enumerate(rest) if c in wanted), default=-1)
        rest = rest[: last + 1]
    return ["log_ts", *rest]


def log_order(keys: Sequence[str], needed: Sequence[str] | None = None) -> list[Column]:
    """The log-row order: smallest ``log_ts`` first with nulls last, then the other columns ascending, nulls first.

    When only ``needed`` columns are used downstream, the order is cut after the last of them in column order:
    rows that tie on that prefix agree on every needed column, so the kept values are the same while the scan can
    skip the wide trailing columns (user agents, app lists).
    """
    ts, *rest = _order_columns(keys, needed)
    return [F.col(ts).asc_nulls_last()] + [F.col(c).asc_nulls_first() for c in rest]


def earliest_log_rows(df: DataFrame, keys: Sequence[str], needed: Sequence[str] | None = None,
                      nonnull: Sequence[str] = ()) -> DataFrame:
    """One ad-log row per ``keys``: the earliest by ``log_ts`` (nulls last), ties broken by the other columns.

    Null key values form their own group, except in the ``nonnull`` keys, whose null rows are dropped first.
    With ``needed`` the result holds only the keys and those columns, and the scan reads only the columns that the
    order and the output touch.
    """
    for k in nonnull:
        df = df.where(F.col(k).isNotNull())
    if needed is not None:
        touched = set(_order_columns(keys, needed)) | set(needed) | set(keys)
        df = df.select(*[c for c in LOG_COLUMNS if c in touched])
    kept = first_per_key(df, keys, log_order(keys, needed))
    if needed is not None:
        kept = kept.select(*dict.fromkeys([*keys, *needed]))
    return kept


def earliest_whole_rows(df: DataFrame, key: str, broadcast_rows: int = 3_000_000, needed: Sequence[str] | None = None) -> DataFrame:
    """The same rows as ``earliest_log_rows`` for one key, for logs in which most keys occur once.

    Only hashes of the keys are counted and shuffled. Rows of keys that occur once pass as they are, with no more than the
    ``needed`` columns; those of repeated keys are sorted and cut to one each. Equal hashes only send more rows that way. The
    repeated hashes are broadcast up to ``broadcast_rows`` (about 60 bytes each); with more of them all rows are sorted.
    """
    checkpoint_root(df.sparkSession)
    columns = df.columns if needed is None else list(dict.fromkeys([key, *needed]))
    hashed = df.withColumn("_hash", F.xxhash64(key))
    repeated = hashed.groupBy("_hash").count().where("count > 1").select("_hash").checkpoint()
    if repeated.count() > broadcast_rows:
        return earliest_log_rows(df, [key], needed)
    once, several = (hashed.join(F.broadcast(repeated), "_hash", how).drop("_hash") for how in ("left_anti", "left_semi"))
    return once.select(*columns).unionByName(earliest_log_rows(several, [key], needed).select(*columns))
