"""First and last row per key, in an explicit input order; folding per-key results.

Expressed as ``min_by`` / ``max_by`` aggregates over a struct of the wanted
columns: the aggregate is combined inside each task before the shuffle, so a
key holding a large share of the rows costs one small partial result per
task, unlike a ``row_number`` window that would pull all of them into one.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def _pick(df: DataFrame, keys: list[str], order: str, columns: list[str] | None, last: bool) -> DataFrame:
    cols = columns if columns is not None else [c for c in df.columns if c not in keys]
    payload = F.struct(*[F.col(c) for c in cols])
    agg = F.max_by(payload, F.col(order)) if last else F.min_by(payload, F.col(order))
    return df.groupBy(*keys).agg(agg.alias("_row")).select(*keys, *[F.col("_row")[c].alias(c) for c in cols])


def keep_last(df: DataFrame, keys: list[str], order: str, columns: list[str] | None = None) -> DataFrame:
    """The last row per ``keys`` by ``order`` (null keys form one group)."""
    return _pick(df, keys, order, columns, last=True)


def keep_first(df: DataFrame, keys: list[str], order: str, columns: list[str] | None = None) -> DataFrame:
    """The first row per ``keys`` by ``order`` (null keys form one group)."""
    return _pick(df, keys, order, columns, last=False)


def fold_by_key(parts: list[DataFrame], keys: list[str]) -> DataFrame:
    """One row per ``keys`` from partial results that each hold their own columns.

    Each part has at most one row per key and columns no other part has. The
    parts are stacked by name and folded with one aggregate, so combining n
    results costs one shuffle of small rows instead of n - 1 outer joins. A
    key missing from a part gets nulls in that part's columns.
    """
    columns = [c for p in parts for c in p.columns if c not in keys]
    stacked = reduce(lambda a, b: a.unionByName(b, allowMissingColumns=True), parts)
    return stacked.groupBy(*keys).agg(*[F.max(c).alias(c) for c in columns])
