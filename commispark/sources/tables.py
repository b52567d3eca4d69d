"""Typed scans of the input tables kept as Parquet under one root folder.

Every job reads through :func:`read_table`, so column pruning and filter
pushdown reach the Parquet scan: jobs select what they use and Catalyst
prunes the rest.
"""

from __future__ import annotations

import posixpath

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from commispark.functions.dates import period_key
from commispark.sources.schemas import SCHEMAS


def table_path(root: str, name: str) -> str:
    return posixpath.join(root.rstrip("/"), f"{name}.parquet")


def read_table(spark: SparkSession, root: str, name: str) -> DataFrame:
    """Read table ``name`` from ``root`` with its declared schema."""
    reader = spark.read
    if name in SCHEMAS:
        reader = reader.schema(SCHEMAS[name])
    return reader.parquet(table_path(root, name))


def scan_period(df: DataFrame, date_col: str, month: int) -> DataFrame:
    """Rows whose ``date_col`` falls in ``month`` (yyyymm).

    Expressed as a half-open timestamp range so the predicate is pushed to the
    Parquet reader (row-group statistics) and prunes date partitions.
    """
    start, end = month_bounds(month)
    c = F.col(date_col)
    return df.where((c >= start) & (c < end))


def scan_since(df: DataFrame, date_col: str, month: int) -> DataFrame:
    """Rows whose ``date_col`` falls in ``month`` (yyyymm) or later."""
    start, _ = month_bounds(month)
    return df.where(F.col(date_col) >= start)


def month_bounds(month: int) -> tuple[Column, Column]:
    """First instant of ``month`` and of the month after, as NTZ literals."""
    year, mon = divmod(int(month), 100)
    if not 1 <= mon <= 12:
        raise ValueError(f"not a yyyymm month: {month}")
    nyear, nmon = (year + 1, 1) if mon == 12 else (year, mon + 1)
    start = F.make_timestamp_ntz(F.lit(year), F.lit(mon), F.lit(1), F.lit(0), F.lit(0), F.lit(0))
    end = F.make_timestamp_ntz(F.lit(nyear), F.lit(nmon), F.lit(1), F.lit(0), F.lit(0), F.lit(0))
    return start, end


def with_period(df: DataFrame, date_col: str, name: str = "periodo_") -> DataFrame:
    return df.withColumn(name, period_key(F.col(date_col)))


def latest_month(df: DataFrame, period: Column) -> int | None:
    """Greatest yyyymm of ``period`` in ``df`` (one aggregate value)."""
    value = df.select(F.max(period).alias("m")).first()["m"]
    return None if value is None else int(value)


def add_months(month: int, delta: int) -> int:
    """yyyymm ``delta`` months after ``month`` (negative goes back)."""
    year, mon = divmod(int(month), 100)
    index = year * 12 + (mon - 1) + delta
    return (index // 12) * 100 + index % 12 + 1
