"""Parquet tables whose writes appear all at once, also when several jobs write together.

A table is a folder of data folders, one per write, and a log with one small
file per version. That file names the data folders that make up the table, by
month and batch. A write first stores its rows in a folder of its own and then
adds the next log file; the file system lets only one job do that, and the other
tries again on top of it. Readers take the newest log file and keep the folders
that it names, which no write changes or removes.

    sales_history/_versions/000000000012.json
    sales_history/version_=5f0c.../periodo_=202406/batch_=month/part-...parquet

Replaced folders stay on storage. :func:`unused_folders` lists those that recent
versions no longer name, for a clean-up outside the jobs.
"""

from __future__ import annotations

import json
import uuid
from collections.abc import Callable
from dataclasses import dataclass, field
from urllib.parse import unquote

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StringType, StructField, StructType

from commispark.sinks import fs

LOG, VERSION, BATCH = "_versions", "version_", "batch_"
NULL_FOLDER = "__HIVE_DEFAULT_PARTITION__"


class Outdated(Exception):
    """The rows that a write was computed from have changed since."""


@dataclass(frozen=True)
class Part:
    """Rows of one month and batch: their folder and their number."""

    folder: str
    rows: int


@dataclass(frozen=True)
class Snapshot:
    """One version of a table; ``parts`` maps ``(month, batch)``, both as text, to rows. Version 0 is no table yet."""

    version: int = 0
    schema: StructType = field(default_factory=StructType)
    period_col: str | None = None
    parts: dict[tuple[str, str], Part] = field(default_factory=dict)

    def rows_by_month(self) -> dict[str, int]:
        found: dict[str, int] = {}
        for (month, _), part in self.parts.items():
            found[month] = found.get(month, 0) + part.rows
        return found


def latest(spark: SparkSession, path: str) -> Snapshot:
    """The newest version of the table at ``path``."""
    log = f"{path.rstrip('/')}/{LOG}"
    names = [f for f in fs.list_dir(spark, log) if f.endswith(".json")] if fs.exists(spark, log) else []
    if not names:
        return Snapshot()
    entry = json.loads(fs.read_text(spark, max(names)))
    parts = {(month, batch): Part(folder, rows) for month, batch, folder, rows in entry["parts"]}
    return Snapshot(entry["version"], StructType.fromJson(entry["schema"]), entry["period_col"], parts)


def read(spark: SparkSession, path: str, schema: StructType | str | None = None, snapshot: Snapshot | None = None,
         months: list | None = None, with_batch: bool = False) -> DataFrame:
    """The rows of a version (the newest), of all ``months`` or some; columns that a file lacks are null in its rows.

    ``schema`` is needed only for a table that may not exist yet, or for
    columns that no write has brought.
    """
    found = snapshot or latest(spark, path)
    wanted = StructType.fromDDL(schema) if isinstance(schema, str) else schema or found.schema
    if not found.version and schema is None:
        raise FileNotFoundError(f"no table at {path}")
    keep = None if months is None else {folder_value(m) for m in months}
    folders = [f"{path.rstrip('/')}/{p.folder}" for (month, _), p in sorted(found.parts.items()) if keep is None or month in keep]
    hidden = [StructField(name, StringType()) for name in (VERSION, BATCH)]
    names = [*wanted.names, *([BATCH] if with_batch else [])]
    full = StructType([*wanted.fields, *hidden])
    if not folders:
        return spark.createDataFrame([], full).select(*names)
    return spark.read.schema(full).option("basePath", path).parquet(*folders).select(*names)


def folder_value(value) -> str:
    """How a partition folder names ``value``."""
    return NULL_FOLDER if value is None else str(value)


def table_schema(df: DataFrame) -> StructType:
    return df.drop(BATCH).schema


def store(df: DataFrame, path: str, batch: str | Column, period_col: str | None, laid_out: bool = False) -> dict[tuple[str, str], Part]:
    """Write ``df`` into a new data folder of the table at ``path``; no reader sees it before a commit.

    ``batch`` names the batch of the rows, unless ``df`` has a column ``batch_`` that does.

    Rows of many months are range-partitioned first, so that a task writes few
    files and a month with most of the rows is still spread over several tasks.
    ``laid_out`` says that ``df`` has been partitioned by month already.
    """
    spark, folder = df.sparkSession, f"{VERSION}={uuid.uuid4().hex}"
    by = [period_col, BATCH] if period_col else [BATCH]
    rows = df if BATCH in df.columns else df.withColumn(BATCH, F.lit(batch) if isinstance(batch, str) else batch.cast("string"))
    if period_col and not laid_out:
        spread = F.xxhash64(*[F.col(c) for c in df.columns if c not in by])
        rows = rows.repartitionByRange(F.col(period_col).asc_nulls_first(), BATCH, spread)
    target = f"{path.rstrip('/')}/{folder}"
    try:
        rows.write.partitionBy(*by).parquet(target)
        leaves = [target]
        for _ in by:
            leaves = [leaf for above in leaves for leaf in fs.list_dir(spark, above) if "=" in leaf.rsplit("/", 1)[-1]]
        counts = {}
        if leaves:
            types = StructType([rows.schema[c] for c in by])
            counts = {tuple(map(folder_value, r[:-1])): r[-1]
                      for r in spark.read.schema(types).parquet(target).groupBy(*by).count().collect()}
    except Exception:
        fs.remove_own(spark, target)
        raise
    parts = {}
    for leaf in leaves:
        names = leaf.split("/")[-len(by):]
        values = tuple(unquote(name.split("=", 1)[1]) for name in names)
        parts[values if period_col else ("", *values)] = Part("/".join([folder, *names]), counts[values])
    return parts


def commit(spark: SparkSession, path: str, change: Callable[[Snapshot], Snapshot]) -> Snapshot:
    """Add the version that ``change`` makes of the newest one, again while other jobs come first.

    ``change`` returns the new parts and schema, or raises :class:`Outdated` if
    its rows no longer follow from the version it is given.
    """
    while True:
        before = latest(spark, path)
        after = change(before)
        entry = {"version": before.version + 1, "schema": after.schema.jsonValue(), "period_col": after.period_col,
                 "parts": [[*key, part.folder, part.rows] for key, part in sorted(after.parts.items())]}
        if fs.create_once(spark, f"{path.rstrip('/')}/{LOG}/{entry['version']:012d}.json", json.dumps(entry)):
            return Snapshot(entry["version"], after.schema, after.period_col, after.parts)


def merged_schema(old: StructType, new: StructType) -> StructType:
    """The old columns, then those that are new."""
    return StructType([*old.fields, *(f for f in new.fields if f.name not in old.names)])


def unused_folders(spark: SparkSession, path: str, keep_versions: int = 10) -> list[str]:
    """Data folders that none of the last ``keep_versions`` versions names.

    A write that has not been committed yet is among them: remove none that is
    younger than the longest job.
    """
    log = f"{path.rstrip('/')}/{LOG}"
    kept = sorted(f for f in fs.list_dir(spark, log) if f.endswith(".json"))[-keep_versions:]
    named = {part[2].split("/")[0] for f in kept for part in json.loads(fs.read_text(spark, f))["parts"]}
    return sorted(p for p in fs.list_dir(spark, path) if f"/{VERSION}=" in p and p.rsplit("/", 1)[-1] not in named)
