"""History tables: Parquet tables by month (``periodo_``, yyyymm) that several jobs can write at once.

* :func:`replace_period`, :func:`replace_months` - a batch replaces its months:
  an empty batch clears them, other months are untouched, and rerunning gives
  the same months.
* :func:`append_rows` - rows are added to their months; a rerun under the same
  name takes the place of the rows that it added before.
* :func:`append_sources` - the same for rows that name their source, whatever
  they were delivered with.
* :func:`update_by_key` - listed columns of rows matching a patch key take
  the patch values (nulls included); rows are never inserted or removed.
  :func:`update_by_month` does the same for a table that is about to be stored.
* :func:`merge_by_key` - the same, and keys that no row has are added.
* :func:`patch_table`, :func:`upsert_by_key` - change the touched months of a
  stored table, computed again if another job has changed them meanwhile.
* :func:`replace_table` - a whole new version of a table.
* :func:`export_csv`, :func:`export_findings` - exports with row counts.

:mod:`commispark.sinks.versions` says how tables are stored.
"""

from __future__ import annotations

import csv
import io
from collections.abc import Callable

from pyspark.sql import Column, DataFrame, Observation, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from commispark.operators.rows import keep_first
from commispark.session import unique_name
from commispark.sinks import fs, versions

PERIOD = "periodo_"
# Batch of the rows that came with their month's own delivery.
MONTH_BATCH = "month"
# A month with more rows is stored by several tasks.
TASK_ROWS = 500_000


def table_exists(spark: SparkSession, path: str) -> bool:
    return versions.latest(spark, path).version > 0


def read_history(spark: SparkSession, path: str, schema: StructType | str | None = None, with_batch: bool = False,
                 months: list | None = None) -> DataFrame:
    """The newest version of a history table, of all ``months`` or some.

    ``with_batch`` adds ``batch_``, which tells what a row came with.
    """
    return versions.read(spark, path, schema, months=months, with_batch=with_batch)


def replace_months(batch: DataFrame, path: str, months: list[int] | None = None, period_col: str = PERIOD,
                   batch_name: str | Column = MONTH_BATCH) -> dict[str, int]:
    """Replace ``months`` of the table at ``path`` (default: those in ``batch``) with ``batch``, all at once.

    Returns the rows written per month. A failed or stopped load leaves the
    table as it was.
    """
    parts = versions.store(batch, path, batch_name, period_col)
    gone = {month for month, _ in parts} | {str(m) for m in months or []}

    def change(now: versions.Snapshot) -> versions.Snapshot:
        kept = {key: part for key, part in now.parts.items() if key[0] not in gone}
        return versions.Snapshot(now.version, versions.merged_schema(now.schema, versions.table_schema(batch)), period_col, kept | parts)

    versions.commit(batch.sparkSession, path, change)
    return versions.Snapshot(parts=parts).rows_by_month()


def create_table(batch: DataFrame, path: str, batch_name: str | Column = MONTH_BATCH, period_col: str = PERIOD,
                 laid_out: bool = False) -> dict[str, int] | None:
    """Store ``batch`` as a new table; returns the rows per month, or None if another job has created it first.

    ``laid_out`` says that ``batch`` has been partitioned by month already.
    """
    parts = versions.store(batch, path, batch_name, period_col, laid_out)

    def change(now: versions.Snapshot) -> versions.Snapshot:
        if now.version:
            raise versions.Outdated
        return versions.Snapshot(0, versions.table_schema(batch), period_col, parts)

    try:
        versions.commit(batch.sparkSession, path, change)
    except versions.Outdated:
        return None
    return versions.Snapshot(parts=parts).rows_by_month()


def replace_period(batch: DataFrame, path: str, month: int, period_col: str = PERIOD) -> int:
    """Replace month ``month`` of the table at ``path`` with ``batch``; returns the rows written.

    A row of another month fails the job (late rows belong to their own month
    and are appended separately).
    """
    # A filter cannot be pruned away like an unused column, so the check
    # always runs, in the same pass as the write.
    checked = batch.where(F.when(F.col(period_col) == F.lit(int(month)), F.lit(True))
                          .otherwise(F.raise_error(F.lit(f"row outside month {month} in its batch"))))
    return sum(replace_months(checked, path, [int(month)], period_col).values())


def append_rows(batch: DataFrame, path: str, name: str | Column | None = None, period_col: str = PERIOD) -> dict[str, int]:
    """Add ``batch`` to its months; returns the rows per month.

    Rows that were added under the same ``name`` before are replaced, so a
    retried load never doubles. A column as ``name`` names every row's own
    source. Without a name, nothing is replaced.
    """
    parts = versions.store(batch, path, name if name is not None else unique_name("rows"), period_col)
    names = {batch_name for _, batch_name in parts} | ({name} if isinstance(name, str) else set())

    def change(now: versions.Snapshot) -> versions.Snapshot:
        kept = {key: part for key, part in now.parts.items() if key[1] not in names}
        return versions.Snapshot(now.version, versions.merged_schema(now.schema, versions.table_schema(batch)), period_col, kept | parts)

    versions.commit(batch.sparkSession, path, change)
    return versions.Snapshot(parts=parts).rows_by_month()


def append_sources(batch: DataFrame, path: str, source: str, period_col: str = PERIOD) -> list:
    """Add ``batch`` to its months, in place of all rows that came from the same sources before; returns the changed months.

    The column ``source`` tells where a row came from. The rows of all sources are
    stored together: a folder for each would cost more than its rows once there are many.
    """
    spark, sources = batch.sparkSession, batch.select(source).distinct()
    if not table_exists(spark, path) or read_history(spark, path).join(sources, source, "left_semi").isEmpty():
        return list(append_rows(batch, path, period_col=period_col))

    def touched(table: DataFrame) -> DataFrame:
        return table.join(sources, source, "left_semi").select(period_col).union(batch.select(period_col))

    def rebuild(rows: DataFrame) -> DataFrame:
        return rows.join(sources, source, "left_anti").unionByName(batch.withColumn(versions.BATCH, F.lit(unique_name("rows"))))

    return _rewrite_months(spark, path, touched, rebuild, period_col)


def update_by_key(target: DataFrame, patch: DataFrame, keys: list[str], columns: list[str],
                  patch_order: str | None = None) -> DataFrame:
    """Target rows with ``columns`` taken from the patch row of the same key.

    Whole keys must match (a null key part never matches). Duplicate patch
    keys resolve to the first row by ``patch_order``. A null in the patch
    overwrites. Keys and other columns never change; no row is added or lost.
    """
    if patch_order:
        patch = keep_first(patch, keys, patch_order, columns)
    p = patch.select(*[F.col(k).alias(f"_key_{k}") for k in keys],
                     *[F.col(c).alias(f"_new_{c}") for c in columns], F.lit(True).alias("_matched"))
    cond: Column | None = None
    for k in keys:
        part = target[k] == p[f"_key_{k}"]
        cond = part if cond is None else cond & part
    joined = target.join(p, cond, "left")
    matched = F.coalesce(F.col("_matched"), F.lit(False))
    out = []
    for c in target.columns:
        if c in columns:
            out.append(F.when(matched, F.col(f"_new_{c}")).otherwise(target[c]).alias(c))
        else:
            out.append(target[c])
    extra = [F.when(matched, F.col(f"_new_{c}")).alias(c) for c in columns if c not in target.columns]
    return joined.select(*out, *extra, matched.alias("_touched"))


def update_by_month(target: DataFrame, patch: DataFrame, keys: list[str], columns: list[str], patch_order: str | None = None,
                    period_col: str = PERIOD) -> DataFrame:
    """:func:`update_by_key` without ``_touched``, partitioned by month for storing.

    The values of ``patch`` are sent to the months that have their key, so the
    rows of ``target`` with all their columns move once, not to the patch first
    and to their month after that.
    """
    if patch_order:
        patch = keep_first(patch, keys, patch_order, columns)
    new = patch.select(*keys, F.struct(*[F.col(c).alias(c) for c in columns]).alias("_new"))
    sent = target.select(*keys, period_col).distinct().join(new, keys).withColumn("_sent", F.lit(True))
    # Rows without a whole key match nothing; their numbers and times spread them.
    whole = F.concat(*[F.col(k).cast("string") for k in keys]).isNotNull()
    others = [name for name, kind in target.dtypes if kind != "string"]
    place = F.xxhash64(*keys, *[F.when(~whole, F.col(c)) for c in others])
    largest = target.groupBy(period_col).count().agg(F.max("count")).first()[0] or 0
    slices = largest // TASK_ROWS + 1
    rows = (target.unionByName(sent, allowMissingColumns=True).withColumn("_place", place)
            .withColumn("_slice", F.pmod("_place", F.lit(slices))).repartition(period_col, "_slice"))
    found = F.first("_new", ignorenulls=True).over(Window.partitionBy(period_col, "_slice", "_place", *keys))
    rows = rows.withColumn("_found", found).where("_sent IS NULL")
    value = lambda c: F.when(F.col("_found").isNotNull(), F.col("_found")[c])
    return rows.select(*[value(c).otherwise(F.col(c)).alias(c) if c in columns else F.col(c) for c in target.columns],
                       *[value(c).alias(c) for c in columns if c not in target.columns])


def merge_by_key(target: DataFrame, patch: DataFrame, keys: list[str], columns: list[str],
                 patch_order: str | None = None) -> DataFrame:
    """:func:`update_by_key`, plus one row for every whole patch key that ``target`` lacks.

    An added row has the patch's columns of the target, and null in the others.
    ``_added`` marks it. A patch row with a null key part adds nothing.
    """
    if patch_order:
        patch = keep_first(patch, keys, patch_order)
    updated = update_by_key(target, patch, keys, columns).withColumn("_added", F.lit(False))
    new = patch.dropna(subset=keys).join(target.select(*keys), keys, "left_anti")
    rows = new.select(*[c for c in target.columns if c in patch.columns], F.lit(False).alias("_touched"), F.lit(True).alias("_added"))
    return updated.unionByName(rows, allowMissingColumns=True)


def _rewrite_months(spark: SparkSession, path: str, touched: Callable[[DataFrame], DataFrame],
                    rebuild: Callable[[DataFrame], DataFrame], period_col: str) -> list:
    """Replace the months that ``touched(table)`` lists by ``rebuild(their rows)``.

    Both are computed again if another job has changed these months meanwhile,
    so neither job's work is lost. Batches of a month stay apart.
    """
    while True:
        base = versions.latest(spark, path)
        months = [r[0] for r in touched(versions.read(spark, path, snapshot=base)).distinct().collect()]
        if not months:
            return []
        wanted = {versions.folder_value(m) for m in months}
        rows = rebuild(versions.read(spark, path, snapshot=base, months=months, with_batch=True))
        new = versions.store(rows, path, MONTH_BATCH, period_col)

        def change(now: versions.Snapshot) -> versions.Snapshot:
            of_months = lambda parts: {key: part for key, part in parts.items() if key[0] in wanted}
            if of_months(now.parts) != of_months(base.parts):
                raise versions.Outdated
            kept = {key: part for key, part in now.parts.items() if key[0] not in wanted}
            schema = versions.merged_schema(now.schema, versions.table_schema(rows))
            return versions.Snapshot(now.version, schema, period_col, kept | new)

        try:
            versions.commit(spark, path, change)
            return sorted(months, key=str)
        except versions.Outdated:
            continue


def rewrite_month(spark: SparkSession, path: str, month: int, rebuild: Callable[[DataFrame], DataFrame], period_col: str = PERIOD) -> int:
    """Replace the rows of ``month`` by ``rebuild(rows)``; returns how many there are.

    ``rebuild`` keeps the column ``batch_``, which tells what a row came with. It
    runs again if another job has changed the month meanwhile.
    """
    one = lambda table: table.where(F.col(period_col) == int(month)).select(period_col)
    _rewrite_months(spark, path, one, rebuild, period_col)
    return versions.latest(spark, path).rows_by_month().get(str(int(month)), 0)


def patch_table(spark: SparkSession, path: str, patch: DataFrame, keys: list[str], columns: list[str],
                patch_order: str | None = None, period_col: str = PERIOD) -> list:
    """Store ``columns`` of ``patch`` on the table's rows of the same key, as :func:`update_by_key` does.

    Only months with such a row are rewritten; returns them. ``patch`` is read
    several times, so store it first if it is expensive.
    """
    def touched(table: DataFrame) -> DataFrame:
        return table.join(patch.select(*keys), keys, "left_semi").select(period_col)

    def rebuild(rows: DataFrame) -> DataFrame:
        return update_by_key(rows, patch, keys, columns, patch_order).drop("_touched")

    return _rewrite_months(spark, path, touched, rebuild, period_col)


def upsert_by_key(spark: SparkSession, updates: DataFrame, path: str, keys: list[str], period_col: str = PERIOD) -> list:
    """Insert or replace rows of ``updates`` by ``keys`` in the months they touch; other months are untouched."""
    if not table_exists(spark, path):
        append_rows(updates.limit(0), path, MONTH_BATCH, period_col)

    def rebuild(rows: DataFrame) -> DataFrame:
        kept = rows.join(updates, _all(rows, updates, keys), "left_anti")
        return kept.unionByName(updates.withColumn(versions.BATCH, F.lit(MONTH_BATCH)))

    return _rewrite_months(spark, path, lambda table: updates.select(period_col), rebuild, period_col)


def replace_table(df: DataFrame, path: str, partition_col: str | None = None) -> dict[str, int]:
    """Make ``df`` the whole content of the table at ``path``; readers see the old or the new one, never a mix.

    Returns the rows per month, or under an empty name if the table has no months.
    """
    parts = versions.store(df, path, MONTH_BATCH, partition_col)
    schema = versions.table_schema(df)
    versions.commit(df.sparkSession, path, lambda now: versions.Snapshot(now.version, schema, partition_col, parts))
    return versions.Snapshot(parts=parts).rows_by_month()


def export_csv(df: DataFrame, path: str) -> int:
    """Write ``df`` as the one CSV file ``path`` with a header, in its order; returns the exported rows.

    Tasks write pieces in parallel and the file system joins them.
    """
    obs = Observation(unique_name("rows"))
    pieces = f"{path}.{unique_name('pieces')}"
    df.observe(obs, F.count(F.lit(1)).alias("rows")).write.csv(pieces)
    _join_pieces(df.sparkSession, df.columns, pieces, path)
    fs.remove_own(df.sparkSession, pieces)
    return int(obs.get.get("rows", 0))


def export_csv_by(df: DataFrame, col: str, path_of: Callable[[object], str], sep: str = ",", only_name: bool = False,
                  **options) -> dict:
    """Write one CSV file with a header per value of ``col``, at ``path_of(value)``; returns the rows per value.

    With ``only_name``, ``col`` is not itself a column of the files.

    As :func:`export_csv`; a value with most of the rows is written by several
    tasks. ``options`` are those of Spark's CSV writer. ``df`` is read twice, so
    store it first if it is expensive.
    """
    spark = df.sparkSession
    counts = {r[0]: r[1] for r in df.groupBy(col).count().collect()}
    if not counts:
        return {}
    pieces = f"{path_of(min(counts, key=str))}.{unique_name('pieces')}"
    spread = F.xxhash64(*[F.col(c) for c in df.columns if c != col])
    copy = unique_name("_folder")
    columns = [c for c in df.columns if not only_name or c != col]
    (df.select(*columns, F.col(col).alias(copy)).repartitionByRange(F.col(copy).asc_nulls_first(), spread)
     .write.partitionBy(copy).options(sep=sep, **options).csv(pieces))
    for value in counts:
        _join_pieces(spark, columns, f"{pieces}/{copy}={versions.folder_value(value)}", path_of(value), sep)
    fs.remove_own(spark, pieces)
    return counts


def _join_pieces(spark: SparkSession, columns: list[str], folder: str, path: str, sep: str = ",") -> None:
    header = io.StringIO()
    csv.writer(header, delimiter=sep, lineterminator="\n").writerow(columns)
    fs.write_text(spark, f"{folder}/header", header.getvalue())
    parts = sorted(p for p in fs.list_dir(spark, folder) if p.rsplit("/", 1)[-1].startswith("part-"))
    fs.join_files(spark, [f"{folder}/header", *parts], path)


def write_by_value(df: DataFrame, path: str, col: str) -> None:
    """Overwrite ``path`` with one folder per value of ``col``.

    Rows are range-partitioned on the value and a hash of the row first, so
    each task holds a contiguous run of values: the write makes about one
    file per task plus one per value, instead of one per task and value, and
    a value holding most rows is still spread over several tasks.
    """
    spread = F.xxhash64(*[F.col(c) for c in df.columns if c != col])
    laid_out = df.repartitionByRange(F.col(col).asc_nulls_first(), spread)
    laid_out.write.mode("overwrite").partitionBy(col).parquet(path)


def export_findings(findings: DataFrame, path: str, check_col: str = "check_id") -> dict[str, int]:
    """Save findings partitioned by check and return the count per check."""
    write_by_value(findings, path, check_col)
    counts = findings.sparkSession.read.schema(findings.schema).parquet(path).groupBy(check_col).count().collect()
    return {r[0]: int(r[1]) for r in counts}


def _all(left: DataFrame, right: DataFrame, keys: list[str]) -> Column:
    cond = None
    for k in keys:
        part = left[k].eqNullSafe(right[k])
        cond = part if cond is None else cond & part
    return cond
