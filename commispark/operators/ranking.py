"""Row positions inside groups that stay balanced when one group is huge.

A plain ``row_number() OVER (PARTITION BY key ORDER BY ...)`` sends every row
of a key to one task, so a seller holding a third of a month's rows becomes a
single straggler task that sorts and buffers all of them. Here the rows are
range-partitioned on ``(key, order)`` instead: Spark samples the keys, so a
hot group is cut into several contiguous ranges of similar size. Each range
numbers its own rows, a tiny per-range count table turns into offsets, and
``offset + local number`` is the exact position in the group.

The range-partitioned rows are checkpointed to the shared checkpoint folder
before they are used twice. Range bounds come from sampling, and a sample
depends on the order rows arrive in and on the RDD it is drawn from; two
separately planned range shuffles (the row branch and the pruned count
branch) could therefore cut the same group at different places. Reading both
branches from one stored copy keeps the range ids consistent, also when an
executor is lost and work is redone.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from commispark.session import cut_lineage


def _null_safe_on(left: DataFrame, right: DataFrame, cols: list[str]) -> Column:
    cond = None
    for c in cols:
        part = left[c].eqNullSafe(right[c])
        cond = part if cond is None else cond & part
    return cond


def _group_key(keys: list[str]) -> Column:
    """A never-null key equal for rows of the same group (null values included).

    Joining on this one plain column keeps the partitioning of the window
    that produced the local numbers, so the big side is not shuffled again
    (a null-safe comparison would hash different expressions).
    """
    return F.struct(*[F.struct(F.col(k).isNull().alias("n"), F.col(k).alias("v")).alias(f"k{i}") for i, k in enumerate(keys)])


def position_in_group(df: DataFrame, keys: list[str], order: list[Column],
                      out: str = "_pos", totals: dict[str, str] | None = None) -> DataFrame:
    """Add ``out``: 1-based position of each row in its ``keys`` group by ``order``.

    ``order`` must make positions deterministic up to identical rows. Null keys
    form one group. All columns of ``df`` are stored once on the way, so select
    the needed ones first. ``totals`` maps names of further columns to the columns
    whose sum over the whole group they hold.
    """
    totals = totals or {}
    key_order = [F.col(k).asc_nulls_first() for k in keys]
    ranged = cut_lineage(df.repartitionByRange(*key_order, *order)
                         .withColumns({"_range": F.spark_partition_id(), "_group": _group_key(keys)}))
    local = ranged.withColumn(
        "_local", F.row_number().over(Window.partitionBy("_range", "_group").orderBy(*order)))
    sizes = ranged.groupBy("_range", "_group").agg(F.count(F.lit(1)).alias("_n"), *[F.sum(c).alias(name) for name, c in totals.items()])
    before = Window.partitionBy("_group").orderBy("_range").rowsBetween(Window.unboundedPreceding, -1)
    offsets = sizes.select("_range", "_group", F.coalesce(F.sum("_n").over(before), F.lit(0)).alias("_offset"),
                           *[F.sum(name).over(Window.partitionBy("_group")).alias(name) for name in totals])
    # Keys are taken from the group, so rows need not carry them twice.
    return (local.join(offsets, ["_range", "_group"], "inner")
            .withColumns({k: F.col("_group")[f"k{i}"]["v"] for i, k in enumerate(keys)})
            .withColumn(out, (F.col("_offset") + F.col("_local")).cast("long"))
            .drop("_range", "_group", "_local", "_offset"))


def fill_down(df: DataFrame, keys: list[str], order: str, value: str, out: str) -> DataFrame:
    """Add ``out``: the latest non-null ``value`` at or above each row.

    Rows are ordered by ``order`` within each ``keys`` group; rows above the
    first non-null value get null. A large group is cut into range
    partitions: each range fills its own rows, and the last value
    of the earlier ranges of the same group (one small row per range) fills
    whatever is still null at the top of a range.
    """
    ranged = cut_lineage(df.repartitionByRange(*[F.col(k).asc_nulls_first() for k in keys], F.col(order))
                         .withColumns({"_range": F.spark_partition_id(), "_group": _group_key(keys)}))
    upto = Window.partitionBy("_range", "_group").orderBy(order).rowsBetween(Window.unboundedPreceding, 0)
    local = ranged.withColumn("_local", F.last(value, ignorenulls=True).over(upto))
    tails = ranged.groupBy("_range", "_group").agg(
        F.max(F.when(F.col(value).isNotNull(), F.struct(F.col(order).alias("o"), F.col(value).alias("v"))))
        .alias("_tail"))
    before = Window.partitionBy("_group").orderBy("_range").rowsBetween(Window.unboundedPreceding, -1)
    carry = tails.select("_range", "_group", F.last("_tail", ignorenulls=True).over(before)["v"].alias("_carry"))
    return (local.join(carry, ["_range", "_group"], "inner")
            .withColumn(out, F.coalesce(F.col("_local"), F.col("_carry")))
            .drop("_range", "_group", "_local", "_carry"))
