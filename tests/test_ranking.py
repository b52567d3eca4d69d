"""Skew-safe positions and fill-down against plain windows, with one hot group
cut across several range partitions, a null key and repeated rows."""

from pyspark.sql import Window
from pyspark.sql import functions as F

from commispark.operators.ranking import fill_down, position_in_group


def _rows():
    hot = [("hot", i, f"h{i}" if i % 11 == 0 else None) for i in range(1, 1201)]
    cold = [(f"k{j}", i, "x" if i == 2 else None) for j in range(40) for i in range(1, 6)]
    null_key = [(None, i, "n" if i == 4 else None) for i in range(1, 30)]
    repeated = [("hot", 5, None), ("hot", 5, None), ("k1", 3, None)]
    return hot + cold + null_key + repeated


def _with_partitions(spark, n, fn):
    """Run ``fn`` with ``n`` shuffle partitions that adaptive execution keeps
    apart (on tiny data it would merge all ranges into one)."""
    keys = {"spark.sql.shuffle.partitions": str(n),
            "spark.sql.adaptive.coalescePartitions.enabled": "false"}
    old = {k: spark.conf.get(k) for k in keys}
    for k, v in keys.items():
        spark.conf.set(k, v)
    try:
        return fn()
    finally:
        for k, v in old.items():
            spark.conf.set(k, v)


def test_hot_group_spans_several_ranges(spark):
    df = spark.createDataFrame(_rows(), "g string, o long, v string").repartition(7)
    ranges = _with_partitions(spark, 24, lambda: df.repartitionByRange(F.col("g").asc_nulls_first(), "o")
                              .where(F.col("g") == "hot").select(F.spark_partition_id()).distinct().count())
    assert ranges > 3


def test_skew_safe_positions_equal_window_positions(spark):
    df = spark.createDataFrame(_rows(), "g string, o long, v string").repartition(7)
    order = [F.col("o").desc(), F.col("v").asc_nulls_first()]

    def run(spread):
        window = Window.partitionBy("g").orderBy(*order)
        out = position_in_group(df, ["g"], order, "p") if spread else df.withColumn("p", F.row_number().over(window))
        return sorted((r.g or "", r.o, r.v or "", r.p) for r in out.collect())

    safe = _with_partitions(spark, 24, lambda: run(True))
    plain = _with_partitions(spark, 24, lambda: run(False))
    assert len(safe) == len(_rows())
    assert safe == plain


def test_skew_safe_fill_down_equals_window_fill_down(spark):
    rows = [r for r in _rows() if r not in (("hot", 5, None), ("k1", 3, None))]
    df = spark.createDataFrame(rows, "g string, o long, v string").repartition(7)

    def run(spread):
        window = Window.partitionBy("g").orderBy("o").rowsBetween(Window.unboundedPreceding, 0)
        out = fill_down(df, ["g"], "o", "v", "f") if spread else df.withColumn("f", F.last("v", ignorenulls=True).over(window))
        return sorted((r.g or "", r.o, r.f or "") for r in out.collect())

    safe = _with_partitions(spark, 24, lambda: run(True))
    plain = _with_partitions(spark, 24, lambda: run(False))
    assert len(safe) == len(rows)
    assert safe == plain
