"""Session sizing helpers."""

import time

from pyspark.sql import functions as F

from commispark.session import SHUFFLE_CLEANUP, SHUFFLE_TARGET_BYTES, cut_lineage, shuffle_partitions_for


def test_shuffle_partitions_grow_with_input_within_bounds():
    assert shuffle_partitions_for(0) == 200
    assert shuffle_partitions_for(1000 * SHUFFLE_TARGET_BYTES) == 1000
    assert shuffle_partitions_for(1000 * SHUFFLE_TARGET_BYTES + 1) == 1001
    assert shuffle_partitions_for(10 ** 18) == 200_000
    assert shuffle_partitions_for(5 * SHUFFLE_TARGET_BYTES, minimum=1) == 5


def test_a_lineage_cut_leaves_no_shuffle_files(spark):
    files = lambda: spark._jvm.org.apache.spark.SparkEnv.get().blockManager().diskBlockManager().getAllFiles().size()
    grouped = spark.range(1000).groupBy((F.col("id") % 7).alias("k")).count()
    setting, before = spark.conf.get(SHUFFLE_CLEANUP), files()
    stored = cut_lineage(grouped)
    until = time.monotonic() + 20  # files are removed in the background
    while files() > before and time.monotonic() < until:
        time.sleep(0.1)
    assert files() <= before
    assert stored.count() == grouped.count() == 7
    assert spark.conf.get(SHUFFLE_CLEANUP) == setting
