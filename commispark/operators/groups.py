"""Groups of things that are linked, directly or over others."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from commispark.session import checkpoint_dir, unique_name
from commispark.sinks import fs


def connected(links: DataFrame) -> DataFrame:
    """``(node, label)`` for all ends of ``links`` (``a``, ``b``); linked nodes have equal labels, others do not.

    Every node moves to its smallest neighbour, and links follow until none is
    left. Nodes are ordered by their hash, so a round shortens even a long chain by
    a fixed share. Each step is stored in the shared checkpoint folder: a lost
    executor costs one step, and the plan does not grow.
    """
    spark, folder, written = links.sparkSession, f"{checkpoint_dir(links.sparkSession)}/{unique_name('groups')}", []

    def store(df: DataFrame) -> DataFrame:
        written.append(f"{folder}/{len(written)}")
        df.write.parquet(written[-1])
        return spark.read.schema(df.schema).parquet(written[-1])

    node = lambda c: F.struct(F.xxhash64(c).alias("h"), F.col(c).alias("v"))
    links = links.select(node("a").alias("a"), node("b").alias("b"))
    labels = None
    while True:
        ends = links.select(F.col("a").alias("node"), "b").union(links.select(F.col("b").alias("node"), "a"))
        step = store(ends.groupBy("node").agg(F.min("b").alias("next")).select("node", F.least("node", "next").alias("next")))
        labels = step.withColumnRenamed("next", "label") if labels is None else labels.join(
            step.withColumnRenamed("node", "label"), "label", "left").select("node", F.coalesce("next", "label").alias("label"))
        moved = (links.join(step.select(F.col("node").alias("a"), F.col("next").alias("new_a")), "a")
                 .join(step.select(F.col("node").alias("b"), F.col("next").alias("new_b")), "b").where("new_a <> new_b")
                 .select(F.least("new_a", "new_b").alias("a"), F.greatest("new_a", "new_b").alias("b")))
        links = store(moved.distinct())
        if links.isEmpty():
            break
    result = store(labels.select(F.col("node.v").alias("node"), F.col("label.v").alias("label")))
    for path in written[:-1]:
        fs.remove_own(spark, path)
    return result
