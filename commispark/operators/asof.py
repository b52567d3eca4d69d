"""The latest earlier row of another table, for each row (as-of join).

Both tables are stacked, sorted by key and time, and every row takes the last
right row above it. No pairs are built, so repeated rows never multiply, and a key
that holds a large share of the rows is spread over many tasks.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from commispark.operators.ranking import fill_down


def latest_before(left: DataFrame, right: DataFrame, key: str, time: str, tie: str, found: str = "found") -> DataFrame:
    """``left`` with ``found``: the columns of the latest ``right`` row of the same ``key``, or null.

    Latest means the greatest ``time`` that is not after the left row's own, and
    among equals the greatest ``tie``. Null keys match nothing, and neither do
    null times. Select the needed columns first: all are stored on the way.
    """
    columns = [c for c in right.columns if c != key]
    usable = right.dropna(subset=[key, time])
    order = lambda is_left, place: F.struct(F.col(time).alias("t"), F.lit(is_left).alias("left"), place.alias("place"))
    no_place = F.lit(None).cast(right.schema[tie].dataType)
    stacked = usable.select(key, order(False, F.col(tie)).alias("_order"), F.struct(*columns).alias("_right")).unionByName(
        left.select(key, order(True, no_place).alias("_order"), F.struct(*left.columns).alias("_left")), allowMissingColumns=True)
    filled = fill_down(stacked, [key], "_order", "_right", found).where(F.col("_left").isNotNull())
    known = F.col(f"_left.{key}").isNotNull() & F.col(f"_left.{time}").isNotNull()
    return filled.select("_left.*", F.when(known, F.col(found)).alias(found))
