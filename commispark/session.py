"""Spark session defaults and shared-storage locations used by the jobs."""

from __future__ import annotations

import posixpath
import uuid

from pyspark.sql import DataFrame, SparkSession

# Settings the jobs are designed around: adaptive execution re-plans joins
# from runtime sizes (broadcasting small sides only once their size is
# measured), splits skewed join partitions and coalesces small shuffles.
RECOMMENDED_CONF = {
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.sources.partitionOverwriteMode": "static",
    "spark.sql.execution.arrow.pyspark.enabled": "true",
    # Shuffle partitions are sized for their data after each stage: start
    # from many (see shuffle_partitions_for) and let adaptive execution merge
    # them towards this size.
    "spark.sql.adaptive.advisoryPartitionSizeInBytes": "256m",
    "spark.sql.files.maxPartitionBytes": "256m",
    # Lineage cuts (see cut_lineage) are removed once no plan uses them.
    "spark.cleaner.referenceTracking.cleanCheckpoints": "true",
    "spark.ui.enabled": "false",
}

# Target bytes per shuffle partition before adaptive coalescing.
SHUFFLE_TARGET_BYTES = 256 * 1024 * 1024


def shuffle_partitions_for(input_bytes: int, minimum: int = 200, maximum: int = 200_000) -> int:
    """Initial shuffle partition count for a job reading ``input_bytes``.

    One partition per 256 MB of input, within ``[minimum, maximum]``: large
    enough that no shuffle partition outgrows executor memory at full scale,
    and adaptive execution coalesces the excess on small inputs. Pass it as
    ``spark.sql.shuffle.partitions`` when building the session.
    """
    wanted = -(-int(input_bytes) // SHUFFLE_TARGET_BYTES)
    return max(minimum, min(maximum, wanted))

# Session option naming the folder that holds the history tables.
WAREHOUSE_OPTION = "commispark.warehouse.dir"

# Removes the shuffle files of a query as soon as it has ended.
SHUFFLE_CLEANUP = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"


def build_session(master: str | None = None, app_name: str = "commispark",
                  conf: dict[str, str] | None = None) -> SparkSession:
    """Create (or reuse) a session with the recommended settings."""
    builder = SparkSession.builder.appName(app_name)
    if master:
        builder = builder.master(master)
    for key, value in {**RECOMMENDED_CONF, **(conf or {})}.items():
        builder = builder.config(key, value)
    return builder.getOrCreate()


def _join(root: str, *parts: str) -> str:
    return posixpath.join(root.rstrip("/"), *parts)


def warehouse_dir(spark: SparkSession) -> str:
    """Folder of the history tables.

    ``commispark.warehouse.dir`` when set, else the session's SQL warehouse
    folder, which a cluster points at shared storage.
    """
    conf = spark.conf
    path = conf.get(WAREHOUSE_OPTION, None) or conf.get("spark.sql.warehouse.dir")
    if path.startswith("file:"):
        path = path[len("file:"):]
    return path


def history_path(spark: SparkSession, table: str) -> str:
    """Location of a named history table under the warehouse folder."""
    return _join(warehouse_dir(spark), table)


def checkpoint_dir(spark: SparkSession) -> str:
    """The shared checkpoint folder.

    ``spark.checkpoint.dir`` when the cluster names one, else a folder under
    the warehouse (also shared storage). Streaming checkpoints and lineage
    cuts live there so that any executor and a restarted driver reach them.
    """
    path = spark.sparkContext.getCheckpointDir() or spark.conf.get("spark.checkpoint.dir", None)
    return path or _join(warehouse_dir(spark), "_checkpoints")


def cut_lineage(df: DataFrame) -> DataFrame:
    """Materialise ``df`` in the shared checkpoint folder (reliable checkpoint).

    The stored rows need none of the shuffles that led to them, so these are
    removed at once: a job of several steps takes the disk of its largest step,
    not of all together.
    """
    spark = df.sparkSession
    if not spark.sparkContext.getCheckpointDir():
        spark.sparkContext.setCheckpointDir(_join(checkpoint_dir(spark), "lineage"))
    before = spark.conf.get(SHUFFLE_CLEANUP)
    spark.conf.set(SHUFFLE_CLEANUP, "true")
    try:
        return df.select("*").checkpoint(eager=True)  # the setting holds for queries made under it
    finally:
        spark.conf.set(SHUFFLE_CLEANUP, before)


def unique_name(prefix: str) -> str:
    return f"{prefix}-{uuid.uuid4().hex[:12]}"
