"""Streaming jobs: sales files into history, running seller gross, clawbacks per month."""

from __future__ import annotations

import hashlib
import posixpath

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from commispark.functions.codes import movement_sign
from commispark.functions.dates import period_key
from commispark.functions.text import INGEST_STRIP, scrub_string_columns
from commispark.operators import clawbacks as cb
from commispark.session import checkpoint_dir, history_path
from commispark.sinks import history as hist
from commispark.sources.schemas import SCHEMAS
from commispark.sources.tables import read_table

INPUT_FILE = "input_file"


def read_stream(spark: SparkSession, folder: str, table: str) -> DataFrame:
    """Stream the Parquet files of ``table`` in ``folder``, single files as well as folders of part files.

    A batch takes all files that have arrived: every batch stores its results, so
    a backlog of many files costs no more steps than one file.
    Adds ``input_file``, a stable hash of the file a row came from, used to
    tell each file's rows apart in a history.
    """
    df = spark.readStream.schema(SCHEMAS[table]).parquet(posixpath.join(folder, f"{table}*.parquet"))
    return df.withColumn(INPUT_FILE, F.xxhash64(F.col("_metadata.file_path")))


def _source_tag(folder: str) -> str:
    return hashlib.sha1(folder.rstrip("/").encode()).hexdigest()[:10]


def _locations(spark: SparkSession, name: str, folder: str) -> tuple[str, str]:
    """Output table and checkpoint of stream job ``name`` over source ``folder``."""
    tag = f"{name}_{_source_tag(folder)}"
    return history_path(spark, tag), posixpath.join(checkpoint_dir(spark).rstrip("/"), "streams", tag)


def _run(query) -> None:
    query.awaitTermination()
    if query.exception() is not None:
        raise query.exception()


SALES_STREAM_COLUMNS = ["line_no", "contrato", "razon_social", "vendedor", "estado", "fecha_proceso",
                        "periodo_", "source_file"]


def sales_files_to_history(spark: SparkSession, folder: str, history: str, checkpoint: str,
                           available_now: bool = True):
    """Start the stream that files sales rows into the period-partitioned history.

    Every row is cleaned and filed under its own process month (late rows
    included). Rows that came from the same file before are replaced.
    """
    rows = read_stream(spark, folder, "activations")
    cleaned = scrub_string_columns(rows, INGEST_STRIP).withColumn(
        "periodo_", period_key(F.col("fecha_proceso")))

    def write(batch: DataFrame, batch_id: int) -> None:
        hist.append_sources(batch.select(*SALES_STREAM_COLUMNS, INPUT_FILE), history, INPUT_FILE)

    writer = cleaned.writeStream.foreachBatch(write).option("checkpointLocation", checkpoint)
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="1 minute")
    return writer.start()


def stream_sales_files_to_history(spark: SparkSession, root: str) -> DataFrame:
    """Run the sales stream over ``root`` until caught up; return the history."""
    history, checkpoint = _locations(spark, "sales_stream_history", root)
    _run(sales_files_to_history(spark, root, history, checkpoint))
    return hist.read_history(spark, history).select(*SALES_STREAM_COLUMNS)


def seller_month_gross_stream(spark: SparkSession, folder: str, result: str, checkpoint: str,
                              available_now: bool = True):
    """Start the running (month, seller) gross aggregation.

    The aggregation state lives in the checkpoint, so a restart continues
    from the last committed batch. Each batch emits the new totals of the
    groups it changed (update mode), and those rows replace their keys in
    the result table, month by month. Late rows simply update their own
    month; there is no watermark because a month can always be reopened.
    """
    rows = read_stream(spark, folder, "activations").where(F.col("vendedor").isNotNull())
    totals = (rows.groupBy(period_key(F.col("fecha_proceso")).alias("periodo_"), "vendedor")
              .agg(F.sum(movement_sign(F.col("estado"))).cast("long").alias("gross"),
                   F.count(F.lit(1)).alias("lines")))

    def write(batch: DataFrame, batch_id: int) -> None:
        batch = batch.persist()
        try:
            hist.upsert_by_key(batch.sparkSession, batch, result, ["periodo_", "vendedor"])
        finally:
            batch.unpersist()

    writer = totals.writeStream.outputMode("update").foreachBatch(write).option("checkpointLocation", checkpoint)
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="1 minute")
    return writer.start()


def stream_seller_month_gross(spark: SparkSession, root: str) -> DataFrame:
    """Run the running seller gross over ``root`` until caught up; return the totals."""
    result, checkpoint = _locations(spark, "seller_month_gross_stream", root)
    _run(seller_month_gross_stream(spark, root, result, checkpoint))
    return hist.read_history(spark, result).select("periodo_", "vendedor", "gross", "lines")


CLAWBACK_STREAM_COLUMNS = ["periodo_", "line_no", "contrato", "reversion", "tipo_reversion"]


def clawbacks_stream(spark: SparkSession, folder: str, rules: DataFrame, deacs_history: str,
                     result: str, checkpoint: str, available_now: bool = True):
    """Start the stream that recomputes a month's clawbacks when its rows arrive.

    Arriving deactivations are filed into a history (by input file, so that
    a replay replaces them); then every month the batch touched is
    recomputed whole from that history, because netting depends on all the
    month's rows, and replaces the month's clawback partition.
    """
    rows = read_stream(spark, folder, "deactivations")

    def write(batch: DataFrame, batch_id: int) -> None:
        months = hist.append_sources(batch, deacs_history, INPUT_FILE)
        if not months:
            return
        stored = hist.read_history(batch.sparkSession, deacs_history, months=months).drop(INPUT_FILE)
        priced = cb.compute_clawbacks(stored, rules, CLAWBACK_STREAM_COLUMNS).select(*CLAWBACK_STREAM_COLUMNS)
        hist.replace_months(priced, result, months)

    writer = rows.writeStream.foreachBatch(write).option("checkpointLocation", checkpoint)
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="1 minute")
    return writer.start()


def stream_clawbacks(spark: SparkSession, root: str) -> DataFrame:
    """Run the clawback stream over ``root`` until caught up; return the clawbacks."""
    result, checkpoint = _locations(spark, "clawbacks_stream", root)
    deacs_history, _ = _locations(spark, "deactivations_stream_history", root)
    rules = read_table(spark, root, "clawback_rules")
    _run(clawbacks_stream(spark, root, rules, deacs_history, result, checkpoint))
    return hist.read_history(spark, result).select(*CLAWBACK_STREAM_COLUMNS)
