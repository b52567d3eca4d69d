"""The run log: how many rows each load, write and export brought, per month.

Every entry is a small JSON file of its own, so jobs that run together never
disturb each other.
"""

from __future__ import annotations

import datetime as dt
import json

from pyspark.sql import DataFrame, SparkSession

from commispark.session import history_path, unique_name
from commispark.sinks import fs

SCHEMA = "logged_at timestamp_ntz, job string, target string, periodo_ int, rows long"


def record(spark: SparkSession, job: str, target: str, rows: dict | int) -> None:
    """Log the ``rows`` that ``job`` brought to ``target``: their number, or that of each month."""
    now = dt.datetime.now(dt.timezone.utc).strftime("%Y-%m-%dT%H:%M:%S.%f")
    counts = rows if isinstance(rows, dict) else {None: rows}
    lines = [json.dumps({"logged_at": now, "job": job, "target": target, "rows": n,
                         "periodo_": int(month) if str(month).isdigit() else None}) for month, n in counts.items()]
    fs.write_text(spark, f"{history_path(spark, 'run_log')}/{unique_name(job)}.json", "\n".join(lines))


def read(spark: SparkSession) -> DataFrame:
    """All entries so far."""
    path = history_path(spark, "run_log")
    if not fs.exists(spark, path):
        return spark.createDataFrame([], SCHEMA)
    return spark.read.schema(SCHEMA).json(path)
