"""Prepares a documents table for training: language, near-duplicates, benchmarks, personal data, packing.

``STAGES`` lists the steps. Each takes ``(spark, docs, root)``, where ``root`` is
the folder of the side tables, and returns a DataFrame that is written as Parquet
and read again before the next. All but the last return documents.
"""

from __future__ import annotations

from collections.abc import Callable
from functools import wraps

from pyspark.sql import DataFrame, SparkSession

from commispark.llm import decontamination, jobs, language_id, near_duplicates, packing, pseudonyms
from commispark.session import checkpoint_dir, unique_name

# Python tasks get so much text at once. Spark's default of 10,000 rows is many times
# that, and every task of an executor holds several copies of its batch.
BATCH_BYTES = "4m"


def _in_small_batches(stage: Callable[[SparkSession, DataFrame, str], DataFrame]) -> Callable[[SparkSession, DataFrame, str], DataFrame]:
    """``stage`` with batches of ``BATCH_BYTES``. The session keeps the setting, as results are computed after the stage has returned."""
    @wraps(stage)
    def prepared(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
        spark.conf.set("spark.sql.execution.arrow.maxBytesPerBatch", BATCH_BYTES)
        return stage(spark, docs, root)
    return prepared


def keep_known_languages(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Documents in a language that the labelled ones teach; unlabelled and foreign texts may go."""
    return language_id.keep_identified(docs, language_id.train(docs))


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """One document of each group of near-duplicates."""
    return near_duplicates.keep_one_of_each(docs)


def drop_contaminated(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Documents without a passage of the benchmark."""
    return decontamination.remove_contaminated(docs, spark.read.parquet(f"{root}/benchmark.parquet"))


def replace_personal_data(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """All documents, with pseudonyms for personal data."""
    return pseudonyms.pseudonymize(docs, jobs.pseudonym_key(spark))


def pack_sequences(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """The token ids of all documents, in pieces, and their places in training sequences."""
    return packing.pack(docs, jobs.vocabulary_path(), with_ids=True)


STAGES = [(name, _in_small_batches(stage)) for name, stage in (
    ("language", keep_known_languages),
    ("near duplicates", drop_near_duplicates),
    ("benchmark", drop_contaminated),
    ("personal data", replace_personal_data),
    ("packing", pack_sequences),
)]


def run(spark: SparkSession, root: str) -> DataFrame:
    """Apply all stages to the documents table in ``root``; intermediate tables lie in the shared checkpoint folder."""
    docs, folder = spark.read.parquet(f"{root}/documents.parquet"), unique_name("corpus")
    for number, (_, stage) in enumerate(STAGES):
        path = f"{checkpoint_dir(spark)}/{folder}/{number}"
        stage(spark, docs, root).write.parquet(path)
        docs = spark.read.parquet(path)
    return docs
