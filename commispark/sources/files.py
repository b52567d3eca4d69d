"""Raw monthly inputs: file discovery and pipe-delimited text extracts."""

from __future__ import annotations

import csv
from concurrent.futures import ThreadPoolExecutor
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StringType, StructField, StructType

from commispark.sinks import fs

# Office lock files left next to open workbooks.
LOCK_PREFIX = "~$"
# Path token that marks mobile-broadband extracts, and the technology it sets.
BROADBAND_TOKEN = "BAM"


def discover_files(spark: SparkSession, folders: list[str], keys: list[str], month: int | None = None,
                   prefix_month: bool = True) -> DataFrame:
    """Files directly inside ``folders`` whose name contains any key.

    Keys get the month as prefix (``202412`` + ``_INAR_BASE``) unless
    ``prefix_month`` is false. Lock files are skipped. Only file metadata is
    read (the content column is pruned). No match is an error.
    """
    wanted = [f"{month}{k}" if (prefix_month and month is not None) else k for k in keys]
    listing = (spark.read.format("binaryFile").option("recursiveFileLookup", "false").load(folders)
               .select("path", "length", "modificationTime")
               .withColumn("name", F.regexp_extract(F.col("path"), r"([^/]+)$", 1)))
    hit = F.lit(False)
    for key in wanted:
        hit = hit | F.col("name").contains(key)
    found = listing.where(hit & ~F.col("name").startswith(LOCK_PREFIX))
    if found.isEmpty():
        raise FileNotFoundError(f"no input file in {folders} matches {wanted}")
    return found


def scan_delimited(spark: SparkSession, paths: list[str], columns: list[str], text_columns: list[str],
                   typed: dict[str, str] | None = None, sep: str = "|",
                   encoding: str = "ISO-8859-1", multi_line: bool = False) -> DataFrame:
    """Read pipe-separated extracts with headers into named, typed columns.

    Every column is read as text, so identifiers keep their leading zeros;
    ``typed`` columns are then converted with ``try_cast`` (bad cells become
    null). The header of every file is checked against ``columns`` by name,
    so files with reordered or missing columns fail instead of being mixed up
    by position. ``TECNOLOGIA`` is 'BAM' for files whose path contains 'BAM'.
    ``multi_line`` accepts quoted cells holding line breaks, at the price of
    reading each file in one task.
    """
    schema = StructType([StructField(c, StringType(), True) for c in columns])
    raw = (spark.read.schema(schema).option("header", True).option("enforceSchema", False)
           .option("sep", sep).option("encoding", encoding).option("multiLine", multi_line).csv(paths))
    typed = typed or {}
    converted = raw.withColumns({c: F.col(c).try_cast(t) for c, t in typed.items() if c not in text_columns})
    tech = F.when(F.col("_metadata.file_path").contains(BROADBAND_TOKEN), F.lit(BROADBAND_TOKEN))
    return converted.withColumn("TECNOLOGIA", tech)


def scan_layouts(spark: SparkSession, paths: list[str], names: dict[str, str], sep: str = "|", encoding: str = "UTF-8") -> DataFrame:
    """Read delimited files of any column order into one table of text columns, matched by name.

    Each file's own header says what its columns are. ``names`` maps normalised
    headers (see :func:`normalize_headers`) to the names wanted; several layouts may
    call the same column differently. Wanted columns that a file lacks are null, and
    others are kept unless they are empty. Quoted cells may hold separators and line
    breaks; a file is read by one task, so deliver large months in several files.
    """
    with ThreadPoolExecutor(16) as pool:
        headers = list(pool.map(lambda path: fs.first_line(spark, path, encoding), paths))
    frames = []
    for header in dict.fromkeys(headers):
        columns = next(csv.reader([header], delimiter=sep))
        schema = StructType([StructField(c, StringType()) for c in columns])
        raw = (spark.read.schema(schema).option("header", True).option("sep", sep).option("encoding", encoding)
               .option("multiLine", True).option("lineSep", "\n").option("escape", '"')
               .option("ignoreLeadingWhiteSpace", False).option("ignoreTrailingWhiteSpace", False)
               .csv([path for path, found in zip(paths, headers) if found == header]))
        frames.append(rename_columns(normalize_headers(raw), names))
    stacked = reduce(lambda a, b: a.unionByName(b, allowMissingColumns=True), frames)
    return drop_empty_columns(null_tokens(stacked, [""]), keep=list(names.values()))


def normalize_headers(df: DataFrame) -> DataFrame:
    """Upper-case column names; spaces and '/' become '_' (accents and dots stay).

    Renamed by position in one step, so awkward names never go through a
    column lookup.
    """
    return df.toDF(*[c.upper().replace(" ", "_").replace("/", "_") for c in df.columns])


def rename_columns(df: DataFrame, mapping: dict[str, str]) -> DataFrame:
    """Rename all at once (A->B and C->A in one mapping); unknown names are ignored."""
    return df.toDF(*[mapping.get(c, c) for c in df.columns])


def drop_empty_rows(df: DataFrame, columns: list[str] | None = None) -> DataFrame:
    return df.dropna(how="all", subset=columns or df.columns)


def drop_empty_columns(df: DataFrame, keep: list[str] | None = None) -> DataFrame:
    """Drop columns that are null in every row, but none of ``keep``; only the others are looked at."""
    asked = [c for c in df.columns if c not in (keep or [])]
    if not asked:
        return df
    counts = df.select([F.count(F.col(f"`{c}`")).alias(str(i)) for i, c in enumerate(asked)]).first()
    return df.drop(*[c for i, c in enumerate(asked) if not counts[str(i)]])


def null_tokens(df: DataFrame, tokens: list[str], columns: list[str] | None = None) -> DataFrame:
    """Cells equal to a token (taken literally, e.g. '-') become null."""
    targets = columns or [f.name for f in df.schema.fields if isinstance(f.dataType, StringType)]
    return df.withColumns({c: F.when(~F.col(f"`{c}`").isin(*tokens), F.col(f"`{c}`")) for c in targets})
