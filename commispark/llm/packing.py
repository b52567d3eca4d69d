"""Packs tokenised documents into training sequences of fixed length.

The plan is made over the histogram of lengths, not over documents: there are
at most ``size`` different lengths, so best-fit decreasing over their counts
is a small computation whatever the corpus size. Each document then takes the
slot that the plan keeps for its rank among the pieces of its length.
"""

from __future__ import annotations

import bisect
import struct
import zlib
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from commispark.llm.words import rows
from commispark.session import cut_lineage

END_OF_TEXT = bytes(4)  # id 0 ends every document
_CACHED_WORDS = 600_000


class WordTokens(dict):
    """Token ids (little-endian unsigned 32-bit) of single words, tokenised when first asked for.

    When ``_CACHED_WORDS`` are known, they become the ``_earlier`` ones, which
    are forgotten when that happens again. Words in use are taken over from there.
    """

    def __init__(self, vocabulary: str):
        from tokenizers import Tokenizer
        super().__init__()
        self._earlier: dict[str, bytes] = {}
        self._tokenizer = Tokenizer.from_str(vocabulary)

    def __missing__(self, word: str) -> bytes:
        if len(self) >= _CACHED_WORDS:
            self._earlier = dict(self)
            self.clear()
        ids = self._earlier.get(word)
        if ids is None:
            found = self._tokenizer.encode(word, add_special_tokens=False).ids
            ids = struct.pack(f"<{len(found)}I", *found)
        self[word] = ids
        return ids

    def ids(self, text: str | None) -> bytes:
        """Ids of a whole text. No token of these vocabularies spans a space or a line feed."""
        return b"".join(map(self.__getitem__, (text or "").replace("\n", " ").split(" "))) + END_OF_TEXT


@lru_cache(maxsize=1)
def word_tokens(vocabulary: str) -> WordTokens:
    """The words known so far in this Python worker, which runs many tasks."""
    return WordTokens(vocabulary)


def cut_into_pieces(docs: DataFrame, vocabulary: str, size: int, key: str = "doc_id", text: str = "text",
                    with_ids: bool = False) -> DataFrame:
    """Tokenise every text and cut those over ``size`` ids into pieces of ``size``.

    ``vocabulary`` is the path of a ``tokenizers`` JSON file whose tokens end
    at white space; the file travels with the job. ``with_ids`` adds the ids.
    """
    with open(vocabulary, encoding="utf-8") as file:
        content = docs.sparkSession.sparkContext.broadcast(file.read())

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        tokens, step = word_tokens(content.value), 4 * size
        for batch in batches:
            found = []
            for row, body in enumerate(batch.column(1)):
                ids = tokens.ids(body.as_py())
                for number, start in enumerate(range(0, len(ids), step)):
                    part = ids[start:start + step]
                    found.append((row, number, start // 4, len(part) // 4, zlib.crc32(part), part if with_ids else None))
            row, number, start, length, crc, parts = zip(*found) if found else ((),) * 6
            more = {"ids": pa.array([np.frombuffer(p, "<u4").astype(np.int32) for p in parts],
                                    pa.list_(pa.int32()))} if with_ids else {}
            yield rows(batch.column(0), row, piece=np.array(number, np.int32), start=np.array(start, np.int64),
                       length=np.array(length, np.int64), ids_crc32=np.array(crc, np.int64), **more)

    kind = docs.schema[key].dataType.simpleString()
    return docs.select(docs[key].alias("key"), docs[text].alias("body")).mapInArrow(
        cut, f"key {kind}, piece int, start long, length long, ids_crc32 long" + ", ids array<int>" * with_ids)


def plan_slots(counts: dict[int, int], size: int) -> list[tuple[int, int, int, int, int, int]]:
    """Best-fit decreasing over ``counts`` (pieces per length).

    Returns runs ``(length, first_rank, end_rank, per_sequence, sequence,
    offset)``: the pieces of that length with these ranks lie, so many to a
    sequence, in consecutive sequences from ``sequence``, from ``offset`` on.
    Sequences filled alike are one entry of ``room``, so the work depends on
    the number of lengths, not of pieces.
    """
    room: list[tuple[int, int, int]] = []  # free ids, first sequence, number of sequences; sorted
    runs, sequences = [], 0
    for length in sorted(counts, reverse=True):
        rank, left = 0, counts[length]
        while left:
            at = bisect.bisect_left(room, (length, -1, -1))
            free, first, many = room.pop(at) if at < len(room) else (size, sequences, None)
            each = free // length
            used = left // each if many is None else min(many, left // each)
            if not used:  # the rest of this length fills one sequence partly
                each, used = left, 1
            if many is None:
                sequences += used
            elif many > used:
                bisect.insort(room, (free, first + used, many - used))
            if free > each * length:
                bisect.insort(room, (free - each * length, first, used))
            runs.append((length, rank, rank + each * used, each, first, size - free))
            rank, left = rank + each * used, left - each * used
    return runs


def pack(docs: DataFrame, vocabulary: str, size: int = 2048, key: str = "doc_id", text: str = "text",
         with_ids: bool = False) -> DataFrame:
    """Place every document of ``docs`` in a sequence of at most ``size`` ids.

    One row per piece: ``key, piece, start, length, ids_crc32, sequence_id,
    offset``. Only documents over ``size`` ids are cut. A null or empty text
    is the end-of-text id alone; repeated rows are packed as often as they
    occur; an empty table gives an empty result.
    """
    pieces = cut_lineage(cut_into_pieces(docs, vocabulary, size, key, text, with_ids))
    # At most ``size`` lengths.
    runs = plan_slots({r["length"]: r["count"] for r in pieces.groupBy("length").count().collect()}, size)
    plan = docs.sparkSession.createDataFrame(
        runs, "length long, first_rank long, end_rank long, each long, sequence long, base long") \
        .groupBy("length").agg(F.collect_list(F.struct("first_rank", "end_rank", "each", "sequence", "base")).alias("runs"))
    # A length may hold a large part of all pieces, so it is ranked in parts.
    parts = int(docs.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    dealt = pieces.withColumn("part", F.pmod(F.xxhash64("key", "piece"), F.lit(parts)))
    before = dealt.groupBy("length", "part").count().select("length", "part", (
        F.sum("count").over(Window.partitionBy("length").orderBy("part")) - F.col("count")).alias("before"))
    in_part = Window.partitionBy("length", "part").orderBy("key", "piece")
    ranked = dealt.withColumn("in_part", F.row_number().over(in_part) - 1).join(before, ["length", "part"]) \
        .withColumn("rank", F.col("before") + F.col("in_part"))
    run = F.filter("runs", lambda r: (r["first_rank"] <= F.col("rank")) & (F.col("rank") < r["end_rank"]))
    nth = F.col("rank") - F.col("run.first_rank")
    return ranked.join(F.broadcast(plan), "length").withColumn("run", F.get(run, F.lit(0))).select(
        F.col("key").alias(key), "piece", "start", "length", "ids_crc32",
        (F.col("run.sequence") + F.floor(nth / F.col("run.each"))).alias("sequence_id"),
        (F.col("run.base") + nth % F.col("run.each") * F.col("length")).alias("offset"), *(["ids"] if with_ids else []))
