"""Finds benchmark passages in training texts, also with some words replaced.

Spaced seeds: a mask leaves out three of ``SPAN`` neighbouring words, and the
hash of the others ignores what stands there. Every two places are left out
together by one of the masks, so wherever up to two of ``SPAN`` words are
replaced, a seed is still shared. Where a text and a benchmark item share a
seed, both are compared word by word around it.

The benchmark is the query set: it is sent to the tasks in blocks of bounded
size, and the documents are never shuffled.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from commispark.llm.words import Words, chunks, mix, rows, split_letters

SPAN = 9
# The places that each mask leaves out: the lines of a 3 x 3 grid, on which any two points share one.
MASKS = ((0, 1, 2), (3, 4, 5), (6, 7, 8), (0, 3, 6), (1, 4, 7), (2, 5, 8),
         (0, 4, 8), (1, 5, 6), (2, 3, 7), (0, 5, 7), (1, 3, 8), (2, 4, 6))
# An overlap has EQUAL_SHARE of an item's words in their places, or, as a part of a
# longer item, LEAST_WORDS equal words, of which each replaced one takes back REPLACED.
EQUAL_SHARE, LEAST_WORDS, REPLACED = 0.75, 13, 2
BLOCK_CHARS = 5_000_000
_SLOT_BITS = 22


def _seeds(words: Words) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Per mask: first word and hash of every seed."""
    starts = words.windows(SPAN)
    factors = mix(np.arange(1, SPAN + 1, dtype=np.uint64)) | np.uint64(1)
    placed = [words.hashes[starts + place] * factor for place, factor in enumerate(factors)]
    total = np.sum(placed, axis=0, dtype=np.uint64)
    for one, two, three in MASKS:
        yield starts, total - placed[one] - placed[two] - placed[three]


def _slots(seeds: np.ndarray) -> np.ndarray:
    return seeds >> np.uint64(64 - _SLOT_BITS)


class Block:
    """Benchmark items with a sorted index of their seeds."""

    def __init__(self, texts: list[str]):
        self.words, _ = split_letters(texts)
        at, seeds = (np.concatenate(x) for x in zip(*_seeds(self.words)))
        order = np.argsort(seeds, kind="stable")
        self.seeds, self.at, self.item = seeds[order], at[order], self.words.text_of()[at[order]]
        self.maybe = np.zeros(1 << _SLOT_BITS, bool)
        self.maybe[_slots(self.seeds)] = True

    def overlaps(self, words: Words) -> Iterator[tuple[int, int, int, int, int]]:
        """``(text, item, first word, number of words, equal words)`` of each overlap."""
        text_of, candidates = words.text_of(), []
        for starts, seeds in _seeds(words):
            some = np.flatnonzero(self.maybe[_slots(seeds)])
            low, high = (np.searchsorted(self.seeds, seeds[some], side=side) for side in ("left", "right"))
            many = high - low
            hits = np.repeat(low - np.cumsum(many) + many, many) + np.arange(many.sum())
            start = np.repeat(starts[some], many)
            candidates.append(np.column_stack([text_of[start], self.item[hits], start - self.at[hits] + self.words.first[self.item[hits]]]))
        for text, item, at in np.unique(np.concatenate(candidates), axis=0).tolist():
            first, size = self.words.first[item], int(self.words.first[item + 1] - self.words.first[item])
            low, high = max(at, words.first[text]), min(at + size, words.first[text + 1])
            equal = words.hashes[low:high] == self.words.hashes[first + low - at:first + high - at]
            if equal.sum() >= EQUAL_SHARE * size:
                same = np.flatnonzero(equal)
                yield text, item, int(low - words.first[text] + same[0]), int(same[-1] - same[0]) + 1, len(same)
                continue
            # The stretch in which equal words outweigh replaced ones most.
            total = np.concatenate([[0], np.cumsum(np.where(equal, 1, -REPLACED))])
            gain = total - np.minimum.accumulate(total)
            end = int(gain.argmax())
            start = int(total[:end + 1].argmin())
            if gain[end] >= LEAST_WORDS:
                yield text, item, int(low - words.first[text]) + start, end - start, int(equal[start:end].sum())


def find_overlaps(docs: DataFrame, benchmark: DataFrame, key: str = "doc_id", text: str = "text", item: str = "item_id",
                  item_text: str = "text") -> DataFrame:
    """``key, item, first_word, n_words, n_equal``: every passage of ``docs`` that ``benchmark`` has too.

    Words are runs of letters and digits in any case. Documents without an
    overlap have no row; null and empty texts on either side have none, nor have
    items of under ``SPAN`` words, which chance would find. Repeated documents
    and items give repeated rows.
    """
    kinds = docs.schema[key].dataType.simpleString(), benchmark.schema[item].dataType.simpleString()
    schema = f"key {kinds[0]}, item {kinds[1]}, first_word long, n_words long, n_equal long"
    read = docs.select(docs[key].alias("key"), docs[text].alias("body"))
    found = docs.sparkSession.createDataFrame([], schema)
    for block in _blocks(benchmark, item, item_text):
        found = found.union(read.mapInArrow(_search(docs, block), schema))
    return found.select(F.col("key").alias(key), F.col("item").alias(item), "first_word", "n_words", "n_equal")


def _blocks(benchmark: DataFrame, item: str, text: str) -> Iterator[pa.Table]:
    """The items with a text, in blocks of about ``BLOCK_CHARS`` characters."""
    items = benchmark.select(benchmark[item].alias("item"), benchmark[text].alias("body")).where("body is not null")
    blocks = -(-(items.agg(F.sum(F.length("body"))).first()[0] or 0) // BLOCK_CHARS)
    for number in range(blocks):
        block = items.where(F.pmod(F.xxhash64("item", "body"), F.lit(blocks)) == number).toArrow()
        if block.num_rows:
            yield block


def _search(docs: DataFrame, block: pa.Table):
    names = block.column("item").combine_chunks()
    shared = docs.sparkSession.sparkContext.broadcast((names, Block(block.column("body").to_pylist())))

    def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        names, block = shared.value
        for batch in batches:
            texts = batch.column(1).to_pylist()
            for part in chunks(texts):
                found = np.array(list(block.overlaps(split_letters(texts[part])[0])), np.int64).reshape(-1, 5)
                yield rows(batch.column(0), found[:, 0] + part.start, item=names.take(pa.array(found[:, 1])),
                           first_word=found[:, 2], n_words=found[:, 3], n_equal=found[:, 4])

    return search


def remove_contaminated(docs: DataFrame, benchmark: DataFrame, text: str = "text", item: str = "item_id",
                        item_text: str = "text") -> DataFrame:
    """The rows of ``docs`` that have no overlap with ``benchmark``."""
    column = docs.columns.index(text)
    for table in _blocks(benchmark, item, item_text):
        shared = docs.sparkSession.sparkContext.broadcast(Block(table.column("body").to_pylist()))

        def keep(batches: Iterator[pa.RecordBatch], shared=shared) -> Iterator[pa.RecordBatch]:
            for batch in batches:
                texts = batch.column(column).to_pylist()
                clean = np.ones(len(texts), bool)
                for part in chunks(texts):
                    for found in shared.value.overlaps(split_letters(texts[part])[0]):
                        clean[part.start + found[0]] = False
                yield batch.filter(pa.array(clean))

        docs = docs.mapInArrow(keep, docs.schema)
    return docs
