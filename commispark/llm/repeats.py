"""Finds sequences of a given length that repeat across a corpus, at any position.

Comparing every position of every text would shuffle several times the corpus.
Instead, each window of ``length`` symbols is filed under the smallest hash of
the short seeds in it, which depends on the window's content alone, so equal
windows are always filed alike. Neighbouring windows with the same seed form one
stretch, and only stretches are shuffled:

- a stretch that occurs as a whole elsewhere repeats with all its windows;
- a stretch whose seed is found nowhere else has no repeated window;
- only where different stretches share a seed are single windows compared.

What a task finds among its own rows is settled there, so a passage that a large
part of all texts share arrives once per task and not once per text. Equality is
that of 64-bit hashes.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from commispark.llm.words import chunks, mix, range_hashes, rows
from commispark.session import cut_lineage

# What a task already knows about a row.
COVERED, MIXED, SETTLED = 1, 2, 4


@dataclass(frozen=True)
class Search:
    """What counts as a repeat.

    ``read`` turns texts into symbol hashes and the first symbol of each text.
    With ``keep_first``, a window repeats only if it occurs in a text of a
    smaller key; otherwise if it occurs anywhere else.
    """

    read: Callable[[list], tuple[np.ndarray, np.ndarray]]
    length: int
    seed: int
    keep_first: bool


@dataclass
class Stretches:
    """Runs of windows that are filed under one seed, in texts given by index."""

    seeds: np.ndarray
    hashes: np.ndarray
    starts: np.ndarray
    ends: np.ndarray
    text_of: np.ndarray
    loops: np.ndarray  # the seed occurs twice in the stretch, so two of its windows may be equal


def find_stretches(values: np.ndarray, first: np.ndarray, search: Search) -> Stretches:
    """All stretches of the texts, which cover every window of ``search.length`` symbols."""
    sizes = np.diff(first)
    left = np.repeat(first[1:], sizes) - np.arange(len(values))
    windows = np.flatnonzero(left >= search.length)
    if not len(windows):
        return Stretches(*(np.zeros(0, t) for t in (np.uint64, np.uint64, np.int64, np.int64, np.int64, bool)))
    at = np.arange(len(values) - search.seed + 1)
    every = smallest = range_hashes(values, at, at + search.seed)
    span = 1
    many = search.length - search.seed + 1
    while 2 * span <= many:
        smallest, span = np.minimum(smallest[:-span], smallest[span:]), 2 * span
    if span < many:
        smallest = np.minimum(smallest[:span - many], smallest[many - span:])
    seeds = smallest[windows]
    new = np.ones(len(windows), bool)
    new[1:] = (seeds[1:] != seeds[:-1]) | (windows[1:] != windows[:-1] + 1)
    opens = np.flatnonzero(new)
    starts, ends = windows[opens], windows[np.append(opens[1:], len(windows)) - 1] + search.length
    loops = np.zeros(len(opens), bool)
    if not search.keep_first:  # else repeats within a text do not count
        sizes = ends - starts - search.seed + 1
        inside = np.repeat(starts - np.cumsum(sizes) + sizes, sizes) + np.arange(sizes.sum())
        loops = np.add.reduceat(every[inside] == np.repeat(seeds[opens], sizes), np.cumsum(sizes) - sizes, dtype=np.int64) > 1
    return Stretches(seeds[opens], range_hashes(values, starts, ends), starts, ends,
                     np.searchsorted(first, starts, side="right") - 1, loops)


def _key_order(keys: pa.Array) -> np.ndarray:
    """Rank of each key; equal keys are equal and nulls come last."""
    return np.asarray(pc.rank(keys, sort_keys="ascending", null_placement="at_end", tiebreaker="dense"), np.int64)


def settle(keys: pa.Array, of: np.ndarray, seeds: np.ndarray, hashes: np.ndarray, loops: np.ndarray,
           search: Search) -> pa.RecordBatch:
    """Rows ``(key, seed, hash, n, known)`` of one batch, one per key and hash.

    One row per seed goes on to meet those of other tasks. The others are
    ``SETTLED``: what they need is known here, and they travel under a seed of
    their own.
    """
    rank = _key_order(keys)[of]
    order = np.lexsort((rank, hashes, seeds))
    of, rank, seeds, hashes, loops = of[order], rank[order], seeds[order], hashes[order], loops[order]
    new_seed, new_hash, new_row = (np.ones(len(of), bool) for _ in range(3))
    new_seed[1:] = seeds[1:] != seeds[:-1]
    new_hash[1:] = new_seed[1:] | (hashes[1:] != hashes[:-1])
    new_row[1:] = new_hash[1:] | (rank[1:] != rank[:-1])
    in_hash, in_seed = np.cumsum(new_hash) - 1, np.cumsum(new_seed) - 1
    n = np.bincount(in_hash)[in_hash] if len(of) else in_hash
    mixed = (np.bincount(in_seed[new_hash])[in_seed] > 1) if len(of) else new_seed
    covered = rank > rank[new_hash][in_hash] if search.keep_first else n > 1
    known = COVERED * covered + MIXED * ((mixed | loops) & new_hash) + SETTLED * ~new_seed
    seeds = np.where(new_seed, seeds, mix(hashes + np.arange(len(of), dtype=np.uint64)))
    return rows(keys, of[new_row], seed=seeds[new_row].view(np.int64), hash=hashes[new_row].view(np.int64),
                n=n[new_row].astype(np.int32), known=known[new_row].astype(np.int32))


def _compare(found: DataFrame, search: Search) -> DataFrame:
    """``key, hash, covered, open`` for rows that repeat, or whose windows must be compared singly."""
    # Hashes first: the rest of a row is nearly the same in all, and then compresses as one piece.
    found = found.select("seed", "hash", "key", "n", "known")
    same_seed, same_hash = Window.partitionBy("seed"), Window.partitionBy("seed", "hash")
    first = F.min("key").over(same_hash)
    earlier = (F.col("key") > first) | (F.col("key").isNull() & first.isNotNull())
    elsewhere = earlier if search.keep_first else F.sum("n").over(same_hash) > 1
    mixed = (F.min("hash").over(same_seed) != F.max("hash").over(same_seed)) | (
        F.max(F.col("known").bitwiseAND(MIXED)).over(same_seed) > 0)
    settled = F.col("known").bitwiseAND(SETTLED) > 0
    judged = found.select("key", "hash", "known", settled.alias("settled"), first.alias("first"),
                          F.coalesce(elsewhere, F.lit(False)).alias("elsewhere"), mixed.alias("mixed"))
    covered = (F.col("known").bitwiseAND(COVERED) > 0) | (~F.col("settled") & F.col("elsewhere"))
    # A covered stretch still shows others that its windows exist; one row of each does.
    speaks = ~covered if search.keep_first else F.col("settled") | F.col("key").eqNullSafe(F.col("first"))
    return judged.select("key", "hash", covered.alias("covered"), (F.col("mixed") & speaks).alias("open")).where("covered or open")


def _pairs(of: np.ndarray, hashes: np.ndarray) -> np.ndarray:
    """One value for each text and hash."""
    return mix(hashes ^ mix(of.astype(np.uint64) + np.uint64(1)))


def _flat(column: pa.Array, part: slice) -> np.ndarray:
    """Pairs of the hashes that a list column holds for the texts of ``part``."""
    lists = column.slice(part.start, part.stop - part.start)
    sizes = np.asarray(pc.fill_null(pc.list_value_length(lists), 0), np.int64)
    return _pairs(np.repeat(np.arange(len(sizes)), sizes), np.asarray(lists.flatten(), np.int64).view(np.uint64))


def _windows(values: np.ndarray, found: Stretches, some: np.ndarray, length: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Start, text and hash of every window in some of the stretches."""
    sizes = found.ends[some] - found.starts[some] - length + 1
    starts = np.repeat(found.starts[some] - np.cumsum(sizes) + sizes, sizes) + np.arange(sizes.sum())
    return starts, np.repeat(found.text_of[some], sizes), range_hashes(values, starts, starts + length)


def _joined(parts: list, kinds: tuple) -> list[np.ndarray]:
    return [np.concatenate(c) for c in zip(*parts)] if parts else [np.zeros(0, k) for k in kinds]


def mark_repeats(docs: DataFrame, search: Search, finish: Callable[[list, np.ndarray, np.ndarray], dict[str, pa.Array]],
                 schema: str, key: str, text: str) -> DataFrame:
    """Apply ``finish`` to every text and its repeated symbols.

    ``finish(texts, first, repeated)`` gets some texts, the first symbol of each
    and a flag per symbol, and returns the columns named in ``schema``. Whether
    a window repeats depends on its content and its key only, so rows with the
    same key, repeated or not, may share what was found for the key.
    """
    kind = docs.schema[key].dataType.simpleString()
    read = docs.select(docs[key].alias("key"), docs[text].alias("body"))
    columns = f"key {kind}, seed long, hash long, n int, known int"

    def file_stretches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            texts, parts = batch.column(1).to_pylist(), []
            for part in chunks(texts):
                found = find_stretches(*search.read(texts[part]), search)
                parts.append((found.text_of + part.start, found.seeds, found.hashes, found.loops))
            yield settle(batch.column(0), *_joined(parts, (np.int64, np.uint64, np.uint64, bool)), search)

    def file_windows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            texts, parts = batch.column(1).to_pylist(), []
            for part in chunks(texts):
                values, first = search.read(texts[part])
                found = find_stretches(values, first, search)
                some = np.isin(_pairs(found.text_of, found.hashes), _flat(batch.column(2), part))
                _, of, hashes = _windows(values, found, some, search.length)
                parts.append((of + part.start, hashes))
            of, hashes = _joined(parts, (np.int64, np.uint64))
            yield settle(batch.column(0), of, hashes, hashes, np.zeros(len(of), bool), search)

    def mark(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            texts = batch.column(1).to_pylist()
            for part in chunks(texts):
                values, first = search.read(texts[part])
                found = find_stretches(values, first, search)
                pairs = _pairs(found.text_of, found.hashes)
                whole = np.isin(pairs, _flat(batch.column(2), part))
                starts, of, hashes = _windows(values, found, np.isin(pairs, _flat(batch.column(3), part)) & ~whole, search.length)
                starts = starts[np.isin(_pairs(of, hashes), _flat(batch.column(4), part))]
                change = np.zeros(len(values) + 1, np.int64)
                np.add.at(change, np.concatenate([found.starts[whole], starts]), 1)
                np.add.at(change, np.concatenate([found.ends[whole], starts + search.length]), -1)
                yield rows(batch.column(0), np.arange(part.start, part.stop),
                           **finish(texts[part], first, np.cumsum(change[:-1]) > 0))

    judged = _compare(read.mapInArrow(file_stretches, columns), search)
    per_key = cut_lineage(judged.groupBy("key").agg(
        F.collect_set(F.when(F.col("covered"), F.col("hash"))).alias("whole"),
        F.collect_set(F.when(F.col("open"), F.col("hash"))).alias("open")))
    one_key = lambda other: F.col("key").eqNullSafe(F.col(other))
    to_compare = per_key.where(F.size("open") > 0).select(F.col("key").alias("open_key"), "open")
    windows = _compare(read.join(to_compare, one_key("open_key")).select("key", "body", "open")
                       .mapInArrow(file_windows, columns), search)
    repeated = cut_lineage(windows.where("covered").groupBy(F.col("key").alias("window_key"))
                           .agg(F.collect_set("hash").alias("windows")))
    return (read.join(per_key.withColumnRenamed("key", "found_key"), one_key("found_key"), "left")
            .join(repeated, one_key("window_key"), "left")
            .select("key", "body", "whole", "open", "windows")
            .mapInArrow(mark, f"key {kind}, {schema}").withColumnRenamed("key", key))


def spans(first: np.ndarray, flags: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Text, start and end (from the text's first symbol) of every run of flagged symbols."""
    edge = np.zeros(len(flags) + 1, bool)
    edge[first] = True
    padded = np.concatenate([[False], flags, [False]])
    starts = np.flatnonzero(padded[1:-1] & (~padded[:-2] | edge[:-1]))
    ends = np.flatnonzero(padded[1:-1] & (~padded[2:] | edge[1:])) + 1
    of = np.searchsorted(first, starts, side="right") - 1
    return of, starts - first[of], ends - first[of]


def span_lists(first: np.ndarray, flags: np.ndarray) -> pa.Array:
    """The spans of each text, as a list of ``(start, end)``."""
    of, starts, ends = spans(first, flags)
    offsets = np.searchsorted(of, np.arange(len(first)))
    return pa.ListArray.from_arrays(offsets.astype(np.int32), pa.StructArray.from_arrays(
        [pa.array(starts, pa.int64()), pa.array(ends, pa.int64())], names=["start", "end"]))
