"""The best documents for each query text, by the terms they share (BM25 in whole numbers).

Documents are read in blocks. In a block, every term of the queries has its list of
documents with their impact on a score, and a sparse table that gives the greatest
impact between any two places of the list. Their sum over a query's terms bounds
the score of a whole interval of documents. Intervals with the greatest bounds come
first: each is split at its document of the greatest impact, which is scored, and
intervals whose bound is below the scores found so far are never opened. A task
carries its best scores from block to block.
"""

from __future__ import annotations

from collections.abc import Iterator
from math import floor, log

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Row, SparkSession, Window
from pyspark.sql import functions as F

from commispark.llm.words import chunks, split_terms
from commispark.session import cut_lineage

BLOCK_DOCS = 8192
# Queries that are searched in one pass over the documents, whichever comes first.
PASS_QUERIES, PASS_CHARS = 1000, 4_000_000


def _term_counts(texts: list) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """All terms of the texts as hashes, the text of each, and where each text's begin."""
    terms = split_terms(texts)
    return terms.hashes, terms.text_of(), terms.first


def _postings(vocabulary: np.ndarray):
    """``key, n, terms, counts`` per document: its length and its terms that are in ``vocabulary``."""
    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            texts = batch.column(1).to_pylist()
            for part in chunks(texts):
                hashes, of, first = _term_counts(texts[part])
                at = np.searchsorted(vocabulary, hashes)
                known = vocabulary[np.minimum(at, len(vocabulary) - 1)] == hashes
                pairs, counts = np.unique(of[known] * len(vocabulary) + at[known], return_counts=True)
                size = part.stop - part.start if part.stop else 0
                starts = np.searchsorted(pairs, np.arange(size + 1) * len(vocabulary)).astype(np.int32)
                yield pa.RecordBatch.from_arrays([
                    batch.column(0).slice(part.start, size), pa.array(np.diff(first)),
                    pa.ListArray.from_arrays(starts, pa.array((pairs % len(vocabulary)).astype(np.int32))),
                    pa.ListArray.from_arrays(starts, pa.array(counts.astype(np.int32)))], names=["key", "n", "terms", "counts"])
    return read


class Block:
    """Impact lists and their range-maximum tables for some documents, which are ordered by key."""

    def __init__(self, keys: np.ndarray, lengths: np.ndarray, of: np.ndarray, terms: np.ndarray, counts: np.ndarray,
                 n_terms: int, n_docs: int, n_words: int):
        self.keys = keys
        order = np.lexsort((of, terms))
        self.doc, counts = of[order].astype(np.int32), counts[order].astype(np.int64)
        self.first = np.searchsorted(terms[order], np.arange(n_terms + 1))
        length_share = 25 + (75 * lengths.astype(np.int64) * n_docs) // n_words
        self.impact = (1_000_000_000 * counts) // (1000 * counts + 8 * length_share[self.doc])
        # Row k holds, for each place, where the greatest impact of the 2**k places from there is.
        self.best = [np.arange(len(counts), dtype=np.int32)]
        longest = int(np.diff(self.first).max(initial=0))
        while 2 << (len(self.best) - 1) <= longest:
            last, half = self.best[-1], 1 << (len(self.best) - 1)
            other = np.concatenate([last[half:], last[-half:]])
            self.best.append(np.where(self.impact[other] > self.impact[last], other, last))
        self.best = np.array(self.best)

    def search(self, terms: np.ndarray, weights: np.ndarray, scores: np.ndarray, keys: np.ndarray, limit: int) -> tuple[np.ndarray, np.ndarray]:
        """The ``limit`` best of the given ``(scores, keys)`` and of this block's documents."""
        listed = self.first[terms + 1] > self.first[terms]
        terms, weights = terms[listed], weights[listed][:, None]
        if not len(terms):
            return scores, keys
        start = self.first[terms][:, None]
        # before[t, d]: how many documents before d have term t.
        before = np.zeros((len(terms), len(self.keys) + 1), np.int32)
        for row, term in enumerate(terms):
            before[row, self.doc[self.first[term]:self.first[term + 1]] + 1] = 1
        np.cumsum(before, axis=1, out=before)

        def bounds(low: np.ndarray, high: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
            """The greatest score possible in each interval, and its document of the greatest impact."""
            a, b = before[:, low], before[:, high]
            some = b > a
            level = np.frexp(np.maximum(b - a, 1))[1] - 1
            left = self.best[level, np.where(some, start + a, 0)]
            right = self.best[level, np.where(some, start + b - (1 << level), 0)]
            at = np.where(self.impact[right] > self.impact[left], right, left)
            value = np.where(some, self.impact[at] * weights, 0)
            return value.sum(axis=0), self.doc[at[value.argmax(axis=0), np.arange(len(low))]]

        def open_ones(low: np.ndarray, high: np.ndarray, bound: np.ndarray) -> np.ndarray:
            if len(scores) < limit:
                return bound > 0
            return (bound > scores[-1]) | ((bound == scores[-1]) & (self.keys[low] < keys[-1]))

        low, high = np.zeros(1, np.int64), np.full(1, len(self.keys))
        bound, split = bounds(low, high)
        width = 8
        while len(low):
            if len(low) > width:
                chosen = np.zeros(len(low), bool)
                chosen[np.argpartition(-bound, width)[:width]] = True
            else:
                chosen = np.ones(len(low), bool)
            at = split[chosen]
            place = before[:, at]
            has = before[:, at + 1] > place
            found = np.where(has, self.impact[np.where(has, start + place, 0)] * weights, 0).sum(axis=0)
            scores, keys = np.concatenate([scores, found[found > 0]]), np.concatenate([keys, self.keys[at[found > 0]]])
            best = np.lexsort((keys, -scores))[:limit]
            scores, keys = scores[best], keys[best]
            new_low, new_high = np.concatenate([low[chosen], at + 1]), np.concatenate([at, high[chosen]])
            filled = new_high > new_low
            new_low, new_high = new_low[filled], new_high[filled]
            new_bound, new_split = bounds(new_low, new_high) if len(new_low) else (np.zeros(0, np.int64), np.zeros(0, np.int32))
            low, high = np.concatenate([low[~chosen], new_low]), np.concatenate([high[~chosen], new_high])
            bound, split = np.concatenate([bound[~chosen], new_bound]), np.concatenate([split[~chosen], new_split])
            keep = open_ones(low, high, bound)
            low, high, bound, split = low[keep], high[keep], bound[keep], split[keep]
            width *= 2
        return scores, keys


def _search(queries: list[tuple[np.ndarray, np.ndarray]], n_terms: int, n_docs: int, n_words: int, limit: int, block_docs: int):
    """``query, key, score``: the best documents of a task for each query."""
    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        best = [(np.zeros(0, np.int64), np.zeros(0, np.int64)) for _ in queries]

        def search(rows: pa.Table) -> None:
            rows = rows.sort_by("key").combine_chunks()
            lists = rows["terms"].combine_chunks()
            block = Block(rows["key"].to_numpy(), rows["n"].to_numpy(), np.repeat(np.arange(len(rows)), lists.value_lengths().to_numpy()),
                          lists.flatten().to_numpy(), rows["counts"].combine_chunks().flatten().to_numpy(), n_terms, n_docs, n_words)
            for i, (terms, weights) in enumerate(queries):
                best[i] = block.search(terms, weights, *best[i], limit)

        waiting = []
        for batch in batches:
            if batch.num_rows:
                waiting.append(batch)
            if sum(b.num_rows for b in waiting) >= block_docs:
                search(pa.Table.from_batches(waiting))
                waiting = []
        if waiting:
            search(pa.Table.from_batches(waiting))
        for i, (scores, keys) in enumerate(best):
            yield pa.RecordBatch.from_arrays([pa.array(np.full(len(keys), i, np.int32)), pa.array(keys), pa.array(scores)],
                                             names=["query", "key", "score"])
    return read


def _passes(queries: DataFrame) -> Iterator[list[Row]]:
    """The queries in groups small enough to travel with a task; only one group is in the driver at a time."""
    group, chars = [], 0
    for row in queries.toLocalIterator():
        group.append(row)
        chars += len(row[1] or "")
        if len(group) >= PASS_QUERIES or chars >= PASS_CHARS:
            yield group
            group, chars = [], 0
    if group:
        yield group


def _search_pass(docs: DataFrame, group: list[Row], limit: int) -> DataFrame:
    hashes, of, _ = _term_counts([row[1] for row in group])
    vocabulary = np.unique(hashes)
    stored = cut_lineage(docs.mapInArrow(_postings(vocabulary), "key long, n long, terms array<int>, counts array<int>")) if len(vocabulary) else None
    numbers = []
    if stored:
        total = stored.where("n > 0").agg(F.count(F.lit(1)), F.sum("n")).first()
        n_docs, n_words = total[0], total[1] or 1
        known = np.zeros(len(vocabulary), np.int64)
        for term, df in stored.select(F.explode("terms").alias("t")).groupBy("t").count().collect():
            known[term] = df
        weight = np.array([floor(1000 * log((2 * n_docs + 2) / (2 * df + 1))) for df in known.tolist()])
        for i in range(len(group)):
            terms, repeats = np.unique(np.searchsorted(vocabulary, hashes[of == i]), return_counts=True)
            useful = weight[terms] > 0
            numbers.append((terms[useful], (repeats * weight[terms])[useful]))
        found = stored.where("key IS NOT NULL AND size(terms) > 0").mapInArrow(
            _search(numbers, len(vocabulary), n_docs, n_words, limit, BLOCK_DOCS), "query int, key long, score long")
        place = F.row_number().over(Window.partitionBy("query").orderBy(F.desc("score"), "key"))
        return found.withColumn("rank", place).where(F.col("rank") <= limit)
    return docs.sparkSession.createDataFrame([], "query int, key long, score long, rank int")


def search(docs: DataFrame, queries: DataFrame, limit: int = 10, key: str = "doc_id", text: str = "text",
           query_key: str = "item_id", query_text: str = "text") -> DataFrame:
    """``query_key, rank, key, score``: the ``limit`` best documents for each row of ``queries``.

    Terms are runs of ASCII letters and digits and of characters beyond ASCII,
    A-Z in lower case. Equal scores go by the smaller key. Documents without a
    shared term, or without a (whole-number) key, are not returned; the latter still
    count for how rare a term is. Null texts have no terms. Repeated rows of either
    table are all ranked.
    """
    spark: SparkSession = docs.sparkSession
    read = docs.select(docs[key].cast("long").alias("key"), docs[text].alias("body"))
    kind = queries.schema[query_key].dataType
    result = None
    for group in _passes(queries.select(queries[query_key].alias("key"), queries[query_text].alias("body"))):
        names = spark.createDataFrame([(i, row[0]) for i, row in enumerate(group)], f"query int, name {kind.simpleString()}")
        found = _search_pass(read, group, limit).join(names, "query").select(
            F.col("name").alias(query_key), "rank", F.col("key").alias(key), "score")
        result = found if result is None else result.union(found)
    return result if result is not None else spark.createDataFrame(
        [], f"{query_key} {kind.simpleString()}, rank int, {key} long, score long")
