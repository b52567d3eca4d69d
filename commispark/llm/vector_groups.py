"""Groups near-duplicate vectors with a forest of random-projection trees.

Every tree splits the vectors again and again at the median of a random
projection. Vectors near a split go to both sides, so a pair that resembles each
other is rarely parted, and hardly ever in all trees. The trees are built on a
sample; then every vector finds its leaves by itself. Vectors are compared only
within their leaves, each pair in the first leaf that it shares, so links can be
counted without listing pairs. A leaf that cannot be split, because its vectors lie
close together, is compared in blocks by several tasks.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from math import ceil, log, sqrt

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from commispark.operators.groups import connected
from commispark.session import cut_lineage

TREES = 4
# Leaves are split until they hold about this many vectors, as far as the sample tells.
LEAF_ROWS = 1000
# Vectors that the trees are built on, at most, and how many of a node are needed for its median.
SAMPLE_ROWS, NODE_ROWS = 40_000, 24
# A leaf with more vectors is compared in blocks of this size.
BLOCK_ROWS = 4000
# Share of a node's vectors that a side gets, about, as those near the split go to both.
SIDE_SHARE = 0.6


@dataclass(frozen=True)
class Forest:
    """Trees as one table of nodes; ``roots[label]`` has a node per tree. Children below 0 are leaves.

    Where the sample runs out before the leaves are small, a leaf is split further:
    row ``i`` of ``further`` has the thresholds of leaf ``i``, for the directions from
    ``further_from[i]`` on.
    """

    directions: np.ndarray  # one per tree and depth, as columns
    direction: np.ndarray
    threshold: np.ndarray
    children: np.ndarray
    further: np.ndarray
    further_from: np.ndarray
    roots: dict
    margin: float

    def _sides(self, away: np.ndarray) -> tuple[np.ndarray, int]:
        """Places of those that go left, then of those that go right, and how many go left."""
        left, right = np.flatnonzero(away <= self.margin), np.flatnonzero(away >= -self.margin)
        return np.concatenate([left, right]), len(left)

    def leaves(self, vectors: np.ndarray, labels: list) -> tuple[np.ndarray, np.ndarray]:
        """``(row, leaf)`` pairs of unit vectors, ordered by both. Labels without trees have no leaf here."""
        projected = vectors @ self.directions
        known = [(i, self.roots[label]) for i, label in enumerate(labels) if label in self.roots]
        rows = np.array([i for i, roots in known for _ in roots], np.int64)
        nodes = np.array([root for _, roots in known for root in roots], np.int64)
        done = [np.zeros((2, 0), np.int64)]
        while len(rows):
            ended = nodes < 0
            done.append(np.stack([rows[ended], -nodes[ended]]))
            rows, nodes = rows[~ended], nodes[~ended]
            at, lefts = self._sides(projected[rows, self.direction[nodes]] - self.threshold[nodes])
            nodes = self.children[nodes[at], (np.arange(len(at)) >= lefts).astype(int)]
            rows = rows[at]
        rows, leaves = np.concatenate(done, axis=1)
        paths = np.ones(len(rows), np.int64)
        for level in range(self.further.shape[1]):
            limit = self.further[leaves, level]
            ends = np.isnan(limit)
            at, lefts = self._sides(np.where(ends, 0, projected[rows, np.minimum(self.further_from[leaves] + level, self.directions.shape[1] - 1)] - limit))
            right = np.arange(len(at)) >= lefts
            keep = ~(ends[at] & right)
            at, right = at[keep], right[keep]
            paths = np.where(ends[at], paths[at], paths[at] * 2 + right)
            rows, leaves = rows[at], leaves[at]
        pairs = np.unique(np.stack([rows, (leaves << 32) + paths]), axis=1)
        return pairs[0], pairs[1]


def build(sample: np.ndarray, labels: list, share: float, cosine: float, seed: int = 7) -> Forest:
    """Trees over unit vectors, for each label; ``share`` is the part of all vectors that ``sample`` holds."""
    width, rng = sample.shape[1], np.random.default_rng(seed)
    of: dict = {}
    for i, label in enumerate(labels):
        of.setdefault(label, []).append(i)
    levels = lambda expected: max(0, ceil(log(max(expected, 1) / LEAF_ROWS) / -log(SIDE_SHARE)))
    depths = levels(max(map(len, of.values()), default=0) / share) + 4
    directions = rng.standard_normal((width, TREES * depths))
    directions /= np.linalg.norm(directions, axis=0)
    projected = sample @ directions
    # Half the usual gap between the projections of two vectors that are just similar enough.
    margin = sqrt(2 - 2 * cosine) / sqrt(width) / 2
    direction, threshold, children, further = [], [], [], [(0, [])]

    def grow(rows: np.ndarray, expected: float, tree: int, depth: int) -> int:
        """Add the node of these sample rows and those below it; returns its number."""
        at = tree * depths + depth
        if expected <= LEAF_ROWS or len(rows) < NODE_ROWS or depth == depths:
            more = min(levels(expected), depths - depth)
            further.append((at, np.median(projected[rows, at:at + more], axis=0) if more else []))
            return 1 - len(further)
        middle = float(np.median(projected[rows, at]))
        sides = [rows[projected[rows, at] <= middle + margin], rows[projected[rows, at] >= middle - margin]]
        if max(map(len, sides)) > 0.9 * len(rows):  # too close together to be told apart
            further.append((at, []))
            return 1 - len(further)
        node = len(direction)
        direction.append(at)
        threshold.append(middle)
        children.append(None)
        children[node] = [grow(side, expected * len(side) / len(rows), tree, depth + 1) for side in sides]
        return node

    roots = {label: [grow(np.array(rows), len(rows) / share, tree, 0) for tree in range(TREES)] for label, rows in of.items()}
    thresholds = np.full((len(further), max(len(t) for _, t in further)), np.nan)
    for i, (_, values) in enumerate(further):
        thresholds[i, :len(values)] = values
    return Forest(directions, np.array(direction, np.int64), np.array(threshold), np.array(children, np.int64).reshape(-1, 2), thresholds,
                  np.array([at for at, _ in further]), roots, margin)


def _matrix(column: pa.Array) -> np.ndarray:
    """Vectors as rows, each scaled by a power of two, so that no square overflows."""
    rows = column.flatten().to_numpy(zero_copy_only=False).reshape(len(column), -1).astype(float)
    return np.ldexp(rows, -np.frexp(np.abs(rows).max(axis=1, initial=0, keepdims=True))[1])


def _unit(vectors: np.ndarray) -> np.ndarray:
    return vectors / np.linalg.norm(vectors, axis=1, keepdims=True)


def _find_leaves(forest: Forest):
    """``node, leaf, places``: a row per vector and leaf, with all leaves of the vector."""
    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            if batch.num_rows:
                rows, leaves = forest.leaves(_unit(_matrix(batch.column(1))), batch.column(2).to_pylist())
                starts = np.searchsorted(rows, np.arange(batch.num_rows + 1)).astype(np.int32)
                places = pa.ListArray.from_arrays(starts, pa.array(leaves))
                at = pa.array(rows)
                yield pa.RecordBatch.from_arrays([batch.column(0).take(at), batch.column(1).take(at), batch.column(3).take(at),
                                                  pa.array(leaves), places.take(at)], names=["node", "vector", "copies", "leaf", "places"])
    return read


def _shared_before(places: list[np.ndarray], others: list[np.ndarray], leaf: int) -> np.ndarray:
    """Which rows and others have a leaf before ``leaf`` in common."""
    flat = [np.concatenate([*side, np.zeros(0, np.int64)]) for side in (places, others)]
    of = [np.repeat(np.arange(len(side)), [len(p) for p in side]) for side in (places, others)]
    common = np.intersect1d(*(f[f < leaf] for f in flat))
    tables = []
    for side, values, rows in zip((places, others), flat, of):
        table = np.zeros((len(side), len(common)), np.float32)
        at = np.searchsorted(common, values)
        hit = at < len(common)
        hit[hit] = common[at[hit]] == values[hit]
        table[rows[hit], at[hit]] = 1
        tables.append(table)
    return tables[0] @ tables[1].T > 0


def _parts(similar: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Numbers of the connected parts that rows and columns belong to."""
    of_rows, of_columns = np.full(similar.shape[0], -1), np.full(similar.shape[1], -1)
    for start in range(len(of_rows)):
        rows = np.array([start]) if of_rows[start] < 0 else np.zeros(0, int)
        of_rows[rows] = start
        while len(rows):
            columns = np.flatnonzero(similar[rows].any(axis=0) & (of_columns < 0))
            of_columns[columns] = start
            rows = np.flatnonzero(similar[:, columns].any(axis=1) & (of_rows < 0))
            of_rows[rows] = start
    return of_rows, of_columns


def _compare(cosine: float):
    """Links within a leaf, or between two blocks of it: per vector their number, and the smallest one it is connected with."""
    def read(key: tuple, group: pa.Table) -> pa.Table:
        leaf, first, second = (k.as_py() for k in key)
        vectors = _matrix(group["vector"].combine_chunks())
        norms = np.linalg.norm(vectors, axis=1)
        nodes, copies, block = (group[c].to_numpy() for c in ("node", "copies", "block"))
        a, b = np.flatnonzero(block == first), np.flatnonzero(block == second)
        similar = np.zeros((len(a), len(b)), bool)
        for start in range(0, len(a), 500):
            rows = a[start:start + 500]
            similar[start:start + 500] = (vectors[rows] @ vectors[b].T >= cosine * norms[rows][:, None] * norms[b]) & (rows[:, None] != b)
        # The rest concerns the few that have a similar vector at all.
        i, j = np.flatnonzero(similar.any(axis=1)), np.flatnonzero(similar.any(axis=0))
        similar, i, j = similar[np.ix_(i, j)], a[i], b[j]
        places = group["places"].combine_chunks()
        new = similar & ~_shared_before([places[int(r)].values.to_numpy() for r in i], [places[int(r)].values.to_numpy() for r in j], leaf)
        parts = np.concatenate(_parts(similar))
        ends = np.concatenate([nodes[i], nodes[j]])
        order = np.lexsort((ends, parts))
        hub = ends[order][np.searchsorted(parts[order], parts)]
        # Within one block, the columns repeat what the rows have counted.
        links = np.concatenate([new @ copies[j], copies[i] @ new if first != second else np.zeros(len(j), np.int64)])
        return pa.table({"node": ends, "links": links, "hub": hub})
    return read


def _usable(vector: Column) -> Column:
    """Not null, not zero, and without null or non-finite components."""
    fine = F.forall(vector, lambda c: c.isNotNull() & ~F.isnan(c) & (F.abs(c) < float("inf")))
    return F.coalesce(fine & F.exists(vector, lambda c: c != 0), F.lit(False))


def group(rows: DataFrame, cosine: float = 0.93, key: str = "vec_id", vector: str = "embedding", label: str = "label") -> DataFrame:
    """``key, n_links, component_id, kept`` per row: how many vectors of its label resemble it, and its group.

    Two vectors are linked if their labels are equal and their cosine is at least
    ``cosine``. ``component_id`` is the smallest key that links lead to, and
    ``kept`` marks the row that has it. Null labels, and vectors that are null, zero,
    of another length than most, or hold null or non-finite components, are linked
    with nothing. Rows without a key take part, but give no ``component_id``.
    """
    spark = rows.sparkSession
    read = rows.select(rows[key].alias("key"), rows[vector].alias("vector"), rows[label].alias("label"))
    usable = read.where(_usable(F.col("vector")) & F.col("label").isNotNull())
    most = usable.groupBy(F.size("vector").alias("length")).count().orderBy(F.desc("count"), "length").first()
    node = F.when(_usable(F.col("vector")) & F.col("label").isNotNull() & (F.size("vector") == (most["length"] if most else 0)),
                  F.xxhash64("label", "vector"))
    named = read.withColumn("node", node)
    alone = F.struct(F.lit(0).cast("long").alias("n_links"), F.col("key").alias("component_id"))
    result = lambda df, found: df.select(F.col("key").alias(key), found["n_links"].alias("n_links"), found["component_id"].alias("component_id"),
                                         F.col("key").eqNullSafe(found["component_id"]).alias("kept"))
    if not most:
        return result(read, alone)
    # Equal vectors of a label are one node from here on.
    nodes = cut_lineage(named.where("node IS NOT NULL").groupBy("node").agg(
        F.first("vector").alias("vector"), F.first("label").alias("label"), F.count(F.lit(1)).alias("copies"), F.min("key").alias("lowest")))
    total = nodes.count()
    # The hash picks the same vectors in every run.
    share = min(1.0, SAMPLE_ROWS / total)
    picked = nodes.where(F.pmod(F.xxhash64("node"), F.lit(1 << 30)) < int(share * (1 << 30))).select("vector", "label").toArrow()
    sample = _matrix(picked["vector"].combine_chunks()) if picked.num_rows else np.zeros((0, most["length"]))
    forest = build(_unit(sample), picked["label"].to_pylist(), share, cosine)
    # A label without a vector in the sample is small; its hash serves as its only leaf.
    lone = -1 - F.pmod(F.xxhash64("label"), F.lit(1 << 62))
    treed = F.col("label").isin(*forest.roots) if forest.roots else F.lit(False)
    schema = f"node long, {nodes.select('vector').schema.simpleString()[7:-1].replace(':', ' ', 1)}, copies long, leaf long, places array<long>"
    placed = nodes.where(treed).select("node", "vector", "label", "copies").mapInArrow(_find_leaves(forest), schema).union(
        nodes.where(~treed).select("node", "vector", "copies", lone.alias("leaf"), F.array(lone).alias("places")))
    large = placed.groupBy("leaf").count().where(F.col("count") > BLOCK_ROWS).select("leaf", F.ceil(F.col("count") / BLOCK_ROWS).alias("blocks"))
    cut = placed.join(large, "leaf", "left").withColumn("blocks", F.coalesce("blocks", F.lit(1))).withColumn(
        "block", F.pmod(F.xxhash64("node", "leaf"), F.col("blocks")))
    # Each block meets every other once, and itself.
    others = F.sequence(F.lit(0).cast("long"), F.col("blocks") - 1)
    met = cut.select("*", F.explode(others).alias("other")).withColumns(
        {"first": F.least("block", "other"), "second": F.greatest("block", "other")})
    found = cut_lineage(met.groupBy("leaf", "first", "second").applyInArrow(_compare(cosine), "node long, links long, hub long"))
    links = found.where("node <> hub").select(F.col("node").alias("a"), F.col("hub").alias("b")).distinct()
    labels = connected(links)
    counted = found.groupBy("node").agg(F.sum("links").alias("links"))
    known = nodes.select("node", "copies", "lowest").join(counted, "node", "left").join(labels.withColumnRenamed("label", "group"), "node", "left") \
        .withColumn("group", F.coalesce("group", "node"))
    lowest = known.groupBy("group").agg(F.min("lowest").alias("component_id"))
    own = known.join(lowest, "group").select("node", (F.coalesce("links", F.lit(0)) + F.col("copies") - 1).alias("n_links"), "component_id")
    joined = named.drop("vector", "label").join(own, "node", "left")
    return result(joined, {"n_links": F.coalesce("n_links", F.lit(0)), "component_id": F.when(F.col("node").isNull(), F.col("key")).otherwise(F.col("component_id"))})

