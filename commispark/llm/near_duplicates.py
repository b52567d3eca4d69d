"""Groups near-duplicate documents by MinHash with minima and maxima.

A document is the set of its distinct word shingles. Each permutation gives two
signature values, the smallest and the largest permuted shingle, so half as many
permutations are evaluated. Bands of the signature bring candidates together,
and every link is confirmed on the full sets.

Documents with equal sets are one node from the start. Within a band's bucket,
members are compared with a few hubs instead of with each other; members that a
link has already brought into one group need no further comparison. Rounds go on,
with more hubs each, until no bucket holds two members of different groups that
were not compared, so the groups are those of all links.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from commispark.llm.words import chunks, mix, range_hashes, rows, split_words
from commispark.session import checkpoint_dir, cut_lineage, unique_name

SHINGLE_WORDS = 5
# 44 bands of 5 values: a pair of similarity 0.75 shares none of them in 7 of a million cases.
BANDS, BAND_VALUES = 44, 5
MORE_HUBS = 8


def shingle_sets(texts: list) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of the distinct shingles of all texts, and where each text's begin (one more than texts).

    Words are runs of anything but ASCII white space, A-Z in lower case. A text
    of fewer words than a shingle has its whole sequence as the only one.
    """
    words = split_words(texts, fold=True)
    n_words = np.diff(words.first)
    starts = words.windows(SHINGLE_WORDS)
    short = np.flatnonzero((n_words > 0) & (n_words < SHINGLE_WORDS))
    hashes = range_hashes(words.hashes, np.concatenate([starts, words.first[short]]),
                          np.concatenate([starts + SHINGLE_WORDS, words.first[short + 1]]))
    of = np.concatenate([words.text_of()[starts], short])
    order = np.lexsort((hashes, of))
    hashes, of = hashes[order], of[order]
    new = np.ones(len(hashes), bool)
    new[1:] = (hashes[1:] != hashes[:-1]) | (of[1:] != of[:-1])
    return hashes[new], np.searchsorted(of[new], np.arange(len(texts) + 1))


def band_keys(hashes: np.ndarray, starts: np.ndarray) -> np.ndarray:
    """One key per band for each set; ``starts`` are those of sets that are not empty."""
    factors = mix(np.arange(1, BANDS * BAND_VALUES // 2 + 1, dtype=np.uint64)) | np.uint64(1)
    values = []
    for factor in factors:
        permuted = hashes * factor
        values += [np.minimum.reduceat(permuted, starts), np.maximum.reduceat(permuted, starts)]
    keys = np.empty((len(starts), BANDS), np.uint64)
    for band in range(BANDS):
        key = np.full(len(starts), band, np.uint64)
        for value in values[band * BAND_VALUES:(band + 1) * BAND_VALUES]:
            key = mix(key ^ value)
        keys[:, band] = key
    return keys


def _describe(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        texts = batch.column(1).to_pylist()
        for part in chunks(texts):
            hashes, first = shingle_sets(texts[part])
            n, full = np.diff(first), np.flatnonzero(np.diff(first))
            total = np.concatenate([np.zeros(1, np.uint64), np.cumsum(mix(hashes), dtype=np.uint64)])
            identity = mix(total[first[1:]] - total[first[:-1]] + n.astype(np.uint64)).view(np.int64)
            keys = np.zeros((len(n), BANDS), np.uint64)
            if len(full):
                keys[full] = band_keys(hashes, first[full])
            yield rows(batch.column(0), np.arange(part.start, part.stop), n_shingles=n.astype(np.int64), node=identity,
                       row=batch.column(2).slice(part.start, len(n)),
                       bands=pa.FixedSizeListArray.from_arrays(keys.view(np.int64).ravel(), BANDS).cast(pa.list_(pa.int64())))


def _list_shingles(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        texts = batch.column(1).to_pylist()
        for part in chunks(texts):
            hashes, first = shingle_sets(texts[part])
            yield rows(batch.column(0), np.arange(part.start, part.stop),
                       shingles=pa.ListArray.from_arrays(first.astype(np.int32), hashes.view(np.int64)))


def _store(df: DataFrame) -> DataFrame:
    """Write a step of a loop to the shared checkpoint folder and read it back.

    A checkpoint would keep what the optimizer knows about the columns; in a
    loop that knowledge grows until the driver can no longer plan.
    """
    path = f"{checkpoint_dir(df.sparkSession)}/{unique_name('links')}"
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def connected(links: DataFrame) -> DataFrame:
    """``(node, label)`` for all ends of ``links`` (``a``, ``b``); connected nodes have equal labels.

    Every node moves to its smallest neighbour and links follow, until none is
    left. Node ids are hashes, so each round joins a fixed share of the nodes.
    Merge joins keep the driver free of the many small tables that it would
    otherwise broadcast.
    """
    labels = None
    while True:
        ends = links.select(F.col("a").alias("node"), "b").union(links.select(F.col("b").alias("node"), "a"))
        step = _store(ends.groupBy("node").agg(F.min("b").alias("next")).select("node", F.least("node", "next").alias("next")))
        labels = step.withColumnRenamed("next", "label") if labels is None else labels.join(
            step.withColumnRenamed("node", "label").hint("merge"), "label", "left").select("node", F.coalesce("next", "label").alias("label"))
        moved = links.join(step.select(F.col("node").alias("a"), F.col("next").alias("new_a")).hint("merge"), "a") \
            .join(step.select(F.col("node").alias("b"), F.col("next").alias("new_b")).hint("merge"), "b") \
            .where("new_a <> new_b").select(F.least("new_a", "new_b").alias("a"), F.greatest("new_a", "new_b").alias("b"))
        links = _store(moved.distinct())
        if links.isEmpty():
            return _store(labels)


def _common(pairs: DataFrame, sets: DataFrame) -> DataFrame:
    """``pairs`` of ``node`` and ``hub`` with ``common``, the number of shingles in both full sets."""
    side = lambda name: sets.select(F.col("node").alias(name), F.col("shingles").alias(f"set_{name}")).hint("merge")
    return pairs.join(side("node"), "node").join(side("hub"), "hub").select(
        *pairs.columns, F.size(F.array_intersect("set_node", "set_hub")).cast("long").alias("common"))


def _merged(labels: DataFrame, links: DataFrame) -> DataFrame:
    """``labels`` of :func:`connected` after further ``links``."""
    for end in ("a", "b"):
        links = links.join(labels.select(F.col("node").alias(end), F.col("label").alias(f"label_{end}")).hint("merge"), end, "left")
    ends = links.select(F.coalesce("label_a", "a").alias("a"), F.coalesce("label_b", "b").alias("b")).where("a <> b").distinct()
    moved = connected(ends)
    known = labels.select("node", "label").union(moved.join(labels, "node", "left_anti").select("node", F.col("node").alias("label")))
    return _store(known.join(moved.select(F.col("node").alias("label"), F.col("label").alias("new")).hint("merge"), "label", "left")
                  .select("node", F.coalesce("new", "label").alias("label")))


def _several(members: DataFrame) -> DataFrame:
    """The rows of buckets that hold more than one group."""
    groups = members.groupBy("band").agg(F.min("label").alias("low"), F.max("label").alias("high")).where("low <> high")
    return members.join(groups.select("band").hint("merge"), "band")


def _set_apart(members: DataFrame, sets: DataFrame, percent: int) -> DataFrame:
    """Buckets without comparisons that their largest group cannot need.

    Whoever resembles some member of a group has most shingles in common with all
    of its members together. One look at those decides for the whole group, where
    comparing with its members one by one would grow with its size. The others of a
    bucket form a bucket of their own, and those who may resemble the group share
    another with it.
    """
    groups = members.groupBy("band", "label").agg(F.count(F.lit(1)).alias("size")).where("size > 1")
    main = _store(groups.groupBy("band").agg(F.max(F.struct("size", "label"))["label"].alias("main")))
    here = members.join(main.hint("merge"), "band", "left")
    others = here.where("label <> main").select("node", "n", "main").distinct()
    of_main = members.join(main.select(F.col("main").alias("label")).distinct().hint("merge"), "label").select("label", "node", "n").distinct()
    whole = of_main.join(sets.hint("merge"), "node").select(F.col("label").alias("main"), F.explode("shingles").alias("shingle")).distinct()
    common = (others.join(sets.hint("merge"), "node").select("node", "n", "main", F.explode("shingles").alias("shingle"))
              .join(whole.hint("merge"), ["main", "shingle"]).groupBy("node", "n", "main").agg(F.count(F.lit(1)).alias("common")))
    least = of_main.groupBy(F.col("label").alias("main")).agg(F.min("n").alias("least"))
    near = common.join(least, "main").where((100 + percent) * F.col("common") >= percent * (F.col("n") + F.col("least"))).select("node", "main")
    marked = here.join(near.withColumn("near", F.lit(True)).hint("merge"), ["node", "main"], "left")
    parts = (F.when(F.col("main").isNull(), F.array(F.lit(0))).when(F.col("label") == F.col("main"), F.array(F.lit(1)))
             .when(F.col("near"), F.array(F.lit(1), F.lit(2))).otherwise(F.array(F.lit(2))))
    return marked.withColumn("part", F.explode(parts)).select(
        F.xxhash64("band", "part").alias("band"), "node", "n", "place", "label")


def _references(compared: DataFrame, members: DataFrame) -> DataFrame:
    """``(node, ref, ref_common)``: the most central hub that a node was compared with, and what they have in common."""
    pick = lambda ref, common: F.struct("place", F.col(ref).alias("ref"), F.col(common).alias("common")).alias("of")
    hubs = compared.select("node", pick("hub", "common")).union(members.select("node", pick("node", "n")))
    return hubs.groupBy("node").agg(F.max("of").alias("of")).select("node", "of.ref", F.col("of.common").alias("ref_common"))


def _found_elsewhere(members: DataFrame, sets: DataFrame) -> DataFrame:
    """``(node, elsewhere)``: how many shingles of a node occur in another node or reference of ``members``.

    No two of them share more. Copies with many changes of their own, which resemble
    the original but not each other, are told apart by this without a comparison.
    """
    nodes = members.select("node").union(members.select("ref")).distinct()
    each = nodes.join(sets.hint("merge"), "node").select("node", F.explode("shingles").alias("shingle"))
    repeated = each.groupBy("shingle").agg(F.count(F.lit(1)).alias("times")).where("times > 1").select("shingle")
    return each.join(repeated.hint("merge"), "shingle").groupBy("node").agg(F.count(F.lit(1)).alias("elsewhere"))


def _may_resemble(percent: int) -> Column:
    """Whether ``node`` and ``hub`` can be similar enough, by what each has in common with other sets.

    They share no shingle that is found in one set only. Of a third set that both
    were compared with, they share at most the smaller common part, and outside it
    at most the smaller rest.
    """
    col = F.col
    rest = F.greatest(F.least(col("elsewhere") - col("ref_common"), col("hub_elsewhere") - col("hub_ref_common")), F.lit(0))
    by_third = F.when(col("ref") == col("hub_ref"), F.least("ref_common", "hub_ref_common") + rest)
    return (100 + percent) * F.least(by_third, "elsewhere", "hub_elsewhere") >= percent * (col("n") + col("hub_n"))


def _row(docs: DataFrame, key: str, text: str) -> Column:
    """Identifies a row by its key and text."""
    return F.xxhash64(docs[key], docs[text])


def group(docs: DataFrame, percent: int = 75, key: str = "doc_id", text: str = "text") -> DataFrame:
    """``key, n_shingles, component_id, kept`` per row of ``docs``.

    Documents with ``100 * common >= percent * union`` shingles are linked;
    ``component_id`` is the smallest key that links lead to, and ``kept`` marks
    the document that has it. Texts that are null or have no word are linked
    with nothing. Rows without a key take part, but give no ``component_id``.
    Repeated rows are all returned, and all kept if their key is the smallest.
    """
    component = F.when(F.col("n_shingles") > 0, F.col("lowest")).otherwise(F.col("key"))
    return _grouped(docs, percent, key, text).select(
        F.col("key").alias(key), "n_shingles", component.alias("component_id"), F.col("key").eqNullSafe(component).alias("kept"))


def keep_one_of_each(docs: DataFrame, percent: int = 75, key: str = "doc_id", text: str = "text") -> DataFrame:
    """The row of the smallest key of each group of near-duplicates, with all its columns.

    Texts without words stay. Of rows with the same key and text, one stays.
    """
    found = _grouped(docs, percent, key, text)
    order = F.struct(F.col("key").isNull().alias("last"), "key", "row")
    chosen = found.where("n_shingles > 0").groupBy("label").agg(F.min(order).alias("best")).select("best.row").union(
        found.where("n_shingles = 0").select("row").distinct())
    # The join leaves equal rows side by side.
    place = F.row_number().over(Window.partitionBy("_row").orderBy("_row"))
    return (docs.withColumn("_row", _row(docs, key, text)).join(chosen.withColumnRenamed("row", "_chosen"), F.col("_row") == F.col("_chosen"))
            .withColumn("_place", place).where("_place = 1").select(*docs.columns))


def _grouped(docs: DataFrame, percent: int, key: str, text: str) -> DataFrame:
    """``key, row, n_shingles, label, lowest``: the group of each row and the smallest key in it."""
    kind = docs.schema[key].dataType.simpleString()
    read = docs.select(docs[key].alias("key"), docs[text].alias("body"), _row(docs, key, text).alias("row"))
    described = cut_lineage(read.mapInArrow(
        _describe, f"key {kind}, n_shingles long, node long, row long, bands array<long>"))
    nodes = described.where("n_shingles > 0").groupBy("node").agg(
        F.min("key").alias("key"), F.first("n_shingles").alias("n"), F.first("bands").alias("bands"))
    in_bands = nodes.select("node", "n", F.explode("bands").alias("band"))
    shared = in_bands.groupBy("band").agg(F.count(F.lit(1)).alias("size")).where("size > 1")
    in_bucket = _store(in_bands.join(shared, "band"))
    # Who meets most others comes first as hub: the original of many copies resembles all of them, a copy may not.
    met = in_bucket.groupBy("node").agg(F.struct(F.sum("size").alias("met"), "node").alias("place"))
    members = _store(in_bucket.drop("size").join(met.hint("merge"), "node"))

    labels = None
    if not members.isEmpty():
        # One row stands for each node. Keys would not do: they can be null or have several texts.
        wanted = members.select("node").distinct().join(described.groupBy("node").agg(F.min("row").alias("row")), "node")
        found = read.join(wanted, "row")
        sets = cut_lineage(found.select("node", "body").mapInArrow(_list_shingles, "key long, shingles array<long>")
                           .groupBy(F.col("key").alias("node")).agg(F.first("shingles").alias("shingles")))
        nothing = F.lit(None).cast("long")
        members = members.withColumns({"label": F.col("node"), "ref": nothing, "ref_common": nothing, "elsewhere": F.col("n")})
    hubs = 1
    while not members.isEmpty():
        slot = F.pmod(F.xxhash64("node"), F.lit(hubs))
        chosen = members.groupBy("band", slot.alias("slot")).agg(F.max("place")["node"].alias("hub")).drop("slot")
        hub_rows = members.withColumnRenamed("node", "hub").join(chosen.hint("merge"), ["band", "hub"]).select(
            "band", "hub", *[F.col(c).alias(f"hub_{c}") for c in ("n", "label", "place", "ref", "ref_common", "elsewhere")])
        pairs = (members.join(hub_rows.hint("merge"), "band").where((F.col("label") != F.col("hub_label")) & _may_resemble(percent))
                 .select("node", "hub", F.col("hub_place").alias("place"), "n", "hub_n").distinct())
        compared = _store(_common(pairs, sets))
        new = compared.where(100 * F.col("common") >= percent * (F.col("n") + F.col("hub_n") - F.col("common"))).select(
            F.least("node", "hub").alias("a"), F.greatest("node", "hub").alias("b")).distinct()
        if not new.isEmpty():
            labels = connected(new) if labels is None else _merged(labels, new)
        # Hubs have met all others of their buckets. Buckets of a single group are done.
        rest = members.join(chosen.withColumnRenamed("hub", "node").hint("merge"), ["band", "node"], "left_anti").drop("label")
        rest = rest.withColumn("label", F.col("node")) if labels is None else rest.join(labels.hint("merge"), "node", "left").withColumn(
            "label", F.coalesce("label", "node"))
        rest = _several(rest)
        if hubs == 1:
            rest = _several(_set_apart(_store(rest.drop("ref", "ref_common", "elsewhere")), sets, percent)).join(
                _references(compared, members).hint("merge"), "node")
            rest = _store(rest)
            rest = rest.join(_found_elsewhere(rest, sets).hint("merge"), "node")  # without any, a node resembles no other
        members = _store(rest)
        hubs *= MORE_HUBS

    own = described.where("n_shingles > 0").groupBy("node").agg(F.min("key").alias("lowest"))
    if labels is None:
        own = own.withColumn("label", F.col("node"))
    else:
        own = own.join(labels, "node", "left").withColumn("label", F.coalesce("label", "node"))
        own = own.drop("lowest").join(own.groupBy("label").agg(F.min("lowest").alias("lowest")), "label")
    return described.select("key", "row", "n_shingles", "node").join(own, "node", "left").drop("node")
