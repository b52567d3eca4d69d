"""Toxicity scores from boosted trees over a few dense features.

The features are densities: insults, insults near a second-person word,
capitals, exclamation and other punctuation, and letters replaced by digits or
signs. A fixed list of insults covers few languages and no inflected forms, so a
second lexicon is learned from the labels: beginnings of words that occur almost
only in texts of label 1. Gradient-boosted trees combine the features, and
isotonic regression turns their margin into a probability. Lexicon, trees and
regression learn from different texts, so each is judged on texts new to it.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.ml.classification import GBTClassifier
from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.ml.regression import IsotonicRegression
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from commispark.llm.words import Words, chunks, hash_word, letter_table, mix, range_hashes, rows, split_letters
from commispark.session import cut_lineage

# Words that insult, in the languages of the corpus.
INSULTS = (
    "clown", "disgusting", "dumb", "fool", "garbage", "idiot", "idiots", "loser", "losers", "moron", "morons", "pathetic",
    "scum", "stupid", "trash", "ugly", "worthless",
    "dumm", "idioten", "trottel", "versager", "abschaum", "widerlich", "wertlos",
    "basura", "estúpido", "idiota", "imbécil", "inútil", "patético", "asqueroso",
    "imbécile", "minable", "ordure", "pathétique", "stupide", "crétin", "dégoûtant",
)
SECOND_PERSON = ("you", "your", "yours", "youre", "du", "dich", "dir", "dein", "ihr", "tú", "tu", "te", "usted", "vous", "toi", "votre")
NEAR_WORDS = 5
FEATURES = ("insults", "insult_density", "near_second_person", "capitals", "exclamations", "punctuation", "obfuscation",
            "marked_words", "marked_density", "strongest_mark")
# Beginnings of words that the learned lexicon may hold, in letters. One belongs there if enough
# texts of label 1 have it and it raises the odds of label 1 by a factor of e**LEAST_WEIGHT.
STEM_LETTERS = (4, 5, 6, 7, 8)
LEAST_TEXTS, LEAST_WEIGHT = 3, 3.0
# Rows used for fitting, in expectation; a fixed bound keeps the fit small at any corpus size.
TRAINING_ROWS = 40_000


def _stems(words: Words, points: np.ndarray) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """For each length in STEM_LETTERS: the words that are long enough, and the hashes of their beginnings."""
    codes = mix(letter_table()[points].astype(np.uint64))
    for letters in STEM_LETTERS:
        some = np.flatnonzero(words.ends - words.starts >= letters)
        yield some, range_hashes(codes, words.starts[some], words.starts[some] + letters)


def learn_lexicon(labelled: DataFrame, share: float) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of word beginnings that mark texts of label 1, in order, and the weight of each.

    ``labelled`` has ``body`` and ``label``, of which ``share`` is 1. The weight is
    the logarithm of how much a beginning raises the odds of label 1. Repeated
    texts count once.
    """
    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            texts, labels = batch.column(0).to_pylist(), np.asarray(batch.column(1))
            for part in chunks(texts):
                words, points = split_letters(texts[part])
                text_of = words.text_of()
                some, stems = (np.concatenate(x) for x in zip(*_stems(words, points)))
                of = text_of[some]
                order = np.lexsort((of, stems))
                stems, of = stems[order], of[order]
                new = np.ones(len(of), bool)
                new[1:] = (stems[1:] != stems[:-1]) | (of[1:] != of[:-1])
                stems, at = np.unique(stems[new], return_inverse=True)
                marked = np.bincount(at, labels[part][of[new]], len(stems)).astype(np.int64)
                yield pa.RecordBatch.from_arrays([pa.array(stems.view(np.int64)), pa.array(marked), pa.array(
                    np.bincount(at, minlength=len(stems)).astype(np.int64) - marked)], names=["stem", "marked", "plain"])

    weight = F.log((F.col("marked") + 0.5) / (F.col("plain") + 0.5)) - float(np.log(share / (1 - share)))
    found = (labelled.select("body", F.col("label").cast("double").alias("label")).distinct()
             .mapInArrow(count, "stem long, marked long, plain long")
             .groupBy("stem").agg(F.sum("marked").alias("marked"), F.sum("plain").alias("plain"))
             .where(F.col("marked") >= LEAST_TEXTS).select("stem", weight.alias("weight"))
             .where(F.col("weight") >= LEAST_WEIGHT).toPandas())
    stems, weights = found["stem"].to_numpy(np.int64).view(np.uint64), found["weight"].to_numpy(np.float64)
    order = np.argsort(stems)
    return stems[order], weights[order]


def _marks(words: Words, points: np.ndarray, lexicon: tuple[np.ndarray, np.ndarray]) -> np.ndarray:
    """Per word, the weight of its heaviest beginning in the lexicon, or 0."""
    known, weights = lexicon
    marks = np.zeros(len(words.starts))
    if len(known):
        for some, stems in _stems(words, points):
            at = np.minimum(np.searchsorted(known, stems), len(known) - 1)
            marks[some] = np.maximum(marks[some], np.where(known[at] == stems, weights[at], 0))
    return marks


def _measure(texts: list, insults: np.ndarray, persons: np.ndarray, lexicon: tuple[np.ndarray, np.ndarray]) -> np.ndarray:
    """One row of FEATURES per text."""
    words, points = split_letters(texts)
    size, count = len(texts), np.maximum(np.diff(words.first), 1)
    text_of = words.text_of()
    bad = np.flatnonzero(np.isin(words.hashes, insults))
    person = np.flatnonzero(np.isin(words.hashes, persons))
    near = np.zeros(len(bad), bool)
    if len(person):
        right = np.minimum(np.searchsorted(person, bad), len(person) - 1)
        for other in (person[right], person[np.maximum(right - 1, 0)]):
            near |= (np.abs(other - bad) <= NEAR_WORDS) & (text_of[other] == text_of[bad])
    is_letter = letter_table("L")[points] > 0
    starts = words.offsets[:-1]
    per_text = lambda flags: np.add.reduceat(flags, starts, dtype=np.int64)
    letters = np.maximum(per_text(is_letter), 1)
    # A digit or sign between two letters: the usual way to hide a word.
    hidden = np.zeros(len(points), bool)
    hidden[1:-1] = np.isin(points[1:-1], [ord(c) for c in "013457@$*."]) & is_letter[:-2] & is_letter[2:]
    signs = (points > 0x20) & (points < 0x7F) & ~is_letter & ~((points >= 0x30) & (points <= 0x39))
    hits = np.bincount(text_of[bad], minlength=size)
    marks = _marks(words, points, lexicon)
    marked = np.flatnonzero(marks)
    strongest = np.zeros(size)
    np.maximum.at(strongest, text_of[marked], marks[marked])
    n_marked = np.bincount(text_of[marked], minlength=size)
    return np.column_stack([
        hits, hits / count, np.bincount(text_of[bad[near]], minlength=size) / count,
        per_text((points >= 0x41) & (points <= 0x5A)) / letters, per_text(points == 0x21) / count,
        per_text(signs) / count, per_text(hidden) / count, n_marked, n_marked / count, strongest]).astype(np.float64)


def measure(docs: DataFrame, lexicon: tuple[np.ndarray, np.ndarray], key: str = "doc_id", text: str = "text") -> DataFrame:
    """``key`` and an array ``features`` per row of ``docs``; a null text measures like an empty one."""
    insults, persons = (np.array([hash_word(w) for w in words], np.uint64) for words in (INSULTS, SECOND_PERSON))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            texts = batch.column(1).to_pylist()
            for part in chunks(texts):
                values = _measure(texts[part], insults, persons, lexicon)
                yield rows(batch.column(0), np.arange(part.start, part.stop), features=pa.array(list(values), pa.list_(pa.float64())))

    kind = docs.schema[key].dataType.simpleString()
    return docs.select(docs[key].alias("key"), docs[text].alias("body")).mapInArrow(
        run, f"key {kind}, features array<double>").withColumnRenamed("key", key)


def score(docs: DataFrame, labels: DataFrame, key: str = "doc_id", text: str = "text", label: str = "toxic",
          least: float = 0.3) -> DataFrame:
    """``key, score, predicted`` per row of ``docs``, learned from ``labels`` (``key``, 0/1 ``label``).

    Labels that are null, contradict each other or have no document are left
    out. With fewer than two classes left, every score is the share of label 1
    (0 without labels). ``predicted`` is 1 from ``least`` on. Repeated rows are
    scored as often as they occur.
    """
    known = labels.groupBy(key).agg(F.min(label).alias("low"), F.max(label).alias("label")).where("low = label").drop("low")
    draw = F.pmod(F.xxhash64(F.col(key).cast("string")), F.lit(1_000_000))
    part = F.element_at(F.array(*map(F.lit, ("regression", "trees", "trees", "lexicon", "lexicon"))), (draw % 5 + 1).cast("int"))
    labelled = docs.select(docs[key].alias(key), docs[text].alias("body")).join(known, key)
    parts = labelled.groupBy(part.alias("part")).agg(
        F.count("*").alias("n"), F.sum("label").alias("ones"), (F.min("label") < F.max("label")).alias("both")).collect()
    total = sum(p.n for p in parts)
    share = float(sum(p.ones for p in parts) / total) if total else 0.0
    if not 0 < share < 1:
        return docs.select(docs[key].alias(key), F.lit(share).alias("score"), F.lit(int(share >= least)).alias("predicted"))
    # A few labels may leave a part without one of the classes; then all parts learn from all of them.
    apart = len(parts) == 3 and all(p.both for p in parts)
    learns = lambda name: part == name if apart else F.lit(True)
    sampled = draw < 1e6 * TRAINING_ROWS / total

    lexicon = learn_lexicon(labelled.where(sampled & learns("lexicon")), share)
    measured = cut_lineage(measure(docs, lexicon, key, text))
    sample = measured.join(known, key).where(sampled & ~learns("lexicon") if apart else sampled).select(
        array_to_vector("features").alias("vector"), F.col("label").cast("double").alias("label"), part.alias("part")).coalesce(4).cache()
    chosen = lambda name: sample.where(F.col("part") == name) if apart else sample
    trees = GBTClassifier(featuresCol="vector", predictionCol="side", maxIter=12, maxDepth=3, stepSize=0.3, seed=7).fit(chosen("trees"))
    margin = lambda df: trees.transform(df).withColumn("margin", vector_to_array("rawPrediction")[1])
    calibration = IsotonicRegression(featuresCol="margin").fit(margin(chosen("regression")))
    scored = calibration.transform(margin(measured.withColumn("vector", array_to_vector("features"))))
    return scored.select(key, F.least(F.greatest("prediction", F.lit(0.0)), F.lit(1.0)).alias("score")).withColumn(
        "predicted", (F.col("score") >= least).cast("int"))
