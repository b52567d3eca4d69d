"""Language identification with character language models.

One interpolated Kneser-Ney model per language, over letters with everything
else as word boundary. Counts come from all labelled texts and every n-gram is
kept, so the models grow with the different n-grams of up to ``ORDER`` letters,
which are far fewer than the texts. They are stored as sorted arrays of hashed
n-grams. A text gets the language whose model needs the fewest bits per
character; when even that is far more than the language's own texts need, the
text is rejected.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from commispark.llm.words import chunks, code_points, letter_table, mix, rows

ORDER = 4
DISCOUNT = 0.75
UNKNOWN = "und"
# A text is rejected when it needs more bits per character than the labelled
# texts of its language do on average, by over TOLERANCE standard deviations.
# Short texts vary more: SYMBOL_DEVIATION is that of a single symbol, in bits.
TOLERANCE, SYMBOL_DEVIATION = 6.0, 3.0
# Few texts say little about how much a language varies: the deviation of all
# languages counts like COMMON_TEXTS texts more, and none is below LEAST_DEVIATION.
COMMON_TEXTS, LEAST_DEVIATION = 10, 0.1
_BOUNDARY = ord(" ")
_SYMBOL_BITS = np.uint64(21)  # of a code point


def _symbols(texts: list) -> tuple[np.ndarray, np.ndarray]:
    """Lower-case letters with single boundaries between words, and the text of each symbol.

    Each text ends with ``ORDER`` boundaries, so no n-gram mixes two texts'
    letters; the first text is preceded by those of the last.
    """
    points, offsets = code_points(texts, ORDER)
    letters = letter_table("L")[points]
    keep = letters > 0
    keep[1:] |= keep[:-1]  # of each gap only the first symbol stays
    keep[(offsets[1:, None] - 1 - np.arange(ORDER)).ravel()] = True
    text_of = np.repeat(np.arange(len(texts)), np.diff(offsets))
    return np.where(letters, letters, _BOUNDARY)[keep].astype(np.uint64), text_of[keep]


def _hashed(symbols: list[np.ndarray], size: int) -> np.ndarray:
    """Hash of the n-grams that have ``symbols[0]`` as their last symbol, ``symbols[1]`` before it, and so on."""
    out = np.zeros(size, np.uint64)
    for back, column in enumerate(symbols):
        out = (out ^ column) * np.uint64(0x9E3779B97F4A7C15 + 2 * back)
        out ^= out >> np.uint64(29)
    return mix(out).view(np.int64)


def _grams(symbols: np.ndarray, width: int) -> np.ndarray:
    """Hash of the ``width`` symbols that end at each position."""
    return _hashed([np.roll(symbols, back) for back in range(width)], len(symbols))


def count_grams(docs: DataFrame, lang: str, text: str) -> DataFrame:
    """``(key, newer, older, n)``: how often each n-gram of ``ORDER`` symbols occurs in a language's texts.

    ``newer`` holds the last two symbols and ``older`` the two before them.
    """

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            langs, texts = batch.column(0), batch.column(1).to_pylist()
            codes = langs.dictionary_encode()
            code, names = codes.indices.to_numpy(), codes.dictionary
            for language in range(len(names)):
                own = [texts[i] for i in np.flatnonzero(code == language)]
                for part in chunks(own):
                    symbols, _ = _symbols(own[part])
                    _, at, n = np.unique(_grams(symbols, ORDER), return_index=True, return_counts=True)
                    pairs = symbols | np.roll(symbols, 1) << _SYMBOL_BITS
                    yield rows(names, np.full(len(at), language), newer=pairs[at].view(np.int64),
                               older=np.roll(pairs, 2)[at].view(np.int64), n=n.astype(np.int64))

    return (docs.select(F.col(lang).alias("key"), F.col(text).alias("body"))
            .mapInArrow(count, "key string, newer long, older long, n long")
            .groupBy("key", "newer", "older").agg(F.sum("n").alias("n")))


def _all_orders(lang: np.ndarray, newer: np.ndarray, older: np.ndarray, n: np.ndarray) -> list[tuple[np.ndarray, ...]]:
    """``(lang, gram, context, shorter, n)`` per order, from single symbols up to ``ORDER``.

    ``context`` is the n-gram without its last symbol and ``shorter`` the one
    without its first, all hashed. Below the highest order, an n-gram counts as
    often as different symbols come before it, so its count follows from the
    n-grams that are one symbol longer.
    """
    low = np.uint64((1 << int(_SYMBOL_BITS)) - 1)
    symbols = [part for pair in (newer.view(np.uint64), older.view(np.uint64)) for part in (pair & low, pair >> _SYMBOL_BITS)]
    orders = []
    for width in range(ORDER, 0, -1):
        shorter = _hashed(symbols[:width - 1], len(n))
        orders.append((lang, _hashed(symbols[:width], len(n)), _hashed(symbols[1:width], len(n)), shorter, n))
        _, first, n = np.unique(mix(shorter.view(np.uint64) ^ mix(lang.astype(np.uint64) + np.uint64(1))),
                                return_index=True, return_counts=True)
        lang, symbols = lang[first], [column[first] for column in symbols]
    return orders[::-1]


@dataclass
class Models:
    """Log probabilities (bits) of known n-grams, and what an unknown one costs after its context.

    Per order: sorted ``grams`` with a column of ``bits`` per language, and
    sorted ``contexts`` with a column of ``backoff`` per language.
    """

    languages: list[str]
    grams: list[np.ndarray]
    bits: list[np.ndarray]
    contexts: list[np.ndarray]
    backoff: list[np.ndarray]
    usual: list[tuple[float, float]]  # mean and deviation of the bits per symbol that a language's texts need

    def cost(self, symbols: np.ndarray) -> np.ndarray:
        """Bits of each symbol after those before it, in each language."""
        return self._cost(symbols, np.arange(len(symbols)), ORDER)

    def _cost(self, symbols: np.ndarray, at: np.ndarray, width: int) -> np.ndarray:
        if not width:  # a symbol that no language knows
            return np.full((len(at), len(self.languages)), 20.0, np.float32)
        known = self.grams[width - 1]
        gram = _grams(symbols, width)[at]
        where = np.minimum(np.searchsorted(known, gram), len(known) - 1)
        cost = self.bits[width - 1][where]
        missing = np.flatnonzero(known[where] != gram)
        if len(missing):
            context = _grams(np.roll(symbols, 1), width - 1)[at[missing]]
            have = self.contexts[width - 1]
            place = np.minimum(np.searchsorted(have, context), len(have) - 1)
            extra = np.where((have[place] == context)[:, None], self.backoff[width - 1][place], 0)
            cost[missing] = extra + self._cost(symbols, at[missing], width - 1)
        return cost

    def measure(self, texts: list) -> tuple[np.ndarray, np.ndarray]:
        """Per text: bits per symbol in each language, and letters."""
        symbols, text_of = _symbols(texts)
        letters = np.bincount(text_of[symbols != _BOUNDARY], minlength=len(texts))
        sums = np.add.reduceat(self.cost(symbols), np.searchsorted(text_of, np.arange(len(texts))), dtype=np.float64)
        return sums / np.bincount(text_of, minlength=len(texts))[:, None], letters

    def judge(self, texts: list) -> dict[str, np.ndarray]:
        """Per text: best language (-1 without letters), bits per symbol in it and in the next best, letters, verdict."""
        mean, letters = self.measure(texts)
        best, two = mean.argmin(axis=1), np.sort(mean, axis=1)[:, :2]
        usual, deviation = np.array(self.usual).T[:, best]
        limit = usual + TOLERANCE * (deviation + SYMBOL_DEVIATION / np.sqrt(np.maximum(letters, 1)))
        return {"language": np.where(letters, best, -1).astype(np.int32), "bits": two[:, 0], "next_bits": two[:, -1],
                "letters": letters.astype(np.int64), "accepted": (letters > 0) & (two[:, 0] <= limit)}


def _build(counts: list, languages: list[str]) -> Models:
    """Interpolate the orders from the lowest up. ``counts``: per order, arrays of the counts, which may be 0."""
    models = Models(languages, [], [], [], [], [(0.0, 0.0)] * len(languages))
    lower_grams, lower = np.array([_grams(np.zeros(1, np.uint64), 0)[0]]), np.full((1, len(languages)), 2.0 ** -12)
    for lang, gram, context, shorter, n in counts:
        grams, first, place = np.unique(gram, return_index=True, return_inverse=True)
        contexts, of_context = np.unique(context, return_inverse=True)
        total, kinds = (np.zeros((len(contexts), len(languages))) for _ in range(2))
        np.add.at(total, (of_context, lang), n)
        np.add.at(kinds, (of_context, lang), n > 0)
        rest = np.where(total > 0, DISCOUNT * kinds / np.maximum(total, 1), 1.0)
        own = np.zeros((len(grams), len(languages)))
        own[place, lang] = np.maximum(n - DISCOUNT, 0) / np.maximum(total[of_context, lang], 1)
        below = lower[np.searchsorted(lower_grams, shorter[first])]
        chance = own + rest[of_context[first]] * below
        models.grams.append(grams)
        models.bits.append(-np.log2(chance).astype(np.float32))
        models.contexts.append(contexts)
        models.backoff.append(-np.log2(rest).astype(np.float32))
        lower_grams, lower = grams, chance
    return models


def _score(docs: DataFrame, models: Models, key: str, text: str) -> DataFrame:
    """``key`` and the columns of :meth:`Models.judge` per row."""
    shared = docs.sparkSession.sparkContext.broadcast(models)

    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            texts = batch.column(1).to_pylist()
            for part in chunks(texts, 1 << 18):
                yield rows(batch.column(0), np.arange(part.start, part.stop), **shared.value.judge(texts[part]))

    kind = docs.schema[key].dataType.simpleString()
    return docs.select(docs[key].alias("key"), docs[text].alias("body")).mapInArrow(
        score, f"key {kind}, language int, bits double, next_bits double, letters long, accepted boolean")


def _usual(known: DataFrame, models: Models) -> list[tuple[float, float]]:
    """Mean and deviation of the bits per symbol over all texts of each language, by their letters.

    A language without any letter gets 0, which no text reaches.
    """
    shared = known.sparkSession.sparkContext.broadcast(models)

    def measure(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        place = {name: i for i, name in enumerate(shared.value.languages)}
        for batch in batches:
            texts, own = batch.column(1).to_pylist(), np.array([place[name] for name in batch.column(0).to_pylist()], np.int64)
            for part in chunks(texts, 1 << 18):
                bits, letters = shared.value.measure(texts[part])
                yield rows(batch.column(0), np.arange(part.start, part.stop), bits=bits[np.arange(len(bits)), own[part]],
                           letters=letters.astype(np.int64))

    weighted = lambda power: F.sum(F.col("letters") * F.pow("bits", F.lit(power))) / F.sum("letters")
    found = {name: (texts, mean, max(0.0, square - mean ** 2)) for name, texts, mean, square in known.select("lang", "text").mapInArrow(
        measure, "lang string, bits double, letters long").where("letters > 0").groupBy("lang").agg(
        F.count("*"), weighted(1.0), weighted(2.0)).collect()}
    common = sum(n * variance for n, _, variance in found.values()) / max(1, sum(n for n, _, _ in found.values()))
    deviation = lambda n, variance: max(LEAST_DEVIATION, ((n * variance + COMMON_TEXTS * common) / (n + COMMON_TEXTS)) ** 0.5)
    return [(found[name][1], deviation(found[name][0], found[name][2])) if name in found else (0.0, 0.0) for name in models.languages]


def train(labelled: DataFrame, lang: str = "lang", text: str = "text") -> Models | None:
    """Fit the models and the rejection limits on every labelled text.

    Rows without language or text are left out. None if no row is left.
    """
    known = labelled.where(F.col(lang).isNotNull() & F.col(text).isNotNull()).select(
        F.col(lang).alias("lang"), F.col(text).alias("text"))
    counts = count_grams(known, "lang", "text").toPandas()
    if counts.empty:
        return None
    languages = sorted(counts["key"].unique())
    lang = counts["key"].map({name: i for i, name in enumerate(languages)})
    orders = _all_orders(*(column.to_numpy(np.int64) for column in (lang, counts["newer"], counts["older"], counts["n"])))
    models = _build(orders, languages)
    # A text that taught the models looks too familiar to them. With one less of each
    # n-gram, it costs about what a new text does.
    models.usual = _usual(known, _build([(*order[:-1], order[-1] - 1) for order in orders], languages))
    return models


def identify(docs: DataFrame, models: Models | None, key: str = "doc_id", text: str = "text") -> DataFrame:
    """Language per row of ``docs``: ``key, lang_pred, score, accepted, bits``.

    ``lang_pred`` is a learned language, or ``und`` for texts without letters
    (null and empty ones too); these are not accepted. ``score`` (0 to 1) says
    how clearly the best language beats the next one. ``bits`` is the cost
    per symbol in the best model. Without models every text is ``und``.
    """
    if models is None:
        return docs.select(key, F.lit(UNKNOWN).alias("lang_pred"), F.lit(0.0).alias("score"),
                           F.lit(False).alias("accepted"), F.lit(None).cast("double").alias("bits"))
    known = F.col("language") >= 0
    pick = lambda values: F.get(F.array(*map(F.lit, values)), F.col("language"))
    # Neighbouring symbols are not independent, so their evidence counts a quarter.
    lead = (F.col("next_bits") - F.col("bits")) * F.col("letters") / 4
    return _score(docs, models, key, text).select(
        F.col("key").alias(key), F.when(known, pick(models.languages)).otherwise(UNKNOWN).alias("lang_pred"),
        F.when(known, 1 / (1 + F.pow(F.lit(2.0), -F.least(lead, F.lit(60.0))))).otherwise(0.0).alias("score"),
        "accepted", "bits")


def keep_identified(docs: DataFrame, models: Models | None, text: str = "text") -> DataFrame:
    """The rows of ``docs`` whose text is accepted as one of the learned languages; without models, none."""
    if models is None:
        return docs.limit(0)
    shared, column = docs.sparkSession.sparkContext.broadcast(models), docs.columns.index(text)

    def keep(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            texts = batch.column(column).to_pylist()
            accepted = [shared.value.judge(texts[part])["accepted"] for part in chunks(texts, 1 << 18)]
            yield batch.filter(pa.array(np.concatenate([np.zeros(0, bool), *accepted])))

    return docs.mapInArrow(keep, docs.schema)
