"""Keeps documents of good quality by weak supervision.

Each rule looks at one property of a text and votes good (+1), bad (-1) or
abstains (0). How far each rule can be trusted starts from a first guess, which
expectation-maximisation corrects either way by how the rules agree over the
whole corpus. A document is judged by the posterior probability that it is
good, instead of having to pass every rule.

The texts are read once, without Python workers. Estimation needs only the
number of documents per vote pattern, of which there are at most
``3 ** len(BAD_VOTES)`` whatever the corpus size.
"""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from commispark.llm.expressions import let
from commispark.session import cut_lineage

SPACES = " \t\n\v\f\r"
SYMBOLS = "#*$%&|<>"
REPEAT_WORDS = 8
# First guess of what a rule's bad vote takes from the log odds of a good document.
# It counts like GUESS_SHARE of all documents, so votes that are cast often outweigh it.
BAD_VOTES = {"length": -2.0, "word_length": -2.0, "symbols": -4.0, "repeats": -4.0, "lines": -2.5, "marks": -2.0,
             "capitals": -2.0}
GUESS_SHARE, MOST_GOOD_VOTE, GOOD_ODDS = 0.1, 0.5, (1.0, 2.5)
_POSITION_BITS = 24  # of a packed (hash, position); texts may have 16 million words


def _words(text: Column) -> Column:
    trimmed = F.btrim(text, F.lit(SPACES))
    return F.when(trimmed == "", F.expr("cast(array() as array<string>)")).otherwise(F.split(trimmed, r"[\x20\x09-\x0D]+"))


def _repeated_words(words: Column) -> Column:
    """Words that lie in an 8-word window found twice or more in the text."""
    window = lambda at: F.slice(words, at + 1, F.lit(REPEAT_WORDS))
    position = lambda packed: packed.bitwiseAND(F.lit((1 << _POSITION_BITS) - 1)).cast("int")

    def repeated(packed: Column) -> Column:
        # Sorted by hash, equal windows are neighbours; the words decide.
        def same(one: Column, other: Column) -> Column:
            alike = F.shiftright(one, _POSITION_BITS) == F.shiftright(other, _POSITION_BITS)
            return F.coalesce(F.when(alike, window(position(one)) == window(position(other))), F.lit(False))

        found = F.filter(packed, lambda x, i: same(x, F.get(packed, i + 1)) | same(x, F.get(packed, i - 1)))
        return F.sort_array(F.transform(found, position))

    packed = F.transform(F.sequence(F.lit(0), F.size(words) - REPEAT_WORDS), lambda at: F.shiftleft(
        F.xxhash64(window(at)), _POSITION_BITS).bitwiseOR(at.cast("bigint")))

    def covered(state: Column, at: Column) -> Column:
        return F.struct((state["words"] + F.least(F.lit(REPEAT_WORDS), at - state["last"])).alias("words"), at.alias("last"))

    start = F.struct(F.lit(0).alias("words"), F.lit(-REPEAT_WORDS).alias("last"))
    count = F.aggregate(let(F.sort_array(packed), repeated), start, covered, lambda state: state["words"])
    return F.when(F.size(words) > REPEAT_WORDS, count).otherwise(0)


def measure(docs: DataFrame, key: str = "doc_id", text: str = "text") -> DataFrame:
    """The measures that the rules look at, one row per row of ``docs``."""
    body = F.col("body")
    removed = lambda chars: (F.length(body) - F.length(F.translate(body, chars, ""))).cast("bigint")
    lines = F.filter(F.split(body, "\n", -1), lambda line: F.btrim(line, F.lit(SPACES)) != "")
    by_word = let(_words(body), lambda w: F.struct(F.size(w).cast("bigint").alias("n_words"),
                                                   _repeated_words(w).cast("bigint").alias("n_repeat_words")))
    by_line = let(lines, lambda l: F.struct(F.size(l).cast("bigint").alias("n_lines"),
                                            (F.size(l) - F.size(F.array_distinct(l))).cast("bigint").alias("n_dup_lines")))
    return (docs.select(docs[key].alias("key"), F.coalesce(docs[text], F.lit("")).alias("body"))
            .select(F.col("key").alias(key), by_word.alias("w"), by_line.alias("l"),
                    (F.length(body) - removed(SPACES)).cast("bigint").alias("word_chars"),
                    removed(SYMBOLS).alias("n_symbols"), removed("!?").alias("n_marks"),
                    removed("ABCDEFGHIJKLMNOPQRSTUVWXYZ").alias("n_capitals"))
            .select(key, "w.*", "l.*", "word_chars", "n_symbols", "n_marks", "n_capitals"))


def _vote(bad: Column, good: Column | None = None) -> Column:
    votes = F.when(bad, -1)
    return F.coalesce((votes if good is None else votes.when(good, 1)).otherwise(0), F.lit(0))


def votes() -> dict[str, Column]:
    """The rules, each over the columns of :func:`measure`. Most can only object to a text."""
    share = lambda name, by: F.col(name) / F.nullif(F.col(by), F.lit(0))
    words, length = F.col("n_words"), share("word_chars", "n_words")
    return {
        "length": _vote(words < 5, words >= 60),
        "word_length": _vote((length < 2) | (length > 20), length.between(3, 10)),
        "symbols": _vote(share("n_symbols", "n_words") > 0.2),
        "repeats": _vote(share("n_repeat_words", "n_words") > 0.3),
        "lines": _vote(share("n_dup_lines", "n_lines") > 0.5),
        "marks": _vote(share("n_marks", "n_words") > 0.5),
        "capitals": _vote(share("n_capitals", "word_chars") > 0.5),
    }


def estimate(patterns: list[tuple[tuple[int, ...], int]], rounds: int = 50) -> tuple[float, list[dict[int, float]]]:
    """Log odds of a good document before any vote, and what each rule's vote adds to them.

    ``patterns`` holds vote patterns with their numbers of documents. Each
    round judges the documents with the current weights and then counts, among
    good and bad ones, how often each rule votes which way. Many bad documents
    fail a single rule, which no other confirms; the first guesses keep the
    estimates from explaining those votes away.
    """
    total = sum(n for _, n in patterns)
    odds, weights = GOOD_ODDS[1], [{-1: guess, 0: 0.0, 1: 0.0} for guess in BAD_VOTES.values()]
    for _ in range(rounds if total else 0):
        good = [posterior(v, odds, weights) for v, _ in patterns]
        n_good = sum(g * n for g, (_, n) in zip(good, patterns))
        odds = min(GOOD_ODDS[1], max(GOOD_ODDS[0], math.log((n_good + 1) / (total - n_good + 1))))

        def weight(rule: int, vote: int) -> float:
            cast = [(g * n, (1 - g) * n) for g, (v, n) in zip(good, patterns) if v[rule] == vote]
            return math.log((sum(g for g, _ in cast) + 1) / (n_good + 2) * (total - n_good + 2) / (sum(b for _, b in cast) + 1))

        def bad_weight(rule: int, guess: float) -> float:
            share = math.log((n_good + 1) / (total - n_good + 1))
            good_part, all_guessed = 1 / (1 + math.exp(-guess - share)), GUESS_SHARE * total
            cast = [(g * n, (1 - g) * n) for g, (v, n) in zip(good, patterns) if v[rule] == -1]
            return math.log((sum(g for g, _ in cast) + all_guessed * good_part)
                            / (sum(b for _, b in cast) + all_guessed * (1 - good_part))) - share

        weights = [{-1: bad_weight(rule, guess), 0: 0.0, 1: min(MOST_GOOD_VOTE, max(weight(rule, 1), 0.0))}
                   for rule, guess in enumerate(BAD_VOTES.values())]
    return odds, weights


def posterior(pattern: tuple[int, ...], odds: float, weights: list[dict[int, float]]) -> float:
    """Probability that a document with these votes is good."""
    return 1 / (1 + math.exp(-odds - sum(w[v] for v, w in zip(pattern, weights))))


def judge(docs: DataFrame, key: str = "doc_id", text: str = "text", least: float = 0.5) -> DataFrame:
    """Measures, votes and verdict per row of ``docs``.

    ``base_failed`` marks texts of under 20 words or with over 30 % repeated
    words; they are never kept. Of the rest, ``kept`` are those whose
    posterior probability of good quality (``quality``) is at least ``least``.
    Null and empty texts have no words and so fail. An empty table gives an
    empty result.
    """
    rules = votes()
    measured = cut_lineage(measure(docs, key, text).select("*", F.array(*(rules[r] for r in BAD_VOTES)).alias("votes")))
    patterns = [(tuple(row["votes"]), row["count"]) for row in measured.groupBy("votes").count().collect()]
    odds, weights = estimate(sorted(patterns)) if patterns else (0.0, [])
    total = F.lit(odds)
    for j, weight in enumerate(weights):
        vote = F.get(F.col("votes"), F.lit(j))
        total = total + F.when(vote > 0, weight[1]).when(vote < 0, weight[-1]).otherwise(0.0)
    failed = (F.col("n_words") < 20) | (100 * F.col("n_repeat_words") > 30 * F.col("n_words"))
    return (measured.withColumn("quality", 1 / (1 + F.exp(-total))).withColumn("base_failed", failed)
            .withColumn("kept", ~failed & (F.col("quality") >= least))
            .select(key, "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "base_failed", "kept",
                    "quality", "votes"))
