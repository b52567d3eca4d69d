"""Removes passages that occur more than once in a corpus, within a text or across texts.

Each window of ``length`` words is filed under the smallest hash of the short word
sequences in it, and only windows that share one are compared, by their hash.
:mod:`commispark.llm.repeats` has the search.
"""

from __future__ import annotations

import re

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from commispark.llm.repeats import Search, mark_repeats, span_lists
from commispark.llm.words import split_words

SEED_WORDS = 12
_WORD = re.compile(r"[^\x20\x09-\x0D]+")


def read_words(texts: list) -> tuple[np.ndarray, np.ndarray]:
    """A hash per word of all texts, and the first word of each text."""
    words = split_words(texts)
    return words.hashes, words.first


def _cut(texts: list, first: np.ndarray, repeated: np.ndarray) -> dict[str, pa.Array]:
    kept = []
    for text, start, end in zip(texts, first[:-1], first[1:]):
        words = _WORD.findall(text or "")
        flags = repeated[start:end]
        kept.append(" ".join(word for word, gone in zip(words, flags.tolist()) if not gone) if flags.any() else " ".join(words))
    return {"n_words": pa.array(np.diff(first), pa.int64()), "kept": pa.array(kept, pa.string()), "removed": span_lists(first, repeated)}


def remove_repeated_passages(docs: DataFrame, length: int = 35, key: str = "doc_id", text: str = "text") -> DataFrame:
    """``key, n_words, kept, removed`` per row of ``docs``.

    Removed is every word of a window of ``length`` words that also starts
    anywhere else, in the same text or another; ``kept`` joins the other words
    by a space, ``removed`` has the spans in words. Windows are judged on the
    input, so no copy of a passage stays. Null and empty texts have no words;
    repeated rows are copies of each other.
    """
    return mark_repeats(docs, Search(read_words, length, min(SEED_WORDS, length), keep_first=False), _cut,
                        "n_words long, kept string, removed array<struct<start:long,end:long>>", key, text)
