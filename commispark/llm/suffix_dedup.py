"""Removes byte strings that an earlier document already has.

Each window of ``length`` bytes is filed under the smallest hash of the ``SEED``-byte
strings in it, and only windows that share one are compared, by their hash.
:mod:`commispark.llm.repeats` has the search.
"""

from __future__ import annotations

from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from commispark.llm.repeats import Search, mark_repeats, span_lists
from commispark.llm.words import mix

SEED = 20


@lru_cache(maxsize=1)
def _codes() -> np.ndarray:
    return mix(np.arange(1, 257, dtype=np.uint64) * np.uint64(0x9E3779B97F4A7C15))


def _encode(texts: list) -> list[bytes]:
    return [text.encode("utf-8", "surrogatepass") if text else b"" for text in texts]


def read_bytes(texts: list) -> tuple[np.ndarray, np.ndarray]:
    """A code per UTF-8 byte of all texts, and where each text starts."""
    parts = _encode(texts)
    return _codes()[np.frombuffer(b"".join(parts), np.uint8)], np.concatenate([[0], np.cumsum([len(p) for p in parts], dtype=np.int64)])


def _cut(texts: list, first: np.ndarray, repeated: np.ndarray) -> dict[str, pa.Array]:
    every = np.frombuffer(b"".join(_encode(texts)), np.uint8)
    kept = [every[a:b][~repeated[a:b]].tobytes() for a, b in zip(first[:-1], first[1:])]
    return {"n_bytes": pa.array(np.diff(first), pa.int64()), "kept": pa.array(kept, pa.binary()), "removed": span_lists(first, repeated)}


def remove_repeated_bytes(docs: DataFrame, length: int = 50, key: str = "doc_id", text: str = "text") -> DataFrame:
    """``key, n_bytes, kept, removed`` per row of ``docs``.

    Removed is every byte of a ``length``-byte string that also starts in a text
    of a smaller key; ``kept`` holds the other bytes, ``removed`` the spans.
    Strings are judged on the input. Null and empty texts have no bytes. Rows of
    the same key do not shorten each other, and a null key counts as the largest.
    """
    return mark_repeats(docs, Search(read_bytes, length, min(SEED, length), keep_first=True), _cut,
                        "n_bytes long, kept binary, removed array<struct<start:long,end:long>>", key, text)
