"""Words of many texts at once, as hash arrays for use inside tasks.

A batch of texts is read as one array of bytes or symbols, so that splitting
and hashing cost a few nanoseconds per character instead of a Python object
per word.
"""

from __future__ import annotations

import unicodedata
from collections.abc import Iterator
from dataclasses import dataclass
from functools import lru_cache

import numpy as np
import pyarrow as pa

CHUNK_CHARS = 1 << 20
_BASE = 0x9E3779B97F4A7C15 | 5  # odd, so that it has an inverse modulo 2**64
_POWERS = {"up": np.ones(1, np.uint64), "down": np.ones(1, np.uint64)}


def _powers(which: str, size: int) -> np.ndarray:
    """The first ``size`` powers of the hash base ("up") or of its inverse ("down"), modulo 2**64."""
    have = _POWERS[which]
    if len(have) < size:
        step = np.full(1 << max(20, (size - 1).bit_length()), _BASE if which == "up" else pow(_BASE, -1, 1 << 64), np.uint64)
        step[0] = 1
        have = _POWERS[which] = np.multiply.accumulate(step)
    return have[:size]


def mix(values: np.ndarray) -> np.ndarray:
    """Spread 64-bit values so that every output bit depends on every input bit."""
    out = values ^ (values >> np.uint64(32))
    out *= np.uint64(0xD6E8FEB86659FD93)
    out ^= out >> np.uint64(32)
    out *= np.uint64(0xD6E8FEB86659FD93)
    out ^= out >> np.uint64(32)
    return out


def range_hashes(values: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """Hashes of ``values[start:end]``: equal sequences have equal hashes wherever they stand."""
    total = np.zeros(len(values) + 1, np.uint64)
    np.cumsum(values * _powers("up", len(values)), out=total[1:])
    return mix((total[ends] - total[starts]) * _powers("down", len(values) + 1)[starts])


def rows(keys: pa.Array, of: np.ndarray, **columns: np.ndarray) -> pa.RecordBatch:
    """Output rows of a task: ``keys[of]``, with its type and nulls, beside ``columns``."""
    key = keys.take(pa.array(np.asarray(of, np.int64)))
    return pa.RecordBatch.from_arrays([key, *(c if isinstance(c, pa.Array) else pa.array(c) for c in columns.values())],
                                      names=["key", *columns])


@dataclass
class Words:
    """Words of several texts: hashes and positions; text ``i`` has words ``first[i]:first[i + 1]``."""

    hashes: np.ndarray
    starts: np.ndarray  # in the joined buffer
    ends: np.ndarray
    first: np.ndarray
    offsets: np.ndarray  # where each text starts in the joined buffer

    def text_of(self) -> np.ndarray:
        return np.repeat(np.arange(len(self.first) - 1), np.diff(self.first))

    def windows(self, width: int) -> np.ndarray:
        """Positions of the words at which ``width`` words of one text start."""
        left = np.repeat(self.first[1:], np.diff(self.first)) - np.arange(self.first[-1])
        return np.flatnonzero(left >= width)


def chunks(texts: list, limit: int = CHUNK_CHARS) -> Iterator[slice]:
    """Slices of ``texts`` of about ``limit`` characters; a longer text stands alone, whole."""
    start, size = 0, 0
    for i, text in enumerate(texts):
        size += len(text) if text else 0
        if size >= limit:
            yield slice(start, i + 1)
            start, size = i + 1, 0
    if start < len(texts):
        yield slice(start, len(texts))


def _split(buffer: np.ndarray, is_word: np.ndarray, codes: np.ndarray, offsets: np.ndarray) -> Words:
    edges = np.flatnonzero(is_word[1:] != is_word[:-1]) + 1
    if is_word[0]:
        edges = np.concatenate(([0], edges))
    starts, ends = edges[::2], edges[1::2]
    return Words(range_hashes(codes, starts, ends), starts, ends, np.searchsorted(starts, offsets), offsets)


@lru_cache(maxsize=2)
def _byte_codes(fold: bool) -> np.ndarray:
    """A random 64-bit code per byte; with ``fold``, A-Z have those of a-z."""
    codes = mix(np.arange(1, 257, dtype=np.uint64) * np.uint64(_BASE))
    if fold:
        codes[65:91] = codes[97:123]
    return codes


_IS_WORD_BYTE = ~np.isin(np.arange(256), [0x20, *range(0x09, 0x0E)])
# ASCII letters and digits, and every byte of any other character.
_IS_TERM_BYTE = np.array([byte >= 0x80 or chr(byte).isalnum() for byte in range(256)])


def split_terms(texts: list) -> Words:
    """Runs of ASCII letters and digits and of all characters beyond ASCII; the case of A-Z is ignored."""
    return split_words(texts, fold=True, is_word=_IS_TERM_BYTE)


def split_words(texts: list, fold: bool = False, is_word: np.ndarray = _IS_WORD_BYTE) -> Words:
    """Runs of anything but ASCII white space; ``fold`` ignores the case of A-Z. Null texts have none."""
    parts = [text.encode("utf-8", "surrogatepass") if text else b"" for text in texts]
    offsets = np.concatenate(([0], np.cumsum([len(part) + 1 for part in parts])))
    buffer = np.frombuffer(b"\n".join([*parts, b""]) or b"\n", np.uint8)
    return _split(buffer, is_word[buffer], _byte_codes(fold)[buffer], offsets)


@lru_cache(maxsize=2)
def letter_table(kinds: str = "LN") -> np.ndarray:
    """Per code point: the code of its lower-case letter (L) or digit (N), 0 for anything else."""
    table = np.zeros(0x110000, np.uint32)
    for code in range(0x110000):
        if unicodedata.category(chr(code))[0] in kinds:
            table[code] = ord(chr(code).lower()[0])
    return table


def code_points(texts: list, gap: int = 1) -> tuple[np.ndarray, np.ndarray]:
    """Code points of the texts, each followed by ``gap`` line feeds, and where each text starts."""
    offsets = np.concatenate(([0], np.cumsum([len(text or "") + gap for text in texts])))
    joined = ("\n" * gap).join([*(text or "" for text in texts), ""])
    return np.frombuffer(joined.encode("utf-32-le", "surrogatepass"), np.uint32), offsets


def split_letters(texts: list) -> tuple[Words, np.ndarray]:
    """Runs of letters and digits, case ignored, and the texts' code points."""
    points, offsets = code_points(texts)
    letters = letter_table()[points]
    return _split(points, letters > 0, mix(letters.astype(np.uint64)), offsets), points


def hash_word(word: str) -> int:
    """The hash that :func:`split_letters` gives the single word ``word``."""
    return int(split_letters([word])[0].hashes[0])
