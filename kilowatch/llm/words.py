"""Words of a text, for operators that match word by word.

Words are runs of ASCII digits and letters and of any characters beyond
ASCII, after lower-casing A-Z.
"""

from __future__ import annotations

import numpy as np
from pyspark.sql import Column
from pyspark.sql import functions as F

#: Lower-cases A-Z and puts a space for every byte that belongs to no word.
TO_WORDS = bytes(byte + 32 if 65 <= byte <= 90 else byte
                 if byte >= 128 or 48 <= byte <= 57 or 97 <= byte <= 122 else 32 for byte in range(256))

_BASE, _MIX = 0x9E3779B97F4A7C15, np.uint64(0xBF58476D1CE4E5B9)


def word_bytes(text: str) -> bytes:
    """``text`` in UTF-8, lower-cased, with spaces between words; offsets stay."""
    return text.encode("utf-8").translate(TO_WORDS)


def words(text: Column) -> Column:
    """Array of the words of ``text``; null and wordless texts have none."""
    upper, lower = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"
    # lower() also changes letters beyond A-Z, so only plain ASCII may take this faster way
    lowered = F.when(text.rlike(r"[^\x00-\x7F]"), F.translate(text, upper, lower)).otherwise(F.lower(text))
    found = F.split(F.coalesce(lowered, F.lit("")), r"[\x00-\x2F\x3A-\x60\x7B-\x7F]+")
    return F.array_remove(found, "")  # before a leading and after a trailing separator


def _mixed(x: np.ndarray) -> np.ndarray:
    x = (x ^ (x >> np.uint64(31))) * _MIX
    return x ^ (x >> np.uint64(29))


def _powers(base: int, length: int) -> np.ndarray:
    steps = np.full(length, base, dtype=np.uint64)
    steps[:1] = 1
    return np.multiply.accumulate(steps)


_tables = (_powers(1, 0), _powers(1, 0))


def word_hashes(data: bytes) -> tuple[np.ndarray, np.ndarray]:
    """A 64-bit hash of every word of ``word_bytes``, the same on every machine, and where each starts.

    The hash is a polynomial over the word's bytes, taken for all words at once
    as a difference of running sums and moved back to the first power.
    """
    global _tables
    codes = np.frombuffer(data, dtype=np.uint8)
    if len(_tables[0]) < len(codes):
        length = max(1 << 16, 2 * len(codes))
        _tables = _powers(_BASE, length), _powers(pow(_BASE, -1, 1 << 64), length)
    inside = np.zeros(len(codes) + 2, dtype=bool)
    inside[1:-1] = codes != 32
    edges = np.flatnonzero(inside[1:] != inside[:-1])
    starts, ends = edges[::2], edges[1::2]
    sums = np.zeros(len(codes) + 1, dtype=np.uint64)
    np.cumsum(codes * _tables[0][:len(codes)], out=sums[1:])
    return _mixed((sums[ends] - sums[starts]) * _tables[1][starts]), starts


def shingle_hashes(texts: list[bytes], size: int = 5) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of every ``size`` consecutive words of each of ``texts`` (as ``word_bytes``), repeats included.

    Also gives where each text's hashes start, and their end.  A text of fewer
    words has one hash over all its words, and a text without words has none.
    """
    hashes, starts = word_hashes(b" ".join(texts))
    ends = np.cumsum([len(text) + 1 for text in texts])
    last = np.searchsorted(starts, ends)  # words up to the end of each text
    first = np.concatenate([[0], last[:-1]])
    count = np.where(last > first, np.maximum(last - first - size + 1, 1), 0)
    bounds = np.concatenate([[0], np.cumsum(count)])
    at = np.arange(bounds[-1]) + np.repeat(first - bounds[:-1], count)
    stop = np.repeat(last, count)
    joined = np.zeros(len(at), dtype=np.uint64)
    padded = np.concatenate([hashes, np.zeros(size, dtype=np.uint64)])
    for offset in range(size):
        joined = _mixed(joined * np.uint64(_BASE) + np.where(at + offset < stop, padded[at + offset], 0))
    return joined, bounds
