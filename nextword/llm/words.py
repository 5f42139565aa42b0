"""Words of a text and their 64-bit hashes, computed with numpy inside Spark tasks.

Hashes depend only on the text, never on the process, so tasks on different
executors (and repeated tasks) agree.
"""

from __future__ import annotations

from functools import lru_cache

import numpy as np

# Byte classes.  Every byte of a multi-byte UTF-8 character is >= 0x80, so a
# word made of "anything but these ASCII characters" can be cut at byte level.
_SPACE = np.zeros(256, dtype=bool)
_SPACE[[0x20, 0x09, 0x0A, 0x0B, 0x0C, 0x0D]] = True
#: Bytes of words that are runs of anything but ASCII white space.
NON_SPACE = ~_SPACE
#: Bytes of words that are runs of ASCII letters, ASCII digits and all non-ASCII characters.
ALPHANUMERIC = np.zeros(256, dtype=bool)
ALPHANUMERIC[0x30:0x3A] = ALPHANUMERIC[0x41:0x5B] = ALPHANUMERIC[0x61:0x7B] = ALPHANUMERIC[0x80:] = True

_rng = np.random.Generator(np.random.PCG64(20240229))
_BYTE_CODES = _rng.integers(0, 2**63, 256, dtype=np.uint64) * np.uint64(2) + np.uint64(1)
_BYTE_CODES[0x41:0x5B] = _BYTE_CODES[0x61:0x7B]  # A-Z count as a-z
_BASE = 0x9E3779B97F4A7C17
_MIX = (np.uint64(0xBF58476D1CE4E5B9), np.uint64(0x94D049BB133111EB))


@lru_cache(maxsize=2)
def _powers(bits: int) -> np.ndarray:
    out = np.full(1 << bits, np.uint64(_BASE))
    out[0] = 1
    return np.multiply.accumulate(out)


def mix(x: np.ndarray) -> np.ndarray:
    """Spread every bit of 64-bit values over the whole word (a bijection)."""
    x = (x ^ (x >> np.uint64(30))) * _MIX[0]
    x = (x ^ (x >> np.uint64(27))) * _MIX[1]
    return x ^ (x >> np.uint64(31))


def word_spans(raw: np.ndarray, word_bytes: np.ndarray = NON_SPACE) -> tuple[np.ndarray, np.ndarray]:
    """First and one-past-last byte of every word of a UTF-8 text."""
    inside = np.zeros(len(raw) + 2, dtype=np.int8)
    inside[1:-1] = word_bytes[raw]
    edges = np.diff(inside)
    return np.flatnonzero(edges == 1), np.flatnonzero(edges == -1)


def word_hashes(text: str | None, word_bytes: np.ndarray = NON_SPACE) -> np.ndarray:
    """One 64-bit hash per word, in order, with A-Z read as a-z; empty for null or blank text."""
    raw = np.frombuffer((text or "").encode("utf-8", "surrogatepass"), dtype=np.uint8)
    starts, ends = word_spans(raw, word_bytes)
    if not len(starts):
        return np.empty(0, dtype=np.uint64)
    lengths = ends - starts
    kept = raw[word_bytes[raw]]  # the words' bytes, back to back
    firsts = np.cumsum(lengths) - lengths
    place = np.arange(len(kept)) - np.repeat(firsts, lengths)
    powers = _powers(max(8, int(lengths.max()).bit_length()))
    return mix(np.add.reduceat(_BYTE_CODES[kept] * powers[place], firsts) + lengths.astype(np.uint64))


def shingle_hashes(words: np.ndarray, size: int) -> np.ndarray:
    """Sorted distinct hashes of all runs of ``size`` words; a shorter text is one run, an empty one has none."""
    if not len(words):
        return words
    size = min(size, len(words))
    last = len(words) - size + 1
    total = np.full(last, np.uint64(size))
    for k in range(size):
        total = total * np.uint64(_BASE) + words[k : last + k]
    total = np.sort(mix(total))
    return total[np.concatenate(([True], total[1:] != total[:-1]))]
