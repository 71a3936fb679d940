"""Hashes of words and word sequences, computed over whole texts at once.

The prefix hash of a text at byte i adds up code(byte j) * BASE^j for all j < i, modulo 2^64. The
difference of two prefix hashes, times BASE^-start, is then the hash of the bytes between them
wherever they stand, so every word of a text is hashed by a few array operations.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np

BASE = 0x9E3779B97F4A7C15
INVERSE = pow(BASE, -1, 1 << 64)
SPACES = np.zeros(256, bool)
SPACES[[0x20, *range(0x09, 0x0E)]] = True


def mixed(values: np.ndarray) -> np.ndarray:
    """A one-to-one scrambling of 64-bit integers in which every output bit depends on every input bit."""
    values = (values ^ (values >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    values = (values ^ (values >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return values ^ (values >> np.uint64(31))


CODES = mixed(np.arange(1, 257, dtype=np.uint64) * np.uint64(BASE))


def powers(base: int, n: int) -> np.ndarray:
    """The first ``n`` powers of ``base``, modulo 2^64."""
    factors = np.full(n, base, np.uint64)
    factors[0] = 1
    return np.cumprod(factors, dtype=np.uint64)


class Powers:
    """Powers of BASE and of its inverse, extended to the longest text seen."""

    def __init__(self) -> None:
        self.up = self.down = np.ones(1, np.uint64)

    def upto(self, n: int) -> tuple[np.ndarray, np.ndarray]:
        if len(self.up) < n:
            self.up, self.down = (powers(base, 1 << (n - 1).bit_length()) for base in (BASE, INVERSE))
        return self.up, self.down


POWERS = Powers()


def prefix_hashes(data: np.ndarray) -> np.ndarray:
    """Hash of the first i bytes of ``data``, for i from 0 to its length."""
    up, _ = POWERS.upto(len(data) + 1)
    found = np.zeros(len(data) + 1, np.uint64)
    np.cumsum(CODES[data] * up[: len(data)], out=found[1:])
    return found


def between(prefixes: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """Hashes of the bytes from each start up to its end, the same for equal bytes anywhere."""
    _, down = POWERS.upto(len(prefixes))
    return (prefixes[ends] - prefixes[starts]) * down[starts]


def word_hashes(text: str | None) -> np.ndarray:
    """One hash per word of ``text``, lower-cased in A-Z; words are parted by ASCII white space."""
    if not text:
        return np.zeros(0, np.uint64)
    data = np.frombuffer(text.encode().lower(), np.uint8)
    edges = np.flatnonzero(np.diff(SPACES[data], prepend=True, append=True))
    starts, ends = edges[::2], edges[1::2]
    return mixed(between(prefix_hashes(data), starts, ends) + (ends - starts).astype(np.uint64))


def sequence_hashes(words: np.ndarray, length: int) -> np.ndarray:
    """One hash for each run of ``length`` words; a shorter text is one run by itself."""
    if not len(words):
        return words
    length = min(length, len(words))
    found = np.zeros(len(words) - length + 1, np.uint64)
    for i in range(length):
        found = mixed(found * np.uint64(BASE) + words[i : len(words) - length + 1 + i])
    return mixed(found + np.uint64(length))


def blocks(texts: list[str | None], size: int = 1 << 17) -> Iterator[list[str | None]]:
    """``texts`` in runs of about ``size`` characters, which keeps the arrays over each one small."""
    block, held = [], 0
    for text in texts:
        block.append(text)
        held += len(text or "")
        if held >= size:
            yield block
            block, held = [], 0
    if block:
        yield block


def words_of_all(texts: list[str | None]) -> tuple[np.ndarray, np.ndarray]:
    """The word hashes of several texts in a row, and the number of words in each."""
    encoded = [t.encode().lower() if t else b"" for t in texts]
    data = np.frombuffer(b"\n".join(encoded), np.uint8)
    edges = np.flatnonzero(np.diff(SPACES[data], prepend=True, append=True))
    starts, ends = edges[::2], edges[1::2]
    words = mixed(between(prefix_hashes(data), starts, ends) + (ends - starts).astype(np.uint64))
    limits = np.cumsum([len(t) + 1 for t in encoded])
    return words, np.diff(np.searchsorted(starts, limits), prepend=0)


def shingle_sets(texts: list[str | None], length: int = 5) -> Iterator[np.ndarray]:
    """The distinct runs of ``length`` words of each text, as sorted hashes."""
    for block in blocks(texts):
        words, counts = words_of_all(block)
        runs = sequence_hashes(words, length) if len(words) >= length else words[:0]
        at = 0
        for n in counts.tolist():
            found = np.sort(runs[at : at + n - length + 1] if n >= length else sequence_hashes(words[at : at + n], length))
            yield found[np.diff(found, prepend=found[:1] ^ np.uint64(1)) != 0] if n else found
            at += n
