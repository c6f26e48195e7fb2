"""Word-shingle hashing over batches of whole texts, vectorised with numpy.

A word is a run of bytes other than space and the ASCII controls 9 to 13; A-Z
are lower-cased. UTF-8 uses no byte below 128 inside other characters, so the
bytes can be split and hashed without decoding. Every word gets a 64-bit
polynomial hash, every shingle a mix of its words' hashes.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence

import numpy as np

# Texts are hashed together until they reach this many bytes. A longer text forms
# a batch of its own, so memory follows the longest text.
BATCH_BYTES = 1 << 20

_SPACES = np.zeros(256, dtype=bool)
_SPACES[[9, 10, 11, 12, 13, 32]] = True
_random = np.random.Generator(np.random.PCG64(20240229))
_BYTE_CODES = _random.integers(1, 2**63, 256, dtype=np.uint64)
_BYTE_CODES[65:91] = _BYTE_CODES[97:123]
_BYTE_CODES[_SPACES] = 0
_PLACE_CODES = _random.integers(1, 2**63, 64, dtype=np.uint64) | np.uint64(1)
_BASE = 0x9E3779B97F4A7C15
_powers: list[np.ndarray] = [np.ones(1, dtype=np.uint64), np.ones(1, dtype=np.uint64)]


def _power_tables(n: int) -> list[np.ndarray]:
    """Powers 0 to n-1 of an odd multiplier, and of its inverse, modulo 2**64."""
    if len(_powers[0]) < n:
        for i, base in enumerate((_BASE, pow(_BASE, -1, 2**64))):
            steps = np.full(n, base, dtype=np.uint64)
            steps[0] = 1
            _powers[i] = np.multiply.accumulate(steps)
    return _powers


def mix(h: np.ndarray) -> np.ndarray:
    """Spreads every input bit over all 64 output bits."""
    h = (h ^ (h >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    h = (h ^ (h >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return h ^ (h >> np.uint64(31))


def word_hashes(data: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Start offset and 64-bit hash of every word in UTF-8 bytes."""
    if not len(data):
        return np.empty(0, dtype=np.int64), np.empty(0, dtype=np.uint64)
    inside = np.concatenate(([False], ~_SPACES[data], [False]))
    edges = np.flatnonzero(inside[1:] != inside[:-1])
    starts, ends = edges[::2], edges[1::2]
    up, down = _power_tables(len(data))
    sums = np.zeros(len(data) + 1, dtype=np.uint64)
    np.cumsum(_BYTE_CODES[data] * up[: len(data)], out=sums[1:])
    return starts, mix((sums[ends] - sums[starts]) * down[starts])


def byte_batches(texts: Sequence[bytes | None], limit: int = BATCH_BYTES) -> Iterator[list[bytes]]:
    """Whole texts in order, a batch of about ``limit`` bytes at a time; null counts as empty."""
    batch: list[bytes] = []
    size = 0
    for text in texts:
        text = text or b""
        if batch and size + len(text) > limit:
            yield batch
            batch, size = [], 0
        batch.append(text)
        size += len(text) + 1
    if batch:
        yield batch


def shingle_sets(texts: Sequence[bytes | None], width: int = 5) -> Iterator[np.ndarray]:
    """The distinct shingle hashes of each text, ascending.

    A text with fewer than ``width`` words has its whole word sequence as its one
    shingle; a null text, or one without words, has none.
    """
    places = _PLACE_CODES[:width]
    for batch in byte_batches(texts):
        starts, words = word_hashes(np.frombuffer(b" ".join(batch), dtype=np.uint8))
        bounds = np.cumsum([0] + [len(text) + 1 for text in batch])
        firsts = np.searchsorted(starts, bounds)
        n = max(0, len(words) - width + 1)
        rolling = np.zeros(n, dtype=np.uint64)
        for i in range(width):
            rolling += words[i : i + n] * places[i]
        rolling = mix(rolling)
        for first, last in zip(firsts[:-1], firsts[1:]):
            if last - first >= width:
                found = np.sort(rolling[first : last - width + 1])
                yield found[np.concatenate(([True], found[1:] != found[:-1]))]
            elif last > first:
                short = words[first:last]
                total = (short * places[: len(short)]).sum(dtype=np.uint64) + np.uint64(len(short))
                yield mix(np.array([total], dtype=np.uint64))
            else:
                yield np.empty(0, dtype=np.uint64)
