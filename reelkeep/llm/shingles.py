"""Word shingles of whole texts as 64-bit hashes, computed for many texts at once.

Words are runs of anything but ASCII white space, with A-Z lower-cased.  A word's
hash is a polynomial of its bytes modulo 2**64, read off running sums; it depends
only on the word, so all tasks agree."""

from __future__ import annotations

from collections.abc import Iterable, Iterator

import numpy as np

BASE = 0x9E3779B97F4A7C15
INVERSE = pow(BASE, -1, 1 << 64)
CHUNK = 1 << 18


def mix(x: np.ndarray) -> np.ndarray:
    """Spread the bits of 64-bit numbers (one to one)."""
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


def _powers(base: int, n: int) -> np.ndarray:
    steps = np.full(n, base, dtype=np.uint64)
    steps[0] = 1
    return np.multiply.accumulate(steps)


def _word_hashes(data: bytes) -> tuple[np.ndarray, np.ndarray]:
    """Start and hash of every word."""
    raw = np.frombuffer(b" " + data + b" ", dtype=np.uint8)
    space = (raw == 32) | ((raw >= 9) & (raw <= 13))
    turns = np.flatnonzero(space[1:] != space[:-1]) + 1
    starts, ends = turns[::2], turns[1::2]
    sums = np.zeros(len(raw) + 1, dtype=np.uint64)
    np.cumsum((raw.astype(np.uint64) + np.uint64(1)) * _powers(BASE, len(raw)), out=sums[1:])
    return starts - 1, mix((sums[ends] - sums[starts]) * _powers(INVERSE, len(raw))[starts])


def shingle_sets(texts: Iterable[bytes], words: int) -> Iterator[np.ndarray]:
    """Per UTF-8 text the sorted distinct hashes of its ``words``-word shingles.  A text
    with fewer words is one shingle; one without words has none."""
    chunk: list[bytes] = []
    size = 0
    for text in texts:
        chunk.append(text.lower())
        size += len(chunk[-1])
        if size >= CHUNK:
            yield from _chunk_sets(chunk, words)
            chunk, size = [], 0
    if chunk:
        yield from _chunk_sets(chunk, words)


def _chunk_sets(chunk: list[bytes], words: int) -> Iterator[np.ndarray]:
    starts, hashes = _word_hashes(b"\n".join(chunk))
    limits = np.searchsorted(starts, np.cumsum([0] + [len(c) + 1 for c in chunk]))
    runs = np.zeros(max(len(hashes) - words + 1, 0), dtype=np.uint64)
    for k in range(words):
        runs = mix(runs * np.uint64(BASE) + hashes[k:k + len(runs)])
    for first, last in zip(limits[:-1], limits[1:]):
        if last - first >= words:
            yield np.unique(runs[first:last - words + 1])
        elif last > first:
            whole = np.uint64(last - first)
            for h in hashes[first:last]:
                whole = mix(np.array([whole]) * np.uint64(BASE) + h)[0]
            yield np.array([whole])
        else:
            yield np.zeros(0, dtype=np.uint64)
