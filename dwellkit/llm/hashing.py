"""Hashes of the words and word runs of many texts at once, with numpy."""

from __future__ import annotations

import numpy as np

WORD_SHINGLE = 5

_RANDOM = np.random.Generator(np.random.PCG64(20240229))
_BYTES = _RANDOM.integers(0, 2**64, 256, dtype=np.uint64)
_RUN = _RANDOM.integers(0, 2**63, WORD_SHINGLE, dtype=np.uint64) * np.uint64(2) + np.uint64(1)
_BASE = np.uint64(0x9E3779B97F4A7C15)
_LOWER = np.arange(256, dtype=np.uint8)
_LOWER[65:91] += 32
_BLANK = np.isin(np.arange(256), [32, 9, 10, 11, 12, 13])


def mixed(x: np.ndarray) -> np.ndarray:
    """Spread every bit of 64-bit values over all bits."""
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


def powers(n: int, base: np.uint64 = _BASE) -> np.ndarray:
    out = np.full(max(n, 1), base, dtype=np.uint64)
    out[0] = 1
    return np.multiply.accumulate(out)


def word_hashes(texts: list[bytes]) -> tuple[np.ndarray, np.ndarray]:
    """(hash of each word, first word of each text): words end at white space, A to Z are lower-cased.

    The second array has one more entry, the number of all words.
    """
    data = np.frombuffer(b"\n".join([*texts, b""]), dtype=np.uint8)
    blank = _BLANK[data]
    ink = ~blank
    before = np.empty_like(ink)
    if len(ink):
        before[0], before[1:] = False, ink[:-1]
    starts = np.flatnonzero(ink & ~before)
    firsts = np.searchsorted(starts, np.cumsum([0, *(len(t) + 1 for t in texts)]))
    if not len(starts):
        return np.zeros(0, np.uint64), firsts
    lengths = np.flatnonzero(blank & before) - starts
    offsets = np.cumsum(lengths) - lengths
    within = np.arange(int(lengths.sum())) - np.repeat(offsets, lengths)
    values = _BYTES[_LOWER[data[ink]]] * powers(int(lengths.max()))[within]
    return mixed(np.add.reduceat(values, offsets) + lengths.astype(np.uint64)), firsts


def shingles(words: np.ndarray, firsts: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """(hash of each run of WORD_SHINGLE words, first run of each text); a shorter text is one run, an empty one none."""
    counts = np.diff(firsts)
    runs = np.where(counts >= WORD_SHINGLE, counts - WORD_SHINGLE + 1, np.minimum(counts, 1))
    begins = np.cumsum(runs) - runs
    at = np.arange(int(runs.sum())) - np.repeat(begins, runs) + np.repeat(firsts[:-1], runs)
    left = np.repeat(firsts[1:], runs) - at
    out = np.zeros(len(at), np.uint64)
    padded = np.append(words, np.zeros(WORD_SHINGLE, np.uint64))
    for j, factor in enumerate(_RUN):
        out += np.where(left > j, padded[at + j] * factor, np.uint64(0))
    return mixed(out), np.append(begins, len(at))
