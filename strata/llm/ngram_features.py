"""Hashed words and character n-grams of a text, computed for all positions at once."""

from __future__ import annotations

from collections.abc import Iterator, Sequence

import numpy as np

BLOCK = 1 << 20
_ODD = np.array([2654435761 * (2 * i + 1) % 2**32 for i in range(64)], np.uint32)


def _bucket(hashes: np.ndarray, bits: int) -> np.ndarray:
    hashes = (hashes ^ hashes >> np.uint32(15)) * np.uint32(2246822519)
    return (hashes ^ hashes >> np.uint32(13)) * np.uint32(3266489917) >> np.uint32(32 - bits)


def _words(raw: np.ndarray, bits: int) -> np.ndarray:
    """A bucket for each word, and bucket 0 once more for each word that repeats the one before it."""
    at = np.flatnonzero(raw > 32)
    if not len(at):
        return at.astype(np.uint32)
    first = np.flatnonzero(np.concatenate(([True], np.diff(at) > 1)))
    place = np.arange(len(at)) - np.repeat(first, np.diff(first, append=len(at)))
    hashes = np.add.reduceat(raw[at] * _ODD[place & 63], first, dtype=np.uint32)
    again = np.count_nonzero(hashes[1:] == hashes[:-1])
    return np.concatenate((_bucket(hashes, bits), np.zeros(again, np.uint32)))


def features(text: bytes, sizes: Sequence[int], bits: int, words: bool = False) -> Iterator[np.ndarray]:
    """Buckets (below ``2**bits``) of all n-grams of ``sizes`` bytes and, if asked for, of all words.

    They come in several arrays, so that a text of any length takes bounded
    memory; texts are cut between words where possible.
    """
    start = 0
    while start < len(text):
        end = min(len(text), start + BLOCK)
        if end < len(text):
            end = max(text.rfind(b" ", start + 1, end), start) if b" " in text[start + 1: end] else end
        raw = np.frombuffer(text[start: end + max(sizes) - 1], np.uint8).astype(np.uint32)
        for n in sizes:
            count = min(end - start, len(raw) - n + 1)
            if count > 0:
                hashes = raw[:count] * _ODD[n]
                for j in range(1, n):
                    hashes += raw[j: j + count] * _ODD[n + 7 * j]
                yield _bucket(hashes, bits)
        if words:
            yield _words(raw[: end - start], bits)
        start = end


def shares(text: bytes, sizes: Sequence[int], bits: int, words: bool = False) -> tuple[np.ndarray, np.ndarray]:
    """The distinct buckets of a text and the share of its features that each has."""
    found = [np.unique(f, return_counts=True) for f in features(text, sizes, bits, words)]
    if not found:
        return np.zeros(0, np.int64), np.zeros(0, np.float32)
    buckets, at = np.unique(np.concatenate([b for b, _ in found]), return_inverse=True)
    counts = np.bincount(at, np.concatenate([c for _, c in found]))
    return buckets, (counts / counts.sum()).astype(np.float32)
