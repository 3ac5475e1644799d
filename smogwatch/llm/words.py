"""Words of whole Arrow batches of text as 64-bit hashes.

Words are runs of bytes other than ASCII white space, with A-Z taken as a-z. Hashing runs over
the batch's bytes at once: each byte's code times a power of an odd number for its place in the
word, summed and mixed. Powers are taken by the place in a block and divided by the one where the word begins. Two of a million different words share a hash about once in ten million
tries, so counts by hash are counts by word for all practical purposes.
"""

from __future__ import annotations

from typing import Iterable, Iterator

import numpy as np
import pyarrow as pa

_BLOCK = 1 << 16
_ODD = np.uint64(0x9E3779B97F4A7C15)


def mix(x: np.ndarray) -> np.ndarray:
    """Spread the bits of 64-bit integers (the finaliser of SplitMix64)."""
    x = np.asarray(x, dtype="uint64") + _ODD
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


_LETTER = np.arange(256, dtype="uint64")
_LETTER[65:91] += np.uint64(32)
_IN_WORD = np.ones(256, dtype=bool)
_IN_WORD[[9, 10, 11, 12, 13, 32]] = False
_CODES = np.where(_IN_WORD, mix(_LETTER), np.uint64(0))


def _powers(base: int, n: int) -> np.ndarray:
    """``base`` to the powers 0 to n - 1, modulo 2^64."""
    factors = np.full(n, base, "uint64")
    factors[0] = 1
    return np.multiply.accumulate(factors)


_UP, _DOWN = (_powers(base, 2 * _BLOCK) for base in (int(_ODD), pow(int(_ODD), -1, 1 << 64)))


def in_parts(batches: Iterable[pa.RecordBatch], rows: int = 512) -> Iterator[pa.RecordBatch]:
    """The batches' rows, at most ``rows`` at once: arrays for all words of a long batch leave a worker large for good."""
    for batch in batches:
        for at in range(0, batch.num_rows, rows):
            yield batch.slice(at, rows)


def text_bytes(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """All bytes of a string array one after another, and where each text starts, with the end; NULL is empty."""
    texts = texts.cast(pa.large_string()).fill_null("")
    starts = np.frombuffer(texts.buffers()[1], dtype="int64")[texts.offset:texts.offset + len(texts) + 1]
    if len(texts) == 0:
        return np.empty(0, "uint8"), np.zeros(1, "int64")
    data = texts.buffers()[2]
    raw = np.frombuffer(data, dtype="uint8")[starts[0]:starts[-1]] if data is not None else np.empty(0, "uint8")
    return raw, starts - starts[0]


def hash_words(raw: np.ndarray, starts: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of the words in ``raw``, and where the words of each text start among them, with the end.

    ``starts`` holds the texts' first bytes, ascending, and the end. Bytes are taken in blocks of
    64 KB, which end between words, so memory stays a small multiple of the text.
    """
    hashes, firsts = [], []
    at = 0
    while at < len(raw):
        end = min(at + _BLOCK, len(raw))
        while end < len(raw) and _IN_WORD[raw[end]]:  # to the next gap
            gaps = np.flatnonzero(~_IN_WORD[raw[end:end + _BLOCK]])
            end = end + int(gaps[0]) if len(gaps) else min(end + _BLOCK, len(raw))
        block = raw[at:end]
        inside = (block - np.uint8(9) > 4) & (block != 32)
        first = inside.copy()
        first[1:] &= ~inside[:-1]
        cuts = starts[np.searchsorted(starts, at):np.searchsorted(starts, end)] - at
        first[cuts] = inside[cuts]
        begins = np.flatnonzero(first)
        if len(begins):
            up, down = (_UP, _DOWN) if len(block) <= len(_UP) else (_powers(int(x[1]), len(block)) for x in (_UP, _DOWN))
            so_far = np.cumsum(_CODES[block] * up[:len(block)])
            sums = np.diff(so_far[begins[1:] - 1], prepend=np.uint64(0), append=so_far[-1])
            hashes.append(mix(sums * down[begins] * _ODD))
            firsts.append(begins + at)
        at = end
    if not hashes:
        return np.empty(0, "uint64"), np.zeros(len(starts), "int64")
    return np.concatenate(hashes), np.searchsorted(np.concatenate(firsts), starts)


def shingles(hashes: np.ndarray, starts: np.ndarray, size: int) -> list[np.ndarray]:
    """The sorted distinct hashes of each text's runs of ``size`` words; a shorter text is one run."""
    runs = hashes.copy()
    for k in range(1, size):
        runs[:-k] = mix(runs[:-k]) + hashes[k:] if k < len(hashes) else runs[:-k]
    runs = mix(runs)
    out = []
    for a, b in zip(starts[:-1].tolist(), starts[1:].tolist()):
        if b - a >= size:
            out.append(np.unique(runs[a:b - size + 1]))
        elif b > a:
            whole = np.uint64(b - a)
            for h in hashes[a:b]:
                whole = mix(whole ^ h)
            out.append(np.atleast_1d(whole))
        else:
            out.append(runs[:0])
    return out


def list_array(rows: list[np.ndarray], kind: pa.DataType) -> pa.Array:
    """Rows of 64-bit numbers as an Arrow list array."""
    ends = np.cumsum([0, *map(len, rows)], dtype="int32")
    flat = np.concatenate(rows) if rows else np.empty(0, "uint64")
    return pa.ListArray.from_arrays(ends, pa.array(flat.view("int64"), pa.int64()).cast(kind))
