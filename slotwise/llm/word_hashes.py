"""Words of whole Arrow text columns as 64-bit hashes, without a Python loop per word.

A word is a run of bytes other than ASCII white space. The helpers work on the
bytes of a column at once and return flat arrays plus the offsets of each
text, as Arrow does for lists.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa

IN_WORD = np.ones(256, dtype=bool)
IN_WORD[[0x20, 0x09, 0x0A, 0x0B, 0x0C, 0x0D]] = False
LOWER = np.arange(256, dtype=np.uint8)
LOWER[ord("A") : ord("Z") + 1] += 32

ODD = np.uint64(0x9E3779B97F4A7C15)


def mix(h: np.ndarray) -> np.ndarray:
    """Spread the bits of each value over the whole 64-bit word; distinct values stay distinct."""
    h = (h ^ (h >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    h = (h ^ (h >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return h ^ (h >> np.uint64(31))


def text_bytes(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """(bytes, offsets) of a string column; null texts are empty."""
    texts = pa.concat_arrays([texts.cast(pa.large_string()).fill_null("")])
    _, offsets, data = texts.buffers()
    offsets = np.frombuffer(offsets, dtype=np.int64)[texts.offset : texts.offset + len(texts) + 1]
    data = np.frombuffer(data, dtype=np.uint8) if data is not None else np.zeros(0, np.uint8)
    return data[offsets[0] : offsets[-1]], offsets - offsets[0]


def word_bounds(data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """(starts, ends, word offsets): where the words stand, and which of them belong to each text."""
    inside = IN_WORD[data]
    edge = np.zeros(len(data) + 1, dtype=bool)
    edge[offsets] = True
    starts = inside.copy()
    starts[1:] &= ~inside[:-1] | edge[1:-1]
    ends = inside.copy()
    ends[:-1] &= ~inside[1:] | edge[1:-1]
    starts = np.flatnonzero(starts)
    return starts, np.flatnonzero(ends) + 1, np.searchsorted(starts, offsets)


def hash_words(data: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """A 64-bit hash of each span of bytes, eight bytes at a time."""
    padded = np.concatenate([data, np.zeros(8, np.uint8)])
    blocks = np.ndarray(len(data) + 1, dtype="<u8", buffer=padded, strides=(1,))
    left = ends - starts
    h = mix(left.astype(np.uint64) * ODD)
    live, at = np.arange(len(starts)), starts
    while len(live):
        rest = left[live]
        part = blocks[at]
        short = rest < 8
        part[short] &= (np.uint64(1) << (rest[short].astype(np.uint64) * np.uint64(8))) - np.uint64(1)
        h[live] = mix((h[live] * ODD) ^ part)
        more = rest > 8
        live, at = live[more], at[more] + 8
        left[live] -= 8
    return h


def words(texts: pa.Array, lower: bool = False) -> tuple[np.ndarray, np.ndarray]:
    """(hashes, offsets) of all words; ``lower`` folds A-Z first."""
    data, offsets = text_bytes(texts)
    if lower:
        data = LOWER[data]
    starts, ends, owner = word_bounds(data, offsets)
    return hash_words(data, starts, ends), owner


def grams(hashes: np.ndarray, size: int) -> np.ndarray:
    """A hash of each run of ``size`` words by its start, over the flat array; runs may cross texts."""
    n = max(len(hashes) - size + 1, 0)
    h = np.zeros(n, dtype=np.uint64)
    for k in range(size):
        h = mix(h * ODD + hashes[k : k + n])
    return h


def shingle_sets(texts: pa.Array, size: int) -> list[np.ndarray]:
    """The sorted distinct ``size``-word shingles of each text, folded to lower case.

    A text with fewer words has its whole sequence as its one shingle, and a
    text without words has none.
    """
    hashes, offsets = words(texts, lower=True)
    runs = grams(hashes, size)
    out = []
    for a, b in zip(offsets[:-1].tolist(), offsets[1:].tolist()):
        if b - a >= size:
            out.append(np.unique(runs[a : b - size + 1]))
        else:
            out.append(mix(grams(hashes[a:b], b - a) + np.uint64(b - a)) if b > a else hashes[:0])
    return out
