"""Vectorised hashing of words and word shingles over whole batches of texts.

A word is a maximal run of letters, digits and marks of the lower-cased text. In
scripts without spaces between words every character is a word. All texts of a batch are hashed together with NumPy, so the
cost per word is a few array operations instead of a Python object.
"""

from __future__ import annotations

import unicodedata
from functools import lru_cache
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

SHINGLE_WORDS = 5
BLOCK_BYTES = 1 << 17

_BASE = 0x9E3779B97F4A7C15
_BASE_INVERSE = pow(_BASE, -1, 1 << 64)


def mix(values: np.ndarray, seed: int = 0) -> np.ndarray:
    """A bijective scrambling of unsigned 64-bit values; every seed gives another one."""
    x = values + np.uint64((seed * 0xD1342543DE82EF95 + 0x632BE59BD9B4E019) % (1 << 64))
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


_WORD_BYTE = bytes(b >= 128 or chr(b).isalnum() for b in range(256))
_TOKEN_BYTE = bytes(b != 0x20 and not 0x09 <= b <= 0x0D for b in range(256))
#: Scripts written without spaces between words, by first and last code point.
_UNSPACED = ((0x0E00, 0x0EFF), (0x1000, 0x109F), (0x1780, 0x17FF), (0x1950, 0x19DF), (0x1A20, 0x1AAF), (0x1B00, 0x1B7F),
             (0x3005, 0x3007), (0x3021, 0x3029), (0x3031, 0x312F), (0x31A0, 0x31BF), (0x31F0, 0x31FF), (0x3400, 0x4DBF),
             (0x4E00, 0xA48F), (0xA980, 0xA9FF), (0xAA60, 0xAADF), (0xF900, 0xFAFF), (0xFF66, 0xFF9F), (0x1AFF0, 0x1B16F),
             (0x20000, 0x3FFFD))
_PART, _SEPARATOR, _ALONE = 0, 1, 2
_powers: list[np.ndarray] = []


def _power_tables(size: int) -> list[np.ndarray]:
    if not _powers or len(_powers[0]) < size:
        _powers[:] = []
        for base in (_BASE, _BASE_INVERSE):
            table = np.full(size, base, dtype=np.uint64)
            table[0] = 1
            _powers.append(np.multiply.accumulate(table))
    return _powers


@lru_cache(maxsize=1)
def _character_kinds() -> np.ndarray:
    """For every code point beyond ASCII whether it is part of a word, separates words or is a word alone."""
    kinds = np.zeros(0x110000, dtype=np.uint8)
    for first, last in _UNSPACED:
        kinds[first:last + 1] = _ALONE
    for point in range(0x80, 0x20000):
        category = unicodedata.category(chr(point))
        if category[0] in "PSZ" or category == "Cc" or point in (0x200B, 0xFEFF):
            kinds[point] = _SEPARATOR
    return kinds


def _split_beyond_ascii(data: np.ndarray, in_word: np.ndarray, cuts: np.ndarray) -> None:
    """Take separators beyond ASCII out of the words, and cut before and after characters that are words alone."""
    leads = np.flatnonzero(data >= 0xC0)
    if not len(leads):
        return
    first = data[leads]
    sizes = 2 + (first >= 0xE0) + (first >= 0xF0)
    points = first.astype(np.int64) & (0x7F >> sizes)
    for step in (1, 2, 3):
        longer = sizes > step
        points[longer] = points[longer] << 6 | data[leads[longer] + step] & 0x3F
    kinds = _character_kinds()[points]
    for step in range(4):
        in_word[leads[(kinds == _SEPARATOR) & (sizes > step)] + step] = False
    alone = kinds == _ALONE
    cuts[leads[alone]] = True
    cuts[leads[alone] + sizes[alone]] = True


class Words(NamedTuple):
    """Hashes of all words of a batch; text ``i`` owns ``bounds[i]`` to ``bounds[i + 1]``."""

    hashes: np.ndarray
    bounds: np.ndarray
    letters: np.ndarray
    stems: np.ndarray


class Runs(NamedTuple):
    """Hashes of all words of a run of bytes, where they begin, their byte lengths and the hashes of their stems."""

    hashes: np.ndarray
    begins: np.ndarray
    letters: np.ndarray
    stems: np.ndarray


def _hash_runs(data: np.ndarray, in_word: np.ndarray, cuts: np.ndarray, stem_bytes: int) -> Runs:
    """Hash every run of bytes marked as ``in_word``; ``cuts`` holds where a run ends although it goes on."""
    hashes, lengths, stems, begins = [], [], [], []
    total, low = len(data), 0
    while low < total:
        high = min(total, low + BLOCK_BYTES)
        while high < total and in_word[high] and not cuts[high]:
            reach = min(total, high + BLOCK_BYTES)
            ahead = np.flatnonzero(~in_word[high:reach] | cuts[high:reach])
            high = high + int(ahead[0]) if len(ahead) else reach
        block = data[low:high]
        inside = in_word[low:high]
        linked = inside[1:] & inside[:-1] & ~cuts[low + 1:high]
        starts = np.flatnonzero(inside & ~np.concatenate(([False], linked)))
        ends = np.flatnonzero(inside & ~np.concatenate((linked, [False]))) + 1
        powers, inverses = _power_tables(max(BLOCK_BYTES, len(block)))
        sums = np.zeros(len(block) + 1, dtype=np.uint64)
        np.multiply(block, powers[:len(block)], out=sums[1:])
        np.cumsum(sums, out=sums)
        shift = inverses[starts] if len(starts) else np.zeros(0, np.uint64)
        hashes.append(mix((sums[ends] - sums[starts]) * shift))
        stems.append(mix((sums[np.minimum(starts + stem_bytes, ends)] - sums[starts]) * shift, 1))
        lengths.append((ends - starts).astype(np.int32))
        begins.append(starts + low)
        low = high
    if not hashes:
        none = np.zeros(0, np.uint64)
        return Runs(none, np.zeros(0, np.int64), np.zeros(0, np.int32), none)
    return Runs(np.concatenate(hashes), np.concatenate(begins), np.concatenate(lengths), np.concatenate(stems))


def text_bytes(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The UTF-8 bytes of a large-string array, and where each text begins in them (and the last one ends)."""
    offsets = np.frombuffer(texts.buffers()[1], dtype=np.int64)[texts.offset:texts.offset + len(texts) + 1]
    raw = texts.buffers()[2]
    data = np.frombuffer(raw, dtype=np.uint8) if raw is not None and raw.size else np.zeros(0, np.uint8)
    return data[offsets[0]:offsets[-1]], offsets - offsets[0]


def hash_words(texts: pa.Array, stem_bytes: int = 4) -> Words:
    """Hash every word of every text, its byte length and its first ``stem_bytes`` bytes."""
    data, offsets = text_bytes(pc.utf8_lower(texts))
    in_word = np.frombuffer(bytearray(data.tobytes().translate(_WORD_BYTE)), dtype=bool)
    cuts = np.zeros(len(data) + 1, dtype=bool)
    cuts[offsets] = True
    _split_beyond_ascii(data, in_word, cuts)
    runs = _hash_runs(data, in_word, cuts, stem_bytes)
    return Words(runs.hashes, np.searchsorted(runs.begins, offsets), runs.letters, runs.stems)


def hash_tokens(data: np.ndarray, offsets: np.ndarray) -> tuple[Runs, np.ndarray]:
    """Hash what stands between ASCII white space, unchanged; text ``i`` owns ``bounds[i]`` to ``bounds[i + 1]``."""
    in_word = np.frombuffer(data.tobytes().translate(_TOKEN_BYTE), dtype=bool)
    cuts = np.zeros(len(data) + 1, dtype=bool)
    cuts[offsets] = True
    runs = _hash_runs(data, in_word, cuts, 0)
    return runs, np.searchsorted(runs.begins, offsets)


class Spans:
    """Hashes of any run of consecutive words, from prefix sums over their hashes."""

    def __init__(self, hashes: np.ndarray):
        powers, self._inverses = _power_tables(max(BLOCK_BYTES, len(hashes) + 1))
        self._sums = np.zeros(len(hashes) + 1, dtype=np.uint64)
        np.multiply(hashes, powers[:len(hashes)], out=self._sums[1:])
        np.cumsum(self._sums, out=self._sums)

    def __call__(self, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
        return mix((self._sums[ends] - self._sums[starts]) * self._inverses[starts], 3)


class Shingles(NamedTuple):
    """Shingle hashes of all texts, the owning text of each, and its length in bytes of words."""

    hashes: np.ndarray
    owners: np.ndarray
    letters: np.ndarray


def hash_shingles(words: Words, size: int = SHINGLE_WORDS) -> Shingles:
    """Hash every run of ``size`` words; a text with fewer words has one shingle of all its words."""
    counts = np.diff(words.bounds)
    shingles = np.where(counts > 0, np.maximum(counts - size + 1, 1), 0)
    owners = np.repeat(np.arange(len(counts)), shingles)
    firsts = np.arange(len(owners)) - np.repeat(np.cumsum(shingles) - shingles, shingles) + words.bounds[owners]
    ends = words.bounds[owners + 1]
    out = np.zeros(len(owners), dtype=np.uint64)
    letters = np.zeros(len(owners), dtype=np.int32)
    for step in range(size):
        at = firsts + step
        held = at < ends
        at = np.minimum(at, max(0, len(words.hashes) - 1))
        out += np.where(held, words.hashes[at] * np.uint64(2 * step + 3), np.uint64(0))
        letters += np.where(held, words.letters[at], 0)
    return Shingles(mix(out, 2), owners, letters)


def distinct_per_text(hashes: np.ndarray, owners: np.ndarray) -> np.ndarray:
    """Positions of the first occurrence of each (text, hash), ordered by text, then hash."""
    order = np.lexsort((hashes, owners))
    h, o = hashes[order], owners[order]
    first = np.ones(len(order), dtype=bool)
    first[1:] = (h[1:] != h[:-1]) | (o[1:] != o[:-1])
    return order[first]
