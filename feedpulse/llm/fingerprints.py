"""Document fingerprints: threshold-scaled sketches of word shingles.

A fingerprint keeps every hash of a five-word shingle that falls below a fixed
fraction of the hash range. Since the fraction is the same for all texts,
fingerprints of very different lengths compare directly, and the fingerprint of
joined texts is the union of theirs.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.types import DoubleType, StringType

from feedpulse.llm.hashing import hash_shingles, hash_words
from feedpulse.llm.tables import text_array

#: One of so many shingle hashes is kept.
KEEP_ONE_IN = 4
_DIGITS = 8


def sketch_texts(texts: pa.Array, keep_one_in: int = KEEP_ONE_IN) -> list[str]:
    """Fingerprints as ascending 32-bit hashes in hexadecimal.

    A text without any hash below the threshold keeps its smallest one, so that
    different short texts have different fingerprints. Such a hash stands for
    nothing but its own text: containment and unions leave it out.
    """
    out: list[str] = []
    low = 0
    sizes = np.diff(np.frombuffer(texts.buffers()[1], dtype=np.int64)[texts.offset:texts.offset + len(texts) + 1])
    steps = np.flatnonzero(np.diff(np.cumsum(sizes) >> 21)) + 1
    for high in [*steps.tolist(), len(texts)]:
        part = hash_shingles(hash_words(texts[low:high]))
        hashes = part.hashes >> np.uint64(32)
        kept = hashes < np.uint64((1 << 32) // keep_one_in)
        count = high - low
        empty = np.bincount(part.owners[kept], minlength=count) == 0
        keys = (part.owners[kept].astype(np.uint64) << np.uint64(32)) | hashes[kept]
        if empty.any():
            own = empty[part.owners]
            rest = np.sort((part.owners[own].astype(np.uint64) << np.uint64(32)) | hashes[own])
            first = np.ones(len(rest), dtype=bool)
            first[1:] = (rest[1:] >> np.uint64(32)) != (rest[:-1] >> np.uint64(32))
            keys = np.concatenate((keys, rest[first]))
        keys = np.unique(keys)
        ends = np.searchsorted(keys >> np.uint64(32), np.arange(count + 1, dtype=np.uint64)) * _DIGITS
        digits = (keys & np.uint64(0xFFFFFFFF)).astype(">u4").tobytes().hex()
        out += [digits[a:b] for a, b in zip(ends[:-1].tolist(), ends[1:].tolist())]
        low = high
    return out


@F.pandas_udf(StringType())
def _fingerprint(columns: Iterator[pd.Series]) -> Iterator[pd.Series]:
    for column in columns:
        yield pd.Series(sketch_texts(text_array(pa.array(column, pa.large_string()))), dtype=object)


def fingerprint(text: Column) -> Column:
    """Fingerprint of a whole text; equal texts have equal ones. Null and wordless texts have the empty one."""
    return _fingerprint(text)


def _hashes(sketch: str | None) -> np.ndarray:
    return np.frombuffer(bytes.fromhex(sketch or ""), dtype=">u4")


def _common(a: np.ndarray, b: np.ndarray) -> int:
    return len(np.intersect1d(a, b, assume_unique=True))


def _below_threshold(sketch: str | None) -> np.ndarray:
    hashes = _hashes(sketch)
    return hashes[hashes < (1 << 32) // KEEP_ONE_IN]


def _contained(part: str, whole: str) -> float | None:
    if not part or part == whole:
        return 1.0
    own = _below_threshold(part)
    return _common(own, _below_threshold(whole)) / len(own) if len(own) else None


def _united(left: str, right: str) -> str:
    both = np.union1d(_below_threshold(left), _below_threshold(right))
    if not len(both):
        both = np.union1d(_hashes(left), _hashes(right))[:1]
    return both.astype(">u4").tobytes().hex()


@F.pandas_udf(DoubleType())
def _likeness(left: pd.Series, right: pd.Series) -> pd.Series:
    out = []
    for x, y in zip(left, right):
        if x == y:
            out.append(1.0)
            continue
        a, b = _hashes(x), _hashes(y)
        both = _common(a, b)
        out.append(both / (len(a) + len(b) - both))
    return pd.Series(out, dtype="float64")


def likeness(left: Column, right: Column) -> Column:
    """Estimated Jaccard similarity of two fingerprinted texts, from 0 to 1; two empty ones are alike."""
    return _likeness(F.coalesce(left, F.lit("")), F.coalesce(right, F.lit("")))


@F.pandas_udf(DoubleType())
def _containment(part: pd.Series, whole: pd.Series) -> pd.Series:
    return pd.Series([_contained(x, y) for x, y in zip(part, whole)], dtype="float64")


def containment(part: Column, whole: Column) -> Column:
    """Estimated share of the first text's shingles that the second holds; an empty text is held by all.

    NULL where the first text is so short that none of its hashes is below the threshold.
    """
    share = _containment(F.coalesce(part, F.lit("")), F.coalesce(whole, F.lit("")))
    return F.nullif(share, F.lit(float("nan")))


@F.pandas_udf(StringType())
def _merged(left: pd.Series, right: pd.Series) -> pd.Series:
    return pd.Series([_united(x, y) for x, y in zip(left, right)], dtype=object)


def merged(left: Column, right: Column) -> Column:
    """Fingerprint of two texts taken together."""
    return _merged(F.coalesce(left, F.lit("")), F.coalesce(right, F.lit("")))
