"""Byte-level BPE ids of whole texts, with each distinct word merged once."""

from __future__ import annotations

import json
import re
from functools import lru_cache

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

_SPACE = r"[\s\pZ\x0b\x1c-\x1f\x{85}]"
#: Longer runs of white space depend on what follows them, so such texts are not split.
_LONG_SPACE = rf"{_SPACE}{_SPACE}(?:{_SPACE}|\z)"
#: Stands between the words that are encoded together; its id lies beyond the 16-bit ids of a vocabulary.
_BREAK, _BREAK_ID = "\uffff", 1 << 16

#: How byte-level BPE splits a text before merging.
WORD_PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""


def vocabulary(path: str) -> dict[bytes, int]:
    """Byte strings and ids of a byte-level BPE vocabulary file; an id is also the rank of its merge.

    The file writes each byte as a printable character: those that are printable
    in Latin-1 stand for themselves, the others follow from code point 256 on.
    """
    plain = [*range(33, 127), *range(161, 173), *range(174, 256)]
    shifted = [b for b in range(256) if b not in plain]
    byte_of = {chr(b): b for b in plain} | {chr(256 + i): b for i, b in enumerate(shifted)}
    with open(path, encoding="utf-8") as file:
        model = json.load(file)
    special = {x["content"] for x in model["added_tokens"]}
    return {bytes(byte_of[c] for c in token): rank for token, rank in model["model"]["vocab"].items() if token not in special}


@lru_cache(maxsize=1)
def _added_tokens(path: str) -> dict[str, int]:
    """Ids of the tokens that a vocabulary file adds to its byte strings, such as the mark between documents."""
    with open(path, encoding="utf-8") as file:
        return {x["content"]: x["id"] for x in json.load(file)["added_tokens"]}


@lru_cache(maxsize=1)
def _encoding(path: str):
    import tiktoken

    return tiktoken.Encoding("words", pat_str=WORD_PATTERN, mergeable_ranks=vocabulary(path),
                             special_tokens=_added_tokens(path) | {_BREAK: _BREAK_ID})


class WordTokenizer:
    """Encodes texts exactly as the vocabulary's own tokenizer does, but merges each distinct word of a batch only once.

    Byte-level BPE never merges across the space that starts a word, so a text's
    ids are those of its space-separated parts, each with its leading space. An
    added token of the vocabulary has its own id wherever it stands.
    """

    def __init__(self, path: str):
        self.encoding = _encoding(path)
        self.added = set(_added_tokens(path))
        self.not_split = "|".join([_LONG_SPACE, *map(re.escape, sorted(self.added | {_BREAK}))])

    def encode(self, texts: pa.LargeStringArray) -> list[bytes]:
        """16-bit little-endian ids of every text."""
        alone = pc.match_substring_regex(texts, self.not_split)
        whole = map(self._encode_whole, texts.filter(alone))
        by_word = iter(self._encode_by_word(texts.filter(pc.invert(alone))))
        return [next(whole) if x else next(by_word) for x in alone.to_pylist()]

    def _encode_whole(self, text: pa.LargeStringScalar) -> bytes:
        ids = self.encoding.encode_to_numpy(text.as_py(), allowed_special=self.added, disallowed_special=())
        return ids.astype("<u2").tobytes()

    def _encode_by_word(self, texts: pa.LargeStringArray) -> list[bytes]:
        split = pc.split_pattern(texts, " ")
        words = split.flatten().dictionary_encode()
        # The word that starts a text has no space before it, so it is encoded apart from its equals.
        starts = split.offsets[:-1].to_numpy()
        openings = words.take(pa.array(starts)).dictionary_decode()
        distinct = _joined(openings, _BREAK) + _BREAK + " " + _joined(words.dictionary, _BREAK + " ")
        ids = self.encoding.encode_to_numpy(distinct, allowed_special={_BREAK}, disallowed_special=())
        breaks = np.flatnonzero(ids == _BREAK_ID)
        ends = np.append(breaks, len(ids)) - np.arange(len(breaks) + 1)
        bounds = np.append(0, 2 * ends).astype(np.int64)
        ids_of = pa.Array.from_buffers(pa.large_binary(), len(ends),
                                       [None, pa.py_buffer(bounds), pa.py_buffer(ids[ids != _BREAK_ID].astype("<u2"))])
        places = words.indices.to_numpy() + len(openings)
        places[starts] = np.arange(len(openings))
        parts = pa.ListArray.from_arrays(split.offsets, ids_of.take(pa.array(places)))
        return pc.binary_join(parts, pa.scalar(b"", pa.large_binary())).to_pylist()


def _joined(words: pa.LargeStringArray, separator: str) -> str:
    one_list = pa.ListArray.from_arrays(pa.array([0, len(words)], pa.int32()), words)
    return pc.binary_join(one_list, pa.scalar(separator, words.type))[0].as_py()
