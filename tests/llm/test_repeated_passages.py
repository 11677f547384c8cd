"""Repeated passages against a plain comparison of all windows, on made-up texts."""

from __future__ import annotations

import random
import re
from collections import Counter

import pytest

from feedpulse.llm.repeated_passages import remove_repeats

WORD = re.compile(r"[^\x20\x09-\x0D]+")


def brute(texts, window):
    """(kept text, words, removed words) of every text."""
    split = [WORD.findall(t or "") for t in texts]
    seen = Counter(tuple(w[i:i + window]) for w in split for i in range(len(w) - window + 1))
    out = []
    for words in split:
        gone = set()
        for i in range(len(words) - window + 1):
            if seen[tuple(words[i:i + window])] > 1:
                gone.update(range(i, i + window))
        out.append((" ".join(w for i, w in enumerate(words) if i not in gone), len(words), len(gone)))
    return out


def check(spark, texts, window, anchor):
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id bigint, text string")
    rows = {r["doc_id"]: (r["kept"], r["n_words"], r["n_removed"]) for r in remove_repeats(docs, window=window, anchor=anchor).collect()}
    assert [rows[i] for i in range(len(texts))] == brute(texts, window)


@pytest.mark.parametrize("seed", range(4))
def test_equals_comparison_of_all_windows(spark, seed):
    """Few different words, so that passages of every length recur by chance and by copying."""
    draw = random.Random(seed)
    words = ["one", "two", "Zwei", "ß", "日本", "a b", "…"][:3 + seed]
    texts = [" ".join(draw.choice(words) for _ in range(draw.randrange(60))) for _ in range(30)]
    for _ in range(30):
        a, b = draw.choice(texts), draw.choice(texts)
        cut = draw.randrange(len(a) + 1)
        texts.append(a[:cut] + draw.choice([" ", "\n", "\t\r\n"]) + b[draw.randrange(len(b) + 1):])
    check(spark, texts, window=7, anchor=3)


def test_odd_texts(spark):
    passage = " ".join(f"w{i}" for i in range(60))
    texts = [None, "", " \n ", "short", passage, f"before {passage} after", "same " * 5_000, "x" * 300_000, passage, passage,
             f"{' '.join(f'u{i}' for i in range(70_000))} {passage}"]
    check(spark, texts, window=35, anchor=10)


def test_repeated_rows_clashing_columns_and_empty_table(spark):
    passage = " ".join(f"w{i}" for i in range(40))
    rows = [(None, f"{passage} tail", 1, 2, 3)] * 3 + [(7, "other words", 1, 2, 3)]
    docs = spark.createDataFrame(rows, "doc_id bigint, text string, text_id int, whole int, key int")
    found = sorted((r["doc_id"] is not None, r["kept"], r["n_removed"]) for r in remove_repeats(docs).collect())
    assert found == [(False, "", 41)] * 3 + [(True, "other words", 0)]
    assert remove_repeats(docs.limit(0)).collect() == []
