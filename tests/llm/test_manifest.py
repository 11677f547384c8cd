"""Merkle manifest against a tree built in plain Python."""

from __future__ import annotations

from hashlib import sha256

import pytest
from pyspark.sql import functions as F

from feedpulse.llm.manifest import manifest, row_digest


def hashed(*parts):
    return sha256("".join(parts).encode()).hexdigest()


def tree(nodes):
    levels = [nodes]
    while len(levels[-1]) > 1:
        levels.append([hashed(*levels[-1][i:i + 8]) for i in range(0, len(levels[-1]), 8)])
    return levels


def beside(levels, place):
    for level in levels[:-1]:
        first = place - place % 8
        yield level[first:place], level[place + 1:first + 8]
        place //= 8


def brute(rows):
    """Leaf, subroot, root, proof and changed root by (group, key)."""
    groups = {}
    for group, key, leaf, changed in sorted(rows, key=lambda r: (r[1] is not None, r[1] or 0, r[2])):
        groups.setdefault(group, []).append((key, leaf, changed))
    names = sorted(groups, key=lambda g: (g is not None, (g or "").encode()))
    trees = {g: tree([leaf for _, leaf, _ in groups[g]]) for g in names}
    top = tree([trees[g][-1][0] for g in names])
    out = []
    for at, group in enumerate(names):
        for place, (key, leaf, changed) in enumerate(groups[group]):
            path = [*beside(trees[group], place), *beside(top, at)]
            node = changed
            for before, after in path:
                node = hashed(*before, node, *after)
            out.append((key, leaf, trees[group][-1][0], top[-1][0], "".join(x for p in path for side in p for x in side), node))
    return sorted(out, key=str)


@pytest.mark.parametrize("sizes", [[1], [1, 1], [8, 9, 1], [64, 65, 3, 200], [1] * 70])
def test_equals_plain_tree(spark, sizes):
    """Blocks of 64 nodes, so that trees reach over several rounds."""
    rows = [(None if g == 0 else f"ä{g}" if g % 2 else f"Z{g}", None if i == 5 else i // 2, hashed(str((g, i))), hashed(str((g, i))) if i % 3 else hashed("x"))
            for g, size in enumerate(sizes) for i in range(size)]
    frame = spark.createDataFrame(rows, "lang string, doc_id bigint, recorded string, now string")
    got = [tuple(r) for r in manifest(frame, "doc_id", "lang", F.col("recorded"), F.col("now"), height=2).collect()]
    assert sorted(got, key=str) == brute(rows)
    assert {r[0] for r in got if r[5] != r[3]} == {r[1] for r in rows if r[2] != r[3]}


def test_row_digest_tells_null_from_empty(spark):
    row = spark.sql("select 12 a, cast(null as string) b, '' c, 'é-' d").select(row_digest(*map(F.col, "abcd"))).first()
    assert row[0] == hashed("2:12", "-", "0:", "3:é-")


def test_repeated_rows_clashing_columns_and_empty_table(spark):
    rows = [(1, "en", "a", 0, 0)] * 20 + [(2, "en", "b" * 200_000, 0, 0)]
    frame = spark.createDataFrame(rows, "doc_id bigint, lang string, text string, tree int, number int")
    leaf = row_digest(F.col("doc_id"), F.col("text"))
    got = [tuple(r) for r in manifest(frame, "doc_id", "lang", leaf, leaf).collect()]
    digests = {1: hashed("1:1", "1:a"), 2: hashed("1:2", f"200000:{'b' * 200_000}")}
    assert sorted(got, key=str) == brute([("en", r[0], digests[r[0]], digests[r[0]]) for r in rows])
    assert manifest(frame.limit(0), "doc_id", "lang", leaf, leaf).collect() == []
