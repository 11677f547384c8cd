"""Merkle manifest of a dataset: one digest for all rows, and proof that a row belongs to it.

Every row is a leaf. The leaves of a group form a tree in which eight consecutive
nodes hash into one; the groups' roots form another such tree, whose root stands
for the dataset. Trees are built in aligned blocks of 4,096 nodes, each in one
task; the blocks' roots are the leaves of the next, 4,096 times smaller round.

Trees are persistent: changing a leaf makes a new version that copies only the
nodes above that leaf and shares all others. Inside a block the version copies the
leaf's ancestors; above it, it continues along the path that the block got from
the upper rounds, so versions of all leaves are made where their leaves lie.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from hashlib import sha256

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from feedpulse.llm.ordering import numbered
from feedpulse.llm.scratch import Scratch

FAN_OUT = 8
BLOCK_LEVELS = 4

#: For every level from a node to its root, the digests before and after it in its run.
_PATH = "array<struct<before:string,after:string>>"


def digest(*parts: str) -> str:
    """Lower-case hexadecimal SHA-256 of the joined parts."""
    return sha256("".join(parts).encode()).hexdigest()


def _levels(nodes: list[str], size: int, height: int) -> list[list[str]]:
    """All levels of a block of at most ``height`` levels in a tree of ``size`` nodes, up to the block's root."""
    levels = [nodes]
    while size > 1 and len(levels) <= height:
        low = levels[-1]
        levels.append([digest(*low[i:i + FAN_OUT]) for i in range(0, len(low), FAN_OUT)])
        size = -(-size // FAN_OUT)
    return levels


def _path(levels: list[list[str]], place: int) -> Iterator[tuple[str, str]]:
    """The digests beside a node and beside each of its ancestors in the block."""
    for level in levels[:-1]:
        first = place - place % FAN_OUT
        yield "".join(level[first:place]), "".join(level[place + 1:first + FAN_OUT])
        place //= FAN_OUT


def new_version(leaf: str, path: list[tuple[str, str]]) -> list[str]:
    """The nodes that a version with this leaf copies, from the leaf to the root; all others are shared."""
    copies = [leaf]
    for before, after in path:
        copies.append(digest(before, copies[-1], after))
    return copies


def _sorted(table: pa.Table) -> pa.Table:
    return table.sort_by("number")


def _block_root(table: pa.Table, height: int) -> pa.Table:
    table = _sorted(table)
    size, block = table.column("size")[0].as_py(), FAN_OUT ** height
    root = _levels(table.column("digest").to_pylist(), size, height)[-1][0]
    return pa.table({"tree": table.column("tree")[:1], "number": [table.column("number")[0].as_py() // block],
                     "size": [-(-size // block)], "digest": [root]})


def _block(height: int) -> Column:
    return F.floor(F.col("number") / FAN_OUT ** height).alias("block")


def _rounds(nodes: DataFrame, scratch: Scratch, name: str, height: int) -> list[DataFrame]:
    """The nodes (tree, number, size, digest), then the roots of their blocks, and so on up to one node for each tree."""
    rounds = [nodes]
    while rounds[-1].where("size > 1").limit(1).count():
        roots = rounds[-1].groupBy("tree", _block(height)).applyInArrow(
            lambda table: _block_root(table, height), "tree bigint, number bigint, size bigint, digest string")
        rounds.append(scratch.keep(roots, f"{name}-{len(rounds)}"))
    return rounds


def _with_block_paths(nodes: DataFrame, above: DataFrame, work: Callable, schema: str, height: int) -> DataFrame:
    """Apply ``work`` to every block of nodes together with the path from the block's root to the top."""
    return nodes.groupBy("tree", _block(height)).cogroup(above.groupBy("tree", "number")).applyInArrow(
        lambda block, path: work(block, path, height), schema)


def _continue_paths(nodes: pa.Table, above: pa.Table, height: int) -> pa.Table:
    nodes = _sorted(nodes)
    levels = _levels(nodes.column("digest").to_pylist(), nodes.column("size")[0].as_py(), height)
    upper = [(x["before"], x["after"]) for x in above.column("path")[0].as_py()]
    paths = [[{"before": b, "after": a} for b, a in [*_path(levels, place), *upper]] for place in range(nodes.num_rows)]
    kind = pa.list_(pa.struct([("before", pa.string()), ("after", pa.string())]))
    return pa.table({"tree": nodes.column("tree"), "number": nodes.column("number"), "path": pa.array(paths, kind)})


def _descend(rounds: list[DataFrame], above: DataFrame, height: int) -> DataFrame:
    """Paths (tree, number, path) of the nodes of the first round, from the paths of the trees' roots."""
    for nodes in reversed(rounds):
        above = _with_block_paths(nodes, above, _continue_paths, f"tree bigint, number bigint, path {_PATH}", height)
    return above


def _versions(leaves: pa.Table, above: pa.Table, height: int) -> pa.Table:
    """Every leaf's proof, and the version in which its changed form stands in its place."""
    leaves = _sorted(leaves)
    own = leaves.column("digest").to_pylist()
    levels = _levels(own, leaves.column("size")[0].as_py(), height)
    upper = [(x["before"], x["after"]) for x in above.column("path")[0].as_py()]
    subroot = above.column("subroot")[0].as_py()
    root = new_version(levels[-1][0], upper)[-1]
    proofs, folded = [], []
    for place, changed in enumerate(leaves.column("changed").to_pylist()):
        path = [*_path(levels, place), *upper]
        proofs.append("".join(before + after for before, after in path))
        folded.append(new_version(changed, path)[-1])
    count = leaves.num_rows
    return pa.table({
        "key": leaves.column("key"), "leaf": own, "subroot": pa.array([subroot] * count, pa.string()), "root": [root] * count,
        "proof": pa.array(proofs, pa.large_string()).cast(pa.string()), "folded_root": folded})


def row_digest(*values: Column) -> Column:
    """SHA-256 of the values in order: ``-`` for null, else the UTF-8 length in bytes, a colon and the value."""
    texts = [v.cast("string") for v in values]
    parts = [F.coalesce(F.concat(F.octet_length(t).cast("string"), F.lit(":"), t), F.lit("-")) for t in texts]
    return F.sha2(F.concat(*parts), 256)


def manifest(rows: DataFrame, key: str, group: str, leaf: Column, changed: Column, height: int = BLOCK_LEVELS) -> DataFrame:
    """Digests and proofs of all rows, and the root that follows if one row is ``changed``.

    ``leaf`` and ``changed`` are digests of each row as it was recorded and as it is
    now; both may be of any columns. Leaves of a ``group`` stand in the order of
    ``key``, groups in the order of their UTF-8 bytes; nulls come first, and rows
    with equal keys stand in the order of their digests. Returns per row: ``key``,
    ``leaf``, ``subroot`` (its group's root), ``root``, ``proof`` (all digests beside
    the way from the leaf to the root, joined) and ``folded_root`` (the root of the
    version that holds the changed leaf; it equals ``root`` only if nothing changed).
    ``height`` is the number of levels that one task builds. An empty table gives no rows. Other columns may have any name.
    """
    scratch = Scratch(rows.sparkSession, "manifest")
    leaves = rows.select(F.col(group).alias("group"), F.col(key).alias("key"), leaf.alias("digest"), changed.alias("changed"),
                         F.monotonically_increasing_id().alias("row"))
    leaves = numbered(leaves, ["group", "key", "digest", "row"], scratch, "leaves", "place")
    # A group's first place names its tree.
    trees = leaves.groupBy("group").agg(F.min("place").alias("tree"), F.count("*").alias("size"))
    trees = scratch.keep(trees, "trees").withColumnRenamed("group", "of")
    leaves = leaves.join(trees, F.col("group").eqNullSafe(F.col("of"))).withColumn("number", F.col("place") - F.col("tree"))
    leaves = scratch.keep(leaves.select("tree", "number", "size", "digest", "key", "changed"), "numbered")

    lower = _rounds(leaves.select("tree", "number", "size", "digest"), scratch, "lower", height)
    subroots = numbered(lower[-1].select(F.col("tree").alias("own"), "digest"), ["own"], scratch, "subroots")
    groups = subroots.count()
    tops = subroots.select(F.lit(0).cast("bigint").alias("tree"), "number", F.lit(groups).cast("bigint").alias("size"), "digest")
    upper = _rounds(tops, scratch, "upper", height)
    start = upper[-1].select("tree", "number", F.array().cast(_PATH).alias("path"))
    paths = _descend(upper[:-1], start, height).join(subroots, "number").select(F.col("own").alias("tree"), F.lit(0).cast("bigint").alias("number"), "path")
    above = _descend(lower[1:-1], paths, height)
    roots = subroots.select(F.col("own").alias("tree"), F.col("digest").alias("subroot"))
    above = scratch.keep(above.join(roots, "tree"), "paths")
    kind = leaves.schema["key"].dataType.simpleString()
    return _with_block_paths(leaves, above, _versions, f"key {kind}, leaf string, subroot string, root string, proof string, "
                             "folded_root string", height).withColumnRenamed("key", key)
