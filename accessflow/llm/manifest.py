"""A Merkle manifest of a table, by which every row can be checked on its own.

Each row is a leaf.  The leaves of a group are joined in runs of ``RUN``, runs
in runs, up to one subroot; the subroots are joined likewise to one root.  The
witness of a leaf holds the siblings it meets on its way up, so whoever has a
row, its witness and the root can tell whether the row is as it was.

Witnesses grow while nodes are appended in order.  A new node starts its own
part of the witness with the siblings before it, and adds itself to the parts
of those siblings, which wait for their run to fill.  A full run is a node
that is appended one level up, together with all leaves below it.  Spark
appends aligned blocks of full height side by side; the top nodes of the
blocks are appended to a tree of their own by the same steps.
"""

from __future__ import annotations

from collections.abc import Sequence
from hashlib import sha256

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from accessflow.llm.storage import stored

RUN = 8
# Height of a block, which one task holds at a time: 4,096 nodes.
LEVELS = 4

# Siblings before and after a node, level by level, as hexadecimal digits.
WITNESS = "array<struct<before: string, after: string>>"
_WITNESS_TYPE = pa.list_(pa.struct([("before", pa.string()), ("after", pa.string())]))


def digest(*values: Column) -> Column:
    """SHA-256 of some values in lower-case hex digits.

    Each value enters as the number of its UTF-8 bytes, ``:`` and its text,
    or as ``-`` if it is null.
    """
    parts = []
    for value in values:
        text = value.cast("string")
        parts.append(F.coalesce(F.concat(F.octet_length(text).cast("string"), F.lit(":"), text), F.lit("-")))
    return F.sha2(F.concat(*parts).cast("binary"), 256)


def folded_root(leaf: Column, witness: Column) -> Column:
    """The root that a leaf and a witness lead to; the manifest's root if both belong to it."""
    return F.aggregate(
        witness, leaf, lambda node, at: F.sha2(F.concat(at["before"], node, at["after"]).cast("binary"), 256)
    )


def siblings(witness: Column) -> Column:
    """All siblings in a witness, from the leaf up and from left to right, as one text."""
    return F.array_join(F.transform(witness, lambda at: F.concat(at["before"], at["after"])), "")


class Tree:
    """A tree that grows at its end, with the witness of every leaf so far."""

    def __init__(self):
        self.witnesses: list[list[list[str]]] = []
        # Per level the nodes that wait for their run to fill: node, witness part, leaves below.
        self._waiting: list[list[tuple[str, list[str], list[int]]]] = [[]]

    def append(self, leaf: str) -> None:
        self.witnesses.append([])
        self._add(0, leaf, [len(self.witnesses) - 1])

    def _add(self, level: int, node: str, leaves: list[int]) -> None:
        waiting = self._waiting[level]
        for _, part, _ in waiting:
            part[1] += node
        part = ["".join(earlier for earlier, _, _ in waiting), ""]
        for leaf in leaves:
            self.witnesses[leaf].append(part)
        waiting.append((node, part, leaves))
        if len(waiting) == RUN:
            self._close(level)

    def _close(self, level: int) -> None:
        run, self._waiting[level] = self._waiting[level], []
        if level + 1 == len(self._waiting):
            self._waiting.append([])
        node = sha256("".join(node for node, _, _ in run).encode()).hexdigest()
        self._add(level + 1, node, [leaf for _, _, leaves in run for leaf in leaves])

    def top(self, levels: int) -> str:
        """Close all runs below the given level; returns the one node that is left there."""
        for level in range(levels):
            if self._waiting[level]:
                self._close(level)
        [(node, _, leaves)] = self._waiting[levels]
        for leaf in leaves:
            self.witnesses[leaf].pop()
        return node


def _height(nodes: int) -> int:
    """Levels above so many nodes until one is left."""
    levels = 0
    while nodes > 1:
        nodes, levels = -(-nodes // RUN), levels + 1
    return levels


def _append_block(block: pa.Table, levels: int) -> pa.Table:
    block = block.sort_by("position")
    tree = Tree()
    for node in block["node"].to_pylist():
        tree.append(node)
    top = tree.top(min(levels, _height(block["nodes"][0].as_py())))
    witnesses = [[{"before": before, "after": after} for before, after in parts] for parts in tree.witnesses]
    block = block.append_column("witness", pa.array(witnesses, _WITNESS_TYPE))
    return block.append_column("top", pa.array([top] * len(block), pa.string()))


def _appended(nodes: DataFrame, levels: int) -> DataFrame:
    """Nodes with their block, its top node, and their witness within it."""
    nodes = nodes.withColumn("block", F.floor(F.col("position") / RUN**levels))
    columns = ", ".join(f"{field.name} {field.dataType.simpleString()}" for field in nodes.schema)
    return nodes.groupBy("tree", "block").applyInArrow(
        lambda block: _append_block(block, levels), f"{columns}, witness {WITNESS}, top string"
    )


def _tops(nodes: DataFrame, levels: int) -> DataFrame:
    """The top node of every block, as a node of the next tree."""
    nodes = nodes.select("tree", "position", "nodes", "node")
    first = _appended(nodes, levels).where(F.col("position") % RUN**levels == 0)
    return stored(
        first.select(
            "tree",
            F.col("block").alias("position"),
            F.ceil(F.col("nodes") / RUN**levels).alias("nodes"),
            F.col("top").alias("node"),
        ),
        "manifest",
    )


def _climb(nodes: DataFrame, levels: int) -> DataFrame:
    """Witness of every node up to the one node that its whole tree ends in, and that node.

    Returns tree, position, witness, top.  Every further step has only the
    top nodes of the blocks before it.
    """
    if nodes.where("nodes > 1").isEmpty():
        return nodes.select("tree", "position", F.array().cast(WITNESS).alias("witness"), F.col("node").alias("top"))
    above = _climb(_tops(nodes, levels), levels)
    return _joined(_appended(nodes, levels), above).select("tree", "position", "witness", "top")


def _joined(nodes: DataFrame, blocks: DataFrame) -> DataFrame:
    """Nodes with the witness of their block added to their own, and the block's other columns."""
    above = blocks.withColumnsRenamed({"position": "block", "witness": "above"})
    return nodes.drop("top").join(above, ["tree", "block"]).withColumn("witness", F.concat("witness", "above"))


def _placed(rows: DataFrame, order: Sequence[str]) -> DataFrame:
    """Adds the position of every row in its tree, from 0, and the tree's number of nodes.

    Rows are sorted as a whole, in ranges, so that a tree may hold any share
    of them; a range then only needs to know how many rows lie before it.
    """
    keys = ["tree", *order]
    in_order = rows.repartitionByRange(*keys).sortWithinPartitions(*keys)
    # Ranges are numbered in the upper bits, rows within them in the lower 33.
    in_order = stored(in_order.withColumn("place", F.monotonically_increasing_id()), "manifest")
    in_order = in_order.withColumn("range", F.shiftright("place", 33))
    ranges = in_order.groupBy("tree", "range").agg(F.min("place").alias("first"), F.count(F.lit(1)).alias("n"))
    tree = Window.partitionBy("tree")
    before = F.sum("n").over(tree.orderBy("range").rowsBetween(Window.unboundedPreceding, 0)) - F.col("n")
    ranges = ranges.select("tree", "range", (before - F.col("first")).alias("shift"), F.sum("n").over(tree).alias("nodes"))
    return (
        in_order.join(ranges, ["tree", "range"])
        .withColumn("position", F.col("place") + F.col("shift"))
        .drop("place", "range", "shift")
    )


def manifest(docs: DataFrame, keep: Column | None = None, levels: int = LEVELS) -> DataFrame:
    """Leaf, witness, subroot and root of every document.

    Returns doc_id, leaf, witness, subroot, root and, if given, ``keep``, a
    value of each row to carry along.  A leaf is the digest of doc_id, source,
    lang, n_chars and text; other columns don't count.  There is a subroot for
    every lang, null and empty ones included, over its leaves by doc_id, null
    first.  Rows that share a doc_id stand in the order of their leaves, and
    equal rows are leaves of their own.  An empty table gives no rows.
    """
    leaf = digest(*(F.col(c) for c in ("doc_id", "source", "lang", "n_chars", "text")))
    # Sorts a null lang first and the others by their bytes.
    tree = F.coalesce(F.concat(F.lit("="), "lang"), F.lit(""))
    kept = F.lit(None).cast("string") if keep is None else keep
    leaves = stored(docs.select(tree.alias("tree"), "doc_id", leaf.alias("node"), kept.alias("kept")), "manifest")
    leaves = stored(_placed(leaves, ["doc_id", "node"]), "manifest")

    blocks = stored(_climb(_tops(leaves, levels), levels).withColumnRenamed("top", "subroot"), "manifest")
    subroots = blocks.where("position = 0").select(
        F.lit("").alias("tree"), F.col("tree").alias("of"), F.col("subroot").alias("node")
    )
    subroots = stored(_placed(subroots, ["of"]), "manifest")
    roots = _climb(subroots, levels).join(subroots.select("position", "of"), "position")
    roots = roots.select(F.col("of").alias("tree"), F.col("witness").alias("to_root"), F.col("top").alias("root"))
    blocks = blocks.join(roots, "tree").withColumn("witness", F.concat("witness", "to_root")).drop("to_root")

    found = _joined(_appended(leaves, levels), blocks)
    columns = ["doc_id", F.col("node").alias("leaf"), "witness", "subroot", "root"]
    return found.select(*columns, *([] if keep is None else [F.col("kept").alias("keep")]))
