"""Conversations that begin alike, as a trie with what every shared beginning saves.

A node is a beginning that some conversations have in common.  It is found by
a digest of its turns: the turns are hashed together with their places, and
the hashes of all turns up to one are combined, which Spark does for any part
of a conversation on its own.

What lies below a node comes from an Euler tour.  Every node has an arc into
it and one out of it; each arc knows the one after it, and together they form
one list through the whole trie.  Sums along that list, taken at the two arcs
of a node, differ by exactly what its subtree holds.
"""

from __future__ import annotations

from collections.abc import Iterator
from hashlib import sha256

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from accessflow.llm.list_sums import ONE_TASK, sums_to_end
from accessflow.llm.storage import stored

# Turns of a conversation, or members of a node, that are ordered together.
TOGETHER = 4096
# Parts in which the children of a node are put in order.
FAMILY_PARTS = 256

KEY = ["depth", "high", "low"]


def number_turns(turns: DataFrame, *order: str) -> DataFrame:
    """Add ``position``, the place of every turn in its conversation, from 1.

    Turns are ordered by turn, null first, and then by the columns ``order``.
    Long conversations are numbered in parts of neighbouring turns.
    """
    part = F.coalesce(F.floor(F.col("turn") / TOGETHER), F.lit(-(2**62)))
    group = ["conv_id", "part"]
    rank = F.row_number().over(Window.partitionBy(*group).orderBy("turn", *order))
    turns = turns.withColumn("part", part)
    parts = turns.groupBy(*group).agg(F.count(F.lit(1)).alias("n"))
    earlier = Window.partitionBy("conv_id").orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    parts = parts.select(*group, F.coalesce(F.sum("n").over(earlier), F.lit(0)).alias("earlier"))
    ranked = turns.withColumn("rank", rank).join(parts, group)
    return ranked.withColumn("position", F.col("rank") + F.col("earlier")).drop("part", "rank", "earlier")


def _beginnings(turns: DataFrame) -> DataFrame:
    """The beginning that ends with each turn, by its depth and digest, with that of the one before."""
    role, text = F.coalesce("role", F.lit("")), F.coalesce("text", F.lit(""))
    digests = turns.select(
        "conv_id",
        "turn",
        F.xxhash64(role, text).alias("a"),
        F.xxhash64(F.lit("low"), role, text).alias("b"),
        F.char_length(text).alias("length"),
    )
    # With the place in them, hashes can be combined in any order.
    placed = number_turns(digests, "a", "b").select(
        "conv_id",
        F.col("position").cast("bigint").alias("depth"),
        F.xxhash64("a", "position").alias("a"),
        F.xxhash64("b", "position").alias("b"),
        "length",
        F.floor(F.col("position") / TOGETHER).alias("part"),
    )
    group = ["conv_id", "part"]
    parts = placed.groupBy(*group).agg(F.bit_xor("a").alias("a"), F.bit_xor("b").alias("b"))
    earlier = Window.partitionBy("conv_id").orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    parts = parts.select(*group, *(F.coalesce(F.bit_xor(c).over(earlier), F.lit(0)).alias(f"{c}0") for c in "ab"))
    so_far = Window.partitionBy(*group).orderBy("depth").rowsBetween(Window.unboundedPreceding, 0)
    summed = placed.select("*", F.bit_xor("a").over(so_far).alias("high"), F.bit_xor("b").over(so_far).alias("low"))
    high, low = F.col("high").bitwiseXOR(F.col("a0")), F.col("low").bitwiseXOR(F.col("b0"))
    return summed.join(parts, group).select(
        "conv_id",
        "depth",
        high.alias("high"),
        low.alias("low"),
        high.bitwiseXOR(F.col("a")).alias("high_before"),
        low.bitwiseXOR(F.col("b")).alias("low_before"),
        "length",
    )


def _ends(beginnings: DataFrame, conversations: DataFrame) -> DataFrame:
    """The node at which each conversation ends; the root for one without turns."""
    last = beginnings.groupBy("conv_id").agg(F.max(F.struct(*KEY)).alias("last"))
    conversations = conversations.select("conv_id").where("conv_id IS NOT NULL").distinct()
    at = [F.coalesce(f"last.{c}", F.lit(0)).alias(c) for c in KEY]
    return conversations.join(last, "conv_id", "left").select("conv_id", *at)


def _nodes(beginnings: DataFrame, ends: DataFrame) -> DataFrame:
    """All nodes with a number each, the smallest and the number of their members, and their last turn's length."""
    nodes = beginnings.groupBy(*KEY).agg(
        F.min("high_before").alias("high_before"),
        F.min("low_before").alias("low_before"),
        F.min("conv_id").alias("conv_id"),
        F.count(F.lit(1)).alias("n_convs"),
        F.max("length").alias("length"),
    )
    root = ends.agg(F.min("conv_id").alias("conv_id"), F.count(F.lit(1)).alias("n_convs")).where("n_convs > 0")
    root = root.select("*", *(F.lit(0).cast("bigint").alias(c) for c in [*KEY, "length"]))
    nodes = nodes.unionByName(root, allowMissingColumns=True)
    return stored(nodes.withColumn("node", F.monotonically_increasing_id()), "conversation_trie")


def _linked(nodes: DataFrame) -> DataFrame:
    """Nodes with their parent, first child, next sibling and number of children.

    Children are ordered by parts and then by conv_id.  Only the parts of a
    family are ever looked at together.
    """
    parent = ["depth_before", "high_before", "low_before"]
    family = [*parent, "part"]
    children = nodes.where("depth > 0").select(
        "node",
        "conv_id",
        (F.col("depth") - 1).alias("depth_before"),
        "high_before",
        "low_before",
        F.pmod(F.xxhash64("conv_id"), F.lit(FAMILY_PARTS)).alias("part"),
    )
    whole, in_order = Window.partitionBy(*parent), Window.partitionBy(*parent).orderBy("part")
    parts = children.groupBy(*family).agg(F.min_by("node", "conv_id").alias("first"), F.count(F.lit(1)).alias("n"))
    parts = parts.select(
        *family,
        F.lead("first").over(in_order).alias("next_first"),
        F.when(F.lag("part").over(in_order).isNull(), F.col("first")).alias("first_child"),
        F.sum("n").over(whole).alias("n_children"),
    )
    parents = nodes.select(
        *(F.col(c).alias(f"{c}_before") for c in KEY),
        F.col("node").alias("parent"),
        F.col("conv_id").alias("parent_conv_id"),
    )
    parts = stored(parts.join(parents, parent), "conversation_trie")
    next_in_part = F.lead("node").over(Window.partitionBy(*family).orderBy("conv_id"))
    siblings = (
        children.withColumn("next_in_part", next_in_part)
        .join(parts, family)
        .select("node", "parent", "parent_conv_id", F.coalesce("next_in_part", "next_first").alias("next_sibling"))
    )
    first_children = parts.where("first_child IS NOT NULL").select(
        F.col("parent").alias("node"), "first_child", "n_children"
    )
    return nodes.join(siblings, "node", "left").join(first_children, "node", "left")


def _arcs(nodes: DataFrame) -> DataFrame:
    """The tour: arc ``2 * node`` leads into a node and the next number out of it."""
    into, out = F.lit(0), F.lit(1)

    def arc(node: str, way):
        return F.col(node) * 2 + way

    enter = F.struct(
        arc("node", into).alias("id"),
        F.coalesce(arc("first_child", into), arc("node", out)).alias("next"),
        F.col("first_child").isNull().cast("bigint").alias("n_leaves"),
        ((F.col("n_convs") - 1) * F.col("length")).alias("saved_tokens"),
    )
    leave = F.struct(
        arc("node", out).alias("id"),
        F.coalesce(arc("next_sibling", into), arc("parent", out)).alias("next"),
        F.lit(0).cast("bigint").alias("n_leaves"),
        F.lit(0).cast("bigint").alias("saved_tokens"),
    )
    return nodes.select(F.inline(F.array(enter, leave)))


def _end_digests(ends: DataFrame) -> DataFrame:
    """SHA-256 of the conv_ids that end at a node, ascending and joined by commas.

    The ids are joined in parts; one task takes in a node's parts one after
    the other and holds only one of them.
    """
    part = F.floor(F.col("conv_id") / TOGETHER).alias("part")
    ids = F.array_join(F.array_sort(F.collect_list("conv_id")).cast("array<string>"), ",")
    parts = ends.groupBy(*KEY, part).agg(ids.alias("ids"))

    def digest(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        node = running = None
        for batch in batches:
            done = []
            for row in batch.to_pylist():
                key = tuple(row[c] for c in KEY)
                if key == node:
                    running.update(b",")
                else:
                    done += [(*node, running.hexdigest())] if node else []
                    node, running = key, sha256()
                running.update(row["ids"].encode())
            yield _digest_rows(done)
        if node:
            yield _digest_rows([(*node, running.hexdigest())])

    sorted_parts = parts.repartition(*KEY).sortWithinPartitions(*KEY, "part")
    return sorted_parts.mapInArrow(digest, "depth long, high long, low long, ends_sha256 string")


def _digest_rows(rows: list[tuple]) -> pa.RecordBatch:
    types = [pa.int64(), pa.int64(), pa.int64(), pa.string()]
    columns = zip(*rows) if rows else [()] * 4
    return pa.record_batch([pa.array(c, t) for c, t in zip(columns, types)], [*KEY, "ends_sha256"])


def prefix_trie(turns: DataFrame, conversations: DataFrame | None = None, one_task: int = ONE_TASK) -> DataFrame:
    """Every distinct beginning of the conversations, with what lies below it.

    ``turns`` has conv_id, turn, role and text; a null role or text counts as
    an empty one.  Turns are ordered by turn, null first, and those that share
    a number by a digest of role and text.  ``conversations`` has the conv_id
    of every conversation and is needed only if some have no turns.  Rows
    without a conv_id are left out.

    Returns for every node, the root without a turn included: conv_id, its
    smallest member; depth; parent_conv_id, that of its parent; n_convs,
    n_children, n_leaves; saved_tokens, the characters that its subtree stores
    once instead of once per conversation; ends_sha256, the digest of the
    conversations that end there.  Without conversations there is no node.
    """
    turns = turns.where("conv_id IS NOT NULL")
    beginnings = stored(_beginnings(turns), "conversation_trie")
    ends = stored(_ends(beginnings, turns if conversations is None else conversations), "conversation_trie")
    nodes = stored(_linked(_nodes(beginnings, ends)), "conversation_trie")

    sums = sums_to_end(_arcs(nodes), ["n_leaves", "saved_tokens"], one_task)
    way = F.when(F.col("id") % 2 == 0, 1).otherwise(-1)
    below = sums.groupBy(F.shiftright("id", 1).alias("node")).agg(
        F.sum(F.col("n_leaves") * way).alias("n_leaves"), F.sum(F.col("saved_tokens") * way).alias("saved_tokens")
    )
    nobody = F.sha2(F.lit("").cast("binary"), 256)
    return (
        nodes.join(below, "node")
        .join(_end_digests(ends), KEY, "left")
        .select(
            "conv_id",
            "depth",
            "parent_conv_id",
            "n_convs",
            F.coalesce("n_children", F.lit(0)).alias("n_children"),
            "n_leaves",
            "saved_tokens",
            F.coalesce("ends_sha256", nobody).alias("ends_sha256"),
        )
    )
