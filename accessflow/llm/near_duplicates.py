"""Near-duplicate documents by SimHash fingerprints and ring-shaped prefix budgets.

A fingerprint has 64 bits, cut into segments that lie on a ring.  If two
fingerprints differ in at most ``max_bits`` bits, then there is a segment
from which the differences, added up segment by segment around the ring,
never exceed their proportional share of ``max_bits``.  The first segments
of such a chain have a share below one, so some of them are equal: those
are the join keys.  The shares of the rest of the chain prune what the join
finds before it counts as a link.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import combinations

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from accessflow.llm.components import connected_components
from accessflow.llm.storage import stored

SEED = 42
SEGMENTS = 9
CHAIN = 6
HASHES_AT_ONCE = 1 << 16
# Fingerprints of a bucket that a task compares with as many others of it.
TOGETHER = 4096


def simhash_of(text: bytes | None, shingle_words: int) -> int:
    """The fingerprint of one text as a signed 64-bit number; 0 without words.

    ``bytes.lower`` and ``bytes.split`` know ASCII letters and white space
    only, which is how shingles are defined here.
    """
    words = (text or b"").lower().split()
    if not words:
        return 0
    total = max(1, len(words) - shingle_words + 1)
    set_bits = np.zeros(64, np.int64)
    for at in range(0, total, HASHES_AT_ONCE):
        part = words[at : at + HASHES_AT_ONCE + shingle_words - 1]
        rolled = zip(*(part[k:] for k in range(shingle_words))) if len(words) > shingle_words else [part]
        hashes = np.array([xxhash.xxh64_intdigest(b" ".join(s), SEED) for s in rolled], "<u8")
        bits = np.unpackbits(hashes.view(np.uint8).reshape(-1, 8), axis=1, bitorder="little")
        set_bits += bits.sum(axis=0, dtype=np.int64)
    return int(np.packbits(2 * set_bits > total, bitorder="little").view("<i8")[0])


def simhash(text: Column, shingle_words: int = 4) -> Column:
    """Fingerprint of every text: a bit is 1 if it is set in over half the shingles' hashes."""

    @F.arrow_udf("bigint")
    def fingerprints(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for texts in batches:
            yield pa.array([simhash_of(t.as_py(), shingle_words) for t in texts], pa.int64())

    return fingerprints(text.cast("binary"))


def _signed(bits: int) -> int:
    return bits - (1 << 64) if bits >> 63 else bits


def chain_keys(max_bits: int, segments: int, chain: int) -> list[tuple[int, list[tuple[int, int]]]]:
    """Join keys of the ring: (bits that must be equal, [(bits of a longer chain, its budget)]).

    For every start on the ring, each way to spend the budgets of the first
    ``chain`` segments leaves other segments unchanged.
    """
    cuts = [round(i * 64 / segments) for i in range(segments + 1)]
    masks = [(1 << b) - (1 << a) for a, b in zip(cuts, cuts[1:])]
    budget = [length * max_bits // segments for length in range(segments + 1)]
    fits = [
        set(changed)
        for n in range(budget[chain] + 1)
        for changed in combinations(range(chain), n)
        if all(sum(c < length for c in changed) <= budget[length] for length in range(1, chain + 1))
    ]
    widest = [c for c in fits if not any(c < other for other in fits)]
    keys = []
    for start in range(segments):
        ring = [masks[(start + i) % segments] for i in range(segments)]
        chains = [(_signed(sum(ring[:n])), budget[n]) for n in range(1, segments + 1)]
        keys += [(_signed(sum(ring[i] for i in range(chain) if i not in c)), chains) for c in widest]
    return keys


def fingerprint_links(
    fingerprints: DataFrame,
    max_bits: int = 4,
    segments: int = SEGMENTS,
    chain: int = CHAIN,
    together: int = TOGETHER,
) -> DataFrame:
    """Links (a, b) that connect all fingerprints differing in at most ``max_bits`` bits.

    ``fingerprints`` has distinct values in ``fingerprint`` and the number of
    documents with each in ``copies``.  The neighbours of the most copied
    fingerprint of a bucket are linked to it and never compared with each
    other, so a large group of edited copies costs a star and not all its
    pairs.  The others are compared with the whole bucket, in cells of at
    most about ``together`` by ``together`` fingerprints.  Every fingerprint
    has a row per join key, many times its size in storage, so these joins
    are never broadcast.
    """
    keys = chain_keys(max_bits, segments, chain)
    parts = F.array(*[F.col("fingerprint").bitwiseAND(F.lit(mask)) for mask, _ in keys])
    keyed = fingerprints.select("fingerprint", "copies", F.posexplode(parts).alias("key", "part"))
    buckets = (
        keyed.groupBy("key", "part")
        .agg(F.count("*").alias("size"), F.max(F.struct("copies", "fingerprint"))["fingerprint"].alias("hub"))
        .where("size > 1")
    )
    to_hub = F.bit_count(F.col("fingerprint").bitwiseXOR(F.col("hub")))
    side = F.ceil(F.col("size") / together)
    shared = stored(
        keyed.drop("copies")
        .join(buckets.hint("merge"), ["key", "part"])
        .select(
            "key",
            "part",
            "fingerprint",
            "hub",
            (to_hub <= max_bits).alias("near"),
            side.alias("side"),
            F.pmod(F.xxhash64("fingerprint"), side).alias("block"),
        ),
        "buckets",
    )
    stars = shared.where("near and fingerprint != hub").select(
        F.col("fingerprint").alias("a"), F.col("hub").alias("b")
    )
    every_block = F.explode(F.sequence(F.lit(0).cast("bigint"), F.col("side") - 1))
    a = shared.where("not near").select(
        "key", "part", "fingerprint", F.col("block").alias("row"), every_block.alias("column")
    )
    b = shared.select(
        "key", "part", "fingerprint", "near", F.col("block").alias("column"), every_block.alias("row")
    )
    a, b = a.alias("a"), b.alias("b")
    differ = F.col("a.fingerprint").bitwiseXOR(F.col("b.fingerprint"))
    masks = F.array(*[F.array(*[F.lit(m) for m, _ in chains]) for _, chains in keys])
    within = F.lit(True)
    for i, (_, budget) in reversed(list(enumerate(keys[0][1]))):
        within = within & (F.bit_count(differ.bitwiseAND(masks[F.col("a.key")][i])) <= budget)
    same_cell = [F.col(f"a.{c}") == F.col(f"b.{c}") for c in ("key", "part", "row", "column")]
    once = F.col("b.near") | (F.col("a.fingerprint") < F.col("b.fingerprint"))
    pairs = a.join(b.hint("merge"), [*same_cell, once, within]).select(
        F.col("a.fingerprint").alias("a"), F.col("b.fingerprint").alias("b")
    )
    return stars.unionByName(pairs)


def near_duplicate_groups(
    docs: DataFrame, shingle_words: int = 4, max_bits: int = 4
) -> DataFrame:
    """Fingerprint and group of every document: doc_id, fingerprint, component_id.

    ``component_id`` is the smallest doc_id that can be reached over links.
    Texts without words, null ones too, have fingerprint zero and are linked
    like any other.  Repeated rows and doc_ids give a row each; a null doc_id
    is never the smallest, and a group with no other id has a null one.  An
    empty table gives an empty result; other columns are ignored.
    """
    rows = stored(
        docs.select("doc_id", simhash(F.col("text"), shingle_words).alias("fingerprint")), "fingerprints"
    )
    return rows.join(fingerprint_groups(rows, max_bits), "fingerprint").select(
        "doc_id", F.lower(F.lpad(F.hex("fingerprint"), 16, "0")).alias("fingerprint"), "component_id"
    )


def fingerprint_groups(rows: DataFrame, max_bits: int) -> DataFrame:
    """fingerprint, component_id and root (the group's smallest fingerprint) of each fingerprint."""
    distinct = stored(
        rows.groupBy("fingerprint").agg(F.count("*").alias("copies"), F.min("doc_id").alias("first")),
        "fingerprints",
    )
    roots = connected_components(fingerprint_links(distinct, max_bits))
    rooted = distinct.join(roots.withColumnRenamed("node", "fingerprint"), "fingerprint", "left").select(
        "fingerprint", F.coalesce("root", "fingerprint").alias("root"), "first"
    )
    lowest = rooted.groupBy("root").agg(F.min("first").alias("component_id"))
    return rooted.join(lowest, "root").select("fingerprint", "component_id", "root")


def drop_near_duplicates(docs: DataFrame, shingle_words: int = 4, max_bits: int = 4) -> DataFrame:
    """Keep one document of each group: the one with the smallest doc_id.

    All columns are kept as they are.  Among rows that share that doc_id, or
    where all ids are null, the first row read stays.
    """
    rows = stored(
        docs.select(
            F.struct(*docs.columns).alias("doc"),
            simhash(F.col("text"), shingle_words).alias("fingerprint"),
            F.monotonically_increasing_id().alias("row"),
        ),
        "fingerprints",
    )
    marks = rows.select(F.col("doc.doc_id").alias("doc_id"), "fingerprint", "row")
    # Ids are ranked before groups are known, so a hot group moves one row per fingerprint.
    first = marks.groupBy("fingerprint").agg(
        F.min(F.struct(F.col("doc_id").isNull(), "doc_id", "row")).alias("first")
    )
    keep = (
        first.join(fingerprint_groups(marks, max_bits), "fingerprint")
        .groupBy("root")
        .agg(F.min("first")["row"].alias("row"))
    )
    return rows.join(keep, "row", "left_semi").select("doc.*")
