"""Document quality by gradient-boosted trees over text statistics.

Executors compute the statistics; the trees are grown on histograms of a
bounded, labelled sample.  All trees are complete and lie in flat arrays, so
numpy walks them for whole batches of documents at once.
"""

from __future__ import annotations

from collections import Counter
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from accessflow.llm.training import labelled_texts

TRAINING_DOCUMENTS = 20_000
TREES = 80
DEPTH = 4
BINS = 64
RATE = 0.15
LEAF_PENALTY = 5.0

# Groups of UTF-8 bytes; their shares of a text are statistics.
BYTE_GROUPS = (
    b"ABCDEFGHIJKLMNOPQRSTUVWXYZ",
    b"abcdefghijklmnopqrstuvwxyz",
    b"0123456789",
    b" \t",
    b"\n\r",
    b".,;:",
    b"!?",
    b"#*$%&|<>",
    b"\"'()[]{}-_/\\@+=~^`",
    bytes(range(0x80, 0x100)),
)
STATISTICS = len(BYTE_GROUPS) + 8
_GROUP_OF = np.full(256, len(BYTE_GROUPS))
for _i, _group in enumerate(BYTE_GROUPS):
    _GROUP_OF[list(_group)] = _i


def statistics(text: bytes | None) -> list[float]:
    """Statistics of one text; all zero without words."""
    text = text or b""
    words = text.split()
    if not words:
        return [0.0] * STATISTICS
    by_byte = np.bincount(np.frombuffer(text, np.uint8), minlength=256)
    groups = np.bincount(_GROUP_OF, by_byte, len(BYTE_GROUPS) + 1)[:-1] / len(text)
    n = len(words)
    counts = Counter(words)
    lines = [line for line in text.split(b"\n") if line.strip()]
    return [
        *groups.tolist(),
        float(np.log(n)),
        sum(map(len, words)) / n,
        len(counts) / n,
        max(counts.values()) / n,
        len(set(zip(words, words[1:]))) / n,
        sum(a == b for a, b in zip(words, words[1:])) / n,
        n / len(lines),
        len(set(lines)) / len(lines),
    ]


@dataclass
class BoostedTrees:
    """Complete trees: inner node i has children 2i + 1 and 2i + 2."""

    base: float
    feature: np.ndarray  # [tree, inner node]
    limit: np.ndarray  # [tree, inner node]; larger values go right
    leaf: np.ndarray  # [tree, leaf]

    def predict(self, values: np.ndarray) -> np.ndarray:
        """Probability of label 1 for each row of ``values``."""
        tree, row = np.arange(len(self.feature)), np.arange(len(values))[:, None]
        node = np.zeros((len(values), len(tree)), np.int64)
        inner = self.feature.shape[1]
        for _ in range(inner.bit_length()):
            right = values[row, self.feature[tree, node]] > self.limit[tree, node]
            node = 2 * node + 1 + right
        total = self.base + self.leaf[tree, node - inner].sum(axis=1)
        return 1 / (1 + np.exp(-np.clip(total, -50, 50)))


def grow_trees(
    values: np.ndarray, labels: np.ndarray, trees: int = TREES, depth: int = DEPTH, bins: int = BINS
) -> BoostedTrees:
    """Boost trees on logistic loss; every level needs one histogram of the sample."""
    n, width = values.shape
    inner, leaves = 2**depth - 1, 2**depth
    rate = (labels.sum() + 1) / (n + 2)
    model = BoostedTrees(
        float(np.log(rate / (1 - rate))), np.zeros((0, inner), int), np.zeros((0, inner)), np.zeros((0, leaves))
    )
    if not 0 < labels.sum() < n:
        return model
    # The last limit is never passed: a node that finds no gain sends all rows left.
    limits = np.quantile(values, np.linspace(0, 1, bins + 1)[1:], axis=0, method="lower")
    limits[-1] = np.inf
    binned = np.stack([np.searchsorted(limits[:, f], values[:, f]) for f in range(width)], axis=1)
    total, grown = np.full(n, model.base), []
    for _ in range(trees):
        p = 1 / (1 + np.exp(-total))
        slope, curve = labels - p, p * (1 - p)
        feature, limit, node = np.zeros(inner, int), np.full(inner, np.inf), np.zeros(n, int)
        for level in range(depth):
            first, count = 2**level - 1, 2**level
            cell = ((node - first)[:, None] * width + np.arange(width)) * bins + binned
            sums = [
                np.bincount(cell.ravel(), np.repeat(w, width), count * width * bins).reshape(count, width, bins)
                for w in (slope, curve)
            ]
            left = [s.cumsum(axis=2) for s in sums]
            right = [s[:, :, -1:] - s for s in left]
            gain = left[0] ** 2 / (left[1] + LEAF_PENALTY) + right[0] ** 2 / (right[1] + LEAF_PENALTY)
            best = gain.reshape(count, -1).argmax(axis=1)
            inside = np.arange(first, first + count)
            feature[inside], cut = best // bins, best % bins
            limit[inside] = limits[cut, feature[inside]]
            node = 2 * node + 1 + (values[np.arange(n), feature[node]] > limit[node])
        at = node - inner
        leaf = RATE * np.bincount(at, slope, leaves) / (np.bincount(at, curve, leaves) + LEAF_PENALTY)
        total = total + leaf[at]
        grown.append((feature, limit, leaf))
    model.feature, model.limit, model.leaf = (np.stack(x) for x in zip(*grown))
    return model


def quality(text: Column, model: BoostedTrees) -> Column:
    """Probability that each text is a good one; null and empty texts are scored like any other."""

    @F.arrow_udf("double")
    def score(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for texts in batches:
            rows = np.array([statistics(t.as_py()) for t in texts], float).reshape(-1, STATISTICS)
            yield pa.array(model.predict(rows), pa.float64())

    return score.asNondeterministic()(text.cast("binary"))


def fit_quality(docs: DataFrame, labels: DataFrame, bound: int = TRAINING_DOCUMENTS) -> BoostedTrees:
    """Learn from at most ``bound`` labelled documents (labels: doc_id, quality).

    Only the numbers of that sample come to the driver.  Without examples of
    both labels every text gets the share of good ones.
    """

    @F.arrow_udf("array<double>")
    def measure(texts: pa.Array) -> pa.Array:
        return pa.array([statistics(t.as_py()) for t in texts], pa.list_(pa.float64()))

    rows = labelled_texts(docs, labels, "quality", bound).select(
        measure(F.col("text").cast("binary")).alias("x"), (F.col("label") > 0).cast("double").alias("y")
    )
    found = rows.collect()
    values = np.array([r.x for r in found], float).reshape(-1, STATISTICS)
    return grow_trees(values, np.array([r.y for r in found], float))
