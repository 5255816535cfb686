"""Benchmark passages in training documents, found with suffix arrays over the documents.

Documents are read in shards of about a million words.  Each shard gets an
array of its word suffixes, sorted to the depth of a window; every suffix of
the benchmark is binary-searched in it, and consecutive finds are joined to
the longest verbatim match.  Only suffixes that begin with enough benchmark
words can match one, so the others are left out before sorting.
"""

from __future__ import annotations

from collections.abc import Iterator
from math import ceil

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from accessflow.llm.storage import stored
from accessflow.llm.words import split_words

SHARD_WORDS = 1_000_000
BLOCK_BYTES = 4_000_000
FINDS_AT_ONCE = 1_000_000

FOUND = (
    "struct<n_words: bigint, spans: array<struct<start: bigint, end: bigint>>, "
    "matches: array<struct<item_id: string, item_word: bigint, doc_word: bigint, n_words: bigint>>>"
)
_SPAN = pa.struct([("start", pa.int64()), ("end", pa.int64())])
_MATCH = pa.struct(
    [("item_id", pa.string()), ("item_word", pa.int64()), ("doc_word", pa.int64()), ("n_words", pa.int64())]
)
_FOUND = pa.struct([("n_words", pa.int64()), ("spans", pa.list_(_SPAN)), ("matches", pa.list_(_MATCH))])


def _expanded(first: np.ndarray, count: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Indexes first[i], first[i] + 1, ... (count[i] of them) for each i, and their i."""
    of = np.repeat(np.arange(len(first)), count)
    return np.arange(len(of)) - np.repeat(np.cumsum(count) - count, count) + first[of], of


class Benchmark:
    """Word ids of some benchmark items, one after the other, and their distinct windows."""

    def __init__(self, items: list[tuple[str, bytes]], window: int) -> None:
        self.window = window
        self.ids: dict[bytes, int] = {}
        words = [(name, split_words(text)) for name, text in items]
        words = [(name, w) for name, w in words if w]
        self.names = [name for name, _ in words]
        sizes = np.array([len(w) for _, w in words], np.int64)
        # A zero stands before each item and after the last.
        self.starts = np.cumsum(sizes + 1) - sizes
        self.tokens = np.zeros(int(sizes.sum()) + len(words) + 1 + window, np.int32)
        for at, (_, item) in zip(self.starts, words):
            self.tokens[at : at + len(item)] = [self.ids.setdefault(w, len(self.ids) + 1) for w in item]
        length = np.minimum(sizes, window)
        places, item = _expanded(self.starts, sizes - length + 1)
        length = length[item]
        depth = np.arange(window)
        rows = np.where(depth < length[:, None], self.tokens[places[:, None] + depth], 0)
        _, one, same = np.unique(np.c_[length, rows], axis=0, return_index=True, return_inverse=True)
        order = np.argsort(same.ravel(), kind="stable")
        self.length, rows = length[one], rows[one]
        self.places, self.n_places = places[order], np.bincount(same.ravel(), minlength=len(one))
        self.first_place = np.cumsum(self.n_places) - self.n_places
        self.low = sort_keys(rows)
        self.high = sort_keys(np.where(depth < self.length[:, None], rows, -1))
        self.shortest = int(self.length.min()) if len(one) else 0


def sort_keys(rows: np.ndarray) -> np.ndarray:
    """Rows of word ids as byte strings that sort like the rows; -1 sorts last."""
    return np.ascontiguousarray(rows.astype(">u4")).view(f"S{4 * rows.shape[1]}").ravel()


def search_shard(benchmark: Benchmark, docs: list[list[bytes]]) -> list[dict]:
    """Benchmark spans and each item's longest match for every document of a shard."""
    found: list[dict] = [{"n_words": len(d), "spans": [], "matches": []} for d in docs]
    if not benchmark.names:
        return found
    sizes = np.array([len(d) for d in docs], np.int64)
    starts = np.cumsum(sizes + 1) - sizes
    # Zeros stand for unknown words, and between documents.
    tokens = np.zeros(int(sizes.sum()) + len(docs) + 1 + benchmark.window, np.int32)
    known = benchmark.ids.get
    for at, words in zip(starts, docs):
        tokens[at : at + len(words)] = [known(w, 0) for w in words]

    gaps = np.cumsum(tokens == 0)
    suffixes = np.flatnonzero(gaps[benchmark.shortest :] == gaps[: -benchmark.shortest]) + 1
    suffixes = suffixes[suffixes + benchmark.window <= len(tokens)]
    keys = sort_keys(tokens[suffixes[:, None] + np.arange(benchmark.window)])
    order = np.argsort(keys, kind="stable")
    suffixes, keys = suffixes[order], keys[order]

    low = np.searchsorted(keys, benchmark.low, "left")
    count = np.searchsorted(keys, benchmark.high, "right") - low
    places, window = _expanded(low, count)
    if not len(places):
        return found
    at = suffixes[places]
    edges = np.bincount(at, minlength=len(tokens) + 1) - np.bincount(
        at + benchmark.length[window], minlength=len(tokens) + 1
    )
    steps = np.flatnonzero(np.diff(np.cumsum(edges) > 0, prepend=False))
    for start, end in steps.reshape(-1, 2).tolist():
        doc = int(np.searchsorted(starts, start, "right")) - 1
        found[doc]["spans"].append({"start": start - int(starts[doc]), "end": end - int(starts[doc])})
    for doc, item, start, in_item, length in longest_matches(benchmark, tokens, starts, at, window):
        found[doc]["matches"].append(
            {
                "item_id": benchmark.names[item],
                "item_word": in_item - int(benchmark.starts[item]),
                "doc_word": start - int(starts[doc]),
                "n_words": length,
            }
        )
    return found


def longest_matches(
    benchmark: Benchmark, tokens: np.ndarray, starts: np.ndarray, at: np.ndarray, window: np.ndarray
) -> list[list[int]]:
    """[document, item, place in the shard, place in the benchmark, words], one per document and item.

    A match begins where the words before differ and ends where those after
    do.  Sorted by diagonal and place, begins and ends come in pairs.
    """
    begins, ends = [], []
    finds = np.cumsum(benchmark.n_places[window])
    cuts = np.searchsorted(finds, np.arange(FINDS_AT_ONCE, finds[-1] + FINDS_AT_ONCE, FINDS_AT_ONCE))
    for a, b in zip([0, *(cuts + 1)], cuts + 1):
        place, of = _expanded(benchmark.first_place[window[a:b]], benchmark.n_places[window[a:b]])
        in_item, in_doc = benchmark.places[place], at[a:b][of]
        length = benchmark.length[window[a:b]][of]
        for side, before_or_after, into in ((-1, -1, begins), (0, length, ends)):
            x, y = tokens[in_doc + before_or_after], benchmark.tokens[in_item + before_or_after]
            edge = (x != y) | (x == 0)
            shift = length[edge] if side == 0 else 0
            into.append(np.c_[(in_doc - in_item)[edge], in_doc[edge] + shift])
    begin, end = (np.concatenate(x) for x in (begins, ends))
    begin, end = (x[np.lexsort(x.T[::-1])] for x in (begin, end))
    place, words = begin[:, 1], end[:, 1] - begin[:, 1]
    in_item = place - begin[:, 0]
    doc = np.searchsorted(starts, place, "right") - 1
    item = np.searchsorted(benchmark.starts, in_item, "right") - 1
    best = np.lexsort((in_item, place, -words, item, doc))
    first = np.r_[True, (np.diff(doc[best]) != 0) | (np.diff(item[best]) != 0)]
    return np.c_[doc, item, place, in_item, words][best[first]].tolist()


def benchmark_passages(text: Column, benchmark: Benchmark) -> Column:
    """What ``search_shard`` finds in each text, as a struct column."""

    @F.arrow_udf(FOUND)
    def search(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for texts in batches:
            rows, shard, size = [], [], 0
            for value in texts:
                shard.append(split_words(value.as_py()))
                size += len(shard[-1])
                if size >= SHARD_WORDS:
                    rows += search_shard(benchmark, shard)
                    shard, size = [], 0
            yield pa.array(rows + search_shard(benchmark, shard), _FOUND)

    return search.asNondeterministic()(text.cast("binary"))


def benchmark_blocks(items: DataFrame, window: int) -> Iterator[Benchmark]:
    """The benchmark in blocks of about BLOCK_BYTES, so that any size can be sent to the executors."""
    items = items.select(F.coalesce(F.col("item_id").cast("string"), F.lit("")), F.col("text").cast("binary"))
    items = items.toDF("name", "text").where("length(text) > 0").distinct()
    size = items.agg(F.sum(F.length("text"))).first()[0] or 0
    n = max(1, ceil(size / BLOCK_BYTES))
    for k in range(n):
        block = items.where(F.pmod(F.xxhash64("name", "text"), F.lit(n)) == k)
        yield Benchmark(sorted((r.name, bytes(r.text)) for r in block.toLocalIterator()), window)


def find_benchmark(docs: DataFrame, items: DataFrame, window: int = 10) -> DataFrame:
    """Add to each document what it has in common with the benchmark items.

    A window is ``window`` consecutive words of an item, or a whole shorter
    item.  Columns added (replacing any of that name): n_words; spans, the
    merged word ranges inside any window; matches, each item's longest
    verbatim match (item_id, place in the item, place in the document,
    words; the first of equal ones).  Null and empty texts have no words and
    no matches, on either side.  Repeated items count once, items without an
    id are called "".  Empty tables are allowed.  Every further block of a
    large benchmark costs one pass over the documents.
    """
    for block, benchmark in enumerate(benchmark_blocks(items, window)):
        if block:
            docs = stored(docs, "decontamination")
        new = F.col("found_in_block")
        lists = {c: F.concat(c, new[c]) if block else new[c] for c in ("spans", "matches")}
        docs = (
            docs.withColumn("found_in_block", benchmark_passages(F.col("text"), benchmark))
            .withColumns({"n_words": new["n_words"]} | lists)
            .drop("found_in_block")
        )
    return docs


def words_in_spans(spans: Column) -> Column:
    """Number of words in at least one of the spans."""
    return F.aggregate(
        F.array_sort(spans),
        F.struct(F.lit(0).cast("bigint").alias("n"), F.lit(0).cast("bigint").alias("end")),
        lambda done, s: F.struct(
            (done.n + F.greatest(F.lit(0), s.end - F.greatest(done.end, s.start))).alias("n"),
            F.greatest(done.end, s.end).alias("end"),
        ),
        lambda done: done.n,
    )


def remove_contaminated(docs: DataFrame, items: DataFrame, window: int = 10) -> DataFrame:
    """Keep the documents in which no window of any item occurs, with their columns."""
    row = docs.select(F.struct(*docs.columns).alias("doc"), "text")
    return find_benchmark(row, items, window).where(F.size("spans") == 0).select("doc.*")
