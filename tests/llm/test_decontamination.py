import random
import re

import pytest
from pyspark.sql import functions as F

from accessflow.llm import decontamination as dc

DOCS = "doc_id long, text string, spans string"
ITEMS = "item_id long, text string, lang string"


def words(text):
    lower = "".join(chr(ord(c) + 32) if "A" <= c <= "Z" else c for c in text or "")
    return re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", lower)


def slow_search(text, items, window):
    """Words inside any occurrence of a window, and each item's longest match length."""
    doc, hit, longest = words(text), set(), {}
    for name, item_text in items:
        item = words(item_text)
        w = min(window, len(item))
        for i in range(len(item) - w + 1 if item else 0):
            for p in range(len(doc) - w + 1):
                if doc[p : p + w] == item[i : i + w]:
                    n = w
                    while p + n < len(doc) and i + n < len(item) and doc[p + n] == item[i + n]:
                        n += 1
                    hit.update(range(p, p + n))
                    longest[name] = max(n, longest.get(name, 0))
    return len(doc), len(hit), longest


def made_up_tables(seed):
    rng = random.Random(seed)
    vocab = ["the", "of", "Café", "a", "B2", "x", "ÉTÉ", "year"]
    text = lambda n: " ".join(rng.choice(vocab) + rng.choice(["", ",", ".\n"]) for _ in range(n))
    items = [(i, text(rng.choice([1, 2, 5, 6, 12, 30]))) for i in range(12)] + [(90, None), (91, " .,"), (3, text(9))]
    docs = []
    for _ in range(60):
        cut = words(rng.choice(items)[1])
        at = rng.randrange(len(cut) + 1)
        docs.append(text(rng.randrange(30)) + " " + " ".join(cut[at:]) + "; unknown " + text(rng.randrange(20)))
    return [*docs, None, "", "!?"], items


@pytest.mark.parametrize("block_bytes,finds", [(4_000_000, 1_000_000), (150, 7)])
def test_finds_what_a_nested_loop_finds(spark, monkeypatch, block_bytes, finds):
    monkeypatch.setattr(dc, "BLOCK_BYTES", block_bytes)
    texts, items = made_up_tables(4)
    docs = spark.createDataFrame([(i, t, "clash") for i, t in enumerate(texts)], DOCS)
    found = dc.find_benchmark(docs, spark.createDataFrame([(*i, "en") for i in items], ITEMS), 6)
    rows = found.withColumn("n_hit", dc.words_in_spans(F.col("spans"))).collect()
    assert len(rows) == len(texts)
    for row in rows:
        longest = {}
        for m in row.matches:
            longest[m.item_id] = max(m.n_words, longest.get(m.item_id, 0))
        expected = slow_search(texts[row.doc_id], [(str(i), t) for i, t in items], 6)
        assert (row.n_words, row.n_hit, longest) == expected


def test_small_shards_and_portions_change_nothing(monkeypatch):
    texts, items = made_up_tables(9)
    benchmark = dc.Benchmark([(str(i), (t or "").encode()) for i, t in items], 6)
    docs = [dc.split_words((t or "").encode()) for t in texts]
    whole = dc.search_shard(benchmark, docs)
    monkeypatch.setattr(dc, "FINDS_AT_ONCE", 3)
    assert whole == [dc.search_shard(benchmark, [d])[0] for d in docs]


def test_removal_keeps_clean_rows_as_they_are(spark):
    passage = "one two three four five six seven eight nine ten eleven"
    docs = spark.createDataFrame(
        [(1, f"Before. {passage.upper()} after", "a"), (2, passage[4:], "b"), (2, "one two three", "c"), (None, None, None)],
        DOCS,
    )
    items = spark.createDataFrame([(1, passage, None), (1, passage, None)], ITEMS)
    kept = dc.remove_contaminated(docs, items)
    assert kept.columns == docs.columns
    assert {tuple(r) for r in kept.collect()} == {(2, "one two three", "c"), (None, None, None)}
    assert dc.remove_contaminated(docs, items.limit(0)).count() == 4
    assert dc.find_benchmark(docs.limit(0), items).collect() == []
