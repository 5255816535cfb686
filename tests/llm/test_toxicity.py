import random

import numpy as np
from pyspark.sql import functions as F

from accessflow.llm import toxicity as tx

DOCS = "doc_id long, text string, score string"


def slow_best_segment(places, scores, gap):
    values = np.full(places[-1] + 1, -gap)
    values[places] = scores
    return max(values[a:b].sum() for a in range(len(values)) for b in range(a + 1, len(values) + 1))


def slow_segments(places, scores, gap):
    """The best segment, then the best of what is left of it and right of it, and so on."""
    if not places:
        return []
    values = np.full(places[-1] + 1, -gap)
    values[places] = scores
    sums = {(a, b): values[a : b + 1].sum() for a in places for b in places if a <= b}
    (a, b), best = max(sums.items(), key=lambda x: (round(x[1], 9), x[0][0] - x[0][1]))
    left = [i for i, p in enumerate(places) if p < a]
    right = [i for i, p in enumerate(places) if p > b]
    part = lambda at: slow_segments([places[i] for i in at], [scores[i] for i in at], gap)
    return part(left) + [(best, a, b)] + part(right)


def test_linear_scan_finds_all_maximal_segments():
    rng = random.Random(8)
    for _ in range(300):
        places = sorted(rng.sample(range(40), rng.randrange(1, 10)))
        scores = [rng.uniform(0.1, 3) for _ in places]
        got = tx.segments(places, scores, 0.4)
        expected = slow_segments(places, scores, 0.4)
        assert [g[1:] for g in got] == [e[1:] for e in expected]
        assert np.allclose([g[0] for g in got], [e[0] for e in expected])
        assert np.isclose(max(g[0] for g in got), slow_best_segment(places, scores, 0.4))


def made_up_text(rng, toxic):
    # "grubnik" and inflected "zolt..." are invented stand-ins for insults.
    words = [rng.choice("ae io no ur st an el ri".split()) * rng.randrange(1, 4) for _ in range(rng.randrange(40, 200))]
    for _ in range(3 * toxic):
        words.insert(rng.randrange(len(words)), rng.choice(["Grubnik", "zolt" + rng.choice("aeiou") * 2]))
    return " ".join(words)


def test_held_out_toxic_documents_are_found(spark):
    rng = random.Random(4)
    rows = [(i, made_up_text(rng, i % 4 == 0), "clash") for i in range(400)]
    odd = [(1000, None, None), (1001, "", None), (1002, "ae " * 50_000, None), (None, "io", None)]
    docs = spark.createDataFrame(rows + odd, DOCS).repartition(3)
    labels = spark.createDataFrame(
        [(i, int(i % 4 == 0)) for i in range(300)] + [(None, 1), (7, None), (1000, 0)], "doc_id long, toxic int"
    )
    model = tx.fit_toxicity(docs, labels)
    scored = docs.select("doc_id", "text", tx.toxicity(F.col("text"), model).alias("t")).collect()
    assert len(scored) == len(rows) + len(odd)
    for r in scored:
        if r.doc_id is None or r.doc_id >= 300:
            assert (r.t.score > 0.5) == (r.doc_id is not None and r.doc_id < 400 and r.doc_id % 4 == 0)
        for p in r.t.passages:
            told = tx.words_of(r.text)[p.first_word]
            assert told.startswith(("grubnik", "zolt"))


def test_nothing_to_learn_from(spark):
    docs = spark.createDataFrame([(1, "some text", None)], DOCS)
    labels = spark.createDataFrame([(1, 0)], "doc_id long, toxic int")
    for known in (labels, labels.limit(0)):
        model = tx.fit_toxicity(docs, known)
        assert docs.select(tx.toxicity(F.col("text"), model)["score"]).first()[0] < 0.5
    assert docs.limit(0).select(tx.toxicity(F.col("text"), model)).collect() == []
