import random

import numpy as np
import pytest

from accessflow.llm import quality_classifier as qc
from accessflow.llm.quality_classifier import F

DOCS = "doc_id long, text string, score string"


def made_up_text(rng, good):
    words = ["".join(rng.choice("aeinorst") for _ in range(rng.randrange(2, 9))) for _ in range(rng.randrange(30, 90))]
    return " ".join(words) + "." if good else " | ".join(w.upper() + "!!" for w in words)


def test_flat_arrays_walk_like_nested_ifs():
    rng = np.random.default_rng(2)
    values = rng.integers(0, 6, (300, 4)).astype(float)
    labels = ((values[:, 1] > 2) ^ (values[:, 3] > 3)).astype(float)
    model = qc.grow_trees(values, labels, trees=12, depth=3)

    def walk(row):
        total = model.base
        for feature, limit, leaf in zip(model.feature, model.limit, model.leaf):
            node = 0
            while node < len(feature):
                node = 2 * node + (2 if row[feature[node]] > limit[node] else 1)
            total += leaf[node - len(feature)]
        return 1 / (1 + np.exp(-total))

    got = model.predict(values)
    assert np.allclose(got, [walk(r) for r in values])
    assert ((got > 0.5) == labels).mean() > 0.95
    assert model.predict(values[:0]).shape == (0,)


def test_held_out_documents_are_told_apart(spark):
    rng = random.Random(1)
    rows = [(i, made_up_text(rng, i % 3 > 0), "clash") for i in range(400)]
    odd = [(1000, None, None), (1001, "", None), (1002, "x" * 200_000, None), (None, "text", None), (5, "again", None)]
    docs = spark.createDataFrame(rows + odd, DOCS).repartition(3)
    labels = spark.createDataFrame(
        [(i, int(i % 3 > 0)) for i in range(300)] + [(None, 1), (7, None), (1000, 0)], "doc_id long, quality int"
    )
    model = qc.fit_quality(docs, labels)
    scored = docs.select("doc_id", qc.quality(F.col("text"), model).alias("score")).collect()
    assert len(scored) == len(rows) + len(odd)
    assert all(0 <= r.score <= 1 for r in scored)
    right = [(r.score > 0.5) == (r.doc_id % 3 > 0) for r in scored if r.doc_id and 300 <= r.doc_id < 400]
    assert np.mean(right) > 0.97


@pytest.mark.parametrize("label,expected", [(1, 4 / 5), (0, 1 / 5)])
def test_one_label_gives_its_share(spark, label, expected):
    docs = spark.createDataFrame([(i, f"text {i}", None) for i in range(3)], DOCS)
    labels = spark.createDataFrame([(i, label) for i in range(3)], "doc_id long, quality int")
    model = qc.fit_quality(docs, labels)
    assert model.predict(np.zeros((1, 18)))[0] == pytest.approx(expected)
    assert qc.fit_quality(docs, labels.limit(0)).predict(np.zeros((1, 18)))[0] == pytest.approx(0.5)
    assert docs.limit(0).select(qc.quality(F.col("text"), model)).collect() == []
