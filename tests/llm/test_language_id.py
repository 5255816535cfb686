import random

import numpy as np
from pyspark.sql import functions as F

from accessflow.llm import language_id as li

DOCS = "doc_id long, text string, lang string, score string"
# Made-up languages, each with its own syllables.
SYLLABLES = {"aa": "ka lo mi nu", "bb": "the ing er st", "cc": "été ou è que", "dd": "sch ung ß ver", "ee": "да не по ко"}


def made_up_text(rng, lang, n):
    return " ".join("".join(rng.choices(SYLLABLES[lang].split(), k=rng.randrange(1, 4))) for _ in range(n)).capitalize()


def test_held_out_texts_get_their_language(spark):
    rng = random.Random(2)
    langs = list(SYLLABLES)
    rows = [(i, made_up_text(rng, langs[i % 5], rng.randrange(3, 80)), langs[i % 5], "x") for i in range(600)]
    odd = [(None, None, None, None), (1, "", "aa", None), (1, "12 %% ½", "aa", None), (2, "ka " * 50_000, None, None)]
    docs = spark.createDataFrame(rows + odd, DOCS)
    model = li.fit_language_model(docs.where("doc_id < 300"), bound=50)
    assert model.languages == langs
    got = docs.select("doc_id", "text", "lang", li.language(F.col("text"), model).alias("p")).collect()
    assert len(got) == len(rows) + len(odd)
    held_out = [r for r in got if r.doc_id and r.doc_id >= 300]
    assert np.mean([r.p.lang == r.lang for r in held_out]) > 0.97
    unknown = {r.text for r in got if r.p.lang == "und"}
    assert unknown == {None, "", "12 %% ½"}
    mixed = spark.createDataFrame([(f"{rows[0][1]} {rows[0][1]}",), ("ka the",)], "text string")
    assert all(0 <= r.p.score <= 1 for r in mixed.select(li.language(F.col("text"), model).alias("p")).collect())


def test_codewords_differ_in_many_bits():
    for n in (2, 4, 30):
        codes = li.codewords(n)
        distance = (codes.shape[1] - codes @ codes.T) / 2
        assert distance[~np.eye(n, dtype=bool)].min() >= 5
        assert (np.abs(codes.sum(axis=0)) < n).all()


def test_every_language_is_learned(spark):
    rng = random.Random(6)
    letters = "abcdefghijklmnopqrstuvwxyz"
    langs = [f"l{i:04}" for i in range(1_050)]
    # Made-up languages of three syllables each.
    words = {lang: ["".join(rng.choices(letters, k=3)) for _ in range(3)] for lang in langs}
    rows = [(i, " ".join(rng.choices(words[lang], k=40)), lang, "") for i, lang in enumerate(langs * 4)]
    docs = spark.createDataFrame(rows, DOCS)
    model = li.fit_language_model(docs.where(f"doc_id < {3 * len(langs)}"))
    assert model.languages == langs
    held_out = docs.where(f"doc_id >= {3 * len(langs)}")
    right = held_out.where(li.language(F.col("text"), model)["lang"] == F.col("lang")).count()
    assert right > 0.9 * len(langs)


def test_summed_losses_match_the_codewords():
    rng = np.random.default_rng(1)
    codes = li.codewords(5)
    model = li.LanguageModel(list("abcde"), codes, rng.normal(size=(li.FEATURES + 1, codes.shape[1])), rng.random(codes.shape[1]))
    x = rng.random((3, li.FEATURES))
    margins = np.clip(np.c_[x, np.ones(3)] @ model.weights, -2, 2)
    odds = np.exp(-np.array([[np.exp(-m * code) @ model.trust for code in codes] for m in margins]))
    assert np.allclose(model.probabilities(x), odds / odds.sum(axis=1, keepdims=True))


def test_nothing_to_learn_from(spark):
    docs = spark.createDataFrame([(1, "text", None, None)], DOCS)
    model = li.fit_language_model(docs)
    assert docs.select(li.language(F.col("text"), model)["lang"]).first()[0] == "und"
    assert docs.limit(0).select(li.language(F.col("text"), model)).collect() == []
