import random
import re

from accessflow.llm import license_scan as ls

DOCS = "doc_id long, text string, words string, label string"


def words(text):
    lower = "".join(chr(ord(c) + 32) if "A" <= c <= "Z" else c for c in text or "")
    return re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", lower)


def slow_phrases(text):
    found, have = [], words(text)
    for label, phrase in ls.PHRASES:
        want = phrase.split()
        found += [(i, label) for i in range(len(have)) if have[i : i + len(want)] == want]
    places = [i for i, _ in found]
    labels = ",".join(sorted({label for _, label in found}))
    return len(have), len(found), min(places, default=None), max(places, default=None), labels


def test_phrases_match_a_word_by_word_search(spark):
    rng = random.Random(7)
    parts = ["mit", "MIT License", "apache", "license", "general", "public", "General-Public\nLICENSE", "é", "of", "."]
    texts = [None, "", "...", "mit", "mitlicense", "Kelvin mit lİcense", "mit license " * 10_000]
    texts += [" ".join(rng.choices(parts, k=rng.randrange(12))) for _ in range(200)]
    docs = spark.createDataFrame([(i // 2, t, "clash", "clash") for i, t in enumerate(texts)], DOCS)
    columns = ["n_words", "n_base", "first_word", "last_word", "base_labels"]
    rows = ls.scan_licenses(docs.repartition(3)).collect()
    got = [(r.doc_id, *(r[c] for c in columns)) for r in rows]
    assert sorted(got, key=str) == sorted(((i // 2, *slow_phrases(t)) for i, t in enumerate(texts)), key=str)
    assert all(0 <= r.score <= 1 for r in rows)


def test_altered_notices_are_recognised(spark):
    grant = "Permission is hereby granted, free of any charge, to any person obtaining a copy of the software"
    texts = [f"x y z {grant} a b", "This work is licensed under the GNU GPL version 3", "of this and to any a copy", None, "mit license " * 99]
    docs = spark.createDataFrame([(i, t, None, None) for i, t in enumerate(texts)], DOCS)
    got = {r.doc_id: r for r in ls.scan_licenses(docs).collect()}
    assert [got[i].labels for i in range(5)] == ["mit-notice", "gpl-notice", "", "", "mit"]
    assert got[0].score > ls.LEAST_VOTES > got[2].score > got[3].score == 0


def test_empty_table(spark):
    assert ls.scan_licenses(spark.createDataFrame([], DOCS)).collect() == []
