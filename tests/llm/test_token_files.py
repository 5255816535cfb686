import os
import random

import numpy as np
import pytest
from tokenizers import Tokenizer

from accessflow.llm import token_files as tf

DOCS = "doc_id long, text string, file string"


@pytest.fixture
def tokenizer_path():
    return os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")


@pytest.mark.parametrize("name", ["word_bpe_49k.json", "byte_bpe_50k.json"])
def test_remembered_words_give_the_library_s_ids(name):
    path = os.path.join(os.environ["TOKENIZER_DIR"], name)
    ours, library = tf.WordTokenizer(path), Tokenizer.from_file(path)
    assert ours.by_word == name.startswith("word")
    rng = random.Random(3)
    alphabet = ["a", "'S", " ", "É", "é", "é", "<|endoftext|>", "\n", " ", "\x1c", "7", "!?", "日本", "İ", "Σ"]
    for text in ["", " ", "Don't  STOP", *("".join(rng.choices(alphabet, k=15)) for _ in range(500))]:
        got = np.frombuffer(ours.encode(text.encode()), ours.dtype).tolist()
        assert got == library.encode(text, add_special_tokens=False).ids


def test_perfect_hash_numbers_every_key_once():
    rng = np.random.default_rng(1)
    doc_id, copy = rng.integers(-(2**60), 2**60, 5000), rng.integers(-3, 3, 5000)
    perfect = tf.PerfectHash.build(doc_id, copy)
    assert sorted(perfect.find(doc_id, copy)) == list(range(5000))
    assert tf.PerfectHash.build(doc_id[:0], copy[:0]).find(doc_id[:2], copy[:2]).tolist() == [-1, -1]


@pytest.mark.parametrize("file_bytes", [128 << 20, 40])
def test_every_document_reads_back(spark, tmp_path, monkeypatch, tokenizer_path, file_bytes):
    monkeypatch.setattr(tf, "KEYS_PER_PART", 30)
    rng = random.Random(6)
    rows = [(i, " ".join(rng.choices(["one", "Two", "été,", "3"], k=rng.randrange(9))), "x") for i in range(100)]
    rows += [(None, "no id", "x"), (None, None, "y"), (-5, "", "x"), (7, "again", None)]
    rows += [(50, "same text", "x")] * 25 + [(51, "long text " * 20_000, "x")]
    docs = spark.createDataFrame(rows, DOCS).repartition(4)
    folder = str(tmp_path / "tokens")
    keys = tf.write_token_files(docs, folder, tokenizer_path, 1, file_bytes)
    back = tf.read_documents(tf.find_documents(keys, folder), folder).collect()
    library = Tokenizer.from_file(tokenizer_path)
    encode = lambda t: [*library.encode(t or "", add_special_tokens=False).ids, 1]
    got = [(r.doc_id, np.frombuffer(r.ids, "<u4").tolist()) for r in back]
    assert sorted(got, key=str) == sorted(((i, encode(t)) for i, t, _ in rows), key=str)
    assert len({(r.doc_id, r.copy) for r in back}) == len(rows)
    back.sort(key=lambda r: r.start)
    assert [r.start for r in back] == np.r_[0, np.cumsum([r.n_tokens for r in back])][:-1].tolist()
    ids = [r.doc_id for r in back]
    assert ids == sorted(ids, key=lambda i: (i is not None, i or 0))
    unknown = spark.createDataFrame([(10**9 + i, 0) for i in range(50)] + [(50, 99)], "doc_id long, copy long")
    assert tf.find_documents(unknown, folder).collect() == []


def test_empty_table(spark, tmp_path, tokenizer_path):
    folder = str(tmp_path / "tokens")
    keys = tf.write_token_files(spark.createDataFrame([], DOCS), folder, tokenizer_path, end_id=1)
    assert tf.read_documents(tf.find_documents(keys, folder), folder).collect() == []
