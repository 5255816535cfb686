"""Folds, thresholds and digests of the corpus jobs, against plain Python over the same rows."""

from hashlib import sha256
from zlib import crc32

import numpy as np
import pytest
import sentencepiece
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from accessflow.llm import jobs, toxicity
from accessflow.sources.tables import read_table, table_path

# Made up: texts that are missing, empty, wordless, repeated or full of rare characters.
ODD = [
    (900_001, None),
    (900_002, ""),
    (900_003, " \n\t "),
    (900_004, "12 34 ... 56"),
    (900_005, "x▁y  Ünï ﬁ ㍿\n\n\t日本 \U0001f600 <s> a </s>"),
    (900_006, "the same row twice"),
    (900_006, "the same row twice"),
]


@pytest.fixture(scope="module")
def tables(spark, sf0001, tmp_path_factory):
    """The smallest tables, with odd documents and a column that clashes with the results'."""
    folder = str(tmp_path_factory.mktemp("tables"))
    docs = read_table(spark, sf0001, "documents")
    odd = spark.createDataFrame(ODD, "doc_id bigint, text string")
    docs = docs.unionByName(odd, allowMissingColumns=True).withColumn("score", F.lit("clash"))
    docs.write.parquet(table_path(folder, "documents"))
    read_table(spark, sf0001, "labels").write.parquet(table_path(folder, "labels"))
    return folder


@pytest.fixture(scope="module")
def rows(spark, tables):
    return sorted((r.doc_id, r.text or "") for r in read_table(spark, tables, "documents").collect())


def by_id(df):
    return sorted(df.collect(), key=lambda r: r.doc_id)


def digest(values):
    return sha256(",".join(map(str, values)).encode()).hexdigest()


def remainder(doc_id, folds):
    return crc32(str(doc_id).encode()) % folds


def test_piece_ids_and_places_equal_the_library_s(spark, tables, rows):
    library = sentencepiece.SentencePieceProcessor(model_file=jobs.tokenizer_file("piece_bpe_32k.model"))
    got = by_id(jobs.piece_encoding(spark, tables))
    assert [r.doc_id for r in got] == [i for i, _ in rows]
    for r, (_, text) in zip(got, rows):
        ids = library.encode(text)
        ends = [p.end for p in library.encode(text, return_type="proto").pieces]
        assert (r.n_tokens, r.ids_sha256) == (len(ids), digest(ids))
        assert r.decoded_sha256 == sha256(library.decode(ids).encode()).hexdigest()
        assert (r.n_bytes, r.ends_sha256) == (len(text.encode()), digest(ends))


def test_token_files_hold_the_library_s_ids_in_order(spark, tables, rows):
    library = Tokenizer.from_file(jobs.tokenizer_file("word_bpe_49k.json"))
    start, expected = 0, []
    for doc_id, text in rows:
        ids = [*library.encode(text, add_special_tokens=False).ids, 1]
        expected.append((doc_id, start, len(ids), crc32(np.array(ids, "<u4").tobytes())))
        start += len(ids)
    found = jobs.document_token_files(spark, tables).collect()
    assert sorted(tuple(r)[:4] for r in found) == expected


@pytest.mark.parametrize(
    "job, limit", [(jobs.document_quality, jobs.GOOD_QUALITY), (jobs.document_toxicity, jobs.TOXIC)]
)
def test_folds_and_thresholds_of_scores(spark, tables, rows, job, limit):
    got = by_id(job(spark, tables))
    assert [r.doc_id for r in got] == [i for i, _ in rows]
    for r in got:
        assert r.held_out == (remainder(r.doc_id, 5) == 0)
        assert 0 <= r.score <= 1 and r.predicted == int(r.score >= limit)


def test_labels_of_the_held_out_fold_are_not_learned(spark, tables):
    known = jobs.training_labels(spark, tables).collect()
    assert known and all(remainder(r.doc_id, 5) for r in known)


def test_toxic_passages_are_the_significant_segments(spark, sf001):
    docs = read_table(spark, sf001, "documents")
    model = toxicity.fit_toxicity(docs, jobs.training_labels(spark, sf001))
    scored = by_id(jobs.document_toxicity(spark, sf001))
    assert sum(bool(r.passages) for r in scored if r.predicted) > 0.9 * sum(r.predicted for r in scored) > 0
    texts = {r.doc_id: r.text for r in docs.collect()}
    for r in scored:
        words = toxicity.words_of(texts[r.doc_id])
        known = [[model.scores[t] for t in toxicity.tokens_of(w) if t in model.scores] for w in words]
        values = np.array([scores[0] if scores else 0.0 for scores in known])
        after = -1
        for p in r.passages:
            assert after < p.first_word <= p.last_word < len(words)
            inside = values[p.first_word : p.last_word + 1]
            assert np.isclose(p.score, inside.sum() - model.gap * (inside == 0).sum())
            assert p.chance <= toxicity.SIGNIFICANT
            after = p.last_word


def test_folds_and_values_of_languages(spark, tables, rows):
    learned = {
        r.lang
        for r in read_table(spark, tables, "documents").where("lang is not null").collect()
        if remainder(r.doc_id, 4) != 2
    }
    got = by_id(jobs.document_languages(spark, tables))
    assert [r.doc_id for r in got] == [i for i, _ in rows]
    for r, (_, text) in zip(got, rows):
        assert r.held_out == (remainder(r.doc_id, 4) == 2)
        assert 0 <= r.score <= 1
        assert r.lang_pred in learned if any(map(str.isalpha, text)) else r.lang_pred == "und"
