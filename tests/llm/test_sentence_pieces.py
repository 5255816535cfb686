import os
import random

import pytest
import sentencepiece
from pyspark.sql import functions as F
from sentencepiece import sentencepiece_model_pb2

from accessflow.llm import sentence_pieces as sp

TEXTS = ["", " ", "  two  spaces ", "x▁y", "Ünï ﬁ ㍿\n\n\t日本", "<s> a </s>", "á é", "ＫＡＤＯ  ab"]


@pytest.fixture
def model_path():
    return os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")


@pytest.mark.parametrize("rule", ["nmt_nfkc", "nfkc_cf", "identity"])
def test_rewriting_and_sources_equal_the_library_s(rule, model_path):
    normalizer = sentencepiece.SentencePieceNormalizer(rule_name=rule)
    spec = sentencepiece_model_pb2.ModelProto.FromString(normalizer.serialized_model_proto()).normalizer_spec
    model = sp.PieceModel(model_path)
    model.rules = sp.read_character_map(spec.precompiled_charsmap)
    model.longest = max(map(len, model.rules), default=0)
    model.prefix, model.squeeze = spec.add_dummy_prefix, spec.remove_extra_whitespaces
    rng = random.Random(2)
    alphabet = "aB ﬁ㍿é́ 　\t½Ⅷ日ｶﾞ"
    for text in TEXTS + ["".join(rng.choices(alphabet, k=12)) for _ in range(300)]:
        expected, places = normalizer.normalize(text, with_offsets=True)
        written, sources = model.rewrite(text.encode())
        assert written.decode().replace(" ", "▁") == expected
        starts = [len(text[:p].encode()) for p in places]
        got = [int(sources[len(expected[:i].replace("▁", " ").encode())]) for i in range(len(expected) + 1)]
        assert got == starts


def test_ids_spans_and_round_trip(spark, model_path):
    library = sentencepiece.SentencePieceProcessor(model_file=model_path)
    texts = [*TEXTS, None, "long " * 30_000]
    docs = spark.createDataFrame([(i, t, 1) for i, t in enumerate(texts)], "doc_id int, text string, ids int")
    encoded = docs.withColumn("p", sp.encode_pieces(F.col("text"), model_path))
    rows = encoded.withColumn("back", sp.decode_pieces(F.col("p.ids"), model_path)).collect()
    assert len(rows) == len(texts)
    for r in rows:
        text = texts[r.doc_id] or ""
        assert r.p.ids == library.encode(text)
        assert r.back == library.decode(r.p.ids)
        assert r.p.ends == sorted(r.p.ends)
        assert r.p.ends[-1:] == ([len(text.encode())] if text else [])
        raw, spans = text.encode(), list(zip([0, *r.p.ends], r.p.ends))
        for i, (a, b) in zip(r.p.ids[:500], spans):
            piece = library.id_to_piece(i)
            if not library.is_byte(i):
                assert raw[a:b].decode().replace(" ", "▁").lstrip("▁") == piece.lstrip("▁")


def test_empty_table(spark, model_path):
    docs = spark.createDataFrame([], "text string")
    assert docs.select(sp.encode_pieces(F.col("text"), model_path)).collect() == []
