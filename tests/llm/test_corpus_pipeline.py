import os

import corpus_pipeline
from accessflow.llm import jobs
from accessflow.sources.tables import read_table


def test_stages_keep_whole_rows_and_each_drops_its_own(spark, sf0001):
    docs = read_table(spark, sf0001, "documents")
    for name, stage in corpus_pipeline.STAGES[:-1]:
        kept = stage(spark, docs, sf0001)
        assert kept.schema == docs.schema
        assert kept.exceptAll(docs).count() == 0
        assert 0 < kept.count() <= docs.count(), name
    empty = docs.limit(0)
    assert all(stage(spark, empty, sf0001).collect() == [] for _, stage in corpus_pipeline.STAGES)


def test_run_encodes_what_the_stages_keep(spark, sf0001):
    encoded = corpus_pipeline.run(spark, sf0001).collect()
    ids = [r.doc_id for r in encoded]
    assert len(ids) == len(set(ids)) > 0
    hit = {r.doc_id for r in jobs.benchmark_contamination(spark, sf0001).where("contaminated").collect()}
    assert hit and not hit & set(ids)
    groups = {r.doc_id: r.component_id for r in jobs.near_duplicate_documents(spark, sf0001).collect()}
    assert len({groups[i] for i in ids}) == len(ids)
    texts = {r.doc_id: r.text for r in read_table(spark, sf0001, "documents").collect()}
    assert all(r.ends[-1] == len(texts[r.doc_id].encode()) for r in encoded)
    assert os.path.exists(jobs.tokenizer_file("piece_bpe_32k.model"))
