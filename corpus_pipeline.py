"""From raw documents to token ids: the stages of a training corpus, in order.

``run`` applies them to the table ``documents`` of a folder.  Every stage
reads what the one before it has written, keeps whole rows as they are, and
drops those it decides against; the last gives the ids.

    spark-submit corpus_pipeline.py TABLES_DIR OUTPUT_DIR
"""

from __future__ import annotations

import sys

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from accessflow.llm import decontamination, near_duplicates, quality_classifier, sentence_pieces, toxicity
from accessflow.llm.jobs import GOOD_QUALITY, TOXIC, tokenizer_file, training_labels
from accessflow.llm.storage import stored
from accessflow.sources.tables import read_table


def drop_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that are likely toxic; null and empty texts stay."""
    model = toxicity.fit_toxicity(docs, training_labels(spark, sf_dir))
    return docs.where(toxicity.toxicity(F.col("text"), model)["score"] < TOXIC)


def drop_low_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that are unlikely to be good ones."""
    model = quality_classifier.fit_quality(docs, training_labels(spark, sf_dir))
    return docs.where(quality_classifier.quality(F.col("text"), model) >= GOOD_QUALITY)


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep one document of each group of near-duplicates."""
    return near_duplicates.drop_near_duplicates(docs)


def drop_contaminated(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that hold a passage of a benchmark item."""
    return decontamination.remove_contaminated(docs, read_table(spark, sf_dir, "benchmark"))


def encode(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Token ids of every document, each with the end of its bytes in the text: doc_id, ids, ends."""
    pieces = sentence_pieces.encode_pieces(F.col("text"), tokenizer_file("piece_bpe_32k.model"))
    return docs.select("doc_id", pieces.alias("pieces")).select("doc_id", "pieces.*")


STAGES = [
    ("toxicity", drop_toxic),
    ("quality classifier", drop_low_quality),
    ("near-duplicates", drop_near_duplicates),
    ("benchmark decontamination", drop_contaminated),
    ("piece encoding", encode),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to ``documents``; each result is written to shared storage and read again."""
    docs = read_table(spark, sf_dir, "documents")
    for name, stage in STAGES:
        docs = stored(stage(spark, docs, sf_dir), f"corpus/{name.replace(' ', '_')}")
    return docs


if __name__ == "__main__":
    run(SparkSession.builder.getOrCreate(), sys.argv[1]).write.parquet(sys.argv[2])
