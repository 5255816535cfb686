"""Bounded samples of labelled documents for fitting small models."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from accessflow.llm.storage import stored


def labelled_texts(docs: DataFrame, labels: DataFrame, label: str, bound: int) -> DataFrame:
    """text and label of at most ``bound`` labelled documents, chosen by a hash of doc_id.

    Rows without an id, label or text are left out.  Of repeated labels the
    largest counts, of repeated documents the text that sorts first, so a
    doc_id that many rows share is learned from once.
    """
    chosen = (
        labels.where(F.col("doc_id").isNotNull() & F.col(label).isNotNull())
        .groupBy("doc_id")
        .agg(F.max(label).alias("label"))
        .orderBy(F.xxhash64("doc_id"), "doc_id")
        .limit(bound)
    )
    # The hint is safe: the chosen labels are at most ``bound`` pairs of numbers.
    texts = (
        docs.select("doc_id", "text")
        .where(F.col("text").isNotNull())
        .join(F.broadcast(chosen), "doc_id")
        .groupBy("doc_id")
        .agg(F.min("text").alias("text"), F.first("label").alias("label"))
    )
    return stored(texts.select("text", "label"), "training")
