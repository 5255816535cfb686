"""Corpus jobs over a folder of tables; each returns its whole result."""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from accessflow.llm import (
    decontamination,
    html_extraction,
    language_id,
    license_scan,
    near_duplicates,
    quality_classifier,
    quality_rules,
    sentence_pieces,
    token_files,
    toxicity,
    url_filter,
)
from accessflow.plans.workspace import run_folder
from accessflow.sources.tables import read_table

# A document is kept from this probability of being a good one, and rejected
# from this probability of being toxic.
GOOD_QUALITY = 0.3
TOXIC = 0.5


def near_duplicate_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Fingerprint of every document and the smallest doc_id of its near-duplicate group."""
    return near_duplicates.near_duplicate_groups(read_table(spark, tables_dir, "documents"))


def benchmark_contamination(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Words of every document that lie in benchmark passages, and the items they are from."""
    found = decontamination.find_benchmark(
        read_table(spark, tables_dir, "documents").select("doc_id", "text"),
        read_table(spark, tables_dir, "benchmark"),
    )
    items = F.array_sort(F.array_distinct("matches.item_id"))
    n_hit = decontamination.words_in_spans(F.col("spans"))
    return found.select(
        "doc_id",
        "n_words",
        n_hit.alias("n_hit"),
        F.size(items).cast("bigint").alias("n_items"),
        _text_digest(F.array_join(items, ",")).alias("items_sha256"),
        (F.size("spans") > 0).alias("contaminated"),
    )


def _held_out(folds: int, fold: int) -> Column:
    """Whether a document is in the fold that models are judged on; false without an id."""
    remainder = F.pmod(F.crc32(F.col("doc_id").cast("string").cast("binary")), F.lit(folds))
    return F.coalesce(remainder == fold, F.lit(False))


def training_labels(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Labels of the four fifths of the documents that quality and toxicity are learned from."""
    return read_table(spark, tables_dir, "labels").where(~_held_out(5, 0))


def document_quality(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Quality score of every document, learned from four fifths of the labels."""
    docs = read_table(spark, tables_dir, "documents")
    labels = training_labels(spark, tables_dir)
    score = quality_classifier.quality(F.col("text"), quality_classifier.fit_quality(docs, labels))
    return docs.select("doc_id", _held_out(5, 0).alias("held_out"), score.alias("score")).withColumn(
        "predicted", (F.col("score") >= GOOD_QUALITY).cast("int")
    )


def document_toxicity(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Toxicity score and toxic passages of every document, learned from four fifths of the labels."""
    docs = read_table(spark, tables_dir, "documents")
    labels = training_labels(spark, tables_dir)
    scored = toxicity.toxicity(F.col("text"), toxicity.fit_toxicity(docs, labels))
    return docs.select("doc_id", _held_out(5, 0).alias("held_out"), scored.alias("scored")).select(
        "doc_id",
        "held_out",
        "scored.score",
        (F.col("scored.score") >= TOXIC).cast("int").alias("predicted"),
        "scored.passages",
    )


def tokenizer_file(name: str) -> str:
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def piece_encoding(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Digests of every document's SentencePiece ids, of what they decode to, and of their places in the text.

    ``n_bytes`` is the end of the last piece, and ``ends_sha256`` the digest
    of all ends, so that stored spans can be checked against the text.
    """
    model = tokenizer_file("piece_bpe_32k.model")
    ids, ends = F.col("pieces.ids"), F.col("pieces.ends")
    return (
        read_table(spark, tables_dir, "documents")
        .select("doc_id", sentence_pieces.encode_pieces(F.col("text"), model).alias("pieces"))
        .select(
            "doc_id",
            F.size(ids).cast("bigint").alias("n_tokens"),
            _number_digest(ids).alias("ids_sha256"),
            _text_digest(sentence_pieces.decode_pieces(ids, model)).alias("decoded_sha256"),
            F.coalesce(F.try_element_at(ends, F.lit(-1)), F.lit(0)).cast("bigint").alias("n_bytes"),
            _number_digest(ends).alias("ends_sha256"),
        )
    )


def _number_digest(numbers: Column) -> Column:
    """Digest of a list of numbers, written in decimal and joined by commas."""
    return _text_digest(F.array_join(numbers.cast("array<string>"), ","))


def _text_digest(text: Column) -> Column:
    """SHA-256 of a text in UTF-8, in lower-case hex digits."""
    return F.sha2(text.cast("binary"), 256)


def document_token_files(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Write the token files of all documents, look every document up, and report what is read back."""
    folder = run_folder(spark, "token_files")
    docs = read_table(spark, tables_dir, "documents")
    keys = token_files.write_token_files(docs, folder, tokenizer_file("word_bpe_49k.json"), end_id=1)
    found = token_files.read_documents(token_files.find_documents(keys, folder), folder)
    return found.select("doc_id", "start", "n_tokens", F.crc32("ids").alias("ids_crc32"))


def license_labels(spark: SparkSession, tables_dir: str) -> DataFrame:
    """License phrases and notices of every document, with their places and labels."""
    return license_scan.scan_licenses(read_table(spark, tables_dir, "documents"))


def quality_rule_verdicts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Text counts of every document, and whether it is usual for its language and source."""
    return quality_rules.apply_rules(read_table(spark, tables_dir, "documents")).drop("n_lines")


def document_languages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Language of every document, learned from three quarters of those with a known one."""
    docs = read_table(spark, tables_dir, "documents")
    model = language_id.fit_language_model(docs.where(~_held_out(4, 2)))
    return docs.select(
        "doc_id", _held_out(4, 2).alias("held_out"), language_id.language(F.col("text"), model).alias("found")
    ).select("doc_id", "held_out", F.col("found.lang").alias("lang_pred"), "found.score", "found.ambiguous")


def page_texts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Main text of every page."""
    return html_extraction.extract_text(read_table(spark, tables_dir, "pages"))


def url_verdicts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Whether each page's address is allowed, and the rule or pattern that decides it."""
    return url_filter.judge_urls(read_table(spark, tables_dir, "pages"))
