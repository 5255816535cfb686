"""Quality rules whose limits follow each language and source.

Besides two fixed rules, a document is dropped where a measure lies far
outside what is usual for its language and source.  What is usual comes from
quantile sketches, which merge: those of a language's sources give the
language's, and the fewer documents a source has, the more its limits follow
those of the language.
"""

from __future__ import annotations

from collections import Counter
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from accessflow.llm.storage import stored

LEAST_WORDS = 20
MOST_REPEATED = 30  # percent of the words
WINDOW = 8
SYMBOLS = b"#*$%&|<>"
# A language's quartiles weigh as much as so many documents of the source itself.
LANGUAGE_WEIGHT = 100
# Interquartile ranges beyond the quartiles that are still usual.
FENCE = 4.0
# Measures by expression, and the distance from the quartiles that is always allowed.
MEASURES = {
    "word_length": ("word_chars / n_words", 2.0),
    "symbols": ("n_symbols / n_words", 0.1),
    "dup_lines": ("n_dup_lines / n_lines", 0.5),
}

COUNTS = ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "n_lines")
_CONTINUATION = bytes(range(0x80, 0xC0))


def repeated_words(words: list[bytes]) -> int:
    """Words inside windows of WINDOW words that stand in the text more than once."""
    windows = list(zip(*(words[i:] for i in range(WINDOW))))
    if len(set(windows)) == len(windows):
        return 0
    counts, covered, end = Counter(windows), 0, 0
    for at, window in enumerate(windows):
        if counts[window] > 1:
            covered += at + WINDOW - max(at, end)
            end = at + WINDOW
    return covered


def counts_of(text: bytes | None) -> tuple[int, ...]:
    """COUNTS of a text; words end at ASCII white space, lines count if they have a word."""
    text = text or b""
    words = text.split()
    lines = [line for line in text.split(b"\n") if line and not line.isspace()]
    return (
        len(words),
        sum(map(len, words)) - (len(text) - len(text.translate(None, _CONTINUATION))),
        len(text) - len(text.translate(None, SYMBOLS)),
        len(lines) - len(set(lines)),
        repeated_words(words),
        len(lines),
    )


def text_counts(text: Column) -> Column:
    """COUNTS of each text as a struct column."""

    @F.arrow_udf(f"struct<{', '.join(f'{c}: bigint' for c in COUNTS)}>")
    def count(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for texts in batches:
            columns = zip(*(counts_of(t.as_py()) for t in texts)) if len(texts) else [[]] * len(COUNTS)
            yield pa.StructArray.from_arrays([pa.array(c, pa.int64()) for c in columns], list(COUNTS))

    return count(text.cast("binary"))


def usual_ranges(measured: DataFrame) -> DataFrame:
    """lang, source and the lowest and highest usual value of each measure."""
    own = measured.groupBy("lang", "source").agg(
        F.count("*").alias("n"), *(F.kll_sketch_agg_double(m).alias(m) for m in MEASURES)
    )
    own = stored(own, "quality_rules")
    whole = own.groupBy(F.col("lang").alias("of_lang")).agg(
        *(F.kll_merge_agg_double(m).alias(f"all_{m}") for m in MEASURES)
    )
    own = own.join(whole, F.col("lang").eqNullSafe(F.col("of_lang")))

    def limits(measure: str, slack: float) -> list[Column]:
        def quartile(q: float) -> Column:
            of_source, of_language = (
                F.kll_sketch_get_quantile_double(sketch, F.lit(q)) for sketch in (measure, f"all_{measure}")
            )
            return (F.col("n") * of_source + LANGUAGE_WEIGHT * of_language) / (F.col("n") + LANGUAGE_WEIGHT)

        low, high = quartile(0.25), quartile(0.75)
        beyond = FENCE * (high - low) + slack
        return [(low - beyond).alias(f"least_{measure}"), (high + beyond).alias(f"most_{measure}")]

    return own.select("lang", "source", *(c for m, (_, slack) in MEASURES.items() for c in limits(m, slack)))


def apply_rules(docs: DataFrame) -> DataFrame:
    """Counts and verdict for every document: doc_id, COUNTS, base_failed, kept.

    ``base_failed`` marks texts of under LEAST_WORDS words or with more than
    MOST_REPEATED percent of repeated ones, so null and empty texts too.
    Those don't shape the usual ranges.  Null languages and sources are a
    group like any other; repeated rows count each; an empty table gives an
    empty result.  Sketches are random and right to about a percent in rank,
    so a document very close to a limit can be judged otherwise by another run.
    """
    few = F.col("n_words") < LEAST_WORDS
    repeated = 100 * F.col("n_repeat_words") > MOST_REPEATED * F.col("n_words")
    counted = docs.select("doc_id", "lang", "source", text_counts(F.col("text")).alias("c"))
    counted = stored(
        counted.select("doc_id", "lang", "source", "c.*").withColumn("base_failed", few | repeated), "quality_rules"
    )
    passed = counted.where("not base_failed").select(
        "lang", "source", *(F.expr(e).alias(m) for m, (e, _) in MEASURES.items())
    )
    ranges = stored(usual_ranges(passed), "quality_rules").withColumnsRenamed({"lang": "r_lang", "source": "r_source"})
    usual = F.lit(True)
    for measure, (expression, _) in MEASURES.items():
        value = F.when(~F.col("base_failed"), F.expr(expression.replace(" / ", " / nullif(") + ", 0)"))
        usual = usual & value.between(F.col(f"least_{measure}"), F.col(f"most_{measure}"))
    same = F.col("lang").eqNullSafe(F.col("r_lang")) & F.col("source").eqNullSafe(F.col("r_source"))
    return counted.join(ranges, same, "left").select(
        "doc_id", *COUNTS, "base_failed", (~F.col("base_failed") & F.coalesce(usual, F.lit(False))).alias("kept")
    )
