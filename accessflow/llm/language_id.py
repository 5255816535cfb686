"""Language identification with error-correcting output codes.

Every language gets a codeword.  Linear classifiers over hashed character
n-grams predict its bits; the language whose codeword costs the least, each
bit weighted by how well it was learned, is the answer.  A close second marks
the text as ambiguous.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from accessflow.llm.storage import stored

TRAINING_DOCUMENTS = 1_000  # about, of each language
FEATURES = 2048
LEAST_BITS = 15
RIDGE = 1e-3
# Distances between codewords that are worked out while looking for good ones.
DISTANCES = 10**8
# Share of the probability that the second language may have at most.
AMBIGUOUS = 0.35
UNKNOWN = "und"
BYTES_AT_ONCE = 1 << 20

_LETTERS_ONLY = bytes(b if b >= 0x80 or chr(b).isalpha() else 0x20 for b in range(256))
PREDICTED = "struct<lang: string, score: double, ambiguous: boolean>"
_PREDICTED = pa.struct([("lang", pa.string()), ("score", pa.float64()), ("ambiguous", pa.bool_())])


def ngrams(text: str) -> np.ndarray:
    """Shares of hashed byte pairs and triples, letters in lower case and all else as spaces."""
    raw = np.frombuffer(f" {text.lower()} ".encode("utf-8", "replace").translate(_LETTERS_ONLY), np.uint8)
    counts = np.zeros(FEATURES)
    for at in range(0, len(raw), BYTES_AT_ONCE):
        part = raw[at : at + BYTES_AT_ONCE + 2].astype(np.uint32)
        pairs = part[:-1] * np.uint32(0x9E3779B1) ^ part[1:] * np.uint32(0x85EBCA6B)
        triples = (pairs[:-1] ^ part[2:] * np.uint32(0xC2B2AE35)) * np.uint32(0x27D4EB2F)
        for codes in (pairs * np.uint32(0x165667B1), triples):
            counts += np.bincount(codes >> np.uint32(21), minlength=FEATURES)
    return np.sqrt(counts / max(1.0, counts.sum()))


def codewords(n: int) -> np.ndarray:
    """A codeword of +1 and -1 for each of n languages, far apart from each other."""
    rng = np.random.default_rng(0)
    bits = max(LEAST_BITS, 6 * max(1, n - 1).bit_length())
    best, apart = np.ones((n, bits)), -1
    for _ in range(min(200, 1 + DISTANCES // n**2) if n > 1 else 0):
        code = rng.choice([-1.0, 1.0], (n, bits))
        flat = np.abs(code.sum(axis=0)) == n
        code[0, flat] *= -1
        distance = (bits - code @ code.T)[~np.eye(n, dtype=bool)].min() / 2
        if distance > apart:
            best, apart = code, distance
    return best


@dataclass
class LanguageModel:
    languages: list[str]
    codes: np.ndarray  # [language, bit]
    weights: np.ndarray  # [feature and constant, bit]
    trust: np.ndarray  # [bit]

    def probabilities(self, features: np.ndarray) -> np.ndarray:
        """Softmax of minus the summed loss of each codeword, per row of features."""
        margins = np.clip(np.c_[features, np.ones(len(features))] @ self.weights, -2, 2)
        # The sum over all bits of trust * exp(-margin * code), where a code is 1 or -1.
        loss = np.cosh(margins) @ self.trust[:, None] - (np.sinh(margins) * self.trust) @ self.codes.T
        odds = np.exp(loss.min(axis=1, keepdims=True) - loss)
        return odds / odds.sum(axis=1, keepdims=True)


def fit_language_model(docs: DataFrame, bound: int = TRAINING_DOCUMENTS) -> LanguageModel:
    """Learn from text and lang of about ``bound`` documents of every language.

    Rows without a language or text are left out.  The draw is by row, so
    repeated rows and ids can't make it larger.  Only sums of a fixed size and
    the names of the languages leave the tasks.
    """
    known = docs.select("lang", "text").where("lang is not null and text is not null")
    sizes = stored(known.groupBy("lang").agg(F.count(F.lit(1)).alias("n")), "training")
    languages = sorted(r.lang for r in sizes.select("lang").collect())
    if not languages:
        return LanguageModel([], np.zeros((0, 1)), np.zeros((FEATURES + 1, 1)), np.zeros(1))

    @F.arrow_udf("array<float>")
    def measure(texts: pa.Array) -> pa.Array:
        return pa.array([ngrams(t.as_py().decode("utf-8", "replace")) for t in texts], pa.list_(pa.float32()))

    drawn = known.join(sizes, "lang").where(F.rand(seed=11) * F.col("n") < bound)
    drawn = stored(drawn.select("lang", measure(F.col("text").cast("binary")).alias("x")), "training")
    # Each language weighs the same, however many documents it has.
    weights = drawn.groupBy("lang").agg((1 / F.count(F.lit(1))).alias("weight"))
    drawn = drawn.join(weights, "lang").select("lang", "weight", "x")

    codes = codewords(len(languages))
    products = _summed(drawn, languages, codes, lambda x, weight, target: (x * weight).T @ np.c_[x, target])
    gram, aimed = products[:, : FEATURES + 1], products[:, FEATURES + 1 :]
    solved = np.linalg.solve(gram + RIDGE * np.eye(len(gram)), aimed)
    right = _summed(drawn, languages, codes, lambda x, weight, target: weight.T @ ((x @ solved > 0) == (target > 0)))[0]
    trust = np.maximum(2 * right / drawn.select("lang").distinct().count() - 1, 0.01)
    return LanguageModel(languages, codes, solved, trust)


def _summed(
    drawn: DataFrame, languages: list[str], codes: np.ndarray, products: Callable[..., np.ndarray]
) -> np.ndarray:
    """Sum over all drawn documents of a matrix made from their features, weights and codewords.

    Every task adds up its own documents; then the tasks' sums are added row
    by row.
    """

    def add_up(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = None
        for batch in batches:
            x = np.asarray(batch["x"].flatten(), float).reshape(-1, FEATURES)
            x = np.c_[x, np.ones(len(x))]
            of = np.searchsorted(languages, batch["lang"].to_pylist())
            part = products(x, np.asarray(batch["weight"])[:, None], codes[of])
            total = part if total is None else total + part
        for at, row in enumerate([] if total is None else total):
            yield pa.record_batch([pa.array([at]), pa.array([row.tobytes()])], ["at", "sums"])

    def add_rows(rows: pa.Table) -> pa.Table:
        total = sum(np.frombuffer(row, float) for row in rows["sums"].to_pylist())
        return pa.table({"at": rows["at"][:1], "sums": [total.tobytes()]})

    schema = "at long, sums binary"
    rows = drawn.mapInArrow(add_up, schema).groupBy("at").applyInArrow(add_rows, schema).collect()
    return np.array([np.frombuffer(row.sums, float) for row in sorted(rows, key=lambda row: row.at)])


def language(text: Column, model: LanguageModel) -> Column:
    """Language, its probability, and whether another comes close.

    Null texts, texts without a letter, and all texts under a model that has
    learned nothing are ``und`` with score 0.
    """

    @F.arrow_udf(PREDICTED)
    def predict(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for batch in batches:
            rows = [{"lang": UNKNOWN, "score": 0.0, "ambiguous": True} for _ in range(len(batch))]
            for at in range(0, len(batch) if model.languages else 0, 512):
                texts = [(t.as_py() or b"").decode("utf-8", "replace") for t in batch[at : at + 512]]
                told = [i for i, t in enumerate(texts) if any(map(str.isalpha, t))]
                chances = model.probabilities(np.array([ngrams(texts[i]) for i in told]).reshape(-1, FEATURES))
                for i, p in zip(told, chances):
                    first, *others = np.argsort(-p)
                    close = bool(others) and bool(p[others[0]] > AMBIGUOUS)
                    rows[at + i] = {"lang": model.languages[first], "score": float(p[first]), "ambiguous": close}
            yield pa.array(rows, _PREDICTED)

    return predict.asNondeterministic()(text.cast("binary"))
