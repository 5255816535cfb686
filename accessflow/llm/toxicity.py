"""Toxic passages: maximum-scoring segments of word log-odds.

Words and word beginnings get the log-odds of standing in toxic rather than
other documents, with the whole vocabulary as Dirichlet prior.  A linear
scan finds every segment of a text whose sum of scores cannot be raised by
making it longer or shorter.  Extreme-value statistics say how surprising
the best segments are in a harmless text of that length, and a logistic
curve over that surprise gives the score.
"""

from __future__ import annotations

import re
from collections import Counter
from collections.abc import Iterator
from dataclasses import dataclass
from math import exp, expm1, lgamma, log

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from accessflow.llm.storage import stored
from accessflow.llm.training import labelled_texts

TRAINING_DOCUMENTS = 20_000
STEM_LENGTHS = (6, 5, 4)
# Weight of the whole sample in the prior, as a share of its size.
PRIOR_SHARE = 0.05
LEAST_Z = 3.0
# A toxic passage has at least one telling word in so many.
PASSAGE_WORDS = 20
# A passage is significant if at most this share of harmless texts of the same
# length have one with its score.
SIGNIFICANT = 0.05
REMEMBERED_WORDS = 300_000

_WORD = re.compile(r"[^\W\d_]+")
PASSAGE = "struct<first_word: int, last_word: int, score: double, chance: double>"
SCORED = f"struct<score: double, passages: array<{PASSAGE}>>"
_PASSAGE = pa.struct(
    [("first_word", pa.int32()), ("last_word", pa.int32()), ("score", pa.float64()), ("chance", pa.float64())]
)
_SCORED = pa.struct([("score", pa.float64()), ("passages", pa.list_(_PASSAGE))])


def words_of(text: str | None) -> list[str]:
    return _WORD.findall((text or "").lower())


def tokens_of(word: str) -> list[str]:
    """The word and its stems, from the longest; a hyphen marks a stem."""
    return [word, *(word[:n] + "-" for n in STEM_LENGTHS if len(word) > n)]


def segments(places: list[int], scores: list[float], gap: float) -> list[tuple[float, int, int]]:
    """All maximal-scoring segments (score, first place, last place) in linear time.

    ``places`` hold positive ``scores``; every place between them costs ``gap``.
    """
    kept: list[tuple[float, float, int, int]] = []  # sum before, sum after, first, last
    total = 0.0
    before = -1
    for place, score in zip(places, scores):
        total -= gap * (place - before - 1)
        low, high, first = total, total + score, place
        total, before = high, place
        skipped = len(kept)
        while True:
            while skipped and kept[skipped - 1][0] >= low:
                skipped -= 1
            if not skipped or kept[skipped - 1][1] >= high:
                break
            low, _, first, _ = kept[skipped - 1]
            del kept[skipped - 1 :]
            skipped -= 1
        kept.append((low, high, first, place))
    return [(high - low, first, last) for low, high, first, last in kept]


@dataclass
class ToxicityModel:
    """Scores of telling words and stems, and the constants of the calibration."""

    scores: dict[str, float]
    decay: float  # of the number of segments with their score, in harmless text
    density: float  # of segments in harmless text
    slope: float = 1.0
    offset: float = -5.0

    @property
    def gap(self) -> float:
        return -log(1 - 1 / PASSAGE_WORDS)

    def chance(self, n_words: int, score: float) -> float:
        """Chance that harmless text of that length has a segment with at least this score."""
        return -expm1(-self.density * n_words * exp(-self.decay * score))

    def surprise(self, n_words: int, found: list[tuple[float, int, int]]) -> float:
        """Minus the log of the chance that harmless text has segments as good as the best r, over all r."""
        best, total = 0.0, 0.0
        for r, (score, _, _) in enumerate(sorted(found, reverse=True), 1):
            total += self.decay * score - log(self.density * max(n_words, 1))
            if total <= r:
                break
            chance = -total + (r - 1) * log(total) - lgamma(r + 1) - lgamma(r)
            best = max(best, -chance - r * log(2))
        return best

    def probability(self, surprise: float) -> float:
        return 1 / (1 + exp(-max(-500.0, min(500.0, self.slope * surprise + self.offset))))


class _WordScores(dict):
    """Score of a word by its longest known token, remembered."""

    def __init__(self, known: dict[str, float]) -> None:
        super().__init__()
        self.known = known

    def __missing__(self, word: str) -> float:
        self[word] = score = next((self.known[t] for t in tokens_of(word) if t in self.known), 0.0)
        return score


def passages_of(text: str | None, model: ToxicityModel, scores: _WordScores) -> tuple[int, list]:
    """Number of words of a text, and its segments."""
    values = [scores[w] for w in words_of(text)]
    places = [i for i, v in enumerate(values) if v > 0] if any(values) else []
    return len(values), segments(places, [values[i] for i in places], model.gap)


def toxicity(text: Column, model: ToxicityModel) -> Column:
    """Score (0 to 1) and significant passages of each text, in the order of the text.

    The score weighs all segments together, so several weak ones can make a
    text toxic of which none is significant alone.  A passage has its first
    and last word (letters only, counted from 0), its score and the chance of
    one as good in harmless text.  Null and empty texts have no passage and
    the lowest score.
    """

    @F.arrow_udf(SCORED)
    def score(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        scores = _WordScores(model.scores)
        for texts in batches:
            rows = []
            for text in texts:
                if len(scores) > REMEMBERED_WORDS:
                    scores.clear()
                n, found = passages_of(text.as_py(), model, scores)
                passages = [
                    {"first_word": first, "last_word": last, "score": value, "chance": model.chance(n, value)}
                    for value, first, last in found
                ]
                significant = [p for p in passages if p["chance"] <= SIGNIFICANT]
                rows.append({"score": model.probability(model.surprise(n, found)), "passages": significant})
            yield pa.array(rows, _SCORED)

    return score.asNondeterministic()(text)


def _token_counts(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Documents with each token, by label; one row per token and batch."""
    for batch in batches:
        counts = (Counter(), Counter())
        for text, label in zip(batch["text"], batch["label"].to_pylist()):
            words = set(words_of(text.as_py()))
            counts[label > 0].update({t for w in words for t in tokens_of(w)})
        tokens = list(counts[0] | counts[1])
        columns = [tokens, [counts[0][t] for t in tokens], [counts[1][t] for t in tokens]]
        yield pa.RecordBatch.from_arrays(
            [pa.array(c, t) for c, t in zip(columns, (pa.string(), pa.int64(), pa.int64()))],
            ["token", "harmless", "toxic"],
        )


def fit_toxicity(docs: DataFrame, labels: DataFrame, bound: int = TRAINING_DOCUMENTS) -> ToxicityModel:
    """Learn from at most ``bound`` labelled documents (labels: doc_id, toxic).

    Without any toxic example no word tells, and every score is low.
    """
    sample = labelled_texts(docs, labels, "toxic", bound)
    counts = stored(
        sample.mapInArrow(_token_counts, "token string, harmless bigint, toxic bigint")
        .groupBy("token")
        .agg(F.sum("harmless").alias("harmless"), F.sum("toxic").alias("toxic")),
        "token_counts",
    )
    total = counts.agg(F.sum("harmless"), F.sum("toxic")).first()
    n0, n1 = total[0] or 0, total[1] or 0
    model = ToxicityModel({}, decay=1.0, density=1e-6)
    if not n0 or not n1:
        return model
    prior = (F.col("toxic") + F.col("harmless")) * PRIOR_SHARE

    def log_odds(column: str, n: int) -> Column:
        seen = F.col(column) + prior
        return F.log(seen / (n + PRIOR_SHARE * (n0 + n1) - seen))

    odds = log_odds("toxic", n1) - log_odds("harmless", n0)
    spread = F.sqrt(1 / (F.col("toxic") + prior) + 1 / (F.col("harmless") + prior))
    telling = (
        counts.select("token", "harmless", odds.alias("odds"), spread.alias("spread"))
        .where(F.col("odds") > LEAST_Z * F.col("spread"))
        .collect()  # grows with the bounded sample only
    )
    model.scores = {r.token: r.odds for r in telling}
    return calibrate(model, sample)


def calibrate(model: ToxicityModel, sample: DataFrame) -> ToxicityModel:
    """Fit the extreme-value constants to the harmless texts, and the curve to all."""

    def found(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        scores = _WordScores(model.scores)
        for batch in batches:
            rows = [passages_of(t.as_py(), model, scores) for t in batch["text"]]
            yield pa.RecordBatch.from_arrays(
                [
                    pa.array([n for n, _ in rows], pa.int64()),
                    batch["label"].cast(pa.int32()),
                    pa.array([[s for s, _, _ in f] for _, f in rows], pa.list_(pa.float64())),
                ],
                ["n", "label", "found"],
            )

    rows = sample.mapInArrow(found, "n bigint, label int, found array<double>").collect()
    harmless = [r for r in rows if r.label <= 0]
    seen = [s for r in harmless for s in r.found]
    least = min(model.scores.values(), default=1.0)
    # An exponential tail above the least score, with one segment more than was seen.
    model.decay = min(1.0, (len(seen) + 1) / (sum(s - least for s in seen) + 1))
    model.density = (len(seen) + 1) / (sum(r.n for r in harmless) + 1) * exp(model.decay * least)
    x = np.array([model.surprise(r.n, [(s, 0, 0) for s in r.found]) for r in rows])
    model.slope, model.offset = logistic_curve(x, np.array([r.label > 0 for r in rows], float))
    return model


def logistic_curve(x: np.ndarray, y: np.ndarray) -> tuple[float, float]:
    """Slope (not negative) and offset of a lightly regularised logistic regression on one number."""
    design, weights = np.c_[x, np.ones(len(x))], np.zeros(2)
    penalty = np.diag([0.1, 0.01])
    for _ in range(50):
        p = 1 / (1 + np.exp(-np.clip(design @ weights, -30, 30)))
        slope = design.T @ (y - p) - penalty @ weights
        curve = (design * (p * (1 - p))[:, None]).T @ design + penalty
        step = np.linalg.solve(curve, slope)
        weights = weights + step * min(1.0, 5 / max(1e-9, float(np.abs(step).max())))
    return max(0.0, float(weights[0])), float(weights[1])
