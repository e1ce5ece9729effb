"""Toxic passages by maximum-scoring segments of word log-odds.

Each word weighs the log-odds of toxic against clean training texts that hold
it, under a Dirichlet prior at the overall odds, less a constant so that
clean text scores below zero. A word seen in few texts takes the weight of
its first letters. One scan over a text finds all maximal segments: no part of
one scores more than the whole, and none can grow. By extreme-value theory a
clean text of n words holds K n exp(-lambda s) segments of a score of s or more
by chance; for its r best segments together that count is the product of
theirs, divided by r!. A text's score is the calibrated probability of its
label given its least expected r best segments.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from dataclasses import dataclass, field

import numpy as np
import pyarrow as pa
import regex
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from rxclaims.llm.samples import with_labels
from rxclaims.llm.text_batches import Words, WordValues, slices, word_values

LETTERS = regex.compile(r"\p{L}+")
#: Lengths of the beginnings that stand in for rare words, tried in this order.
STEMS = (7, 6, 5, 4)
#: Texts that the prior counts as, texts that a term must occur in, and what is taken from each word's log-odds.
PRIOR, LEAST_TEXTS, DRIFT = 1.0, 3, 2.0
#: A passage is significant if at most so many like it are expected in a clean text by chance.
SIGNIFICANT = 0.01
#: Evidence of a text without any segment, and evidence beyond which a text is no likelier toxic.
NOTHING, CERTAIN = -10.0, 30.0
SCORES = "doc_id long, score double, predicted int, passages array<struct<first_word: int, last_word: int, weight: double>>"
PASSAGES = pa.list_(pa.struct([("first_word", pa.int32()), ("last_word", pa.int32()), ("weight", pa.float64())]))


def terms(word: str) -> list[str]:
    """The word itself, then its beginnings."""
    return [word, *(word[:n] + "*" for n in STEMS if len(word) >= n)]


def term_counts(texts: pa.Array, toxic: np.ndarray) -> tuple[list[str], np.ndarray]:
    """Terms, and in how many clean and toxic texts each occurs."""
    words = Words(texts)
    numbers: dict[str, int] = {}
    of_word = [[numbers.setdefault(t, len(numbers)) for run in LETTERS.findall(w.lower()) for t in terms(run)] for w in words.distinct.to_pylist()]
    lengths = np.array(list(map(len, of_word)), np.int64)
    flat = np.array([t for ts in of_word for t in ts], np.int64)
    starts = np.cumsum(lengths) - lengths
    pairs = np.unique(words.text_numbers() * (len(lengths) + 1) + words.codes)
    text, word = np.divmod(pairs, len(lengths) + 1)
    n = lengths[word]
    at = np.arange(n.sum()) + np.repeat(starts[word] - (np.cumsum(n) - n), n)
    text, term = np.divmod(np.unique(np.repeat(text, n) * (len(numbers) + 1) + flat[at]), len(numbers) + 1)
    counts = np.stack([np.bincount(term[toxic[text] == side], minlength=len(numbers)) for side in (0, 1)], axis=1)
    return list(numbers), counts


def segments(places: list[int], weights: list[float], before: list[float]) -> list[tuple[int, int, float]]:
    """All maximal segments as first place, last place and sum.

    places and weights: the words of positive weight; before: the sum of all
    words' weights before each. Segments begin and end at such words. Each
    word is pushed and merged once, so the time is linear.
    """
    found: list[tuple[int, int, float, float, int]] = []  # first, last, sum before, sum after, nearest with a lower sum before
    for place, weight, low in zip(places, weights, before, strict=True):
        first, high = place, low + weight
        j = len(found) - 1
        while True:
            while j >= 0 and found[j][2] >= low:
                j = found[j][4]
            if j < 0 or found[j][3] >= high:
                break
            first, low = found[j][0], found[j][2]
            del found[j:]
            j = len(found) - 1
        found.append((first, place, low, high, j))
    return [(first, last, high - low) for first, last, low, high, _ in found]


@dataclass
class ToxicityModel:
    """Weights of terms, the extreme-value scale, and the calibration of a text's score."""

    weights: dict[str, float] = field(default_factory=dict)
    scale: float = 1.0
    intercept: float = 0.0
    slope: float = 0.0
    expected: float = 1.0  # K

    def of_words(self, words: list[str]) -> np.ndarray:
        """The weight of each word; of several runs of letters the heaviest counts."""
        weights = self.weights
        out = np.zeros(len(words))
        for i, word in enumerate(words):
            runs = LETTERS.findall(word.lower())
            out[i] = max((next((weights[t] for t in terms(run) if t in weights), 0.0) for run in runs), default=0.0)
        return out - DRIFT

    def passages(self, texts: pa.Array, values: WordValues) -> tuple[np.ndarray, list[list[tuple[int, int, float]]]]:
        """Numbers of words, and all maximal segments of each text."""
        words = Words(texts)
        each = values.of(words.distinct)[words.codes]
        positive = np.flatnonzero(each > 0)
        sums = np.cumsum(each) - each
        cuts = np.searchsorted(positive, words.offsets)
        found: list[list[tuple[int, int, float]]] = []
        for t in range(len(words.counts)):
            at = positive[cuts[t] : cuts[t + 1]]
            found.append(segments((at - words.offsets[t]).tolist(), each[at].tolist(), sums[at].tolist()) if len(at) else [])
        return words.counts, found

    def evidence(self, counts: np.ndarray, found: list[list[tuple[int, int, float]]]) -> np.ndarray:
        """Minus the logarithm of the count expected by chance, but for K, of each text's best segments."""
        rare = -np.log(np.maximum(counts, 1))
        out = np.full(len(rare), NOTHING)
        for t in [t for t, segments in enumerate(found) if segments]:
            sums = np.sort([weight for _, _, weight in found[t]])[::-1]
            out[t] = np.cumsum(self.scale * sums + rare[t] + np.log(np.arange(1, len(sums) + 1))).max()
        return np.clip(out, NOTHING, CERTAIN)

    def probability(self, evidence: np.ndarray) -> np.ndarray:
        return 1 / (1 + np.exp(-np.clip(self.intercept + self.slope * evidence, -500, 500)))


def chance_scale(weights: np.ndarray, counts: np.ndarray) -> float:
    """lambda > 0 at which the mean of exp(lambda * weight) over clean words is 1."""
    if not (counts[weights > 0] > 0).any():
        return 1.0
    share = counts / counts.sum()
    low, high = 0.0, 64.0
    for _ in range(60):
        middle = (low + high) / 2
        low, high = (middle, high) if share @ np.exp(np.minimum(middle * weights, 600)) < 1 else (low, middle)
    return max(low, 0.05)


def calibrate(x: np.ndarray, y: np.ndarray, weight: np.ndarray) -> tuple[float, float]:
    """Intercept and slope of a logistic curve, by Newton's method with a slight ridge."""
    center, spread = x.mean(), max(x.std(), 1e-9)
    design = np.stack([np.ones(len(x)), (x - center) / spread], axis=1)
    b = np.zeros(2)
    for _ in range(50):
        p = 1 / (1 + np.exp(-design @ b))
        slope = design.T @ (weight * (y - p)) - 0.01 * b
        step = np.linalg.solve((design * (weight * p * (1 - p))[:, None]).T @ design + 0.01 * np.eye(2), slope)
        b += step / max(1.0, abs(step).max())  # a full step may overshoot where the labels are far apart
        if abs(slope).max() < 1e-6:
            break
    return float(b[0] - b[1] * center / spread), float(b[1] / spread)


def fit(documents: DataFrame, labels: DataFrame, per_label: int = 10_000) -> ToxicityModel:
    """Learn from texts (doc_id, text) and their labels (doc_id, toxic: 0 or 1).

    At most per_label texts of each label are read, equal texts once; three
    quarters of them give the weights of all terms that enough of them hold,
    and the rest the calibration. So the number of terms is bounded by
    per_label, whatever the size of the tables. Without texts of both labels
    every score is the share of toxic labels.
    """
    labels = labels.select("doc_id", F.col("toxic").cast("int").alias("toxic")).where("toxic in (0, 1)")
    totals = {r["toxic"]: r["count"] for r in labels.groupBy("toxic").count().collect()}
    if len(totals) < 2:
        return ToxicityModel(intercept=-30.0 if 1 not in totals else 30.0)
    sample = with_labels(documents, labels, "doc_id", "toxic", per_label).dropDuplicates(["text"]).select("text", "toxic", (F.pmod(F.xxhash64("text"), F.lit(4)) == 0).alias("aside"))

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches, "text"):
            names, counts = term_counts(batch.column("text"), batch.column("toxic").to_numpy())
            yield pa.RecordBatch.from_arrays([pa.array(names, pa.string()), pa.array(counts[:, 0]), pa.array(counts[:, 1])], ["term", "clean", "toxic"])

    seen = sample.where("not aside").select("text", "toxic").mapInArrow(count, "term string, clean long, toxic long")
    table = seen.groupBy("term").agg(F.sum("clean").alias("clean"), F.sum("toxic").alias("toxic")).where(F.col("clean") + F.col("toxic") >= LEAST_TEXTS)
    top = table.toPandas().sort_values("term", ignore_index=True)
    sizes = {r["toxic"]: r["count"] for r in sample.groupBy("toxic").count().collect()}
    share = sizes.get(1, 0) / max(1, sum(sizes.values()))
    if not 0 < share < 1 or top.empty:
        return ToxicityModel(intercept=math.log(totals[1] / totals[0]))
    clean, toxic = top["clean"].to_numpy(float), top["toxic"].to_numpy(float)
    odds = np.log((toxic + PRIOR * share) / (clean + PRIOR * (1 - share))) - math.log(share / (1 - share))
    model = ToxicityModel(dict(zip(top["term"], odds.tolist(), strict=True)))
    whole = ~top["term"].str.endswith("*").to_numpy()
    model.scale = chance_scale(odds[whole] - DRIFT, clean[whole])

    def best(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        values = WordValues(model.of_words)
        for batch in slices(batches, "text"):
            yield pa.RecordBatch.from_arrays([pa.array(model.evidence(*model.passages(batch.column("text"), values))), batch.column("toxic")], ["x", "toxic"])

    aside = sample.where("aside").select("text", "toxic").mapInArrow(best, "x double, toxic int").toPandas()
    x, y = aside["x"].to_numpy(), aside["toxic"].to_numpy()
    if len(np.unique(y)) < 2:
        model.intercept = math.log(totals[1] / totals[0])
        return model
    weight = np.where(y == 1, totals[1] / (y == 1).sum(), totals[0] / (y == 0).sum())
    model.intercept, model.slope = calibrate(x, y, weight / weight.mean())
    model.expected = float(np.exp(x[y == 0].mean() - np.euler_gamma))
    return model


def keep_clean(documents: DataFrame, model: ToxicityModel) -> DataFrame:
    """The documents whose text isn't predicted to be toxic, with all their columns."""
    shared = documents.sparkSession.sparkContext.broadcast(model)  # terms of the labelled sample

    def clean(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        values = word_values(shared.value)
        for batch in slices(batches, "text"):
            found = shared.value.passages(batch.column("text"), values)
            yield batch.filter(pa.array(shared.value.probability(shared.value.evidence(*found)) < 0.5))

    return documents.mapInArrow(clean, documents.schema)


def score(documents: DataFrame, model: ToxicityModel) -> DataFrame:
    """Score doc_id and text of each document, and list its significant passages by word numbers.

    score: the probability of the toxic label; predicted: 1 from 0.5 on. A text
    without words, or null, has the score of no evidence. Other columns are
    not read.
    """
    shared = documents.sparkSession.sparkContext.broadcast(model)  # terms of the labelled sample

    def scores(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        model = shared.value
        values = word_values(model)
        for batch in slices(batches, "text"):
            counts, found = model.passages(batch.column("text"), values)
            chance = np.log(SIGNIFICANT / (model.expected * np.maximum(counts, 1))) / -model.scale
            probability = model.probability(model.evidence(counts, found))
            passages = [[{"first_word": a, "last_word": b, "weight": w} for a, b, w in f if w >= least] for f, least in zip(found, chance.tolist(), strict=True)]
            columns = [batch.column("doc_id"), pa.array(probability), pa.array((probability >= 0.5).astype(np.int32)), pa.array(passages, PASSAGES)]
            yield pa.RecordBatch.from_arrays(columns, ["doc_id", "score", "predicted", "passages"])

    return documents.select(F.col("doc_id").cast("long"), "text").mapInArrow(scores, SCORES)
