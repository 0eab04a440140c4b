"""Text quality by ordinal cumulative-link regression on graded ratings.

A text becomes a vector of hashed byte trigrams, with one more entry for words that repeat the word
before them.  One set of weights gives the text's position on a scale, and ordered thresholds cut the
scale into grades: P(grade > k) = sigmoid(position - threshold[k]).
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from operator import eq

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tillroll.llm.labelled import labelled_sample

BUCKETS = 4096
RATED = T.StructType([T.StructField("expected", T.DoubleType()), T.StructField("above", T.ArrayType(T.DoubleType()))])


def features(text: bytes | None) -> np.ndarray:
    """Square roots of the shares of hashed trigrams (their squares sum to 1) and of repeated words."""
    out = np.zeros(BUCKETS + 1, np.float32)
    codes = np.frombuffer(text or b"", np.uint8).astype(np.uint32)
    if len(codes) >= 3:
        grams = (codes[:-2] << 16 | codes[1:-1] << 8 | codes[2:]) * np.uint32(2654435761)
        out[:BUCKETS] = np.sqrt(np.bincount(grams >> 20, minlength=BUCKETS) / len(grams))
    words = (text or b"").split()
    if len(words) > 1:
        out[BUCKETS] = (sum(map(eq, words, words[1:])) / (len(words) - 1)) ** 0.5
    return out


@dataclass(frozen=True)
class GradeModel:
    """Weights shared by all grades, ordered thresholds between them, and the grades themselves."""

    grades: tuple[float, ...]
    thresholds: np.ndarray
    weights: np.ndarray

    def above(self, vector: np.ndarray) -> np.ndarray:
        """P(grade > k) for each grade k but the last."""
        return 1 / (1 + np.exp(-np.clip(vector @ self.weights - self.thresholds, -30, 30)))

    def expected(self, above: np.ndarray) -> float:
        return float(self.grades[0] + above @ np.diff(self.grades))


def fit_grades(vectors: np.ndarray, ratings: np.ndarray, penalty: float = 1e-4, steps: int = 300, rate: float = 0.1) -> GradeModel:
    """Fit the cumulative-link model to ``vectors`` and their ``ratings`` by Adam on the full sample.

    The thresholds stay in order because each is the one before it plus a positive step.  With one
    grade only there is no threshold, and with no rows the only grade is 1.
    """
    grades = np.unique(ratings) if len(ratings) else np.array([1.0])
    cuts = len(grades) - 1
    if not cuts:
        return GradeModel(tuple(grades.tolist()), np.zeros(0), np.zeros(vectors.shape[1]))
    grade = np.searchsorted(grades, ratings)
    params = np.zeros(vectors.shape[1] + cuts)
    first, second = np.zeros_like(params), np.zeros_like(params)
    rows = np.arange(len(grade))
    for step in range(1, steps + 1):
        weights, raw = params[:-cuts], params[-cuts:]
        gaps = np.concatenate((raw[:1], np.exp(raw[1:])))
        thresholds = np.cumsum(gaps)
        above = 1 / (1 + np.exp(-np.clip((vectors @ weights.astype(np.float32))[:, None] - thresholds, -30, 30)))
        bounds = np.column_stack((np.ones(len(rows)), above, np.zeros(len(rows))))
        chance = np.maximum(bounds[rows, grade] - bounds[rows, grade + 1], 1e-9)
        slopes = np.zeros((len(rows), cuts + 2))
        slopes[rows, grade] = -1 / chance
        slopes[rows, grade + 1] = 1 / chance
        pull = slopes[:, 1:-1] * above * (1 - above) / len(rows)  # of the loss, by each position - threshold
        by_gap = -np.cumsum(pull.sum(axis=0)[::-1])[::-1]
        by_gap[1:] *= gaps[1:]
        gradient = np.concatenate((pull.sum(axis=1).astype(np.float32) @ vectors + penalty * weights, by_gap))
        first = 0.9 * first + 0.1 * gradient
        second = 0.99 * second + 0.01 * gradient**2
        params = params - rate * (first / (1 - 0.9**step)) / (np.sqrt(second / (1 - 0.99**step)) + 1e-8)
    gaps = np.concatenate((params[-cuts:][:1], np.exp(params[-cuts:][1:])))
    return GradeModel(tuple(grades.tolist()), np.cumsum(gaps), params[:-cuts])


def train(docs: DataFrame, ratings: DataFrame, rating: str = "quality", max_rows: int = 4000) -> GradeModel:
    """Fit the model on at most ``max_rows`` rated documents; unrated and missing ones are left out.

    The executors compute the vectors; the driver receives ``max_rows`` x 16 KB at most.
    """

    @F.arrow_udf("binary")
    def vectors(texts: pa.Array) -> pa.Array:
        return pa.array([features(t.as_py()).tobytes() for t in texts], pa.binary())

    sample = labelled_sample(docs, ratings, rating, max_rows)
    rows = sample.select(F.col("label").cast("double"), vectors(F.col("text").cast("binary"))).collect()
    matrix = np.zeros((len(rows), BUCKETS + 1), np.float32)
    for i, (_, vector) in enumerate(rows):
        matrix[i] = np.frombuffer(vector, np.float32)
    return fit_grades(matrix, np.array([label for label, _ in rows]))


def rate(docs: DataFrame, model: GradeModel) -> DataFrame:
    """Add ``rated`` to ``docs``: the expected grade of its ``text``, and P(grade > k) for each grade k.

    ``rated.expected`` lies between the lowest and highest grade; ``rated.above`` has one entry for each
    grade but the highest, lowest first.  Null and empty texts are rated like a text without any
    trigram.  All other columns are kept; a column named ``rated`` is replaced.
    """

    @F.arrow_udf(RATED)
    def rate_texts(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for texts in batches:
            above = [model.above(features(t.as_py())) for t in texts]
            rows = [{"expected": model.expected(a), "above": a.tolist()} for a in above]
            yield pa.array(rows, pa.struct([("expected", pa.float64()), ("above", pa.list_(pa.float64()))]))

    return docs.withColumn("rated", rate_texts(F.col("text").cast("binary")))


def is_good(model: GradeModel) -> Column:
    """Whether a rated text more likely than not is above the lowest grade; true if there is one grade only."""
    return F.col("rated.above")[0] >= 0.5 if len(model.grades) > 1 else F.lit(True)
