"""Severity of toxic texts by cumulative-link ordinal regression.

A text's features are its distinct lower-case words and their beginnings.  The
model has one weight per feature, shared by all grades, and rising thresholds
between the grades: the probability of a grade above k is
sigmoid(weights - threshold k).  The sum of these is the expected severity.

Only features that severe texts hold far more often than chance would have it
can get a weight, and a weight only raises the severity, so a long harmless
text gathers no noise.  The model is fitted on at most ``most_rows`` labelled texts,
taken by a hash of their ids; every text is scored.

Null texts and texts without words have no features and get the score of one.
Labels that are null, or without a text, aren't used.  With fewer than two
grades in the labels every text gets severity 0 or that grade.  Repeated rows
are scored each on its own.  An empty table gives no rows.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

MOST_ROWS = 10_000
PREFIXES = (4, 6)
WORD = re.compile(r"\w+")
#: Texts of the sample that must share a feature; how many standard deviations
#: more often than by chance it must stand in severe ones; the penalty on a weight,
#: in texts.
LEAST_TEXTS, LEAST_DEVIATION, PENALTY = 3, 4.0, 0.1


def features(text: str | None) -> np.ndarray:
    """Hashes of the distinct words and word beginnings, in rising order."""
    words = set(WORD.findall((text or "").lower()))
    parts = [*words]
    for length in PREFIXES:
        parts += {w[:length] + "*" for w in words if len(w) >= length}
    if not parts:
        return np.zeros(0, np.uint32)
    hashes = pd.util.hash_array(np.array(parts, dtype=object), categorize=False)
    return np.unique((hashes >> np.uint64(32)).astype(np.uint32))


def _sigmoid(x: np.ndarray) -> np.ndarray:
    return 0.5 * (1 + np.tanh(x / 2))


@dataclass
class SeverityModel:
    """``known``: feature hashes in rising order with their ``weights``."""

    known: np.ndarray
    weights: np.ndarray
    thresholds: np.ndarray

    def above(self, texts: list[str | None]) -> np.ndarray:
        """Per text the probabilities of a grade above 0, 1, ..."""
        sums = np.zeros(len(texts))
        if len(self.known):
            for row, text in enumerate(texts):
                found = features(text)
                at = np.minimum(np.searchsorted(self.known, found), len(self.known) - 1)
                sums[row] = self.weights[at[self.known[at] == found]].sum()
        return _sigmoid(sums[:, None] - self.thresholds)


def fit(rows: list[np.ndarray], grades: np.ndarray, steps: int = 400) -> SeverityModel:
    """Fits the model to the features and grades (0, 1, ...) of some texts by
    accelerated proximal gradient steps."""
    top = int(grades.max(initial=0))
    known, at, texts = np.unique(np.concatenate([*rows, np.zeros(0, np.uint32)]), return_inverse=True, return_counts=True)
    text = np.repeat(np.arange(len(rows)), [len(r) for r in rows])
    above = grades[:, None] > np.arange(top)
    held = np.clip(above.mean(0) if len(rows) else np.zeros(0), 1e-3, 1 - 1e-3)
    thresholds = np.sort(-np.log(held / (1 - held)))
    if len(np.unique(grades)) < 2:
        return SeverityModel(known[:0], np.zeros(0), np.full(top, -20.0))
    # Long texts hold more features of any kind, so chance goes by a text's length.
    severe = above[:, 0].astype(float)
    chance = texts * np.bincount(text, severe[text]).sum() / len(text)
    strong = (texts >= LEAST_TEXTS) & (np.bincount(at, severe[text]) - chance > LEAST_DEVIATION * np.sqrt(chance))
    number = np.cumsum(strong) - 1
    text, at, known = text[strong[at]], number[at[strong[at]]], known[strong]
    direction = np.ones(len(known))
    for _ in range(20):  # the largest curvature sets the step
        direction = np.bincount(at, np.bincount(text, direction[at], len(rows))[text], len(known)) / len(rows)
        curvature = np.linalg.norm(direction)
        direction /= max(curvature, 1e-12)
    rate = 4 / (top * (1.1 * curvature + 1))
    weights = ahead = np.zeros(len(known))
    ahead_thresholds, momentum = thresholds, 1.0
    for _ in range(steps):
        slope = _sigmoid(np.bincount(text, ahead[at], len(rows))[:, None] - ahead_thresholds) - above
        step = np.bincount(at, slope.sum(1)[text], len(known)) / len(rows)
        new = np.maximum(ahead - rate * (step + PENALTY / len(rows)), 0)
        new_thresholds = np.maximum.accumulate(ahead_thresholds + rate * slope.mean(0))
        next_momentum = (1 + np.sqrt(1 + 4 * momentum**2)) / 2
        pull = (momentum - 1) / next_momentum
        ahead, ahead_thresholds = new + pull * (new - weights), new_thresholds + pull * (new_thresholds - thresholds)
        weights, thresholds, momentum = new, new_thresholds, next_momentum
    kept = weights != 0
    return SeverityModel(known[kept], weights[kept], thresholds)


def fit_severity(
    docs: DataFrame, labels: DataFrame, grade_col: str = "grade", id_col: str = "doc_id", text_col: str = "text", most_rows: int = MOST_ROWS
) -> SeverityModel:
    """Fits the model to the texts that ``labels`` (id and grade) covers."""
    sample = labels.select(id_col, F.col(grade_col).cast("int").alias("grade")).where(f"grade >= 0 and `{id_col}` is not null")
    sample = sample.orderBy(F.xxhash64(id_col), "grade").limit(most_rows)
    texts = docs.select(id_col, F.col(text_col).alias("text")).where("text is not null").join(F.broadcast(sample), id_col)

    def hashed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for lo in range(0, batch.num_rows, 500):
                part = batch.slice(lo, 500)
                found = [features(x.as_py()).tobytes() for x in part.column(0)]
                yield pa.RecordBatch.from_arrays([pa.array(found, pa.binary()), part.column(1)], names=["features", "grade"])

    rows = texts.select("text", "grade").mapInArrow(hashed, "features binary, grade int").toArrow()
    found = [np.frombuffer(x.as_py(), dtype=np.uint32) for x in rows.column(0)]
    return fit(found, rows.column(1).to_numpy().astype(int))


def score_severity(docs: DataFrame, model: SeverityModel, text_col: str = "text") -> DataFrame:
    """``docs`` with ``toxic_probability`` (of any grade above 0) and
    ``severity`` (the expected grade).  Columns with these names are replaced."""
    docs = docs.drop("toxic_probability", "severity")
    added = [T.StructField(c, T.DoubleType()) for c in ("toxic_probability", "severity")]
    schema = T.StructType([*docs.schema.fields, *added])
    text_at = docs.columns.index(text_col)

    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for lo in range(0, batch.num_rows, 500):
                part = batch.slice(lo, 500)
                above = model.above(part.column(text_at).to_pylist())
                scores = [pa.array(above[:, 0] if above.shape[1] else above.sum(1)), pa.array(above.sum(1))]
                yield pa.RecordBatch.from_arrays([*part.columns, *scores], names=schema.fieldNames())

    return docs.mapInArrow(score, schema)
