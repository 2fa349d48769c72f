"""Toxicity scores from a linear classifier over character n-grams.

A text's features are the n-grams of its lower-cased UTF-8 bytes that occur in
it at all.  Each is scaled by its naive Bayes log-count ratio (how much more
often toxic texts hold it than clean ones), and a logistic regression is fitted
on the scaled features.  The fit uses a bounded sample of labelled texts
(``ROWS_PER_CLASS`` of each class, chosen by hash); scoring reads whole texts.

Null texts count as empty and get the score of a text without any feature.
Without labelled texts of both classes every text scores the share of toxic
labels, or 0 without labels.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

#: Labelled texts of each class that the fit reads on the driver (tens of megabytes).
ROWS_PER_CLASS = 2500
SIZES = (4, 5)
SLOT_BITS = 22
FEATURES = 1000
#: Strength of the pull of the weights towards 0.
RIDGE = 2.0
#: Texts whose scaled features are held at once during the fit.
FIT_ROWS = 500


@dataclass(frozen=True)
class Model:
    """``weights[column[slot]]`` is what an n-gram in ``slot`` adds; column 0 adds nothing."""

    column: np.ndarray
    weights: np.ndarray
    intercept: float


def ngram_slots(text: str) -> np.ndarray:
    """Slots of all n-grams of a text, with repeats."""
    raw = np.frombuffer(f" {text.lower()} ".encode("utf-8", "replace"), np.uint8).astype(np.uint64)
    found = []
    for n in SIZES:
        if len(raw) >= n:
            packed = raw[: len(raw) - n + 1].copy()
            for k in range(1, n):
                packed <<= np.uint64(8)
                packed |= raw[k : len(raw) - n + 1 + k]
            packed *= np.uint64(0x9E3779B97F4A7C15)
            found.append((packed >> np.uint64(64 - SLOT_BITS)).astype(np.int32))
    return np.concatenate(found) if found else np.zeros(0, np.int32)


def fit(texts: list[str], toxic: list[int]) -> Model:
    """Fit the classifier on labelled texts."""
    labels = np.array(toxic, float)
    column = np.zeros(1 << SLOT_BITS, np.uint16)
    if len(labels) == 0 or labels.min() == labels.max():
        share = np.clip(labels.mean() if len(labels) else 0.0, 1e-6, 1 - 1e-6)
        return Model(column, np.zeros(1), float(np.log(share / (1 - share))))
    # Texts are read twice, one at a time, so that the driver never holds all their n-grams.
    holding = np.zeros((2, 1 << SLOT_BITS), np.uint32)
    for text, label in zip(texts, toxic, strict=True):
        holding[label, np.unique(ngram_slots(text))] += 1
    seen = np.flatnonzero(holding.any(axis=0))
    clean, bad = (np.bincount(labels.astype(int), minlength=2) + 2.0).tolist()
    in_clean, in_bad = holding[:, seen].astype(np.float32) + 1
    ratio = np.log(in_bad / np.float32(bad) / (in_clean / np.float32(clean)))
    # Standard error of the log ratio: rare n-grams need a stronger contrast to be chosen.
    strength = np.abs(ratio) / np.sqrt(1 / in_bad + 1 / in_clean)
    best = np.argsort(-strength, kind="stable")[:FEATURES]
    column[seen[best]] = np.arange(1, len(best) + 1)
    scale = np.concatenate([[0.0], ratio[best]])
    present = np.zeros((len(texts), len(scale)), bool)
    for row, text in enumerate(texts):
        present[row, column[ngram_slots(text)]] = True
    weights, ridge = np.zeros(len(scale)), np.full(len(scale), RIDGE)
    ridge[0] = 1e-6
    for _ in range(25):  # Newton's method
        gradient, hessian = -ridge * weights, np.diag(ridge)
        for start in range(0, len(texts), FIT_ROWS):
            x = present[start : start + FIT_ROWS] * scale
            x[:, 0] = 1.0  # the intercept
            p = 1 / (1 + np.exp(-np.clip(x @ weights, -30, 30)))
            gradient += x.T @ (labels[start : start + FIT_ROWS] - p)
            hessian += (x * (p * (1 - p) + 1e-9)[:, None]).T @ x
        step = np.linalg.solve(hessian, gradient)
        weights += step
        if np.abs(step).max() < 1e-4:
            break
    intercept = float(weights[0])
    weights *= scale
    weights[0] = 0.0
    return Model(column, weights, intercept)


def score_texts(model: Model, texts: pd.Series) -> np.ndarray:
    """Score of each text, from 0 to 1."""
    totals = np.empty(len(texts))
    for i, text in enumerate(texts):
        columns = model.column[ngram_slots(text)]
        present = np.unique(columns[columns > 0])
        totals[i] = model.intercept + model.weights[present].sum()
    return 1 / (1 + np.exp(-np.clip(totals, -30, 30)))


def train(
    docs: DataFrame,
    labels: DataFrame,
    id_col: str = "doc_id",
    text_col: str = "text",
    label_col: str = "toxic",
    rows_per_class: int = ROWS_PER_CLASS,
) -> Model:
    """Fit on at most ``rows_per_class`` labelled documents of each class.

    The chosen ids are few, so they travel to the documents and no text is shuffled.
    """
    key = F.col(id_col).alias("_labelled")
    known = labels.select(key, F.col(label_col).cast("int").alias("_toxic")).where("_toxic IN (0, 1)")
    known = known.where("_labelled IS NOT NULL")

    def sample(label: int) -> DataFrame:
        return known.where(F.col("_toxic") == label).orderBy(F.xxhash64("_labelled"), "_labelled").limit(rows_per_class)

    chosen = sample(0).unionByName(sample(1))
    text = F.coalesce(F.col(text_col).cast("string"), F.lit("")).alias("_text")
    rows = (
        docs.select(F.col(id_col).alias("_id"), text)
        .join(F.broadcast(chosen), F.col("_id") == F.col("_labelled"))
        .select("_labelled", "_toxic", "_text")
        .toPandas()
        .sort_values(["_labelled", "_toxic", "_text"])
    )
    return fit(rows["_text"].tolist(), rows["_toxic"].tolist())


def toxicity(model: Model, text_col: str = "text") -> Column:
    """Score column for a text column: from 0 to 1, higher where toxic is likelier."""

    @F.pandas_udf("double")
    def score(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        for texts in batches:
            yield pd.Series(score_texts(model, texts))

    return score(F.coalesce(F.col(text_col).cast("string"), F.lit("")))
