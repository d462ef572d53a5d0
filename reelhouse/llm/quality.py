"""Text quality by compression.

Two zstandard dictionaries are built, one from good and one from bad
labelled texts.  A text that the good dictionary compresses better than the
bad one resembles good texts.  The difference of the two compressed sizes,
normalised by length, goes through a logistic curve, fitted on labelled texts
that the dictionaries measuring them have not seen.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
import zstandard
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from reelhouse.llm.common import fold, table, unit_hash

DICTIONARY_BYTES = 112_640
PIECE = 1 << 15
FEATURES = 4
ACCEPTED = 0.7


def compressors(dictionaries: tuple[bytes, bytes]) -> list[zstandard.ZstdCompressor]:
    found = []
    for data in dictionaries:
        words = zstandard.ZstdCompressionDict(data)
        words.precompute_compress(level=3)
        found.append(zstandard.ZstdCompressor(level=3, dict_data=words, write_content_size=False, write_dict_id=False))
    return found


def size_features(text: str | None, good: zstandard.ZstdCompressor, bad: zstandard.ZstdCompressor) -> list[float]:
    """How much smaller the good dictionary makes the whole text: per byte of
    text, per compressed byte, and per square root of the length, which tempers
    short texts; then the compressed share itself, which is low for repetitive
    texts.  Long texts go in pieces, because a dictionary helps only near the
    start of a stream."""
    data = (text or "").encode("utf-8", "replace")
    if not data:
        return [0.0] * FEATURES
    pieces = [data[i:i + PIECE] for i in range(0, len(data), PIECE)]
    by_good, by_bad = (sum(len(c.compress(piece)) for piece in pieces) for c in (good, bad))
    less, both = by_bad - by_good, by_bad + by_good
    return [less / len(data), less / both, less / len(data) ** 0.5, both / len(data)]


def fit_logistic(x: np.ndarray, y: np.ndarray, weight: np.ndarray, steps: int = 50) -> np.ndarray:
    """Weighted logistic regression with an intercept, by Newton's method."""
    x = np.column_stack([np.ones(len(x)), x])
    beta = np.zeros(x.shape[1])
    for _ in range(steps):
        p = 1 / (1 + np.exp(-np.clip(x @ beta, -30, 30)))
        slope = x.T @ (weight * (y - p)) - 1e-3 * beta
        curve = (x * (weight * p * (1 - p))[:, None]).T @ x + 1e-3 * np.eye(len(beta))
        step = np.linalg.solve(curve, slope)
        beta += step
        if np.abs(step).max() < 1e-8:
            break
    return beta


@dataclass
class QualityModel:
    """Good and bad dictionary, and the curve's coefficients."""

    dictionaries: tuple[bytes, bytes] | None
    beta: np.ndarray

    def scores(self, texts: list[str | None]) -> np.ndarray:
        if self.dictionaries is None:
            return np.full(len(texts), self.beta[0])
        pair = compressors(self.dictionaries)
        x = np.array([size_features(text, *pair) for text in texts]).reshape(-1, FEATURES)
        return 1 / (1 + np.exp(-np.clip(self.beta[0] + x @ self.beta[1:], -30, 30)))


def build_dictionaries(sample: pd.DataFrame) -> tuple[bytes, bytes]:
    """Dictionaries of the good and of the bad texts, from pieces of at most
    2,000 letters so that every text of the sample has a say."""
    def build(texts: pd.Series) -> bytes:
        pieces = [text[i:i + 2000].encode("utf-8", "replace") for text in texts for i in range(0, len(text), 2000)]
        size = min(DICTIONARY_BYTES, sum(map(len, pieces)) // 4)
        return zstandard.train_dictionary(size, pieces).as_bytes()

    return build(sample.loc[sample["good"] == 1, "text"]), build(sample.loc[sample["good"] == 0, "text"])


def fit_quality_model(documents: DataFrame, labels: DataFrame, usable: Column | None = None, *,
                      id_column: str = "doc_id", text_column: str = "text", label_column: str = "quality",
                      documents_per_class: int = 2000) -> QualityModel:
    """Learn from about ``documents_per_class`` labelled documents of either
    class, chosen by hash.  When a class is missing or too small for a dictionary, every text
    gets the share of good labels (0.5 without labels)."""
    marks = (labels.select(F.col(id_column).alias("id"), F.col(label_column).cast("int").alias("good"))
             .where("id IS NOT NULL AND good IN (0, 1)").dropDuplicates(["id"]))
    rows = documents.where(F.lit(True) if usable is None else usable).select(
        F.col(id_column).alias("id"), F.col(text_column).alias("text")).where("text != ''")
    counts = {r.good: r["count"] for r in marks.groupBy("good").count().collect()}
    good, bad = counts.get(1, 0), counts.get(0, 0)
    plain = QualityModel(None, np.array([good / (good + bad) if good + bad else 0.5]))
    if not good or not bad:
        return plain
    share = F.when(F.col("good") == 1, documents_per_class / good).otherwise(documents_per_class / bad)
    chosen = marks.where(unit_hash(F.col("id"), seed=1) < share)  # bounded by documents_per_class
    sample = rows.join(F.broadcast(chosen), "id").toPandas().sort_values("id", kind="stable")
    half = np.arange(len(sample)) % 2 == 1
    try:
        features = np.zeros((len(sample), FEATURES))
        for known, other in ((~half, half), (half, ~half)):  # each half is measured with the other's dictionaries
            pair = compressors(build_dictionaries(sample[known]))
            features[other] = [size_features(text, *pair) for text in sample.loc[other, "text"]]
        dictionaries = build_dictionaries(sample)
    except zstandard.ZstdError:  # too few or too short texts for a dictionary
        return plain
    y = sample["good"].to_numpy(float)
    weight = np.where(y == 1, good / y.sum(), bad / (len(y) - y.sum()))
    return QualityModel(dictionaries, fit_logistic(features, y, weight * len(y) / weight.sum()))


def score_quality(documents: DataFrame, model: QualityModel, *, id_column: str = "doc_id",
                  text_column: str = "text") -> DataFrame:
    """One row per document: its id and ``score``, the probability of a good
    label.  NULL counts as the empty text, which gets the curve's middle."""
    shared = documents.sparkSession.sparkContext.broadcast(vars(model))
    id_type = documents.schema[id_column].dataType.simpleString()

    def score(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        model = QualityModel(**shared.value)
        for batch in batches:
            yield pd.DataFrame({"id": batch["id"], "score": model.scores(list(batch["text"]))})

    return (documents.select(F.col(id_column).alias("id"), F.col(text_column).alias("text"))
            .mapInPandas(score, f"id {id_type}, score double").withColumnRenamed("id", id_column))


def document_quality(spark: SparkSession, folder: str) -> DataFrame:
    """Quality score of every document.  One fold of the documents, marked
    ``held_out``, is kept out of the training."""
    documents = table(spark, folder, "documents")
    model = fit_quality_model(documents, table(spark, folder, "labels").where(fold(F.col("doc_id")) != 2))
    return score_quality(documents, model).select(
        "doc_id", (fold(F.col("doc_id")) == 2).alias("held_out"), "score",
        (F.col("score") >= ACCEPTED).cast("int").alias("predicted"))
