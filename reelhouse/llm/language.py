"""Language identification, word first.

A word that the training texts hold is scored by its log frequency in each
language.  An unseen word backs off to character n-grams: at each position
the longest known n-gram counts, down to single letters.
"""

from __future__ import annotations

import math
import re
import uuid
from array import array
from collections import defaultdict
from collections.abc import Iterator
from itertools import chain

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from reelhouse.llm.common import fold, table, unit_hash, worker_cache

UNKNOWN = "und"
LETTERS = re.compile(r"[^\W\d_]+")
LONGEST_GRAM = 4
CACHED_WORDS = 300_000


class LanguageModel:
    """Log frequencies in each language.  ``words`` and ``grams`` give rows of
    ``table``, whose last row is zero and stands for words of unknown letters."""

    def __init__(self, languages: list[str], words: dict[str, int], grams: dict[str, int], table: np.ndarray, key: str):
        self.languages, self.words, self.grams, self.table, self.key = languages, words, grams, table, key

    def rows(self, word: str) -> list[int]:
        """The word's own row, or those of the longest known n-grams in it."""
        known = self.words.get(word)
        if known is not None:
            return [known]
        padded, found = f" {word} ", []
        for start in range(len(padded) - 1):
            for end in range(min(start + LONGEST_GRAM, len(padded)), start, -1):
                gram = self.grams.get(padded[start:end])
                if gram is not None:
                    found.append(gram)
                    break
        return found or [len(self.table) - 1]

    def predict(self, text: str | None) -> tuple[str, float]:
        """The likeliest language of a whole text and its probability."""
        words = LETTERS.findall((text or "").lower())
        if not self.languages or not words or not any(map(str.isalpha, "".join(words))):
            return UNKNOWN, 0.0
        cache = worker_cache(self.key, CACHED_WORDS)  # words and their places in ``scores``
        scores = cache.setdefault("", array("f"))
        if new := list(set(words).difference(cache)):
            rows = [self.rows(word) for word in new]
            sizes = np.array([len(r) for r in rows])
            sums = np.add.reduceat(self.table[list(chain.from_iterable(rows))], np.cumsum(sizes) - sizes, axis=0)
            place = len(scores) // len(self.languages)
            scores.frombytes((sums / sizes[:, None]).astype(np.float32).tobytes())
            cache.update(zip(new, range(place, place + len(new))))
        table = np.frombuffer(scores, np.float32).reshape(-1, len(self.languages))
        total = table[[cache[word] for word in words]].sum(axis=0, dtype=np.float64)
        odds = np.exp(total - total.max())
        best = int(odds.argmax())
        return self.languages[best], float(odds[best] / odds.sum())


def _log_frequencies(counts: dict[str, np.ndarray], languages: int) -> np.ndarray:
    table = np.array(list(counts.values())).reshape(-1, languages)
    return np.log((table + 0.5) / (table.sum(axis=0) + 1.0))


def fit_language_model(documents: DataFrame, usable: Column | None = None, *, id_column: str = "doc_id",
                       text_column: str = "text", lang_column: str = "lang",
                       documents_per_language: int = 400) -> LanguageModel:
    """Learn from about ``documents_per_language`` labelled documents of each
    language, chosen by hash.  Rows without text or language teach nothing.
    Only word counts of this bounded sample reach the driver."""
    rows = documents.where(F.lit(True) if usable is None else usable).select(
        F.col(id_column).alias("id"), F.col(text_column).alias("text"), F.col(lang_column).alias("lang")
    ).where("lang IS NOT NULL AND text IS NOT NULL")
    sizes = {r.lang: r["count"] for r in rows.groupBy("lang").count().collect()}
    languages = sorted(sizes)
    if not languages:
        return LanguageModel([], {}, {}, np.zeros((1, 0), np.float32), "none")
    share = F.create_map(*[x for lang in languages for x in (F.lit(lang), F.lit(documents_per_language / sizes[lang]))])
    letters = F.expr(r"regexp_extract_all(lower(text), '\\p{L}+', 0)")
    counted = (rows.where(unit_hash(F.col("id"), seed=4) < share[F.col("lang")])
               .select("lang", F.explode(letters).alias("word")).groupBy("lang", "word").count().toPandas())
    words: dict[str, np.ndarray] = defaultdict(lambda: np.zeros(len(languages)))
    grams: dict[str, np.ndarray] = defaultdict(lambda: np.zeros(len(languages)))
    place = {lang: i for i, lang in enumerate(languages)}
    for lang, word, n in counted.itertuples(index=False):
        words[word][place[lang]] += n
        padded = f" {word} "
        weight = 1.0 + math.log(n)
        for size in range(1, LONGEST_GRAM + 1):
            for start in range(len(padded) - size + 1):
                grams[padded[start:start + size]][place[lang]] += weight
    often = {word: n for word, n in words.items() if n.sum() > 1}
    table = np.concatenate([_log_frequencies(often, len(languages)), _log_frequencies(grams, len(languages)),
                            np.zeros((1, len(languages)))]).astype(np.float32)
    return LanguageModel(languages, dict(zip(often, range(len(often)))),
                         dict(zip(grams, range(len(often), len(table)))), table, f"language-{uuid.uuid4().hex}")


def identify_language(documents: DataFrame, model: LanguageModel, *, id_column: str = "doc_id",
                      text_column: str = "text") -> DataFrame:
    """One row per document: its id, ``lang_pred`` and ``score`` (0 to 1).
    NULL texts and texts without a letter get ``und`` with score 0."""
    shared = documents.sparkSession.sparkContext.broadcast(vars(model))
    id_type = documents.schema[id_column].dataType.simpleString()

    def predict(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        model = LanguageModel(**shared.value)
        for batch in batches:
            found = [model.predict(text) for text in batch["text"]]
            yield pd.DataFrame({"id": batch["id"], "lang_pred": [x[0] for x in found], "score": [x[1] for x in found]})

    return (documents.select(F.col(id_column).alias("id"), F.col(text_column).alias("text"))
            .mapInPandas(predict, f"id {id_type}, lang_pred string, score double")
            .withColumnRenamed("id", id_column))


def document_languages(spark: SparkSession, folder: str) -> DataFrame:
    """Predicted language of every document.  One fold of the documents,
    marked ``held_out``, is kept out of the training."""
    documents = table(spark, folder, "documents")
    model = fit_language_model(documents, fold(F.col("doc_id")) != 2)
    return identify_language(documents, model).select(
        "doc_id", (fold(F.col("doc_id")) == 2).alias("held_out"), "lang_pred", "score")
