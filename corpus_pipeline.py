"""From raw documents to token files, in five stages.

Each stage takes the documents that its predecessor kept and returns those it
keeps, with the same columns; the last returns what the token files hold.

Documents are dropped by ``doc_id``.  Rows that share an id stay or go
together, and rows without one always stay, so give every document its own.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from reelhouse.llm.common import broadcast_up_to, stored, table
from reelhouse.llm.decontamination import find_leaks
from reelhouse.llm.language import UNKNOWN, fit_language_model, identify_language
from reelhouse.llm.mixing import mix_sources
from reelhouse.llm.near_duplicates import near_duplicates
from reelhouse.llm.token_files import token_id_records

LEAST_LANGUAGE_SCORE = 0.5
BROADCAST_IDS = 1_000_000


def without(docs: DataFrame, ids: DataFrame) -> DataFrame:
    """``docs`` without the rows whose ``doc_id`` is in ``ids``."""
    return docs.join(broadcast_up_to(stored(ids.select("doc_id").distinct(), "dropped"), BROADCAST_IDS),
                     "doc_id", "left_anti").select(*docs.columns)


def keep_known_languages(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Drop documents without letters and those whose language is unsure."""
    found = identify_language(docs, fit_language_model(docs))
    return without(docs, found.where((F.col("lang_pred") == UNKNOWN) | (F.col("score") < LEAST_LANGUAGE_SCORE)))


def keep_one_of_near_copies(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Keep one document of each group of near copies."""
    return without(docs, near_duplicates(docs).where("NOT kept"))


def drop_benchmark_leaks(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Drop documents that hold a benchmark item."""
    return without(docs, find_leaks(docs, table(spark, folder, "benchmark")))


def mix_to_weights(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Repeat or thin out documents until sources have their target weights."""
    return mix_sources(docs)


def write_token_ids(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Write the mix as record files and list their records."""
    return token_id_records(docs)


STAGES = [
    ("language", keep_known_languages),
    ("near duplicates", keep_one_of_near_copies),
    ("benchmark leaks", drop_benchmark_leaks),
    ("source mix", mix_to_weights),
    ("token ids", write_token_ids),
]


def run(spark: SparkSession, folder: str) -> DataFrame:
    """All stages over table ``documents``, each written before the next reads it."""
    docs = table(spark, folder, "documents")
    for name, stage in STAGES:
        docs = stored(stage(spark, docs, folder), f"stage-{name.replace(' ', '-')}")
    return docs
