"""Token counts of a unigram tokenizer, without building the tokens.

An Aho-Corasick automaton finds every vocabulary piece in a word.  One pass
over the end positions keeps the best score and its number of pieces.  Ties
go to the longest piece, as in the tokenizers that use such vocabularies;
letters without a piece of their own cost ``UNKNOWN_COST`` more than the
worst piece and count one per byte.
"""

from __future__ import annotations

import math
import os
import re
from collections.abc import Iterator

import ahocorasick
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from reelhouse.llm.common import table, worker_cache

SPACE = "▁"
CHUNK = re.compile(f"{SPACE}+[^{SPACE}]*|[^{SPACE}]+")
UNKNOWN_COST = 10.0
CACHED_WORDS = 1_000_000


def read_vocabulary(model_file: str) -> dict[str, float]:
    """Pieces of a SentencePiece file and their scores.  A file that stores
    merge ranks instead of log probabilities gets them from Zipf's law: the
    n-th piece has a probability proportional to 1 / (n + 2.7)."""
    from sentencepiece import SentencePieceProcessor

    model = SentencePieceProcessor(model_file=model_file)
    special = (model.is_control, model.is_unknown, model.is_byte, model.is_unused)
    ids = [i for i in range(model.get_piece_size()) if not any(test(i) for test in special)]
    scores = {model.id_to_piece(i): model.get_score(i) for i in ids}
    if any(score != round(score) for score in scores.values()):
        return scores
    total = math.log(sum(1 / (n + 2.7) for n in range(len(ids))))
    ranked = sorted(scores, key=lambda piece: -scores[piece])
    return {piece: -math.log(n + 2.7) - total for n, piece in enumerate(ranked)}


class PieceCounter:
    """Counts the pieces of the best segmentation of a text."""

    def __init__(self, vocabulary: dict[str, float]):
        self.automaton = ahocorasick.Automaton()
        for piece, score in vocabulary.items():
            self.automaton.add_word(piece, (len(piece), score))
        self.automaton.make_automaton()
        self.single = {piece for piece in vocabulary if len(piece) == 1}
        self.unknown = min(vocabulary.values()) - UNKNOWN_COST

    def chunk(self, chunk: str) -> int:
        score = [0.0] + [-math.inf] * len(chunk)
        count = [0] * (len(chunk) + 1)
        matches = self.automaton.iter(chunk)
        last, (size, gain) = next(matches, (len(chunk), (0, 0.0)))
        for end, letter in enumerate(chunk):
            best, pieces = -math.inf, 0
            while last == end:  # longest first, so that a tie keeps the longest
                start = end + 1 - size
                if score[start] + gain > best:
                    best, pieces = score[start] + gain, count[start] + 1
                last, (size, gain) = next(matches, (len(chunk), (0, 0.0)))
            if letter not in self.single and score[end] + self.unknown > best:
                best, pieces = score[end] + self.unknown, count[end] + len(letter.encode())
            score[end + 1], count[end + 1] = best, pieces
        return count[-1]

    def count(self, text: str | None, known: dict[str, int]) -> int:
        """Pieces of a whole text; none for NULL or the empty text.  No piece
        holds a space after a letter, so each word is settled alone."""
        if not text:
            return 0
        chunks = CHUNK.findall(SPACE + text.replace(" ", SPACE))
        for chunk in set(chunks).difference(known):
            known[chunk] = self.chunk(chunk)
        return sum(map(known.__getitem__, chunks))


def count_tokens(documents: DataFrame, model_file: str, *, id_column: str = "doc_id",
                 text_column: str = "text") -> DataFrame:
    """One row per document: its id and ``n_tokens`` of the whole text."""
    vocabulary = documents.sparkSession.sparkContext.broadcast(read_vocabulary(model_file))
    name = f"pieces-{os.path.basename(model_file)}"
    id_type = documents.schema[id_column].dataType.simpleString()

    def count(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        counter = PieceCounter(vocabulary.value)
        for batch in batches:
            found = [counter.count(text, worker_cache(name, CACHED_WORDS)) for text in batch["text"]]
            yield pd.DataFrame({"id": batch["id"], "n_tokens": found})

    return (documents.select(F.col(id_column).alias("id"), F.col(text_column).alias("text"))
            .mapInPandas(count, f"id {id_type}, n_tokens long").withColumnRenamed("id", id_column))


def document_token_counts(spark: SparkSession, folder: str) -> DataFrame:
    """Tokens of every document, with the piece vocabulary of folder ``TOKENIZER_DIR``."""
    return count_tokens(table(spark, folder, "documents"),
                        os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model"))
