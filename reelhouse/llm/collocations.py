"""Collocations: phrases whose words stand together more often than chance has
them, per language.

Texts are cut by a prefix-free parsing: a new chunk starts at every word whose
hash triggers it, and runs on into the next one by as many words as a phrase
can reach over.  What triggers is content, so text that occurs again falls into
the same chunks.  The distinct chunks and their frequencies are the dictionary.
Phrases are counted in the dictionary only, weighted with those frequencies.
The words a chunk shares with its successor count there, so nothing counts
twice.

A phrase is as rare as its rarest part at least.  So words and pairs of words
are counted first, by hash, and only phrases made of frequent pairs are counted
as such.  Tasks test that against a bit map of bounded size; what it lets
through wrongly is counted like the rest and dropped for its exact count.

A position gives one row at most, whatever the number of phrases that start
there: its opening, the longest of them.  In sorted openings all that begin with
the same phrase follow each other, so one pass counts phrases of every length.
"""

from __future__ import annotations

from collections import Counter, defaultdict
from collections.abc import Iterator
from itertools import count
from zlib import crc32

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import Window as W
from pyspark.sql import functions as F

from reelhouse.llm.common import stored, table

LEAST = 100
LONGEST = 5
TOP = 2000
CHUNK = 64
MOST_BITS = 1 << 26
CHUNKS_AT_ONCE = 100_000
# Lower-cases ASCII letters and turns what separates pieces into line breaks.
FOLDED = bytes(10 if chr(i) in ".,;:!?\n\x0b\x0c\r" else i for i in range(256)).lower()


def chunks(text: str, longest: int) -> Iterator[tuple[bytes, int]]:
    """Chunks of a text and how many of their words don't belong to the next."""
    for piece in text.encode().translate(FOLDED).split(b"\n"):
        words = piece.split()
        starts = [i for i, word in enumerate(words) if not i or crc32(word) % CHUNK == 0]
        for start, stop in zip(starts, starts[1:] + [len(words)]):
            yield b" ".join(words[start:stop + longest - 1]), stop - start


def chunk_dictionary(documents: DataFrame, longest: int) -> DataFrame:
    """Distinct chunks of ``lang`` and ``text``: ``lang``, ``chunk``, ``own``
    (words that count) and ``frequency``."""
    columns = ["lang", "chunk", "own", "frequency"]

    def parse(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        found = Counter()
        for batch in batches:
            for lang, text in zip(batch["lang"], batch["text"]):
                found.update((lang, chunk.decode(), own) for chunk, own in chunks(text, longest))
                if len(found) >= CHUNKS_AT_ONCE:
                    yield pd.DataFrame([(*key, n) for key, n in found.items()], columns=columns)
                    found.clear()
        yield pd.DataFrame([(*key, n) for key, n in found.items()], columns=columns)

    return (documents.mapInPandas(parse, "lang string, chunk string, own int, frequency long")
            .groupBy("lang", "chunk", "own").agg(F.sum("frequency").alias("frequency")))


class Words:
    """The words of many chunks one after another, as numbers."""

    def __init__(self, batches: list[pd.DataFrame]):
        rows = pd.concat(batches)
        numbers = defaultdict(count().__next__)
        self.text = " ".join(rows["chunk"]) + " "
        words = self.text.split(" ")[:-1]
        self.stops = np.cumsum(np.fromiter(map(len, words), np.int64, len(words)) + 1)
        self.number = np.fromiter(map(numbers.__getitem__, words), np.int64, len(words))
        self.distinct = len(numbers)
        self.hashes = np.fromiter(map(xxhash.xxh3_64_intdigest, numbers), np.uint64, len(numbers))[self.number]
        lengths = np.fromiter((chunk.count(" ") + 1 for chunk in rows["chunk"]), np.int64, len(rows))
        place = np.arange(len(words)) - np.repeat(np.cumsum(lengths) - lengths, lengths)
        self.own = place < np.repeat(rows["own"].to_numpy(), lengths)
        self.room = np.repeat(lengths, lengths) - place
        self.frequency = np.repeat(rows["frequency"].to_numpy(), lengths)
        lang, self.langs = pd.factorize(rows["lang"])
        self.lang = np.repeat(lang, lengths)

    @classmethod
    def of(cls, batches: Iterator[pd.DataFrame]) -> Iterator[Words]:
        held = []
        for batch in batches:
            held.append(batch)
            if sum(map(len, held)) >= CHUNKS_AT_ONCE:
                yield cls(held)
                held = []
        if sum(map(len, held)):
            yield cls(held)

    def phrase_hashes(self) -> tuple[np.ndarray, np.ndarray]:
        """Hashes of the word and of the pair of words at each position."""
        def mix(left: np.ndarray, right: np.ndarray) -> np.ndarray:
            found = (left ^ right) * np.uint64(0x9E3779B97F4A7C15)
            return found ^ (found >> np.uint64(29))
        langs = np.fromiter(map(xxhash.xxh3_64_intdigest, self.langs), np.uint64, len(self.langs))[self.lang]
        one = mix(langs, self.hashes)
        return one, mix(one, np.append(self.hashes[1:], np.uint64(0)))

    def openings(self, at: np.ndarray, size: np.ndarray | int, frequency: np.ndarray) -> pd.DataFrame:
        """The ``size`` words from each position ``at`` on, a space after each."""
        starts = np.append(0, self.stops)[at].tolist()
        return pd.DataFrame({"lang": self.langs[self.lang[at]], "f": frequency, "opening": [
            self.text[start:stop] for start, stop in zip(starts, self.stops[at + size - 1].tolist())]})


def frequent_bits(dictionary: DataFrame, least: int) -> np.ndarray:
    """A bit map of the hashes of all words and pairs of words that occur
    ``least`` times or more: 64 bits for each, ``MOST_BITS`` at most."""
    def look(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for words in Words.of(batches):
            for size, hashes in enumerate(words.phrase_hashes(), 1):
                at = words.own & (words.room >= size)
                yield pd.DataFrame({"hash": hashes[at].view(np.int64), "f": words.frequency[at]})

    frequent = stored(dictionary.mapInPandas(look, "hash long, f long").groupBy("hash").agg(F.sum("f").alias("f"))
                      .where(F.col("f") >= least).select("hash"), "frequent-hashes")
    bits = min(MOST_BITS, 1 << max(12, (64 * frequent.count()).bit_length()))
    place = F.col("hash").bitwiseAND(bits - 1)
    rows = frequent.groupBy((place / 32).cast("int").alias("place")).agg(
        F.bit_or(F.call_function("shiftleft", F.lit(1).cast("long"), (place % 32).cast("int"))).alias("bits")).toPandas()
    found = np.zeros(bits // 32, np.uint32)
    found[rows["place"]] = rows["bits"]
    return found


def openings(dictionary: DataFrame, least: int, longest: int) -> DataFrame:
    """``lang``, ``opening`` and ``f``: at each position the words, up to
    ``longest``, that may belong to phrases which start there and occur
    ``least`` times or more."""
    bits = frequent_bits(dictionary, least)

    def look(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for words in Words.of(batches):
            places = [hashes & np.uint64(32 * len(bits) - 1) for hashes in words.phrase_hashes()]
            one, two = (bits[at >> np.uint64(5)] >> (at & np.uint64(31)).astype(np.uint32) & np.uint32(1) == 1 for at in places)
            sizes = (one & words.own).astype(np.int64)
            chain = two & one & words.own
            for size in range(2, longest + 1):
                sizes += chain & (words.room >= size)
                chain &= np.append(two[size - 1:], np.zeros(size - 1, bool))
            several = np.flatnonzero(sizes > 1)
            yield words.openings(several, sizes[several], words.frequency[several])
            single = np.flatnonzero(sizes == 1)
            _, first, word = np.unique(words.lang[single] * words.distinct + words.number[single],
                                       return_index=True, return_inverse=True)
            counts = np.zeros(len(first), np.int64)
            np.add.at(counts, word, words.frequency[single])
            yield words.openings(single[first], 1, counts)

    return dictionary.mapInPandas(look, "lang string, opening string, f long")


def frequent_phrases(dictionary: DataFrame, least: int, longest: int) -> DataFrame:
    """``lang``, ``phrase``, ``words`` and count ``f`` of all phrases of 1 to
    ``longest`` words that occur ``least`` times or more."""
    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            if not batch.num_rows:
                continue
            f = batch["f"].to_numpy()
            words = pc.split_pattern(batch["opening"], " ")
            # The empty string after the last space ends each list.
            sizes = pc.list_value_length(words).to_numpy() - 1
            begins = np.cumsum(sizes + 1) - sizes - 1
            number = words.flatten().dictionary_encode().indices.to_numpy()
            lang = batch["lang"].dictionary_encode().indices.to_numpy()
            new = np.append(True, lang[1:] != lang[:-1])
            for size in range(1, longest + 1):
                word = number[begins + np.minimum(size - 1, sizes)]
                new[1:] |= word[1:] != word[:-1]
                first = np.flatnonzero(new)
                counts = np.add.reduceat(f, first)
                # The first and last phrase may go on in other batches.
                kept = counts >= least
                kept[[0, -1]] = True
                kept &= sizes[first] >= size
                at = pa.array(first[kept])
                phrases = [" ".join(found[:size]) for found in words.take(at).to_pylist()]
                yield pa.RecordBatch.from_pydict({
                    "lang": batch["lang"].take(at), "words": pa.array([size] * len(at), pa.int32()),
                    "f": counts[kept], "phrase": pa.array(phrases, pa.string())})

    order = ["lang", "opening"]
    return (openings(dictionary, least, longest).groupBy(*order).agg(F.sum("f").alias("f"))
            .repartitionByRange(*order).sortWithinPartitions(*order)
            .mapInArrow(count, "lang string, words int, f long, phrase string")
            .groupBy("lang", "phrase", "words").agg(F.sum("f").alias("f")).where(F.col("f") >= least))


def _part(words: Column | str, start: Column | int, size: Column | int) -> Column:
    return F.array_join(F.slice(words, start, size), " ")


def weakest_cuts(phrases: DataFrame, totals: DataFrame) -> DataFrame:
    """Each phrase of several words, cut in two where that scores lowest."""
    parts = phrases.select("lang", "phrase", "f")
    cuts = (phrases.where("words > 1").withColumnRenamed("f", "a").withColumn("split", F.split("phrase", " "))
            .withColumn("k", F.explode(F.sequence(F.lit(1), F.col("words") - 1)))
            .select("lang", "phrase", "a", "k", _part("split", F.lit(1), F.col("k")).alias("first"),
                    _part("split", F.col("k") + 1, F.col("words")).alias("rest")))
    both = (cuts.join(parts.withColumnsRenamed({"phrase": "first", "f": "l"}), ["lang", "first"])
            .join(parts.withColumnsRenamed({"phrase": "rest", "f": "r"}), ["lang", "rest"]).join(totals, "lang"))
    score = F.expr("(1000 * cast(a as decimal(19, 0))) * cast(n as decimal(19, 0)) "
                   "div (cast(l as decimal(19, 0)) * cast(r as decimal(19, 0)))")
    lowest = F.min(F.struct(score.alias("score"), "k", "l", "r", "n"))
    return both.groupBy("lang", "phrase", "a").agg(lowest.alias("cut")).select("lang", "phrase", "a", "cut.*")


def outside_longer(phrases: DataFrame) -> DataFrame:
    """Phrases of several words but those that occur in a longer one only."""
    several = phrases.where("words > 1")
    inner = F.flatten(F.transform(F.sequence(F.lit(2), F.col("words") - 1), lambda size: F.transform(
        F.sequence(F.lit(1), F.col("words") - size + 1), lambda start: _part("split", start, size))))
    within = (several.where("words > 2").withColumn("split", F.split("phrase", " "))
              .select("lang", F.explode(inner).alias("phrase"), "f").groupBy("lang", "phrase").agg(F.max("f").alias("longer")))
    return several.join(within, ["lang", "phrase"], "left").where("longer IS NULL OR longer < f").select("lang", "phrase")


def collocations(documents: DataFrame, *, lang_column: str = "lang", text_column: str = "text", least: int = LEAST,
                 longest: int = LONGEST, top: int = TOP) -> DataFrame:
    """The ``top`` phrases of each language: ``lang``, ``rank``, ``phrase``,
    ``a`` (how often it occurs), ``l`` and ``r`` (how often its two parts do),
    ``n`` (words of the language) and ``score``, 1000 * a * n / (l * r) rounded
    down.

    Phrases have 2 to ``longest`` words within one piece of a sentence and
    occur ``least`` times or more.  Those that occur in a longer one only are
    left out.  Ties go to the greater ``a``, then by phrase.  A NULL language
    is ``und``; NULL and empty texts have no words."""
    rows = documents.select(F.coalesce(lang_column, F.lit("und")).alias("lang"), F.col(text_column).alias("text")).where(
        "text IS NOT NULL")
    dictionary = stored(chunk_dictionary(rows, longest), "chunks")
    totals = dictionary.groupBy("lang").agg(F.sum(F.col("own") * F.col("frequency")).alias("n"))
    phrases = stored(frequent_phrases(dictionary, least, longest), "phrases")
    scored = stored(weakest_cuts(phrases, totals).join(outside_longer(phrases), ["lang", "phrase"], "left_semi"), "scored")
    order = [F.desc("score"), F.desc("a"), "phrase"]
    # The best of each share first, so that no task sorts a whole language.
    share = F.pmod(F.xxhash64("phrase"), F.lit(64))
    best = scored.withColumn("share", share).withColumn(
        "place", F.row_number().over(W.partitionBy("lang", "share").orderBy(*order))).where(F.col("place") <= top)
    return best.withColumn("rank", F.row_number().over(W.partitionBy("lang").orderBy(*order)).cast("long")).where(
        F.col("rank") <= top).select("lang", "rank", "phrase", "a", "l", "r", "n", "score")


def document_collocations(spark: SparkSession, folder: str) -> DataFrame:
    """Collocations of all documents."""
    return collocations(table(spark, folder, "documents"))
