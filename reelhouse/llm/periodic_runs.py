"""Periodic runs: stretches of words that repeat themselves, such as a line
copied over and over or a generator stuck in a loop.

The dictionary of basic factors names every stretch of 1, 2, 4, ... words, so
that two stretches are equal when their names are.  For each of these lengths,
factors at regular places are looked up in the words that follow.  Where one
occurs again, the distance is proposed as a period and extended both ways, by
names again, as far as it holds.  Occurrences inside a stretch whose period is
known already lie in arithmetic progression and propose nothing new.  What
remains is deduplicated: one run per stretch, with its smallest period.

Documents are put one after another, with a separator of its own after each,
and searched together.  Names of longer factors are 64-bit hashes.
"""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Iterator
from itertools import compress, count

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

LEAST = 12
WORDS_AT_ONCE = 250_000


def basic_factors(words: np.ndarray, longest: int) -> list[np.ndarray]:
    """Names of the stretches of 1, 2, 4, ... words that start at each
    position, up to the greatest power of two within ``longest``."""
    names = [words.astype(np.uint64)]
    while 2 << len(names) - 1 <= longest:
        left, step = names[-1], 1 << len(names) - 1
        right = np.zeros_like(left)
        right[:-step] = left[step:]
        name = (left * np.uint64(0x9E3779B97F4A7C15)) ^ (right + np.uint64(0x632BE59BD9B4E019))
        name = (name ^ (name >> np.uint64(29))) * np.uint64(0xBF58476D1CE4E5B9)
        names.append(name ^ (name >> np.uint64(32)))
    return names


def _extent(names: list[np.ndarray], at: np.ndarray, period: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The stretch around each ``at`` in which words ``period`` apart are equal."""
    start, stop, last = at.copy(), at.copy(), len(names[0]) - 1
    for k in range(len(names) - 1, -1, -1):
        same = names[k][stop] == names[k][np.minimum(stop + period, last)]
        stop += same.astype(np.int64) << k
        before = start - (1 << k)
        same = (before >= 0) & (names[k][np.maximum(before, 0)] == names[k][np.maximum(before + period, 0)])
        start -= same.astype(np.int64) << k
    return start, stop + period


def find_runs(words: np.ndarray, ends: np.ndarray, least: int = LEAST) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """``start``, ``stop`` and smallest ``period`` of every run of at least
    ``least`` words and two periods, by start, then period.

    ``words`` are numbers.  Each text in it ends in a number found nowhere
    else, at position ``ends``."""
    sizes = np.diff(ends, prepend=-1) - 1
    names = basic_factors(words, max(int(sizes.max(initial=0)), 1))
    room = np.repeat(sizes, sizes + 1)
    runs = [np.zeros((3, 0), np.int64)]
    for k in range(1, len(names)):
        # A run holds its first words up to one period before its end once
        # more.  These are 2 * factor - 1 at least, so a whole factor that
        # starts at a multiple of its length is among them.
        factor = 1 << k
        low, high = (1 if k == 1 else 2 * factor - 1), 4 * factor - 2
        at = np.arange(0, len(words) - 1, factor)
        at = at[room[at] >= max(least, 2 * low)]
        if not len(at):
            continue
        known = np.concatenate(runs, axis=1)
        known = known[:, known[2] <= factor]
        reach = np.zeros(len(words), np.int64)
        np.maximum.at(reach, known[0], known[1])
        reach = np.maximum.accumulate(reach)
        for part in np.array_split(at, len(at) * factor // WORDS_AT_ONCE + 1):
            ahead = part[:, None] + np.arange(low, high + 1)
            row, column = np.nonzero(names[k][np.minimum(ahead, len(words) - 1)] == names[k][part][:, None])
            place, period = part[row], column + low
            new = reach[place] < place + period + factor
            start, stop = _extent(names, place[new], period[new])
            found = np.stack([start, stop, period[new]])
            runs.append(np.unique(found[:, stop - start >= np.maximum(least, 2 * period[new])], axis=1))
    start, stop, period = np.concatenate(runs, axis=1)
    order = np.lexsort((period, stop, start))
    start, stop, period = start[order], stop[order], period[order]
    first = np.ones(len(start), bool)
    first[1:] = (start[1:] != start[:-1]) | (stop[1:] != stop[:-1])
    start, stop, period = start[first], stop[first], period[first]
    order = np.lexsort((period, start))
    return start[order], stop[order], period[order]


def _search(texts: list[list[bytes]], least: int) -> pd.DataFrame:
    """Runs and collapsed text of each text, given as words."""
    numbers = defaultdict(count(len(texts)).__next__)
    ends = np.cumsum([len(words) + 1 for words in texts]) - 1
    codes = np.empty(int(ends[-1]) + 1, np.int64)
    for i, (end, words) in enumerate(zip(ends, texts)):
        codes[end - len(words):end] = list(map(numbers.__getitem__, words))
        codes[end] = i
    start, stop, period = find_runs(codes, ends, least)
    change = np.zeros(len(codes) + 1, np.int64)
    np.add.at(change, start + period, 1)
    np.add.at(change, stop, -1)
    kept = np.cumsum(change) == 0
    bounds = np.searchsorted(start, np.append(0, ends + 1))
    rows = []
    for i, (end, words) in enumerate(zip(ends, texts)):
        own, first = slice(bounds[i], bounds[i + 1]), end - len(words)
        if bounds[i] < bounds[i + 1]:
            words = compress(words, kept[first:end])
        rows.append((start[own] - first, (stop - start)[own], period[own], b" ".join(words).decode()))
    return pd.DataFrame(rows, columns=["start", "length", "period", "collapsed"])


def periodic_runs(documents: DataFrame, *, id_column: str = "doc_id", text_column: str = "text",
                  least: int = LEAST) -> DataFrame:
    """One row per row of ``documents``: id, ``runs`` (start, length and period
    in words, by start, then period) and ``collapsed``, the text with only the
    first period of each run.

    Words are what white space of ASCII separates.  NULL and empty texts have
    no runs and collapse to the empty text.  Rows with a NULL or repeated id
    are texts like any other."""
    def search(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            texts, size, first = [], 0, 0
            for i, text in enumerate(batch["text"], 1):
                texts.append((text or "").encode().split())
                size += len(texts[-1])
                if size >= WORDS_AT_ONCE or i == len(batch):
                    found = _search(texts, least)
                    found.insert(0, "id", batch["id"].iloc[first:i].reset_index(drop=True))
                    yield found
                    texts, size, first = [], 0, i

    id_type = documents.schema[id_column].dataType.simpleString()
    found = documents.select(F.col(id_column).alias("id"), F.col(text_column).alias("text")).mapInPandas(
        search, f"id {id_type}, start array<long>, length array<long>, period array<long>, collapsed string")
    return found.select(F.col("id").alias(id_column), F.arrays_zip("start", "length", "period").alias("runs"), "collapsed")


def run_digests(found: DataFrame) -> DataFrame:
    """What ``periodic_runs`` found, in one line per document: its number of
    runs, the longest one, and digests of all runs and of the collapsed text."""
    longest = F.array_max(F.transform("runs", lambda run: F.struct(
        run["length"].alias("length"), (-run["start"]).alias("before"), (-run["period"]).alias("shorter"))))
    lines = F.transform("runs", lambda run: F.concat_ws(",", run["start"], run["length"], run["period"]))
    return found.withColumn("longest", longest).select(
        "doc_id", F.size("runs").cast("long").alias("n_runs"), (-F.col("longest.before")).alias("start"),
        F.col("longest.length").alias("length"), (-F.col("longest.shorter")).alias("period"),
        F.expr("1000 * longest.length div -longest.shorter").alias("exponent_milli"),
        F.sha2(F.array_join(F.transform(lines, lambda line: F.concat(line, F.lit("\n"))), ""), 256).alias("runs_sha256"),
        F.sha2("collapsed", 256).alias("collapsed_sha256"))
