"""Exact duplicates against immutable snapshots.

A snapshot is written once for a set of documents: one row per distinct text
(its SHA-256 digest, the newest document, the number of copies), and static
binary-fuse filters of one byte per entry, one for each shard of digests.
Later batches only read it.  A new batch is first grouped on its own.  Its
digests pass the stored filters; those that no filter knows are new for
certain.  Only the others are joined with the snapshot's rows, and of those
that meet, the texts themselves are compared byte by byte.
"""

from __future__ import annotations

import math
from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from reelhouse.llm.common import broadcast_up_to, stored, table
from reelhouse.session import new_work_dir

SHARD = 500_000
BROADCAST_TEXTS = 100_000
UPPER, LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"


def _mix(keys: np.ndarray, seed: int) -> np.ndarray:
    h = keys + np.uint64(seed * 0x9E3779B97F4A7C15 % (1 << 64))
    for shift, factor in ((33, 0xFF51AFD7ED558CCD), (33, 0xC4CEB9FE1A85EC53)):
        h = (h ^ (h >> np.uint64(shift))) * np.uint64(factor)
    return h ^ (h >> np.uint64(33))


@dataclass
class FuseFilter:
    """Answers whether a 64-bit key may be in a fixed set.  Never wrong about
    members; about one in 256 other keys passes."""

    seed: int
    segment: int
    starts: int
    cells: np.ndarray

    @staticmethod
    def places(hashes: np.ndarray, segment: int, starts: int) -> np.ndarray:
        """Three cells per key, in neighbouring segments."""
        first = ((hashes >> np.uint64(32)) * np.uint64(starts) >> np.uint64(32)).astype(np.int64)
        inside = np.uint64(segment - 1)
        second = (first + segment) ^ ((hashes >> np.uint64(18)) & inside).astype(np.int64)
        third = (first + 2 * segment) ^ (hashes & inside).astype(np.int64)
        return np.stack([first, second, third])

    @staticmethod
    def marks(hashes: np.ndarray) -> np.ndarray:
        return (hashes ^ (hashes >> np.uint64(32))).astype(np.uint8)

    @classmethod
    def build(cls, keys: np.ndarray) -> "FuseFilter":
        """Keys that own a cell alone are set aside, round by round, until none
        is left; in reverse order each then sets its cell so that its three
        cells add up to its mark.  A seed that leaves a knot is replaced."""
        keys = np.unique(keys.astype(np.uint64))
        n = max(len(keys), 2)
        segment = min(1 << int(math.log(n) / math.log(3.33) + 2.25), 1 << 18)
        room = n * max(1.125, 0.875 + 0.25 * math.log(1e6) / math.log(n))
        starts = max(1, math.ceil(room / segment) - 2) * segment
        seed = 0
        while True:
            seed += 1
            hashes = _mix(keys, seed)
            places, left, rounds = cls.places(hashes, segment, starts), np.arange(len(keys)), []
            while len(left):
                flat = places[:, left].ravel()
                owners = np.bincount(flat, minlength=starts + 2 * segment)
                lone = owners[places[:, left]] == 1
                free = lone.any(axis=0)
                if not free.any():
                    break
                rounds.append((left[free], lone[:, free].argmax(axis=0)))
                left = left[~free]
            if not len(left):
                break
        cells, marks = np.zeros(starts + 2 * segment, np.uint8), cls.marks(hashes)
        for chosen, which in reversed(rounds):
            at = places[:, chosen]
            cells[at[which, np.arange(len(chosen))]] = marks[chosen] ^ np.bitwise_xor.reduce(cells[at], axis=0)
        return cls(seed, segment, starts, cells)

    def may_hold(self, keys: np.ndarray) -> np.ndarray:
        hashes = _mix(keys.astype(np.uint64), self.seed)
        at = self.places(hashes, self.segment, self.starts)
        return np.bitwise_xor.reduce(self.cells[at], axis=0) == self.marks(hashes)


def normalised(text: Column) -> Column:
    """A text as it is compared: A to Z in lower case, NULL as empty."""
    return F.translate(F.coalesce(text, F.lit("")), UPPER, LOWER)


def digests(documents: DataFrame, id_column: str = "doc_id", text_column: str = "text") -> DataFrame:
    """``id``, normalised ``text`` and ``digest`` (its hexadecimal SHA-256)."""
    rows = documents.select(F.col(id_column).alias("id"), normalised(F.col(text_column)).alias("text"))
    return rows.withColumn("digest", F.sha2("text", 256))


def grouped(rows: DataFrame) -> DataFrame:
    """One row per digest: the largest id as ``keep_id``, and ``group_size``."""
    return rows.groupBy("digest").agg(F.max("id").alias("keep_id"), F.count("*").alias("group_size"))


def _key(digest: Column) -> Column:
    return F.conv(F.substring(digest, 1, 15), 16, 10).cast("long")


def build_filters(groups: DataFrame, shards: int) -> DataFrame:
    """One filter per shard of a snapshot's digests."""
    def build(group: pd.DataFrame) -> pd.DataFrame:
        made = FuseFilter.build(group["key"].to_numpy())
        return pd.DataFrame({"shard": group["shard"].iloc[:1], "seed": made.seed, "segment": made.segment,
                             "starts": made.starts, "cells": [made.cells.tobytes()]})

    keyed = groups.select(_key(F.col("digest")).alias("key"))
    return keyed.withColumn("shard", F.col("key") % shards).groupBy("shard").applyInPandas(
        build, "shard long, seed long, segment long, starts long, cells binary")


def write_snapshot(documents: DataFrame, path: str) -> None:
    """Write the snapshot of ``documents`` (see ``digests``) to a new folder:
    its distinct texts under ``groups``, its filters under ``filters``."""
    spark = documents.sparkSession
    grouped(documents).write.parquet(f"{path}/groups")
    groups = spark.read.parquet(f"{path}/groups")
    shards = max(1, math.ceil(groups.count() / SHARD))
    build_filters(groups, shards).withColumn("shards", F.lit(shards)).write.parquet(f"{path}/filters")


def screen(batch: DataFrame, filters: DataFrame) -> DataFrame:
    """The digests of ``batch`` (one row each) that the snapshot may hold."""
    shards = filters.agg(F.max("shards")).first()[0] or 1
    slices = max(1, math.ceil(batch.count() / shards / SHARD))  # a batch may be far larger than the snapshot

    def probe(rows: pd.DataFrame, found: pd.DataFrame) -> pd.DataFrame:
        if not len(found) or not len(rows):
            return rows[["digest"]].iloc[:0]
        own = found.iloc[0]
        held = FuseFilter(int(own["seed"]), int(own["segment"]), int(own["starts"]), np.frombuffer(own["cells"], np.uint8))
        return rows.loc[held.may_hold(rows["key"].to_numpy()), ["digest"]]

    keyed = batch.select("digest", _key(F.col("digest")).alias("key")).withColumns(
        {"shard": F.col("key") % shards, "slice": F.pmod(F.xxhash64("digest"), F.lit(slices))})
    copied = filters.withColumn("slice", F.expr(f"explode(sequence(0L, {slices - 1}L))"))
    return keyed.groupBy("shard", "slice").cogroup(copied.groupBy("shard", "slice")).applyInPandas(probe, "digest string")


def known_texts(path: str, earlier: DataFrame, later: DataFrame, batch: DataFrame) -> DataFrame:
    """``digest``, ``old_id`` and ``old_size`` of the texts that both the
    snapshot at ``path``, taken of ``earlier``, and ``later`` hold, byte for
    byte.  ``batch`` has the groups of ``later``."""
    spark = later.sparkSession
    old = spark.read.parquet(f"{path}/groups").select("digest", F.col("keep_id").alias("old_id"), F.col("group_size").alias("old_size"))
    hits = screen(batch, spark.read.parquet(f"{path}/filters"))
    met = stored(batch.join(hits, "digest").select("digest", "keep_id").join(old, "digest"), "digests-met")

    def texts(documents: DataFrame, key: str) -> DataFrame:
        wanted = broadcast_up_to(met.select(F.col("digest").alias("of"), key), BROADCAST_TEXTS)
        return documents.join(wanted, (F.col("digest") == F.col("of")) & F.col("id").eqNullSafe(F.col(key))).select("digest", "text")

    same = texts(later, "keep_id").join(texts(earlier, "old_id"), ["digest", "text"], "left_semi").select("digest").distinct()
    return met.join(same, "digest").select("digest", "old_id", "old_size")


def exact_duplicates(earlier: DataFrame, later: DataFrame, snapshot: str | None = None) -> DataFrame:
    """One row per row of both: ``id``, ``keep_id``, ``group_size``, ``kept``
    and ``digest``.  Both are frames of ``digests``; ``snapshot`` is the folder
    that ``write_snapshot`` filled from ``earlier``, and is made when missing.

    Of equal texts the largest id stays; a NULL id stays only when no other
    does.  Rows that repeat the id that stays all stay."""
    spark = later.sparkSession
    if snapshot is None:
        snapshot = new_work_dir(spark, "snapshot")
        write_snapshot(earlier, snapshot)
    batch = stored(grouped(later), "batch")
    known = stored(known_texts(snapshot, earlier, later, batch), "known-texts")
    both = known.join(batch, "digest").select(
        "digest", F.greatest("keep_id", "old_id").alias("all_id"), (F.col("group_size") + F.col("old_size")).alias("all_size"))

    def labelled(rows: DataFrame, groups: DataFrame) -> DataFrame:
        merged = groups.join(both, "digest", "left").select(
            "digest", F.when(F.col("all_size").isNull(), F.col("keep_id")).otherwise(F.col("all_id")).alias("keep_id"),
            F.coalesce("all_size", "group_size").alias("group_size"))
        return rows.select("id", "digest").join(merged, "digest").select(
            "id", "keep_id", "group_size", F.col("id").eqNullSafe(F.col("keep_id")).alias("kept"), "digest")

    return labelled(earlier, spark.read.parquet(f"{snapshot}/groups")).unionByName(labelled(later, batch))


def document_copies(spark: SparkSession, folder: str) -> DataFrame:
    """Exact copies among all documents.  The lower half of the range of ids
    forms the stored snapshot, the upper half arrives as a new batch."""
    documents = table(spark, folder, "documents")
    ends = documents.agg(F.min("doc_id").alias("low"), F.max("doc_id").alias("high")).first()
    later = F.coalesce(F.col("doc_id") > ((ends.low or 0) + (ends.high or 0)) // 2, F.lit(False))
    return exact_duplicates(digests(documents.where(~later)), digests(documents.where(later))).select(
        F.col("id").alias("doc_id"), "keep_id", "group_size", "kept", F.col("digest").alias("text_sha256"))
