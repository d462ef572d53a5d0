"""Near-duplicate documents by MinHash with tensored banding.

A document is the set of its five-word shingles.  Two collections of
``BANDS`` short hashes, each made of ``ROWS`` minhashes, are enough for
``BANDS`` squared tables: a table's key combines one hash of either
collection.  Documents that meet under a key may be alike.

What such meetings connect is a cluster, and every candidate pair lies inside
one.  Within a cluster an exact set join on the full shingle sets finds the
links.  It skips pairs that are connected already, so a large group of near
copies costs little more than its members; clusters beyond ``BLOCK`` shingles
are joined block by block.  Only edges that connect something leave a task.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
import xxhash
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import Window as W
from pyspark.sql import functions as F

from reelhouse.llm.common import broadcast_up_to, stored, table
from reelhouse.operators.graph import edge_components

SHINGLE = 5
PERCENT = 75
ROWS, BANDS = 3, 12
BLOCK = 1_000_000
BROADCAST_IDS = 1_000_000


def shingle_set(text: str | None, words: int = SHINGLE) -> np.ndarray:
    """Sorted distinct hashes of a text's shingles, ASCII letters lower-cased.
    Fewer words make one shingle; no words, or NULL, make none."""
    hashes = np.fromiter(map(xxhash.xxh3_64_intdigest, (text or "").encode().lower().split()), np.uint64)
    if not len(hashes):
        return hashes
    size = min(words, len(hashes))
    found = np.full(len(hashes) - size + 1, size, np.uint64)
    for i in range(size):
        found = (found ^ hashes[i:len(hashes) - size + 1 + i]) * np.uint64(0x9E3779B97F4A7C15)
        found ^= found >> np.uint64(31)
    return np.unique(found)


def band_hashes(shingles: np.ndarray) -> np.ndarray:
    """The 2 x BANDS short hashes of a set that is not empty."""
    draw = np.random.RandomState(7)
    factor = draw.randint(0, 1 << 32, 2 * BANDS * ROWS, np.uint64).astype(np.uint32) | np.uint32(1)
    shift = draw.randint(0, 1 << 32, 2 * BANDS * ROWS, np.uint64).astype(np.uint32)
    low = np.full(len(factor), 0xFFFFFFFF, np.uint32)
    for start in range(0, len(shingles), 4096):
        part = (shingles[start:start + 4096] >> np.uint64(32)).astype(np.uint32)
        low = np.minimum(low, (part[:, None] * factor + shift).min(axis=0))
    key = np.zeros(2 * BANDS, np.uint64)
    for column in low.reshape(2 * BANDS, ROWS).T:
        key = (key ^ column) * np.uint64(0x9E3779B97F4A7C15)
        key ^= key >> np.uint64(29)
    return key.view(np.int64)


def signatures(documents: DataFrame) -> DataFrame:
    """``id``, ``n_shingles``, ``digest`` of the set and its ``bands`` for rows
    of ``id`` and ``text``.  Equal sets have equal digests; empty ones none."""
    def sign(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            rows = []
            for key, text in zip(batch["id"], batch["text"]):
                found = shingle_set(text)
                rows.append((key, len(found), xxhash.xxh3_128_digest(found.tobytes()), band_hashes(found))
                            if len(found) else (key, 0, None, None))
            yield pd.DataFrame(rows, columns=["id", "n_shingles", "digest", "bands"]).astype({"id": batch["id"].dtype})

    id_type = documents.schema["id"].dataType.simpleString()
    return documents.select("id", "text").mapInPandas(
        sign, f"id {id_type}, n_shingles long, digest binary, bands array<long>")


def candidate_links(sets: DataFrame) -> DataFrame:
    """Each document with the smallest one that shares a table key with it."""
    first, second = F.col("bands"), F.col("bands")
    tables = F.sequence(F.lit(0), F.lit(BANDS * BANDS - 1))
    keys = F.transform(tables, lambda t: F.xxhash64(
        t, F.get(first, (t / BANDS).cast("int")), F.get(second, t % BANDS + BANDS)))
    lowest = F.min("id").over(W.partitionBy("key"))
    return (sets.select("id", F.explode(keys).alias("key")).withColumn("lowest", lowest)
            .where("id != lowest").select("id", "lowest").distinct())


def connecting_links(sets: list[np.ndarray], side: np.ndarray, percent: int = PERCENT) -> list[tuple[int, int]]:
    """Links that connect a list of sets as all their links would.

    Two sets are linked when their intersection has at least ``percent`` per
    cent of their union.  With both sides 0 and 1 present, only links across
    are looked for.  Two linked sets share one of their rarest members, so only
    sets that do are compared, and only while not connected yet."""
    size = np.array([len(s) for s in sets])
    _, members, frequency = np.unique(np.concatenate(sets), return_inverse=True, return_counts=True)
    rank = np.empty(len(frequency), np.int64)
    rank[np.argsort(frequency, kind="stable")] = np.arange(len(frequency))
    ordered = [np.sort(s) for s in np.split(rank[members], np.cumsum(size)[:-1])]
    rare = [s[:len(s) - -(-len(s) * percent // 100) + 1] for s in ordered]
    token, owner = np.concatenate(rare), np.repeat(np.arange(len(sets)), [len(r) for r in rare])
    order = np.argsort(token, kind="stable")
    token, owner = token[order], owner[order]
    across = side.min() != side.max()
    group, links, own = np.arange(len(sets)), [], np.zeros(len(frequency), bool)
    for i in range(len(sets)):
        left, right = np.searchsorted(token, rare[i]), np.searchsorted(token, rare[i], "right")
        near = np.unique(np.concatenate([owner[a:b] for a, b in zip(left, right)]))
        near = near[(near < i) & (group[near] != group[i]) & (100 * np.minimum(size[near], size[i])
                                                             >= percent * np.maximum(size[near], size[i]))]
        if across:
            near = near[side[near] != side[i]]
        own[ordered[i]] = True
        for j in near:
            if group[j] != group[i]:
                shared = np.count_nonzero(own[ordered[j]])
                if 100 * shared >= percent * (size[i] + size[j] - shared):
                    links.append((i, j))
                    group[group == group[j]] = group[i]
        own[ordered[i]] = False
    return links


def verified_links(documents: DataFrame, sets: DataFrame, candidates: DataFrame) -> DataFrame:
    """Edges ``a``, ``b`` between documents whose full sets are alike, enough
    of them to connect what all such pairs connect."""
    clusters = stored(edge_components(candidates, "id", "lowest").withColumnRenamed("component", "cluster")
                      .join(sets.select("id", "n_shingles"), "id"), "clusters")
    blocks = clusters.groupBy("cluster").agg(F.ceil(F.sum("n_shingles") / BLOCK).cast("int").alias("blocks"))
    own = F.pmod(F.xxhash64("id"), F.col("blocks")).cast("int")
    placed = clusters.join(blocks, "cluster").select("id", "cluster", "blocks", own.alias("own"))
    id_type = documents.schema["id"].dataType.simpleString()

    def shingle(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            found = [shingle_set(text).view(np.int64) for text in batch["text"]]
            yield batch.drop(columns="text").assign(shingles=found)

    def join(group: pd.DataFrame) -> pd.DataFrame:
        group = group.drop_duplicates("id")
        ids = group["id"].to_numpy()
        links = connecting_links(list(group["shingles"]), (group["own"] == group["low"]).to_numpy(int))
        return pd.DataFrame({"a": [ids[i] for i, _ in links], "b": [ids[j] for _, j in links]}, dtype=ids.dtype)

    texts = documents.join(broadcast_up_to(placed, BROADCAST_IDS), "id").select("id", "cluster", "blocks", "own", "text")
    other = F.explode(F.sequence(F.lit(0), F.col("blocks") - 1))
    return (texts.mapInPandas(shingle, f"id {id_type}, cluster {id_type}, blocks int, own int, shingles array<long>")
            .withColumn("other", other)
            .withColumns({"low": F.least("own", "other"), "high": F.greatest("own", "other")})
            .groupBy("cluster", "low", "high").applyInPandas(join, f"a {id_type}, b {id_type}"))


def near_duplicates(documents: DataFrame, *, id_column: str = "doc_id", text_column: str = "text") -> DataFrame:
    """One row per row of ``documents``: id, ``n_shingles``, ``component_id``
    (the smallest id that links lead to, its own included) and ``kept``, true
    for the one document of each component that stays.

    Texts without words are linked with nothing.  Ids should be unique; rows
    that repeat an id count as one document.  Rows with a NULL id stay, and
    their component is NULL unless another row has the same shingles."""
    rows = documents.select(F.col(id_column).alias("id"), F.col(text_column).alias("text"))
    signed = stored(signatures(rows), "signatures")
    sets = stored(signed.where("digest IS NOT NULL").groupBy("digest").agg(
        F.min("id").alias("id"), F.min_by("bands", "id").alias("bands"), F.first("n_shingles").alias("n_shingles")
    ).where("id IS NOT NULL"), "distinct-sets")
    links = stored(verified_links(rows, sets, candidate_links(sets)), "near-links")
    components = edge_components(links).withColumnRenamed("id", "first")
    labels = (sets.select("digest", F.col("id").alias("first")).join(components, "first", "left")
              .select("digest", F.coalesce("component", "first").alias("component")))
    component = F.coalesce("component", "id")
    return signed.select("id", "n_shingles", "digest").join(labels, "digest", "left").select(
        F.col("id").alias(id_column), "n_shingles", component.alias("component_id"),
        F.coalesce(F.col("id") == component, F.lit(True)).alias("kept"))


def document_near_duplicates(spark: SparkSession, folder: str) -> DataFrame:
    """Near-duplicate component of every document."""
    return near_duplicates(table(spark, folder, "documents"))
