"""Mixing sources to target weights.

Tokens are summed per source, which gives each source a repetition rate.
Each document is emitted floor(rate) times, and once more when its hashed
number in [0, 1) lies below the rate's fraction.

The draws of a source with few or uneven documents can miss its target by
far.  So each source tries ``DRAWS`` hash seeds and takes the one that comes
nearest; its draws stay independent of each other and the same in every run.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import Window as W
from pyspark.sql import functions as F

from reelhouse.llm.common import WORD, broadcast_up_to, stored, table, unit_hash

WEIGHTS = (5.0, 2.0, 1.0)
TOTAL_SHARE = 1.5
MOST_REPEATS = 2.0
BROADCAST_SOURCES = 100_000
DRAWS = 64


def word_count(text: Column) -> Column:
    """Number of words between ASCII white space; 0 for NULL."""
    return F.coalesce(F.regexp_count(text, F.lit(WORD)), F.lit(0)).cast("long")


def source_targets(sizes: DataFrame, weights: tuple[float, ...] = WEIGHTS, total_share: float = TOTAL_SHARE,
                   most_repeats: float = MOST_REPEATS) -> DataFrame:
    """Add ``target`` to one row per source (``source``, ``source_size``).

    Sources in code-point order, NULL last, weigh ``weights`` in turn and
    share ``total_share`` of all sizes.  No target exceeds ``most_repeats``
    times its source's size: in order of that limit per weight, a source
    either reaches it, or it and all later ones split what is left by weight.
    """
    everything = W.orderBy(F.col("source").asc_nulls_last())
    ranked = sizes.withColumn("turn", (F.row_number().over(everything) - 1) % len(weights))
    weight = F.element_at(F.array(*map(F.lit, weights)), (F.col("turn") + 1).cast("int"))
    limited = ranked.withColumn("weight", weight).withColumn("most", F.col("source_size") * most_repeats)
    by_limit = W.orderBy(F.col("most") / F.col("weight"), F.col("source").asc_nulls_last())
    before = by_limit.rowsBetween(W.unboundedPreceding, -1)
    whole = W.rowsBetween(W.unboundedPreceding, W.unboundedFollowing)
    left = F.sum("source_size").over(whole) * total_share - F.coalesce(F.sum("most").over(before), F.lit(0.0))
    weights_left = F.sum("weight").over(whole) - F.coalesce(F.sum("weight").over(before), F.lit(0.0))
    level = limited.withColumn("level", left / weights_left)
    open_level = F.max(F.when(F.col("level") * F.col("weight") <= F.col("most"), F.col("level"))).over(whole)
    return level.withColumn("open_level", open_level).select(
        "source", "source_size",
        F.least("most", F.coalesce(F.col("open_level") * F.col("weight"), F.col("most"))).alias("target"))


def _copies(key: Column, seed: Column) -> Column:
    """How often a document is emitted at its source's ``rate``."""
    rate = F.col("rate")
    return (F.floor(rate) + (unit_hash(key, seed=seed) < rate - F.floor(rate)).cast("int")).cast("int")


def source_rates(sizes: DataFrame, first_seed: int = 9) -> DataFrame:
    """One row per source: ``source``, ``source_size``, ``target``, its ``rate``
    of repetition and the ``seed`` whose draws come nearest to the target.

    ``sizes`` has one row per document: ``id``, ``source`` and ``size``."""
    targets = source_targets(sizes.groupBy("source").agg(F.sum("size").alias("source_size")))
    rate = F.when(F.col("source_size") > 0, F.col("target") / F.col("source_size")).otherwise(F.lit(0.0))
    rates = stored(targets.withColumn("rate", rate), "source-rates")
    small = broadcast_up_to(rates.withColumnRenamed("source", "of"), BROADCAST_SOURCES)
    seeds = F.explode(F.sequence(F.lit(first_seed), F.lit(first_seed + DRAWS - 1)))
    taken = (sizes.join(small, F.col("source").eqNullSafe(F.col("of"))).withColumn("seed", seeds)
             .groupBy("source", "seed", "target").agg(F.sum(_copies(F.col("id"), F.col("seed")) * F.col("size")).alias("taken")))
    best = taken.groupBy(F.col("source").alias("of")).agg(
        F.min(F.struct(F.abs(F.col("taken") - F.col("target")).alias("miss"), "seed"))["seed"].alias("seed"))
    return rates.join(best, F.col("source").eqNullSafe(F.col("of"))).drop("of")


def with_copies(documents: DataFrame, *, id_column: str = "doc_id", text_column: str = "text",
                source_column: str = "source", seed: int = 9) -> DataFrame:
    """Each row of ``documents`` as struct ``row``, with ``size`` (words), its
    source's ``source_size`` and ``target``, and ``copies``, how often the mix
    emits it.  Rows that share an id and a source share their random number."""
    rows = documents.select(F.struct(*[F.col(f"`{c}`") for c in documents.columns]).alias("row")).withColumn(
        "size", word_count(F.col("row")[text_column]))
    sizes = stored(documents.select(F.col(id_column).alias("id"), F.col(source_column).alias("source"),
                                    word_count(F.col(text_column)).alias("size")), "document-sizes")
    rates = broadcast_up_to(stored(source_rates(sizes, seed), "source-seeds"), BROADCAST_SOURCES)
    return (rows.join(rates, F.col("row")[source_column].eqNullSafe(F.col("source")))
            .withColumn("copies", _copies(F.col("row")[id_column], F.col("seed"))).drop("source", "rate", "seed"))


def mix_sources(documents: DataFrame, **columns) -> DataFrame:
    """The mix itself: rows of ``documents``, each as often as ``with_copies`` says."""
    copies = with_copies(documents, **columns).where("copies > 0")
    return copies.select("row", F.explode(F.sequence(F.lit(1), "copies")).alias("copy")).select("row.*")


def document_mix(spark: SparkSession, folder: str) -> DataFrame:
    """How many words the mix takes from every document, repeats counted."""
    documents = table(spark, folder, "documents").select("doc_id", "text", "source")
    return with_copies(documents).select(
        F.col("row.doc_id").alias("doc_id"), "size", "source_size", "target",
        (F.col("copies") * F.col("size")).alias("taken"))
