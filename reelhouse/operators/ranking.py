"""Ranking operators: top-k, top-n with ties, and ranked slices per group.

All of them run after an aggregation, so the rows they order are groups,
not raw facts.  ``top_k`` plans as ``TakeOrderedAndProject`` (each task keeps
its own k best rows, then one merge), and a rank filter against a literal
plans as ``WindowGroupLimit`` below the exchange, so only candidate rows move.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def _order(by: str | Column, ascending: bool, nulls_first: bool) -> Column:
    c = F.col(by) if isinstance(by, str) else by
    if ascending:
        return c.asc_nulls_first() if nulls_first else c.asc_nulls_last()
    return c.desc_nulls_first() if nulls_first else c.desc_nulls_last()


def top_k(df: DataFrame, by: str | Column, k: int, tie_break: Sequence[str] = (),
          ascending: bool = False, nulls_first: bool = False) -> DataFrame:
    """The ``k`` rows with the largest (or smallest) ``by``; ties are cut by
    ``tie_break`` ascending, so the result is repeatable.  NULL measures rank
    below every number unless ``nulls_first``."""
    if k < 0:
        raise ValueError("k must be >= 0")
    order = [_order(by, ascending, nulls_first)] + [F.col(c).asc_nulls_last() for c in tie_break]
    return df.orderBy(*order).limit(k)


def rank_column(by: str | Column, method: str = "dense", ascending: bool = False,
                partition_by: Sequence[str] = (), nulls_first: bool = False) -> Column:
    """A rank of ``by`` over the whole frame or within ``partition_by``.

    ``method`` is ``"dense"`` (no gaps after ties) or ``"rank"`` (gaps)."""
    w = Window.partitionBy(*partition_by).orderBy(_order(by, ascending, nulls_first))
    if method == "dense":
        return F.dense_rank().over(w)
    if method == "rank":
        return F.rank().over(w)
    raise ValueError(f"unknown rank method {method!r}")


def ranked_overall(df: DataFrame, by: str, method: str = "dense", ascending: bool = False,
                   rank_name: str = "rank") -> DataFrame:
    """``df`` with the rank of ``by`` over the whole frame.  Only the distinct
    values are put in one order; the rows get their value's rank by a join.
    Rows where ``by`` is NULL drop."""
    values = df.groupBy(by).agg(F.count("*").alias("rows"))
    order = _order(by, ascending, False)
    rank = (F.dense_rank().over(Window.orderBy(order)) if method == "dense" else
            F.sum("rows").over(Window.orderBy(order)) - F.col("rows") + 1)
    return df.join(values.select(by, rank.alias(rank_name)), by).select(*df.columns, rank_name)


def top_n_with_ties(df: DataFrame, by: str | Column, n: int, method: str = "dense",
                    ascending: bool = False, partition_by: Sequence[str] = (),
                    rank_name: str = "rank") -> DataFrame:
    """Every row ranked ``n`` or better; can return more than ``n`` rows."""
    ranked = (df.withColumn(rank_name, rank_column(by, method, ascending, partition_by)) if partition_by else
              ranked_overall(df, by, method, ascending, rank_name))
    return ranked.where(F.col(rank_name) <= F.lit(n))


def first_per_group(df: DataFrame, group: Sequence[str], by: str | Column,
                    tie_break: Sequence[str] = (), nulls_first: bool = False) -> DataFrame:
    """One row per group: the one with the largest ``by`` (NULL lowest unless
    ``nulls_first``), ties to the smallest ``tie_break``.

    Meant for already aggregated candidates (a handful per group), where a
    sort inside each group is cheap."""
    w = Window.partitionBy(*group).orderBy(
        _order(by, False, nulls_first), *[F.col(c).asc_nulls_last() for c in tie_break])
    return (df.withColumn("_pos", F.row_number().over(w))
            .where(F.col("_pos") == 1).drop("_pos"))
