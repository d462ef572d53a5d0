"""Tagging rows by the SQL LIKE patterns their text matches."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def tag_patterns(df: DataFrame, column: str, patterns: Sequence[str],
                 ignore_case: bool = False, out: str = "pattern") -> DataFrame:
    """One row per (input row, matching pattern), the pattern text in ``out``.

    Matching uses SQL ``LIKE`` (``ILIKE`` when ``ignore_case``): ``%`` any run,
    ``_`` one character.  A row matching several patterns is repeated; a row
    matching none drops.  The patterns are literals, so the optimizer turns
    prefix and substring patterns into plain string tests."""
    if not patterns:
        raise ValueError("at least one pattern is required")
    text = F.col(column)
    tags = [F.when(text.ilike(p) if ignore_case else text.like(p), F.lit(p)) for p in patterns]
    matched = F.filter(F.array(*tags), lambda x: x.isNotNull())
    return df.withColumn(out, F.explode(matched))
