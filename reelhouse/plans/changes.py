"""What changed between two dumps of a table.

Rows are compared by fingerprint first, so only keys and fingerprints of whole
dumps are shuffled.  Full rows are joined for keys that differ.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

INSERTED, CHANGED, DELETED = "inserted", "changed", "deleted"


def _fingerprint(columns: list[str]) -> Column:
    """128 bits that tell rows apart, NULL from the empty text included."""
    values = [value for name in columns for value in (F.col(name).isNull(), F.col(name))]
    return F.struct(F.xxhash64(F.lit(1), *values).alias("a"), F.xxhash64(F.lit(2), *values).alias("b"))


def dump_changes(old: DataFrame, new: DataFrame, key: str) -> DataFrame:
    """One row per ``key`` that differs: ``key``, ``change``, ``changed_columns``
    (empty unless 'changed') and the other columns of the new row, NULL for
    deleted ones.  Keys are unique in a dump and never NULL."""
    columns = [name for name in new.columns if name != key]
    sides = [dump.select(key, _fingerprint(columns).alias(name)) for dump, name in ((old, "was"), (new, "now"))]
    differing = sides[0].join(sides[1], key, "full").where(~F.col("was").eqNullSafe(F.col("now"))).select(
        key, F.when(F.col("was").isNull(), INSERTED).when(F.col("now").isNull(), DELETED).otherwise(CHANGED).alias("change"))
    before = old.select(key, F.struct(*columns).alias("before"))
    after = new.select(key, F.struct(*columns).alias("after"))
    changed = F.array_compact(F.array(*[
        F.when(~F.col(f"before.`{name}`").eqNullSafe(F.col(f"after.`{name}`")), F.lit(name)) for name in columns]))
    return (differing.join(after, key, "left").join(before, key, "left")
            .select(key, "change", F.when(F.col("change") == CHANGED, changed).otherwise(F.array().cast("array<string>"))
                    .alias("changed_columns"), *[F.col(f"after.`{name}`").alias(name) for name in columns]))


def apply_changes(old: DataFrame, changes: DataFrame, key: str) -> DataFrame:
    """The newer dump: ``old`` with ``changes`` applied."""
    return old.join(changes.select(key), key, "left_anti").select(*old.columns).unionByName(
        changes.where(F.col("change") != DELETED).select(*old.columns))
