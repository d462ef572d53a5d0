"""Data quality and current-state tables for the rental schema.

* ``validate``: per table and check, the number of violating rows (null and
  duplicate keys, exact copies, null and dangling references), with the
  violating rows optionally written to a quarantine folder per check;
* ``rental_latest_state`` / ``payment_dedup``: the change logs collapsed to
  one row per key and written as tables;
* ``merge_rentals``: an idempotent upsert of a batch of changed rentals into
  a stored current-state table, newest version winning.
"""

from __future__ import annotations

from collections.abc import Iterator

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from reelhouse.landing.files import next_run, write_table
from reelhouse.streaming.tables import add_batch, read_newest
from reelhouse.tables import RENTAL_COLUMNS, RentalTables

# Primary key of each table that has one.
KEYS = {
    "category": "category_id",
    "film": "film_id",
    "actor": "actor_id",
    "inventory": "inventory_id",
    "rental": "rental_id",
    "payment": "payment_id",
    "renter": "customer_id",
    "address": "address_id",
    "city": "city_id",
}

# References checked: (table, column, parent table, parent key).
REFERENCES = [
    ("film_category", "film_id", "film", "film_id"),
    ("film_category", "category_id", "category", "category_id"),
    ("film_actor", "actor_id", "actor", "actor_id"),
    ("film_actor", "film_id", "film", "film_id"),
    ("inventory", "film_id", "film", "film_id"),
    ("rental", "inventory_id", "inventory", "inventory_id"),
    ("rental", "customer_id", "renter", "customer_id"),
    ("payment", "rental_id", "rental", "rental_id"),
    ("payment", "customer_id", "renter", "customer_id"),
    ("renter", "address_id", "address", "address_id"),
    ("address", "city_id", "city", "city_id"),
]

TABLE_ORDER = ["category", "film", "film_category", "actor", "film_actor", "inventory",
               "rental", "payment", "renter", "address", "city"]


class ValidationFailed(RuntimeError):
    """At least one check found violating rows."""


def _violations(t: RentalTables) -> Iterator[tuple[str, str, DataFrame, DataFrame]]:
    """(table, check, count frame with one ``violations`` row, violating rows)."""
    for name in TABLE_ORDER:
        df = getattr(t, name)
        key = KEYS.get(name)
        if key:
            nulls = df.where(F.col(key).isNull())
            yield name, "null_key", nulls.agg(F.count(F.lit(1)).alias("violations")), nulls
            dup_count = df.agg((F.count(F.lit(1)) - F.count_distinct(key)).alias("violations"))
            repeated = df.groupBy(key).agg(F.count(F.lit(1)).alias("n")).where(F.col("n") > 1)
            yield name, "duplicate_key", dup_count, df.join(repeated.select(key), key, "left_semi")
        copies = df.groupBy(*df.columns).agg(F.count(F.lit(1)).alias("n")).where(F.col("n") > 1)
        yield (name, "exact_copy",
               copies.agg(F.coalesce(F.sum(F.col("n") - 1), F.lit(0)).alias("violations")),
               copies.drop("n"))
    for name, col, parent, parent_key in REFERENCES:
        df = getattr(t, name)
        nulls = df.where(F.col(col).isNull())
        yield name, f"null_{col}", nulls.agg(F.count(F.lit(1)).alias("violations")), nulls
        ids = getattr(t, parent).select(F.col(parent_key).alias(col)).where(F.col(col).isNotNull())
        dangling = df.where(F.col(col).isNotNull()).join(ids, col, "left_anti")
        yield name, f"dangling_{col}", dangling.agg(F.count(F.lit(1)).alias("violations")), dangling


def _counts(t: RentalTables) -> DataFrame:
    """Violation counts, one row per (table_name, check).

    Null keys, duplicate keys and null references of a table come from one
    aggregation over that table; exact copies from one distinct count; each
    dangling reference from one anti join."""
    parts = []
    refs_of: dict[str, list[str]] = {}
    for name, col, _, _ in REFERENCES:
        refs_of.setdefault(name, []).append(col)
    for name in TABLE_ORDER:
        df = getattr(t, name)
        key = KEYS.get(name)
        aggs, checks = [], []
        if key:
            aggs += [F.count_if(F.col(key).isNull()).alias("null_key"),
                     (F.count(F.lit(1)) - F.count_distinct(key)).alias("duplicate_key")]
            checks += ["null_key", "duplicate_key"]
        for col in refs_of.get(name, []):
            aggs.append(F.count_if(F.col(col).isNull()).alias(f"null_{col}"))
            checks.append(f"null_{col}")
        if aggs:
            pairs = ", ".join(f"'{c}', CAST(`{c}` AS BIGINT)" for c in checks)
            parts.append(df.agg(*aggs).select(F.lit(name).alias("table_name"),
                                              F.expr(f"stack({len(checks)}, {pairs})")
                                              .alias("check", "violations")))
        parts.append(df.groupBy(*df.columns).agg(F.count(F.lit(1)).alias("n"))
                     .agg(F.coalesce(F.sum(F.col("n") - 1), F.lit(0)).cast("bigint").alias("violations"))
                     .select(F.lit(name).alias("table_name"), F.lit("exact_copy").alias("check"), "violations"))
    for name, col, parent, parent_key in REFERENCES:
        ids = getattr(t, parent).select(F.col(parent_key).alias(col)).where(F.col(col).isNotNull())
        dangling = getattr(t, name).select(col).where(F.col(col).isNotNull()).join(ids, col, "left_anti")
        parts.append(dangling.agg(F.count(F.lit(1)).cast("bigint").alias("violations"))
                     .select(F.lit(name).alias("table_name"), F.lit(f"dangling_{col}").alias("check"),
                             "violations"))
    result = parts[0]
    for p in parts[1:]:
        result = result.unionByName(p)
    return result.select("table_name", "check", F.col("violations").cast("bigint").alias("violations"))


def validate(t: RentalTables, quarantine_root: str | None = None,
             fail_on_violation: bool = False) -> DataFrame:
    """One row per (table_name, check) with its number of violating rows,
    zeros included.  With ``quarantine_root``, each check's violating rows
    are written to ``<root>/<table>/run=<number>/check=<check>/``; with ``fail_on_violation``,
    any violation raises ``ValidationFailed`` after the counts are known."""
    if quarantine_root:
        violating: dict[str, list[DataFrame]] = {}
        for table, check, _, rows in _violations(t):
            violating.setdefault(table, []).append(rows.withColumn("check", F.lit(check)))
        # One write per table; its checks become ``check=<name>`` folders.
        for table, frames in violating.items():
            rows = frames[0]
            for f in frames[1:]:
                rows = rows.unionByName(f)
            rows.write.partitionBy("check").parquet(next_run(rows.sparkSession, f"{quarantine_root.rstrip('/')}/{table}"))
    result = _counts(t)
    if fail_on_violation:
        bad = result.where(F.col("violations") > 0).collect()
        if bad:
            raise ValidationFailed(", ".join(f"{r.table_name}.{r.check}={r.violations}" for r in bad))
    return result


def rental_latest_state(t: RentalTables, path: str) -> DataFrame:
    """The current-state rental table (one row per rental_id), written to ``path``."""
    return write_table(t.current_rentals(), path)


def payment_dedup(t: RentalTables, path: str) -> DataFrame:
    """The payment export without exact copies, written to ``path``."""
    return write_table(t.unique_payments(), path)


def merge_rentals(batch: DataFrame, table: str, number: int) -> None:
    """Upsert changed rentals into the stored current-state table at
    ``table`` as its batch ``number``: a row replaces the stored one only
    when its last_update is greater; merging the same rows twice changes
    nothing."""
    add_batch(batch.select(*RENTAL_COLUMNS), table, number, "rental_id", ["last_update"])


def read_rental_state(spark, table: str) -> DataFrame:
    return read_newest(spark, table, "rental_id", ["last_update"]).select(*RENTAL_COLUMNS)


# Reference SQL (DuckDB) over views named after the tables.

def _validate_sql() -> str:
    parts = []
    for name in TABLE_ORDER:
        key = KEYS.get(name)
        if key:
            parts.append(f"SELECT '{name}' AS table_name, 'null_key' AS \"check\", "
                         f"CAST(count(*) FILTER (WHERE {key} IS NULL) AS BIGINT) AS violations FROM {name}")
            parts.append(f"SELECT '{name}', 'duplicate_key', CAST(count(*) - count(DISTINCT {key}) AS BIGINT) FROM {name}")
        parts.append(f"SELECT '{name}', 'exact_copy', CAST((SELECT count(*) FROM {name}) - "
                     f"(SELECT count(*) FROM (SELECT DISTINCT * FROM {name})) AS BIGINT)")
    for name, col, parent, pkey in REFERENCES:
        parts.append(f"SELECT '{name}', 'null_{col}', CAST(count(*) FILTER (WHERE {col} IS NULL) AS BIGINT) FROM {name}")
        parts.append(f"SELECT '{name}', 'dangling_{col}', CAST(count(*) AS BIGINT) FROM {name} x "
                     f"WHERE {col} IS NOT NULL AND NOT EXISTS (SELECT 1 FROM {parent} p WHERE p.{pkey} = x.{col})")
    return "\nUNION ALL\n".join(parts)


RENTAL_TABLES_VALIDATE_SQL = _validate_sql()

PAYMENT_DEDUP_SQL = """
SELECT payment_id, customer_id, staff_id, rental_id, amount, payment_date FROM (
  SELECT *, row_number() OVER (PARTITION BY payment_id) AS pn__ FROM payment) WHERE pn__ = 1
"""

QUALITY_SQL = {
    "rental_tables_validate": RENTAL_TABLES_VALIDATE_SQL,
    "payment_dedup": PAYMENT_DEDUP_SQL,
}
