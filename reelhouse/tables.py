"""Loading the rental schema and deriving its current state.

The raw exports are change logs, not clean tables: a rental appears once per
version, payments and bridge rows can be exact copies.  Reports read the
*current state* derived here:

* ``current_rentals``: one row per ``rental_id``, its version with the
  greatest ``last_update``;
* ``unique_payments``: one row per ``payment_id``;
* ``distinct_pairs``: a bridge table as its distinct key pairs.

All three are aggregations with map-side partial aggregation, so exact copies
and versions collapse before the shuffle, and a hot key (a corporate account
holding a tenth of all rentals) costs no more than its distinct rows.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

# The eleven tables of the rental schema and the columns the library relies on.
RENTAL_SCHEMA_COLUMNS = {
    "category": ["category_id", "name"],
    "film": ["film_id", "title", "rental_duration"],
    "film_category": ["film_id", "category_id"],
    "actor": ["actor_id", "first_name", "last_name"],
    "film_actor": ["actor_id", "film_id"],
    "inventory": ["inventory_id", "film_id", "store_id"],
    "rental": ["rental_id", "rental_date", "inventory_id", "customer_id",
               "return_date", "last_update"],
    "payment": ["payment_id", "customer_id", "rental_id", "amount", "payment_date"],
    "renter": ["customer_id", "address_id", "active", "email"],
    "address": ["address_id", "city_id"],
    "city": ["city_id", "city"],
}

DATABASE_NAMES = {"renter": "customer"}

RENTAL_COLUMNS = ["rental_id", "rental_date", "inventory_id", "customer_id",
                  "return_date", "staff_id", "last_update"]
PAYMENT_COLUMNS = ["payment_id", "customer_id", "staff_id", "rental_id", "amount",
                   "payment_date"]


def table_path(root: str, name: str) -> str:
    return f"{root.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, root: str, name: str) -> DataFrame:
    """One table of a folder holding ``<name>.parquet`` per table."""
    return spark.read.parquet(table_path(root, name))


class RentalTables:
    """The eleven rental tables as attributes, from ``read``, a function of a
    table's name, or given one by one.  A table is opened, and checked for
    required columns, when it is first used."""

    def __init__(self, read: Callable[[str], DataFrame] | None = None, **tables: DataFrame):
        self._read = read or tables.__getitem__

    def __getattr__(self, name: str) -> DataFrame:
        if name not in RENTAL_SCHEMA_COLUMNS:
            raise AttributeError(name)
        df = self._read(name)
        missing = [c for c in RENTAL_SCHEMA_COLUMNS[name] if c not in df.columns]
        if missing:
            raise ValueError(f"table {name} lacks columns {missing}")
        setattr(self, name, df)
        return df

    @classmethod
    def load(cls, spark: SparkSession, root: str) -> "RentalTables":
        return cls(lambda name: read_table(spark, root, name))

    @classmethod
    def from_database(cls, read: Callable[[str], DataFrame]) -> "RentalTables":
        """The tables by their names in the rental database, where ``renter``
        is called ``customer``.  ``read`` gives the table of a name."""
        return cls(lambda name: read(DATABASE_NAMES.get(name, name)))

    # Current state ---------------------------------------------------------

    def current_rentals(self) -> DataFrame:
        return current_rentals(self.rental)

    def unique_payments(self) -> DataFrame:
        return unique_payments(self.payment)

    def payments_by_rental(self) -> DataFrame:
        return payments_by_rental(self.payment)

    def film_category_pairs(self) -> DataFrame:
        return distinct_pairs(self.film_category, "film_id", "category_id")

    def film_actor_pairs(self) -> DataFrame:
        return distinct_pairs(self.film_actor, "actor_id", "film_id")


def latest_per_key(df: DataFrame, key: str, order_by: list[str],
                   columns: list[str] | None = None) -> DataFrame:
    """One row per ``key``: the row with the greatest ``order_by`` values.

    Each column has its own ``max_by``, so a query reads only the columns it
    uses, and each task keeps only the newest row per key before the shuffle.
    Rows whose ordering values are fully equal must be copies (they are
    interchangeable).
    """
    columns = columns or df.columns
    newest = F.col(order_by[0]) if len(order_by) == 1 else F.struct(*order_by)
    return (df.groupBy(key).agg(*[F.max_by(c, newest).alias(c) for c in columns if c != key])
            .select(*columns))


def current_rentals(rental: DataFrame) -> DataFrame:
    """One row per rental_id: the version with the greatest last_update."""
    cols = [c for c in RENTAL_COLUMNS if c in rental.columns]
    return latest_per_key(rental, "rental_id", ["last_update"], cols)


def unique_payments(payment: DataFrame) -> DataFrame:
    """One row per payment_id; rows sharing a payment_id are exact copies."""
    return payment.dropDuplicates(["payment_id"])


def payments_by_rental(payment: DataFrame, partitions: int | None = None) -> DataFrame:
    """Unique payments that name a rental, hash-partitioned by rental_id.

    Copies share their payment_id and hence their rental_id, so removing
    them within each rental_id partition is the same as removing them
    globally.  One shuffle then serves the de-duplication, any per-rental
    aggregation and a join with the current rentals (which are partitioned
    by rental_id too).  Fees (NULL rental_id) are left out."""
    return (payment.where(F.col("rental_id").isNotNull())
            .repartition(*filter(None, [partitions]), "rental_id")
            .dropDuplicates(["rental_id", "payment_id"]))


def distinct_pairs(bridge: DataFrame, left: str, right: str) -> DataFrame:
    return bridge.select(left, right).distinct()
