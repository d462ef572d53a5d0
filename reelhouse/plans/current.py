"""The current state of rentals, stored once for many reports.

Current rentals and their payments are written in buckets of ``rental_id``.
Reports on them neither collapse the change logs again nor shuffle for the join
of the two: Spark joins bucket with bucket.  A list written last names the
files of both, so readers never see rentals of one refresh with payments of
another.
"""

from __future__ import annotations

import hashlib

from pyspark.sql import DataFrame, SparkSession

from reelhouse.landing.files import next_run, read_written, write_table
from reelhouse.tables import RentalTables, current_rentals, payments_by_rental


def _bucketed(spark: SparkSession, path: str, columns: str, buckets: int) -> str:
    """Make the bucketed files at ``path`` known to the session's catalog, the
    only place where Spark looks up buckets.  Returns the table's name."""
    name = f"rental_state_{hashlib.sha256(path.encode()).hexdigest()[:16]}"
    location = path.replace("\\", "\\\\").replace("'", "\\'")
    spark.sql(f"CREATE TABLE IF NOT EXISTS {name} ({columns}) USING parquet CLUSTERED BY (rental_id) "
              f"SORTED BY (rental_id) INTO {buckets} BUCKETS LOCATION '{location}'")
    return name


def store_current_state(t: RentalTables, folder: str, buckets: int | None = None) -> None:
    """Write the current rentals and the payments that name a rental to
    ``folder``.  There are as many buckets as shuffle partitions unless
    ``buckets`` says otherwise; each is one file and one task of a join."""
    spark = t.rental.sparkSession
    buckets = buckets or int(spark.conf.get("spark.sql.shuffle.partitions"))
    written = []
    for name, rows in (("rental", current_rentals(t.rental.repartition(buckets, "rental_id"))),
                       ("payment", payments_by_rental(t.payment, buckets))):
        path = next_run(spark, f"{folder}/{name}")
        columns = ", ".join(f"`{field.name}` {field.dataType.simpleString()}" for field in rows.schema)
        rows.write.insertInto(_bucketed(spark, path, columns, buckets))
        written.append((name, path, columns, buckets))
    write_table(spark.createDataFrame(written, "name string, path string, columns string, buckets int").coalesce(1),
                f"{folder}/current")


class StoredTables(RentalTables):
    """Rental tables ``t`` with the current state last stored in ``folder``.
    Payments that name no rental still come from the payment export."""

    def __init__(self, t: RentalTables, folder: str):
        super().__init__(lambda name: getattr(t, name))
        spark = t.rental.sparkSession
        self._stored = {row.name: spark.table(_bucketed(spark, row.path, row.columns, row.buckets))
                        for row in read_written(spark, f"{folder}/current").collect()}

    def current_rentals(self) -> DataFrame:
        return self._stored["rental"]

    def payments_by_rental(self) -> DataFrame:
        return self._stored["payment"]
