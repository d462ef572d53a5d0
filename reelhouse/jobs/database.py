"""Jobs on the rental database: reports straight from it, and dated dumps.

Both take ``read``, a function from a table's name in the database to its
rows; ``jdbc_reader`` makes one for a database that Spark reaches over JDBC.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from reelhouse.jobs.snapshots import snapshot_tables
from reelhouse.landing.files import write_table
from reelhouse.landing.snapshots import dated_path, read_snapshot
from reelhouse.plans.reports import rental_reports
from reelhouse.sources.jdbc import read_jdbc_snapshot
from reelhouse.tables import DATABASE_NAMES, RENTAL_SCHEMA_COLUMNS, RentalTables

Reader = Callable[[str], DataFrame]


class DumpFailed(RuntimeError):
    """Some tables could not be dumped; the others are in place."""


def jdbc_reader(spark: SparkSession, url: str, properties: dict[str, str]) -> Reader:
    """Reads tables of the database at ``url``, each at one instant."""
    return lambda name: read_jdbc_snapshot(spark, url, name, properties)


def database_reports(read: Reader) -> DataFrame:
    """All rental reports from the database's tables."""
    return rental_reports(RentalTables.from_database(read))


def dump_database(spark: SparkSession, read: Reader, root: str, ds: str) -> DataFrame:
    """Dump every table as CSV under ``<root>/db/<table>/ds=<ds>/``, replacing
    that date only, and describe the columns, because CSV carries no types.

    The manifest, also written under ``<root>/manifest/ds=<ds>/``, has one row
    per column: table_name, column_name, ds, position, column_type, row_count
    and null_count as landed.  Raises ``DumpFailed`` when a table fails, after
    all others and their manifest are written."""
    tables, errors = {}, {}
    for name in RENTAL_SCHEMA_COLUMNS:
        name = DATABASE_NAMES.get(name, name)
        try:
            tables[name] = read(name)
        except Exception as error:  # any database error; the other tables go on
            errors[name] = str(error)
    for row in snapshot_tables(spark, tables, root, ds, source="db").where("error IS NOT NULL").collect():
        errors[row.table_name] = row.error

    manifest = []
    for name in tables.keys() - errors.keys():
        schema = tables[name].schema
        landed = read_snapshot(spark, root, name, ds, schema, source="db")
        rows, *nulls = landed.agg(F.count("*"), *[F.count_if(F.col(c).isNull()) for c in schema.names]).first()
        manifest += [(name, field.name, dt.date.fromisoformat(ds), i + 1, field.dataType.simpleString(), rows, nulls[i])
                     for i, field in enumerate(schema)]
    columns = spark.createDataFrame(manifest, "table_name string, column_name string, ds date, position int, "
                                              "column_type string, row_count bigint, null_count bigint")
    landed = write_table(columns.coalesce(1), dated_path(root, "manifest", ds))
    if errors:
        raise DumpFailed(", ".join(f"{name}: {error}" for name, error in sorted(errors.items())))
    return landed
