"""reelhouse: Spark jobs for a film-rental store's data.

The package has three parts:

* ingestion: fetch the daily out-of-stock feed from a REST API, snapshot
  database tables, and land both in a date-partitioned raw zone where any
  day can be rerun safely (``sources``, ``landing``, ``jobs``, ``streaming``);
* reports: parameterised analytics over the rental schema (``plans``);
* reusable building blocks: ranking, deduplication, graph and time helpers
  (``operators``, ``functions``).

Every function takes and returns Spark DataFrames; nothing is collected to
the driver except small, bounded control values (a row count, a list of
dates to fetch).
"""

__version__ = "0.1.0"
