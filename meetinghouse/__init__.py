"""meetinghouse: membership and event data work for a community association, on Spark.

The package is a set of DataFrame operators over the association's tables
(members, families, interests, club events, registrations, albums, news) and
the named jobs built from them.  Operators take and return DataFrames; jobs in
``meetinghouse.plans`` read a folder of Parquet tables and return results.

Modules
-------
``schemas``      explicit StructTypes for every stored table and input batch
``session``      session defaults and the shared folder for written tables
``sources``      table scans, CSV/JSON/roster exports, media listings
``functions``    Column expressions (defaults, parsing, names, hashing)
``operators``    lookups, joins, aggregations, windows and table changes
``plans``        the named jobs, each ``(spark, root) -> DataFrame``
``streaming``    sign-up admission and demand tallies as Structured Streaming
"""

__all__ = ["schemas", "session"]
