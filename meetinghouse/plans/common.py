"""Shared pieces of the named jobs: table access and default run parameters.

Every job takes ``(spark, root)``, where ``root`` is a folder holding the
tables as ``<name>.parquet``, and returns a DataFrame.  Rules that depend on the
day take it as a parameter, never from the wall clock.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from meetinghouse.sources.tables import read_table

# Default run day and moment for the jobs whose rules depend on time.
DEFAULT_AS_OF = "2024-01-15"
DEFAULT_NOW = "2024-01-15 12:00:00"


def table(spark: SparkSession, root: str, name: str, *cols: str) -> DataFrame:
    """Scan one table, reading only ``cols`` when given."""
    return read_table(spark, root, name, list(cols) or None)
