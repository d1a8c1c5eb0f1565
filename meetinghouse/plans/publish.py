"""Publishing changed tables as one new snapshot and reading them back.

Writing cuts the lineage: what is read back is exactly what was stored, so a
nondeterministic step (such as salted hashing) is computed once and every
later use sees the same values.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from meetinghouse.session import run_folder
from meetinghouse.sources.sinks import publish_snapshot


def publish(spark: SparkSession, label: str, tables: dict[str, DataFrame],
            root: str | None = None) -> dict[str, DataFrame]:
    """Write ``tables`` into a new snapshot folder (under the shared checkpoint
    root unless ``root`` is given) and return them as read back."""
    folder = root or run_folder(spark, label)
    paths = publish_snapshot(tables, folder, concurrent=min(4, len(tables)))
    return {name: spark.read.schema(tables[name].schema).parquet(path)
            for name, path in paths.items()}
