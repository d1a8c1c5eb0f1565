"""Small table helpers shared by the corpus jobs."""

from __future__ import annotations

from pyspark.sql import DataFrame

from meetinghouse.session import run_folder


def stored(df: DataFrame, label: str) -> DataFrame:
    """Write ``df`` once to a new folder in the shared checkpoint folder and
    read it back, so later steps see the same rows and survive lost executors."""
    path = run_folder(df.sparkSession, label)
    df.write.option("compression", "zstd").parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)
