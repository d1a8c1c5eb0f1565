"""Turn the raw ``documents`` table into packed training sequences.

Each stage takes what the one before it kept and hands on a table of the same
columns; the last gives the places of all pieces in the sequences.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from meetinghouse.llm.line_templates import drop_recurring_lines
from meetinghouse.llm.quality import classify
from meetinghouse.llm.queries import packed, trusted_ids
from meetinghouse.llm.simhash import near_duplicates
from meetinghouse.llm.tables import stored


def keep_good(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents that the quality classifier accepts."""
    return classify(docs, trusted_ids(spark, sf_dir)).filter("accepted").select(docs.columns)


def keep_new_lines(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """All documents, without the lines that earlier ones have."""
    cleaned = drop_recurring_lines(docs)
    return cleaned.withColumn("n_chars", F.char_length("text").cast("bigint")).select(docs.columns)


def keep_distinct(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """One document of each group of near duplicates."""
    groups = near_duplicates(docs.withColumn("__body", F.col("text")))
    return groups.filter("is_first").withColumnRenamed("__body", "text").select(docs.columns)


def pack(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """The places of all documents in training sequences."""
    return packed(docs)


STAGES = [
    ("quality", keep_good),
    ("line_dedup", keep_new_lines),
    ("near_dedup", keep_distinct),
    ("packing", pack),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to the ``documents`` table under ``sf_dir``."""
    docs = spark.read.parquet(f"{sf_dir}/documents.parquet")
    for name, stage in STAGES:
        docs = stored(stage(spark, docs, sf_dir), name)
    return docs
