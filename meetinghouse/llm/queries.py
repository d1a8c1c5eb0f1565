"""The corpus jobs over stored tables, each ``(spark, root) -> DataFrame``.

``root`` holds the tables as ``<name>.parquet``.  Each job runs one operator over
the whole table and reduces its output to digests that are easy to compare.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from meetinghouse.llm.bpe import decode_texts, encode_texts
from meetinghouse.llm.grammar import read_token_files, write_token_files
from meetinghouse.llm.line_templates import drop_recurring_lines
from meetinghouse.llm.packing import cut_documents, place_pieces
from meetinghouse.llm.quality import classify
from meetinghouse.llm.search import top_k
from meetinghouse.llm.simhash import near_duplicates
from meetinghouse.llm.syncmers import fingerprint_text, likeness, with_anchors, with_next
from meetinghouse.llm.token_counts import count_tokens
from meetinghouse.llm.tokens import tokenizer_file
from meetinghouse.session import run_folder


def table(spark: SparkSession, root: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{root}/{name}.parquet")


def nearest_vectors(spark: SparkSession, root: str) -> DataFrame:
    """The 20 best matches among all embeddings for every twentieth vector id."""
    vectors = table(spark, root, "embeddings").select("vec_id", "embedding")
    return top_k(vectors, vectors.filter("vec_id % 20 = 0"), k=20)


def token_file_digests(spark: SparkSession, root: str) -> DataFrame:
    """Write all documents as compressed token files and check what they hold."""
    path = run_folder(spark, "tokens")
    write_token_files(table(spark, root, "documents"), path,
                      tokenizer_file("word_bpe_49k.json"), end_id=2)
    return read_token_files(spark, path).select("doc_id", "start", "n_tokens",
                                                F.crc32("ids").alias("ids_crc32"))


def document_token_counts(spark: SparkSession, root: str) -> DataFrame:
    """Bytes and tokens of every document, and which ones exceed 1024 tokens."""
    docs = table(spark, root, "documents").select(
        "doc_id", "text", F.coalesce(F.octet_length("text"), F.lit(0)).cast("bigint").alias("n_bytes"))
    return (count_tokens(docs, tokenizer_file("byte_bpe_50k.json"))
            .withColumn("over_limit", F.col("n_tokens") > 1024))


def document_quality(spark: SparkSession, root: str) -> DataFrame:
    """Every document's perplexity and whether the quality classifier accepts it."""
    docs = table(spark, root, "documents").select("doc_id", "lang", "text")
    return classify(docs, trusted_ids(spark, root)).select("doc_id", "perplexity", "accepted")


def trusted_ids(spark: SparkSession, root: str) -> DataFrame:
    """Documents that people have labelled as good and harmless."""
    return table(spark, root, "labels").filter("quality = 1 AND toxic = 0")


def packed_documents(spark: SparkSession, root: str) -> DataFrame:
    """Where each piece of every document lies in training sequences of 1024 tokens."""
    return packed(table(spark, root, "documents"))


def packed(docs: DataFrame) -> DataFrame:
    """The pieces of documents with their places in sequences and a checksum of their ids."""
    pieces = cut_documents(docs.select("doc_id", "text"), tokenizer_file("byte_bpe_50k.json"))
    return place_pieces(pieces.withColumn("ids_crc32", F.crc32("ids")).drop("ids"))


def edited_fingerprints(spark: SparkSession, root: str) -> DataFrame:
    """How far fingerprints survive an edit: the second half of every document is
    replaced by the beginning of the next one."""
    docs = table(spark, root, "documents").select("doc_id", F.coalesce("text", F.lit("")).alias("text"))
    docs = with_next(with_anchors(docs, "text", "anchors"), ["text", "anchors"])
    n_chars = F.char_length("text").cast("bigint")
    half = F.floor(F.col("n_chars") / 2).cast("int")
    edited = F.concat(F.left("text", F.col("n_chars").cast("int") - half), F.left("next_text", half))
    docs = docs.withColumn("n_chars", n_chars).withColumn("edited", edited)
    return with_anchors(docs, "edited", "edited_anchors").select(
        "doc_id", "n_chars", F.sha2(F.col("edited").cast("binary"), 256).alias("edited_sha256"),
        fingerprint_text("anchors").alias("fingerprint"),
        fingerprint_text("edited_anchors").alias("edited_fingerprint"),
        likeness("anchors", "edited_anchors").alias("near_edited"),
        likeness("anchors", "next_anchors").alias("near_next"))


def encoded_documents(spark: SparkSession, root: str) -> DataFrame:
    """Digests of every document's token ids and of the text decoded from them."""
    tokenizer = tokenizer_file("byte_bpe_50k.json")
    ids = (encode_texts(table(spark, root, "documents").select("doc_id", "text"), tokenizer)
           .withColumn("n_tokens", (F.octet_length("ids") / 4).cast("bigint"))
           .withColumn("ids_sha256", F.sha2("ids", 256)))
    return (decode_texts(ids, tokenizer)
            .withColumn("decoded_sha256", F.sha2(F.col("text").cast("binary"), 256)).drop("text"))


def document_groups(spark: SparkSession, root: str) -> DataFrame:
    """Every document's SimHash fingerprint and its group of near duplicates."""
    docs = table(spark, root, "documents").select("doc_id", "text")
    return near_duplicates(docs).select(
        "doc_id", F.lower(F.lpad(F.hex("fingerprint"), 16, "0")).alias("fingerprint"), "component_id")


def documents_without_repeats(spark: SparkSession, root: str) -> DataFrame:
    """All documents without the lines that an earlier document has."""
    return drop_recurring_lines(table(spark, root, "documents").select("doc_id", "text"))
