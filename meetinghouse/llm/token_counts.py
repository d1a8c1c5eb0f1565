"""Token counts of whole texts, with huge documents counted in parallel chunks.

A huge text is cut into overlapping chunks that are encoded as rows of their
own, with the character offsets of the tokens.  Neighbouring chunks are spliced
at a word boundary that both see; texts without such a boundary are tried again
with wider overlaps.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from meetinghouse.llm.tables import stored
from meetinghouse.llm.tokens import library_encoder, load_tokenizer, special_tokens, text_slices


def count_tokens(docs: DataFrame, tokenizer: str, text: str = "text", out: str = "n_tokens",
                 chunk_chars: int = 32_768, overlap: int = 256) -> DataFrame:
    """The other columns of ``docs`` and the number of tokens of each whole text.

    NULL and empty texts have none.  Repeated rows are counted one by one.  An
    input column named ``out`` gives way to the result.
    """
    kept = [c for c in docs.columns if c not in (text, out)]
    rows = docs.select(*kept, F.coalesce(F.col(text), F.lit("")).alias("__text"))
    huge = F.char_length("__text") > chunk_chars
    schema = ", ".join([f"`{c}` {docs.schema[c].dataType.simpleString()}" for c in kept]
                       + [f"`{out}` bigint"])

    def counts(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = library_encoder(tokenizer)
        for batch in text_slices(batches, "__text"):
            _, bounds = encoder.encode(batch.column("__text"))
            yield pa.RecordBatch.from_arrays(
                [*(batch.column(c) for c in kept), pa.array(np.diff(bounds))], [*kept, out])

    short = rows.filter(~huge).mapInArrow(counts, schema)
    long = stored(rows.filter(huge).withColumn("__row", F.monotonically_increasing_id()), "huge")
    totals = count_huge(long.select("__row", "__text"), tokenizer, chunk_chars, overlap)
    return short.unionByName(
        long.join(totals, "__row").select(*kept, F.col("n_tokens").alias(out)))


def count_huge(texts: DataFrame, tokenizer: str, chunk_chars: int, overlap: int) -> DataFrame:
    """``n_tokens`` for every ``__row`` of ``__text``, chunk by chunk."""
    done = None
    while True:
        spliced = stored(splice(encode_chunks(chunks(texts, chunk_chars, overlap), tokenizer,
                                              overlap)), "spliced")
        whole = spliced.filter("aligned").select("__row", "n_tokens")
        done = whole if done is None else done.unionByName(whole)
        failed = spliced.filter("NOT aligned")
        if failed.isEmpty():
            return done
        texts = texts.join(failed.select("__row"), "__row", "left_semi")
        chunk_chars, overlap = 4 * chunk_chars, 8 * overlap


def chunks(texts: DataFrame, chunk_chars: int, overlap: int) -> DataFrame:
    """Rows of ``__row``, ``chunk`` number, ``first`` character and ``piece``:
    ``chunk_chars`` characters and ``overlap`` more from the next chunk."""
    parts = F.regexp_extract_all("__text", F.lit(f"(?s).{{1,{chunk_chars}}}"), F.lit(0))
    # The next chunk may be shorter than the overlap: then this one ends the text.
    cut = texts.select("__row", parts.alias("__parts"))
    pieces = F.transform("__parts", lambda part, i: F.concat(
        part, F.substring(F.coalesce(F.get("__parts", i + 1), F.lit("")), 1, overlap)))
    return (cut.select("__row", F.posexplode(pieces).alias("chunk", "piece"),
                       F.size("__parts").alias("n_chunks"))
            .withColumn("first", F.col("chunk").cast("bigint") * chunk_chars)
            .repartition("__row", "chunk"))


def encode_chunks(pieces: DataFrame, tokenizer: str, overlap: int) -> DataFrame:
    """For each chunk its ``total`` tokens, and for the word boundaries in its
    first and last ``overlap`` characters the number of tokens before them.

    A boundary counts only with enough text after it in the chunk to prove that
    the whole text has it too: the longest special token and a contraction.
    """

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        library = load_tokenizer(tokenizer)
        margin = max(map(len, special_tokens(library)), default=0) + 4
        for batch in text_slices(batches, "piece"):
            found = []
            for piece, first, chunk, last in zip(*(batch.column(c).to_pylist() for c in
                                                   ("piece", "first", "chunk", "n_chunks"))):
                encoded = library.encode(piece, add_special_tokens=False)
                words = np.array(encoded.word_ids, np.float64)
                index = np.flatnonzero(np.diff(words, prepend=-1.0))
                at = np.array([o[0] for o in encoded.offsets], np.int64)[index]
                sure = at <= len(piece) - margin
                index, at = index[sure], at[sure]
                head = at < overlap if chunk else at < 0
                tail = at >= len(piece) - overlap if chunk + 1 < last else at < 0
                found.append([len(encoded)] + [dict(zip((at[m] + first).tolist(), index[m].tolist()))
                                               for m in (head, tail)])
            total, heads, tails = zip(*found)
            places = pa.map_(pa.int64(), pa.int64())
            yield pa.RecordBatch.from_arrays(
                [batch.column("__row"), batch.column("chunk"), batch.column("n_chunks"),
                 pa.array(total, pa.int64()), pa.array([list(h.items()) for h in heads], places),
                 pa.array([list(t.items()) for t in tails], places)],
                ["__row", "chunk", "n_chunks", "total", "head", "tail"])

    return pieces.mapInArrow(encode, "__row bigint, chunk int, n_chunks int, total bigint, "
                                     "head map<bigint,bigint>, tail map<bigint,bigint>")


def splice(encoded: DataFrame) -> DataFrame:
    """Add up each text's chunks, leaving each at the first boundary that it
    shares with the next; ``aligned`` is false where two chunks share none."""
    following = F.lead("head").over(Window.partitionBy("__row").orderBy("chunk"))
    shared = F.array_min(F.array_intersect(F.map_keys("tail"), F.map_keys("next")))
    last = F.col("chunk") + 1 == F.col("n_chunks")
    own = F.when(last, F.col("total")).otherwise(F.col("tail")[F.col("seam")]
                                                 - F.col("next")[F.col("seam")])
    return (encoded.withColumn("next", following).withColumn("seam", shared)
            .groupBy("__row").agg(F.sum(own).alias("n_tokens"),
                                  F.bool_and(last | F.col("seam").isNotNull()).alias("aligned")))
