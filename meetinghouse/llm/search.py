"""Exact top-k search by inner product, with distributed score histograms.

Every query is scored against every vector in blocks of both.  Histograms of the
scores, summed over all blocks, close in on each query's k-th highest score;
then only scores from there on leave the tasks, and ties go to smaller ids.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from meetinghouse.llm.tables import stored

BLOCK_ROWS = 2048
BLOCK_SCHEMA = "ids array<bigint>, width int, largest double, longest double, vectors binary"

# Histogram bins per query and round.
BINS = 256

LARGEST = 2**62 - 2
OWN = np.iinfo(np.int64).min


def quantised(table: DataFrame, vector: str, scale: float) -> DataFrame:
    """Vectors as floor(scale * x).  Leaves out NULL vectors and those that hold
    NULL, NaN or infinite components."""
    fine = F.forall(vector, lambda x: x.isNotNull() & ~F.isnan(x)
                    & (F.abs(x) < F.lit(float("inf"))))
    return table.filter(F.col(vector).isNotNull() & fine).withColumn(
        vector, F.transform(vector, lambda x: F.floor(x.cast("double") * scale).cast("double")))


def blocks(vectors: DataFrame, key: str, vector: str) -> DataFrame:
    """Rows packed into blocks of up to ``BLOCK_ROWS``, with the largest
    component and the greatest Euclidean length in each.  Shorter vectors are
    filled up with zeros."""

    def pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for start in range(0, batch.num_rows, BLOCK_ROWS):
                part = batch.slice(start, BLOCK_ROWS)
                column = part.column("vector")
                sizes = np.diff(column.offsets.to_numpy())
                matrix = np.zeros((len(sizes), int(sizes.max())))
                matrix[np.arange(matrix.shape[1]) < sizes[:, None]] = column.flatten().to_numpy()
                largest = float(np.abs(matrix).max(initial=0))
                longest = float(np.sqrt((matrix * matrix).sum(axis=1).max()))
                kind = "<f4" if largest < 1 << 24 else "<f8"
                yield pa.RecordBatch.from_pylist(
                    [{"ids": part.column("key").to_pylist(), "width": matrix.shape[1],
                      "largest": largest, "longest": longest,
                      "vectors": matrix.astype(kind).tobytes()}],
                    pa.schema([("ids", pa.list_(pa.int64())), ("width", pa.int32()),
                               ("largest", pa.float64()), ("longest", pa.float64()),
                               ("vectors", pa.binary())]))

    return vectors.select(F.col(key).cast("bigint").alias("key"), F.col(vector).alias("vector")
                          ).mapInArrow(pack, BLOCK_SCHEMA)


def block_scores(batch: pa.RecordBatch, i: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Query ids, vector ids and the exact integer scores between them.

    A score beyond ``LARGEST`` becomes the nearest number within it.  A row's own
    id scores ``OWN``, less than any other, and callers leave that value out.
    """
    sides = []
    for side in ("q_", ""):
        row = {n: batch.column(side + n)[i] for n in ("ids", "width", "largest", "vectors")}
        ids, largest = row["ids"].values.to_numpy(), row["largest"].as_py()
        data = np.frombuffer(row["vectors"].as_buffer(), "<f4" if largest < 1 << 24 else "<f8")
        sides.append((ids, largest, data.reshape(len(ids), row["width"].as_py())))
    (queries, q_max, q), (ids, v_max, v) = sides
    width = min(q.shape[1], v.shape[1])
    bound = q_max * v_max * width
    if bound < 1 << 24:
        scores = (q[:, :width] @ v[:, :width].T).astype(np.int64)
    elif bound < 1 << 53:
        scores = (q[:, :width].astype(np.float64) @ v[:, :width].T.astype(np.float64)).astype(np.int64)
    else:
        whole = np.frompyfunc(int, 1, 1)
        exact = whole(q[:, :width]) @ whole(v[:, :width]).T
        scores = np.clip(exact, -LARGEST, LARGEST).astype(np.int64)
    scores[queries[:, None] == ids] = OWN
    return queries, ids, scores


def top_k(vectors: DataFrame, queries: DataFrame, k: int, key: str = "vec_id",
          vector: str = "embedding", scale: float = 64.0) -> DataFrame:
    """Each query's ``k`` highest scores over all ``vectors`` but its own id:
    ``query_id``, ``rank`` from 1, ``key`` and ``score``; ties to smaller ids.

    Queries with fewer candidates get all of them.  NULL ids take no part, and a
    repeated query id is searched once; repeated vector ids count as they come.
    """
    vectors = vectors.filter(F.col(key).isNotNull())
    queries = queries.filter(F.col(key).isNotNull()).dropDuplicates([key])
    held = stored(blocks(quantised(vectors, vector, scale), key, vector), "vectors")
    spread = max(1, -(-queries.count() // BLOCK_ROWS))
    asked = stored(blocks(quantised(queries, vector, scale).repartition(spread, key), key, vector)
                   .withColumn("block", F.monotonically_increasing_id()), "queries")
    pairs = held.crossJoin(asked.select("block", *[F.col(c).alias(f"q_{c}")
                                                   for c in asked.columns if c != "block"]))

    # By the Cauchy-Schwarz inequality no score lies outside this range.
    reach = [t.agg(F.max("longest")).first()[0] or 0.0 for t in (held, asked)]
    bound = min(int(reach[0] * reach[1] * (1 + 1e-9)) + 1, LARGEST)
    limits = asked.select("block", F.posexplode("ids").alias("at", "query_id"),
                          F.lit(-bound).cast("bigint").alias("low"),
                          F.lit(bound + 1).cast("bigint").alias("high"),
                          F.lit(0).cast("bigint").alias("above"))
    while True:
        limits = stored(narrow(histograms(with_limits(pairs, limits), k), limits, k), "limits")
        if limits.filter("low < high").isEmpty():
            break
    order = Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    return (best_scores(with_limits(pairs, limits), k)
            .withColumn("rank", F.row_number().over(order)).filter(F.col("rank") <= k)
            .select("query_id", "rank", F.col("vec_id").alias(key), "score"))


def with_limits(pairs: DataFrame, limits: DataFrame) -> DataFrame:
    """Put the score ranges of a block's queries beside it, in their order."""
    ranges = F.array_sort(F.collect_list(F.struct("at", "low", "high")))
    per_block = (limits.groupBy("block").agg(ranges.alias("r"))
                 .select("block", F.col("r.low").alias("low"), F.col("r.high").alias("high")))
    return pairs.join(per_block, "block").drop("block", "longest", "q_longest")


def histograms(pairs: DataFrame, k: int) -> DataFrame:
    """Scores in each query's range, per ``query_id`` and ``bin``.  From each block
    only the highest bins that hold ``k``: the k-th score can't lie below them."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for i in range(batch.num_rows):
                queries, _, scores = block_scores(batch, i)
                low, high = (batch.column(c)[i].values.to_numpy()[:, None] for c in ("low", "high"))
                row, at = np.nonzero((scores >= low) & (scores < high) & (scores != OWN))
                bins = (scores[row, at] - low[row, 0]) // ((high - low - 1) // BINS + 1)[row, 0]
                counts = np.bincount(bins + BINS * row, minlength=len(queries) * BINS
                                     ).reshape(-1, BINS)
                higher = np.cumsum(counts[:, ::-1], axis=1)[:, ::-1] - counts
                row, at = np.nonzero((counts > 0) & (higher < k))
                yield pa.RecordBatch.from_arrays(
                    [pa.array(queries[row]), pa.array(at), pa.array(counts[row, at])],
                    ["query_id", "bin", "n"])

    return (pairs.mapInArrow(count, "query_id bigint, bin bigint, n bigint")
            .groupBy("query_id", "bin").agg(F.sum("n").alias("n")))


def narrow(counts: DataFrame, limits: DataFrame, k: int) -> DataFrame:
    """Narrow each query's range to the bin that holds its k-th score.

    ``above`` counts the scores over the range.  The range becomes empty, and
    ``low`` final, once the bin is one score wide or few scores reach it, or if
    there are fewer than ``k`` scores.
    """
    higher = F.sum("n").over(Window.partitionBy("query_id").orderBy(F.desc("bin")))
    hit = (counts.join(limits.select("query_id", "above"), "query_id")
           .withColumn("reached", higher + F.col("above")).filter(F.col("reached") >= k)
           .groupBy("query_id").agg(F.max_by(F.struct("bin", "n", "reached"), "bin").alias("hit")))
    width = F.expr(f"(high - low - 1) DIV {BINS} + 1")
    start = F.coalesce(F.col("low") + F.col("hit.bin") * width, "low")
    over = F.col("hit").isNull() | (width == 1) | (F.col("hit.reached") <= 4 * k)
    return (limits.join(hit, "query_id", "left")
            .select("block", "at", "query_id", start.alias("low"),
                    F.when(over, start).otherwise(F.least(start + width, "high")).alias("high"),
                    F.coalesce(F.col("hit.reached") - F.col("hit.n"), "above").alias("above")))


def best_scores(pairs: DataFrame, k: int) -> DataFrame:
    """Scores from ``low`` on; of each block at most the ``k`` best of a query."""

    def select(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for i in range(batch.num_rows):
                queries, ids, scores = block_scores(batch, i)
                low = batch.column("low")[i].values.to_numpy()[:, None]
                row, at = np.nonzero((scores >= low) & (scores != OWN))
                order = np.lexsort((ids[at], -scores[row, at], row))
                row, at = row[order], at[order]
                best = np.arange(len(row)) - np.searchsorted(row, row) < k
                row, at = row[best], at[best]
                yield pa.RecordBatch.from_arrays(
                    [pa.array(queries[row]), pa.array(ids[at]), pa.array(scores[row, at])],
                    ["query_id", "vec_id", "score"])

    return pairs.mapInArrow(select, "query_id bigint, vec_id bigint, score bigint")
