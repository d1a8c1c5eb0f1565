"""Hard negatives for contrastive training, mined with packed R-trees.

Vectors are sorted and tiled (sort-tile-recursive) into many small R-trees.  The
bounding box of a tree node bounds the inner product of an anchor with every
vector below it, coordinate by coordinate.  Each anchor visits the nodes of a tree
from the highest bound down and skips those whose bounds miss all of its score
windows or lie strictly below its k-th score so far, so no result is lost.
"""

from __future__ import annotations

import heapq
import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from meetinghouse.llm.search import quantised
from meetinghouse.llm.tables import stored

TREE_ROWS = 4096
LEAF_ROWS = 128
FANOUT = 4
TREE_SCHEMA = "ids array<bigint>, labels array<bigint>, width int, vectors binary"

# Anchors searched together, each with a few score windows, and trees that one task
# searches for them in turn.
ANCHOR_ROWS = 512
TASK_TREES = 8

# Whole numbers up to here are exact as doubles.
EXACT = float(1 << 53)
LARGEST = 2**62


def tile_order(vectors: np.ndarray, rows: np.ndarray, axes: list[int]) -> np.ndarray:
    """``rows`` in sort-tile-recursive order: sorted by the first axis, cut into
    slabs of whole leaves, each slab ordered by the other axes in turn."""
    leaves = -(-len(rows) // LEAF_ROWS)
    rows = rows[np.argsort(vectors[rows, axes[0]], kind="stable")] if axes else rows
    if leaves <= 1 or len(axes) < 2:
        return rows
    slabs = math.ceil(leaves ** (1 / len(axes)))
    size = -(-leaves // slabs) * LEAF_ROWS
    return np.concatenate([tile_order(vectors, rows[i:i + size], axes[1:])
                           for i in range(0, len(rows), size)])


def boxes(vectors: np.ndarray) -> list[tuple[np.ndarray, np.ndarray]]:
    """Lower and upper corners of the tree's nodes, from the leaves to the root.
    Node ``i`` covers the nodes from ``i * FANOUT`` on of the level below."""
    starts = np.arange(0, len(vectors), LEAF_ROWS)
    levels = [(np.minimum.reduceat(vectors, starts), np.maximum.reduceat(vectors, starts))]
    while len(levels[-1][0]) > 1:
        low, high = levels[-1]
        starts = np.arange(0, len(low), FANOUT)
        levels.append((np.minimum.reduceat(low, starts), np.maximum.reduceat(high, starts)))
    return levels


def matrix(column: pa.ListArray) -> np.ndarray:
    """Vectors as rows of doubles; shorter ones are filled up with zeros."""
    sizes = np.diff(column.offsets.to_numpy())
    out = np.zeros((len(sizes), int(sizes.max(initial=0))))
    out[np.arange(out.shape[1]) < sizes[:, None]] = column.flatten().to_numpy()
    return out


def pack_trees(vectors: DataFrame) -> DataFrame:
    """Pack ``id``, ``label`` and ``vector`` rows into R-trees of ``TREE_ROWS``.

    The two coordinates with the widest spread deal the rows out: ranges of the
    first make the slabs, each sorted by the second.  Ids part equal vectors, so
    many copies of one vector spread over many trees.
    """
    width = vectors.agg(F.max(F.size("vector"))).first()[0] or 0
    spreads = vectors.agg(*[F.stddev_pop(F.get("vector", F.lit(i))).alias(str(i))
                            for i in range(width)]).first() if width else []
    widest = sorted(range(width), key=lambda i: -(spreads[i] or 0))[:2]
    keys = [F.coalesce(F.get("vector", F.lit(i)), F.lit(0.0)) for i in widest]
    slabs = max(1, math.ceil(math.sqrt(vectors.count() / TREE_ROWS)))

    def pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for start in range(0, batch.num_rows, TREE_ROWS):
                part = batch.slice(start, TREE_ROWS)
                rows = matrix(part.column("vector"))
                spread = np.argsort(-rows.std(axis=0), kind="stable")
                axes = spread[:max(1, math.ceil(math.log2(len(rows) / LEAF_ROWS + 1)))].tolist()
                order = tile_order(rows, np.arange(len(rows)), axes)
                yield pa.RecordBatch.from_pylist(
                    [{"ids": part.column("id").take(order).to_pylist(),
                      "labels": part.column("label").take(order).to_pylist(),
                      "width": rows.shape[1], "vectors": rows[order].tobytes()}],
                    pa.schema([("ids", pa.list_(pa.int64())), ("labels", pa.list_(pa.int64())),
                               ("width", pa.int32()), ("vectors", pa.binary())]))

    dealt = (vectors.repartitionByRange(slabs, *keys[:1], "id")
             .sortWithinPartitions(*keys[1:], "id"))
    return dealt.select("id", "label", "vector").mapInArrow(pack, TREE_SCHEMA)


def inner_products(vectors: np.ndarray, anchor: np.ndarray, exact: bool) -> np.ndarray:
    """Whole-number inner products.  Beyond ``LARGEST`` they stop there."""
    if exact:
        return (vectors @ anchor).astype(np.int64)
    whole = np.frompyfunc(int, 1, 1)
    return np.clip(whole(vectors) @ whole(anchor), -LARGEST, LARGEST).astype(np.int64)


def search_tree(vectors: np.ndarray, ids: np.ndarray, allowed: np.ndarray, anchor: np.ndarray,
                bounds: list[tuple[np.ndarray, np.ndarray]], windows: list[tuple[int, int]], k: int,
                exact: bool, best: list[list[tuple[int, int]]]) -> None:
    """Update ``best``, a heap of (score, -id) for each window of scores, to the
    ``k`` best ``allowed`` rows in that window.  ``bounds`` holds the least and
    greatest score possible below each node, level by level."""

    def useful(low: float, high: float) -> bool:
        return any(high >= start and low <= end and (len(found) < k or high >= found[0][0])
                   for (start, end), found in zip(windows, best))

    queue = [(-bounds[-1][1][0], len(bounds) - 1, 0)]
    while queue:
        high, level, node = heapq.heappop(queue)
        if not useful(bounds[level][0][node], -high):
            continue
        if level:
            lows, highs = bounds[level - 1]
            for child in range(node * FANOUT, min((node + 1) * FANOUT, len(lows))):
                heapq.heappush(queue, (-highs[child], level - 1, child))
            continue
        rows = slice(node * LEAF_ROWS, (node + 1) * LEAF_ROWS)
        scores = inner_products(vectors[rows], anchor, exact)
        least = min(found[0][0] if len(found) == k else start for (start, _), found in zip(windows, best))
        near = np.flatnonzero(allowed[rows] & (scores >= least))
        for score, minus in zip(scores[near].tolist(), (-ids[rows][near]).tolist()):
            for (start, end), found in zip(windows, best):
                if start <= score <= end:
                    if len(found) < k:
                        heapq.heappush(found, (score, minus))
                    elif (score, minus) > found[0]:
                        heapq.heapreplace(found, (score, minus))


def best_in_windows(trees: DataFrame, anchors: DataFrame, k: int, same_label: bool) -> DataFrame:
    """For every anchor and score window its ``k`` best rows with the anchor's
    label, or with another: ``anchor_id``, ``slot``, ``rank``, ``id``, ``score``.

    ``anchors`` has ``id``, ``label``, ``vector`` and ``windows``, a list of
    ``slot``, ``low`` and ``high`` (both included).  An anchor never finds its own id.
    Neither side is broadcast: each task pairs some anchors with some trees, and
    what one tree yields narrows the search in the next.
    """
    blocks = max(1, -(-anchors.count() // ANCHOR_ROWS))
    grouped = stored(
        anchors.withColumn("block", F.pmod(F.xxhash64("id"), F.lit(blocks)))
        .groupBy("block").agg(F.collect_list(F.struct("id", "label", "windows")).alias("anchors"),
                              F.collect_list("vector").alias("queries")), "anchors")
    tasks = max(1, -(-trees.count() // TASK_TREES))

    def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        block, asked, queries, best = None, [], None, {}
        for batch in batches:
            for i in range(batch.num_rows):
                if batch.column("block")[i].as_py() != block:
                    yield results(best)
                    block = batch.column("block")[i].as_py()
                    asked = batch.column("anchors")[i].as_py()
                    queries = matrix(batch.column("queries")[i].values)
                    best = {(a["id"], w["slot"]): [] for a in asked for w in a["windows"]}
                search_all(batch.slice(i, 1), asked, queries, best)
        yield results(best)

    def results(best: dict[tuple[int, int], list[tuple[int, int]]]) -> pa.RecordBatch:
        out = [(*key, -minus, score) for key, found in best.items() for score, minus in found]
        return pa.RecordBatch.from_arrays([pa.array(c, pa.int64()) for c in (zip(*out) if out else [[]] * 4)],
                                          ["anchor_id", "slot", "id", "score"])

    def search_all(tree: pa.RecordBatch, asked: list[dict], queries: np.ndarray,
                   best: dict[tuple[int, int], list[tuple[int, int]]]) -> None:
        ids, labels = (tree.column(c)[0].values.to_numpy() for c in ("ids", "labels"))
        vectors = np.frombuffer(tree.column("vectors")[0].as_buffer()).reshape(len(ids), -1)
        width = max(vectors.shape[1], queries.shape[1])
        vectors, queries = (np.pad(m, ((0, 0), (0, width - m.shape[1]))) for m in (vectors, queries))
        largest = np.abs(vectors).max(initial=0) * np.abs(queries).max(initial=0) * width
        exact = largest < EXACT
        # Rounding can't move a bound past the score it bounds.
        slack = 0.0 if exact else largest * width * 2.0**-50
        up, down = np.maximum(queries, 0), np.maximum(-queries, 0)
        levels = [((up @ low.T - down @ high.T) - slack, (up @ high.T - down @ low.T) + slack)
                  for low, high in boxes(vectors)]
        for n, anchor in enumerate(asked):
            search_tree(vectors, ids, ((labels == anchor["label"]) == same_label) & (ids != anchor["id"]),
                        queries[n], [(low[n], high[n]) for low, high in levels],
                        [(w["low"], w["high"]) for w in anchor["windows"]], k, exact,
                        [best[anchor["id"], w["slot"]] for w in anchor["windows"]])

    order = Window.partitionBy("anchor_id", "slot").orderBy(F.desc("score"), "id")
    return (grouped.repartition(blocks).hint("shuffle_replicate_nl").crossJoin(trees.repartition(tasks))
            .mapInArrow(search, "anchor_id bigint, slot bigint, id bigint, score bigint")
            .withColumn("rank", F.row_number().over(order)).filter(F.col("rank") <= k)
            .select("anchor_id", "slot", "rank", "id", "score"))


def hard_negatives(vectors: DataFrame, anchors: DataFrame, positives: int = 5, negatives: int = 3,
                   low_percent: int = 50, high_percent: int = 95, key: str = "vec_id",
                   vector: str = "embedding", label: str = "label", scale: float = 256.0) -> DataFrame:
    """Rows of another label that score nearly as high as an anchor's positives.

    Vectors become floor(scale * x) and score by inner product, ties to smaller
    keys.  The positives of an anchor are its ``positives`` best other rows of its
    label.  For each come the ``negatives`` best rows of other labels that score
    ``low_percent`` to ``high_percent`` of it.  ``anchors`` are rows of ``vectors``.

    Returns ``anchor_id``, ``positive_id``, ``rank``, ``negative_id`` and both scores.
    Rows with a NULL key or label, a NULL vector, or a NULL or non-finite component
    take no part.  Of rows with one key, any one counts.  Empty tables give no
    rows, shorter vectors count as filled up with zeros, and other columns don't matter.
    """
    def prepared(table: DataFrame) -> DataFrame:
        rows = table.select(F.col(key).cast("bigint").alias("id"),
                            F.col(label).cast("bigint").alias("label"), F.col(vector).alias("vector"))
        return quantised(rows.dropna(subset=["id", "label"]), "vector", scale).dropDuplicates(["id"])

    rows = stored(prepared(vectors), "vectors")
    trees = stored(pack_trees(rows), "trees")
    asked = stored(rows.join(anchors.select(F.col(key).cast("bigint").alias("id")).distinct(), "id",
                             "left_semi"), "asked")

    def window(slot: F.Column, low: F.Column, high: F.Column) -> F.Column:
        return F.struct(slot.cast("bigint").alias("slot"), low.cast("bigint").alias("low"),
                        high.cast("bigint").alias("high"))

    everything = F.array(window(F.lit(0), F.lit(-LARGEST), F.lit(LARGEST)))
    found = stored(best_in_windows(trees, asked.withColumn("windows", everything), positives, True)
                   .select("anchor_id", F.col("id").alias("positive_id"),
                           F.col("score").alias("positive_score")), "positives")
    share = F.col("positive_score").cast("decimal(38,0)")
    bounds = window(F.col("positive_id"), F.ceil(share * low_percent / 100),
                    F.floor(share * high_percent / 100))
    windows = found.groupBy(F.col("anchor_id").alias("id")).agg(F.collect_list(bounds).alias("windows"))
    return (best_in_windows(trees, asked.join(windows, "id"), negatives, False)
            .withColumnsRenamed({"slot": "positive_id", "id": "negative_id", "score": "negative_score"})
            .join(found, ["anchor_id", "positive_id"])
            .select("anchor_id", "positive_id", "rank", "negative_id", "positive_score", "negative_score"))
