"""Totals over every subtree of a large forest, by parallel tree contraction.

Rounds of joins shrink the forest: *rake* folds all leaves into their parents, and
*compress* cuts nodes out of unary chains.  Chains shrink by a share a round, so
deep trees take about as many rounds as the logarithm of their size.  The nodes
cut out are put back in reverse order, each from the total of the node below it.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from meetinghouse.llm.tables import stored


def with_children(forest: DataFrame) -> DataFrame:
    """Add ``n`` and ``child``: each node's number of children (NULL: none) and one of them."""
    children = (forest.filter("parent IS NOT NULL").groupBy(F.col("parent").alias("node"))
                .agg(F.count(F.lit(1)).alias("n"), F.min("node").alias("child")))
    return forest.join(children, "node", "left")


def rake(forest: DataFrame, values: list[str]) -> tuple[DataFrame, DataFrame]:
    """Take off all leaves: the remaining forest, and the leaves' final totals.

    ``carried`` holds what nodes cut out above a node add on the way up.
    """
    marked = stored(with_children(forest), "raked")
    leaves = marked.filter("n IS NULL")
    gained = (leaves.filter("parent IS NOT NULL").groupBy(F.col("parent").alias("node"))
              .agg(*[F.sum(F.col(v) + F.col(f"carried_{v}")).alias(f"gained_{v}") for v in values]))
    rest = (marked.filter("n IS NOT NULL").join(gained, "node", "left")
            .withColumns({v: F.col(v) + F.coalesce(f"gained_{v}", F.lit(0)) for v in values}))
    return rest.select(forest.columns), leaves.select("node", *values)


def compress(forest: DataFrame, values: list[str], turn: int) -> tuple[DataFrame, DataFrame]:
    """Cut nodes with one child out of their chains, no two neighbours at once.

    Returns the remaining forest, and the nodes cut out, each with its ``child``
    and what its own total has beyond that child's.
    """
    def heads(node: str) -> Column:
        return F.xxhash64(F.lit(turn), node) % 2 == 0

    cut = (F.col("n") == 1) & F.col("parent").isNotNull() & heads("node") & ~heads("child")
    marked = stored(with_children(forest).withColumn("cut", F.coalesce(cut, F.lit(False))), "marked")
    gone = marked.filter("cut")
    above = gone.select(F.col("child").alias("node"), F.col("parent").alias("above"),
                        *[(F.col(v) + F.col(f"carried_{v}")).alias(f"above_{v}") for v in values])
    rest = (marked.filter("NOT cut").join(above, "node", "left")
            .withColumn("parent", F.coalesce("above", "parent"))
            .withColumns({f"carried_{v}": F.col(f"carried_{v}") + F.coalesce(f"above_{v}", F.lit(0))
                          for v in values}))
    # The child's edge may carry more already; that belongs to this node's total too.
    edges = marked.select(F.col("node").alias("child"),
                          *[F.col(f"carried_{v}").alias(f"edge_{v}") for v in values])
    cut_out = (gone.join(edges, "child")
               .select("node", "child", *[(F.col(v) + F.col(f"edge_{v}")).alias(v) for v in values]))
    return rest.select(forest.columns), cut_out


def subtree_totals(nodes: DataFrame, values: list[str]) -> DataFrame:
    """``node`` and the sum of each of ``values`` over it and all nodes below it.

    ``nodes`` has unique bigint ``node``, ``parent`` (NULL: a root) and the bigint
    ``values``, none of them NULL.  Parents must exist and must not form a ring.
    """
    forest = nodes.select("node", "parent", *values,
                          *[F.lit(0).cast("bigint").alias(f"carried_{v}") for v in values])
    done, chains = [], []
    while True:
        forest, leaves = rake(forest, values)
        done.append(leaves)
        if forest.isEmpty():
            break
        forest, cut = compress(forest, values, len(chains))
        chains.append(cut)
    for cut in reversed(chains):
        if cut.isEmpty():
            continue
        below = reduce(DataFrame.union, done).select(
            F.col("node").alias("child"), *[F.col(v).alias(f"below_{v}") for v in values])
        done.append(stored(cut.join(below, "child").select(
            "node", *[(F.col(v) + F.col(f"below_{v}")).alias(v) for v in values]), "totals"))
    return reduce(DataFrame.union, done)
