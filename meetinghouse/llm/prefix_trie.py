"""A trie of conversation beginnings, for spotting turns that many conversations share.

A node stands for one sequence of first turns.  Its key combines the hashes of all
these turns, each mixed with its place, so every conversation names its nodes by
itself and equal beginnings meet in one aggregate.  Totals over subtrees come from
parallel tree contraction.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from meetinghouse.llm.tables import stored
from meetinghouse.llm.tree_totals import subtree_totals
from meetinghouse.operators.tables import sequence_rows

# Turns of a conversation, and ids in a list, that are worked on together.
CHUNK = 4096

WORD = r"[^\x20\x09-\x0D]+"


def numbered_turns(turns: DataFrame) -> DataFrame:
    """``conv_id``, ``place`` from 1, ``role`` and ``text`` in the order of ``turn``.

    A NULL turn comes first; turns that tie go by role, then text.  NULL roles and
    texts become empty.  Rows without ``conv_id`` are left out.
    """
    rows = turns.filter("conv_id IS NOT NULL").select(
        F.col("conv_id").cast("bigint").alias("conv_id"), "turn",
        *[F.coalesce(c, F.lit("")).alias(c) for c in ("role", "text")])
    placed = sequence_rows(rows, ["conv_id", F.col("turn").asc_nulls_first(), "role", "text"], "__at")
    first = placed.groupBy("conv_id").agg(F.min("__at").alias("__first"))
    return placed.join(first, "conv_id").select(
        "conv_id", (F.col("__at") - F.col("__first") + 1).alias("place"), "role", "text")


def with_prefixes(turns: DataFrame) -> DataFrame:
    """Numbered turns with the 128-bit key ``a``, ``b`` of the turns up to each, the
    key of the turns before it, and ``n_words`` of its text."""
    hashes = {c: F.xxhash64(F.lit(seed), "place", "role", "text") for c, seed in (("a", 1), ("b", 2))}
    rows = turns.select("conv_id", "place", *[h.alias(f"own_{c}") for c, h in hashes.items()],
                        F.regexp_count("text", F.lit(WORD)).cast("bigint").alias("n_words"),
                        F.floor(F.col("place") / CHUNK).alias("chunk"))
    inside = (Window.partitionBy("conv_id", "chunk").orderBy("place")
              .rowsBetween(Window.unboundedPreceding, Window.currentRow))
    before = (Window.partitionBy("conv_id").orderBy("chunk")
              .rowsBetween(Window.unboundedPreceding, -1))
    chunks = (rows.groupBy("conv_id", "chunk").agg(*[F.bit_xor(f"own_{c}").alias(c) for c in "ab"])
              .select("conv_id", "chunk",
                      *[F.coalesce(F.bit_xor(c).over(before), F.lit(0)).alias(f"before_{c}") for c in "ab"]))
    upto = {c: F.bit_xor(f"own_{c}").over(inside) for c in "ab"}
    joined = rows.withColumns(upto).join(chunks, ["conv_id", "chunk"])
    keys = {c: F.col(c).bitwiseXOR(F.col(f"before_{c}")) for c in "ab"}
    return joined.select("conv_id", "place", "n_words", *[k.alias(c) for c, k in keys.items()],
                         *[k.bitwiseXOR(F.col(f"own_{c}")).alias(f"parent_{c}") for c, k in keys.items()])


def id_digests(members: DataFrame) -> DataFrame:
    """SHA-256 of the ascending, comma-joined ``conv_id``s of each key ``depth``, ``a``, ``b``.

    Ids are sorted and joined in chunks; only the chunks of a key meet in one task,
    which reads them one by one.
    """
    ids = F.transform(F.array_sort(F.collect_list("conv_id")), lambda x: x.cast("string"))
    key = ["depth", "a", "b"]
    chunks = (members.groupBy(*key, F.floor(F.col("conv_id") / CHUNK).alias("chunk"))
              .agg(F.array_join(ids, ",").alias("ids")))

    def digest(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        at, state = None, None
        for batch in batches:
            out = []
            for *here, ids in zip(*[batch.column(c).to_pylist() for c in (*key, "ids")]):
                if here == at:
                    state.update(b",")
                else:
                    out += [(*at, state.hexdigest())] if at else []
                    at, state = here, hashlib.sha256()
                state.update(ids.encode())
            yield from rows(out)
        yield from rows([(*at, state.hexdigest())] if at else [])

    def rows(found: list[tuple]) -> Iterator[pa.RecordBatch]:
        if found:
            yield pa.RecordBatch.from_arrays([pa.array(c) for c in zip(*found)], [*key, "ends_sha256"])

    return (chunks.repartition(*key).sortWithinPartitions(*key, "chunk").select(*key, "ids")
            .mapInArrow(digest, "depth bigint, a bigint, b bigint, ends_sha256 string"))


def prefix_trie(turns: DataFrame, conversations: DataFrame | None = None) -> DataFrame:
    """All distinct beginnings of conversations, with totals over each subtree.

    ``turns`` has ``conv_id``, ``turn``, ``role`` and ``text`` (see
    ``numbered_turns`` for NULLs and ties; repeated rows are turns of their own, and
    other columns don't matter).  ``conversations`` may name more ids, which then have
    no turns.  One row per node, the root (depth 0) included; no conversations, no rows:
    ``conv_id`` (smallest member), ``depth``, ``parent_conv_id``, ``n_convs``,
    ``n_children``, ``n_leaves``, ``saved_tokens`` (words that one copy of each
    shared turn would save) and ``ends_sha256`` (digest of the ids that end here).
    """
    rows = stored(with_prefixes(numbered_turns(turns)), "prefixes")
    every = rows.select("conv_id")
    if conversations is not None:
        every = every.union(conversations.select(F.col("conv_id").cast("bigint")).dropna())
    zero = F.lit(0).cast("bigint")
    ends = (rows.groupBy("conv_id").agg(F.max_by(F.struct("place", "a", "b"), "place").alias("end"))
            .join(every.distinct(), "conv_id", "right")
            .select("conv_id", *[F.coalesce(F.col(f"end.{c}"), zero).alias(name)
                                 for c, name in (("place", "depth"), ("a", "a"), ("b", "b"))]))
    ends = stored(ends, "ends")

    def node(members: DataFrame, keys: dict[str, Column], parents: dict[str, Column], words: Column) -> DataFrame:
        return (members.groupBy(*[c.alias(k) for k, c in keys.items()])
                .agg(F.min("conv_id").alias("conv_id"), F.count(F.lit(1)).alias("n_convs"),
                     F.min(words).alias("n_words"), *[F.min(c).alias(k) for k, c in parents.items()]))

    above = ("parent_a", "parent_b")
    root = node(ends, {k: zero for k in ("depth", "a", "b")},
                {k: F.lit(None).cast("bigint") for k in above}, zero)
    rest = node(rows, {"depth": F.col("place"), "a": F.col("a"), "b": F.col("b")},
                {k: F.col(k) for k in above}, F.col("n_words"))
    nodes = stored(root.unionByName(rest).withColumn("node", F.monotonically_increasing_id()), "nodes")

    parents = nodes.select((F.col("depth") + 1).alias("depth"), F.col("a").alias("parent_a"),
                           F.col("b").alias("parent_b"), F.col("node").alias("parent"),
                           F.col("conv_id").alias("parent_conv_id"))
    linked = nodes.join(parents, ["depth", *above], "left")
    children = linked.groupBy(F.col("parent").alias("node")).agg(F.count(F.lit(1)).alias("n_children"))
    linked = stored(linked.join(children, "node", "left")
                    .withColumn("n_children", F.coalesce("n_children", zero)), "linked")
    own = linked.select("node", "parent", (F.col("n_children") == 0).cast("bigint").alias("n_leaves"),
                        ((F.col("n_convs") - 1) * F.col("n_words")).alias("saved_tokens"))
    totals = subtree_totals(own, ["n_leaves", "saved_tokens"])
    return (linked.join(totals, "node").join(id_digests(ends), ["depth", "a", "b"], "left")
            .select("conv_id", "depth", "parent_conv_id", "n_convs", "n_children", "n_leaves", "saved_tokens",
                    F.coalesce("ends_sha256", F.sha2(F.lit(b""), 256)).alias("ends_sha256")))
