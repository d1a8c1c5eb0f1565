"""Near-duplicate documents by SimHash fingerprints a few bits apart.

Distinct fingerprints are embedded as bit counts of two-bit segments that overlap
in a ring within each byte.  One differing bit moves two counts by one, so half the
Manhattan distance of two embeddings never exceeds the Hamming distance of the
fingerprints.  A range join on the grid of embeddings finds the candidates, and an
exact comparison decides.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import combinations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from meetinghouse.llm.components import components
from meetinghouse.llm.tables import stored
from meetinghouse.llm.tokens import text_slices


def shingle_hashes(text: str, shingle: int) -> list[int]:
    """XXH64 (seed 42) of every run of ``shingle`` words, lower-cased in ASCII;
    of the whole word sequence if it is shorter; none without words."""
    from xxhash import xxh64_intdigest

    words = text.encode().lower().split()
    runs = [words[i:] for i in range(shingle)] if len(words) >= shingle else [[w] for w in words]
    return [xxh64_intdigest(b" ".join(run), 42) for run in zip(*runs)]


def majority_bits(hashes: np.ndarray, bounds: np.ndarray) -> np.ndarray:
    """For each row of hashes the bits set in over half of them."""
    out = np.zeros(len(bounds) - 1, np.uint64)
    full = np.flatnonzero(np.diff(bounds))
    if len(full):
        bits = np.unpackbits(hashes.astype("<u8").view(np.uint8).reshape(-1, 8), axis=1,
                             bitorder="little")
        set_bits = np.add.reduceat(bits, bounds[full], axis=0, dtype=np.int64)
        most = 2 * set_bits > np.diff(bounds)[full, None]
        out[full] = np.packbits(most, axis=1, bitorder="little").view("<u8")[:, 0]
    return out


def fingerprints(docs: DataFrame, shingle: int = 4, text: str = "text") -> DataFrame:
    """The other columns of ``docs`` with the 64-bit ``fingerprint`` of each
    whole text as a bigint.  NULL texts and texts without words have 0.  Only the
    text passes through Python."""

    @F.arrow_udf("bigint")
    def fingerprint(texts: pa.Array) -> pa.Array:
        found = [np.empty(0, np.uint64)]
        batch = pa.RecordBatch.from_arrays([texts], ["text"])
        for part in text_slices(iter([batch]), "text", 1 << 20):
            rows = [np.array(shingle_hashes(t or "", shingle), np.uint64)
                    for t in part.column("text").to_pylist()]
            bounds = np.concatenate([[0], np.cumsum([len(r) for r in rows])])
            found.append(majority_bits(np.concatenate(rows), bounds))
        return pa.array(np.concatenate(found).view(np.int64))

    kept = [c for c in docs.columns if c not in (text, "fingerprint")]
    return docs.select(*kept, fingerprint(F.col(text)).alias("fingerprint"))


BLOCKS = 8


def grid_cells(values: np.ndarray, max_bits: int) -> np.ndarray:
    """The grid cells that each fingerprint visits, one row a fingerprint.

    ``max_bits`` differing bits lie in as many of the eight bytes at most, and the
    counts of all others agree.  So there is a cell for each choice of
    ``8 - max_bits`` bytes, keyed by all segment counts in them.
    """
    if not 0 <= max_bits < BLOCKS:
        raise ValueError(f"max_bits must be from 0 to {BLOCKS - 1}")
    bits = np.unpackbits(values.astype("<u8").view(np.uint8).reshape(-1, BLOCKS, 1), axis=2).astype(np.uint64)
    counts = (bits + np.roll(bits, 1, axis=2)) @ (3 ** np.arange(8, dtype=np.uint64))
    cells = []
    for number, chosen in enumerate(combinations(range(BLOCKS), BLOCKS - max_bits)):
        cell = np.full(len(values), number, np.uint64)
        for block in chosen:
            # Different counts may rarely share a key; the exact comparison tells them apart.
            cell = (cell ^ counts[:, block]) * np.uint64(0x9E3779B97F4A7C15)
            cell ^= cell >> np.uint64(29)
        cells.append(cell)
    return np.stack(cells, axis=1)


def spanning_links(groups: pa.ListArray, max_bits: int) -> tuple[np.ndarray, np.ndarray]:
    """Links of at most ``max_bits`` differing bits that connect the same
    fingerprints of a group as all its close pairs do."""
    flat = groups.flatten().to_numpy().view(np.uint64)
    sizes = np.diff(groups.offsets.to_numpy())
    ends = np.repeat(np.cumsum(sizes), sizes)
    left, right = [np.empty(0, np.uint64)], [np.empty(0, np.uint64)]
    small = np.flatnonzero(np.repeat(sizes <= 32, sizes))
    for shift in range(1, 32):
        small = small[small + shift < ends[small]]
        a, b = flat[small], flat[small + shift]
        near = np.bitwise_count(a ^ b) <= max_bits
        left.append(a[near])
        right.append(b[near])
    for end in np.cumsum(sizes)[sizes > 32]:
        rest = flat[ends == end]
        while len(rest):
            reached, rest = [rest[0]], rest[1:]
            while reached and len(rest):
                node = reached.pop()
                near = np.bitwise_count(rest ^ node) <= max_bits
                left.append(np.full(near.sum(), node))
                right.append(rest[near])
                reached.extend(rest[near])
                rest = rest[~near]
    return np.concatenate(left), np.concatenate(right)


def close_links(distinct: DataFrame, max_bits: int = 4, block: int = 2048) -> DataFrame:
    """Links ``a``, ``b`` that connect all distinct ``fingerprint`` values at most
    ``max_bits`` apart, directly or through each other.

    Fingerprints that close share a cell of the grid (see ``grid_cells``), and others
    hardly ever do: about two in 100 million pairs.  Crowded cells are compared block
    by block in many tasks.
    """

    def visit(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            values = batch.column("fingerprint").to_numpy()
            for start in range(0, len(values), 4096):
                part = values[start:start + 4096]
                cells = grid_cells(part.view(np.uint64), max_bits)
                yield pa.RecordBatch.from_arrays(
                    [pa.array(cells.ravel().view(np.int64)), pa.array(np.repeat(part, cells.shape[1]))],
                    ["cell", "fingerprint"])

    def verify(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            a, b = spanning_links(batch.column("members"), max_bits)
            yield pa.RecordBatch.from_arrays([pa.array(a.view(np.int64)), pa.array(b.view(np.int64))],
                                             ["a", "b"])

    visits = distinct.select("fingerprint").mapInArrow(visit, "cell bigint, fingerprint bigint")
    shared = visits.groupBy("cell").agg(F.count(F.lit(1)).alias("n")).filter("n > 1")
    blocks = F.ceil(F.col("n") / block).cast("int")
    own = F.pmod(F.xxhash64("fingerprint"), blocks).cast("int")
    # Spark sizes the visits by the few fingerprints they come from, and would broadcast them.
    members = (visits.join(shared.hint("merge"), "cell")
               .select("cell", "fingerprint", own.alias("own"),
                       F.explode(F.sequence(F.lit(0), blocks - 1)).alias("other"))
               .groupBy("cell", F.least("own", "other").alias("i"), F.greatest("own", "other").alias("j"))
               .agg(F.collect_list("fingerprint").alias("members")))
    return members.select("members").mapInArrow(verify, "a bigint, b bigint").distinct()


def near_duplicates(docs: DataFrame, shingle: int = 4, max_bits: int = 4, key: str = "doc_id",
                    text: str = "text") -> DataFrame:
    """Group documents whose fingerprints are linked by steps of ``max_bits``.

    Returns the other columns of ``docs`` for every row, with ``fingerprint``,
    ``component_id`` (smallest ``key`` of the group, NULL if it has none) and
    ``is_first``, true for one row of each group: of those with that key, any.
    Input columns of these names give way.
    """
    hashed = fingerprints(docs.drop("component_id", "is_first"), shingle, text)
    rows = stored(hashed.withColumn("__row", F.monotonically_increasing_id()), "fingerprints")
    first = F.min(F.struct(F.col(key).isNull().alias("none"), F.col(key).alias("key"), "__row"))
    distinct = stored(rows.groupBy("fingerprint").agg(first.alias("first")), "distinct")
    roots = components(close_links(distinct, max_bits)).withColumnRenamed("node", "fingerprint")
    labelled = (distinct.join(roots, "fingerprint", "left")
                .withColumn("root", F.coalesce("root", "fingerprint")))
    leaders = labelled.groupBy("root").agg(F.min("first").alias("leader"))
    groups = (labelled.join(leaders, "root")
              .select("fingerprint", F.col("leader.key").alias("component_id"),
                      F.col("leader.__row").alias("__first")))
    return (rows.join(groups, "fingerprint")
            .select(*[c for c in rows.columns if c != "__row"], "component_id",
                    (F.col("__row") == F.col("__first")).alias("is_first")))
