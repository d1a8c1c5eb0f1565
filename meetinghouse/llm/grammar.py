"""Token files compressed with Re-Pair grammars.

A file set is a Parquet folder with one row per shard of consecutive documents,
in document order.  A shard repeatedly replaces frequent pairs of ids by new
symbols; it stores the pairs (rules), how many ids each symbol stands for, and
the shortened sequence, so any range of ids is decoded without the rest.

Columns: ``partition``, ``shard`` (order of the rows), ``first_token`` (ids of
the partition before the shard), ``doc_ids`` and ``doc_tokens`` (one entry per
document), ``first_symbol`` (ids below it are tokens), ``rules`` (two symbols
per rule) and ``symbols``, both unsigned 32-bit, and ``symbol_tokens``, the
expansion length of each rule.
"""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from meetinghouse.llm.tokens import id_bytes, library_encoder, text_slices, with_end

SHARD_SCHEMA = ("partition int, shard int, first_token bigint, doc_ids array<bigint>, "
                "doc_tokens array<bigint>, first_symbol bigint, rules binary, "
                "symbol_tokens binary, symbols binary")


class Grammar(NamedTuple):
    first_symbol: int
    rules: np.ndarray
    symbol_tokens: np.ndarray
    symbols: np.ndarray


def pair_counts(keys: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The different keys in ascending order, and how often each occurs."""
    ordered = np.sort(keys)
    edges = np.flatnonzero(np.concatenate([[True], ordered[1:] != ordered[:-1]]))
    return ordered[edges], np.diff(edges, append=len(ordered))


def apart(left: list[int], right: list[int]) -> list[int]:
    """Choose pairs, the first ones before others, that can't overlap: no symbol is
    the first half of one and the second half of another.  Gives their positions."""
    roles: dict[int, int] = {}
    chosen = []
    for i, (a, b) in enumerate(zip(left, right)):
        lead, follow = (2, 2) if a == b else (0, 1)
        if roles.get(a, lead) == lead and roles.get(b, follow) == follow:
            roles[a], roles[b] = lead, follow
            chosen.append(i)
    return chosen


def compress(ids: np.ndarray, min_count: int = 16) -> Grammar:
    """Replace pairs by new symbols, frequent ones first, until none occurs
    ``min_count`` times.  Each round replaces many pairs that can't overlap; runs
    of one symbol are paired from their start.

    A pair only gets rarer once its symbols exist.  So later rounds count again only
    where a pair is still frequent or has a new symbol.
    """
    known = np.flatnonzero(np.bincount(ids)) if len(ids) else np.empty(0, np.int64)
    first = int(known[-1]) + 1 if len(known) else 0
    # Symbols are numbered without gaps while pairs are sought.
    number = np.zeros(first, np.uint32)
    number[known] = np.arange(len(known))
    symbols, count = number[ids], len(known)
    rules, lengths = [np.empty((0, 2), np.int64)], np.ones(count, np.int64)
    # Whether to count the pair that starts at each symbol.
    watched = np.ones(len(symbols), bool)
    while True:
        watched[-1:] = False
        places = np.flatnonzero(watched)
        if len(places) < min_count:
            break
        # Pairs of up to 65,536 symbols fit in 32 bits, which sort faster.
        kind = np.uint32 if count <= 1 << 16 else np.uint64
        a, b = symbols[places], symbols[places + 1]
        keys = a.astype(kind) * kind(count) + b
        ordered = np.sort(keys)
        edges = np.flatnonzero(np.concatenate([[True], ordered[1:] != ordered[:-1]]))
        often = np.diff(edges, append=len(ordered))
        edges, often = edges[often >= min_count], often[often >= min_count]
        pairs = ordered[edges[np.argsort(-often, kind="stable")]]
        left, right = (half.astype(np.int64) for half in np.divmod(pairs, kind(count)))
        watched[places] = _among(left, right, count, a, b)
        chosen = np.array(apart(left.tolist(), right.tolist()), np.int64)
        if not len(chosen):
            break
        chosen = chosen[np.argsort(pairs[chosen])]
        pairs, left, right = pairs[chosen], left[chosen], right[chosen]
        near = np.flatnonzero(_among(left, right, count, a, b))
        found = np.minimum(np.searchsorted(pairs, keys[near]), len(pairs) - 1)
        hit = pairs[found] == keys[near]
        at, found = places[near[hit]], found[hit]
        # Only places in runs of one symbol touch; every second one is taken.
        starts = np.flatnonzero(np.diff(at, prepend=-2) != 1)
        even = (np.arange(len(at)) - np.repeat(starts, np.diff(starts, append=len(at)))) % 2 == 0
        at, found = at[even], found[even]
        symbols[at] = count + found
        watched[at] = watched[np.maximum(at - 1, 0)] = True
        keep = np.ones(len(symbols), bool)
        keep[at + 1] = False
        symbols, watched = symbols[keep], watched[keep]
        rules.append(np.stack([left, right], axis=1))
        lengths = np.concatenate([lengths, lengths[left] + lengths[right]])
        count += len(pairs)
    stored = np.concatenate([known, first + np.arange(count - len(known))]).astype(np.uint32)
    return Grammar(first, stored[np.concatenate(rules)], lengths[len(known):].astype(np.uint32),
                   stored[symbols])


def _among(left: np.ndarray, right: np.ndarray, count: int, a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """Where ``a`` is a first half and ``b`` a second half of any of the pairs."""
    leads, follows = np.zeros(count, bool), np.zeros(count, bool)
    leads[left] = follows[right] = True
    return leads[a] & follows[b]


def unfold(symbols: np.ndarray, first: int, rules: np.ndarray) -> np.ndarray:
    """Replace symbols by their halves until only ids are left."""
    while len(symbols) and (made := symbols >= first).any():
        places = np.cumsum(1 + made) - 1 - made
        wide = np.empty(len(symbols) + int(made.sum()), np.uint32)
        wide[places] = np.where(made, 0, symbols)
        halves = rules[symbols[made] - first]
        wide[places[made]], wide[places[made] + 1] = halves[:, 0], halves[:, 1]
        symbols = wide
    return symbols


def expand(grammar: Grammar, start: int = 0, stop: int | None = None) -> np.ndarray:
    """The ids from ``start`` up to ``stop``; only symbols that cover them are
    expanded, each different one once."""
    first, rules, symbol_tokens, symbols = grammar
    sizes = np.concatenate([np.ones(first, np.int64), symbol_tokens])
    ends = np.cumsum(sizes[symbols])
    stop = int(ends[-1]) if stop is None and len(ends) else stop or 0
    low, high = np.searchsorted(ends, start, "right"), np.searchsorted(ends, stop, "left") + 1
    skipped = int(ends[low - 1]) if low else 0
    covering = symbols[low:high]
    used = np.zeros(len(sizes), bool)
    used[covering] = True
    used = np.flatnonzero(used)
    texts = unfold(used.astype(np.uint32), first, rules)
    # Where the ids of each symbol start in ``texts``, and where they go.
    begins = np.zeros(len(sizes), np.int64)
    begins[used] = np.cumsum(sizes[used]) - sizes[used]
    lengths = sizes[covering]
    goes = np.cumsum(lengths) - lengths
    out = texts[np.repeat(begins[covering] - goes, lengths) + np.arange(lengths.sum())]
    return out[start - skipped:stop - skipped]


def write_token_files(docs: DataFrame, path: str, tokenizer: str, end_id: int,
                      key: str = "doc_id", text: str = "text", shard_tokens: int = 1 << 22) -> None:
    """Encode whole texts, close each with ``end_id`` and write them to ``path``
    in ascending ``key`` order (NULL first; rows with equal keys in any order).
    A NULL text counts as empty; other columns are not stored."""

    def shards(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder, partition = library_encoder(tokenizer), TaskContext.get().partitionId()
        shard = first_token = 0
        held: list[tuple[pa.Array, np.ndarray, np.ndarray]] = []

        def close() -> pa.RecordBatch:
            ids = np.concatenate([h[2] for h in held])
            grammar = compress(ids)
            row = {"partition": partition, "shard": shard, "first_token": first_token,
                   "doc_ids": [k for h in held for k in h[0].to_pylist()],
                   "doc_tokens": np.concatenate([h[1] for h in held]),
                   "first_symbol": grammar.first_symbol,
                   "rules": grammar.rules.astype("<u4").tobytes(),
                   "symbol_tokens": grammar.symbol_tokens.astype("<u4").tobytes(),
                   "symbols": grammar.symbols.astype("<u4").tobytes()}
            types = [pa.int32(), pa.int32(), pa.int64(), pa.list_(pa.int64()),
                     pa.list_(pa.int64()), pa.int64(), pa.binary(), pa.binary(), pa.binary()]
            return pa.RecordBatch.from_arrays(
                [pa.array([v], t) for v, t in zip(row.values(), types)], list(row))

        for batch in text_slices(batches, "text"):
            ids, rows = with_end(*encoder.encode(batch.column("text")), end_id)
            held.append((batch.column("key"), np.diff(rows), ids))
            tokens = sum(len(h[2]) for h in held)
            if tokens >= shard_tokens:
                yield close()
                shard, first_token, held = shard + 1, first_token + tokens, []
        if held:
            yield close()

    parts = int(docs.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    (docs.select(F.col(key).cast("bigint").alias("key"), F.col(text).alias("text"))
     .repartitionByRange(parts, "key").sortWithinPartitions("key")
     .mapInArrow(shards, SHARD_SCHEMA)
     .write.option("compression", "zstd").parquet(path))


def read_token_files(spark: SparkSession, path: str) -> DataFrame:
    """Every document of the files: ``doc_id``, ``start`` (ids of all documents
    before it), ``n_tokens`` and ``ids`` (little-endian unsigned 32-bit)."""
    files = spark.read.schema(SHARD_SCHEMA).parquet(path)

    def documents(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for i in range(batch.num_rows):
                row = {n: batch.column(n)[i] for n in batch.schema.names}
                rules, tokens, symbols = (np.frombuffer(row[n].as_buffer(), "<u4") for n in
                                          ("rules", "symbol_tokens", "symbols"))
                grammar = Grammar(row["first_symbol"].as_py(), rules.reshape(-1, 2), tokens, symbols)
                sizes = row["doc_tokens"].values.to_numpy()
                bounds = np.concatenate([[0], np.cumsum(sizes)])
                yield pa.RecordBatch.from_arrays(
                    [pa.array(np.full(len(sizes), row["partition"].as_py(), np.int32)),
                     row["doc_ids"].values, pa.array(row["first_token"].as_py() + bounds[:-1]),
                     pa.array(sizes), id_bytes(expand(grammar), bounds)],
                    ["partition", "doc_id", "start", "n_tokens", "ids"])

    # One row per partition of the write.
    totals = (files.groupBy("partition")
              .agg(F.sum(F.aggregate("doc_tokens", F.lit(0).cast("bigint"), lambda a, b: a + b)).alias("n")))
    before = totals.select("partition", (F.sum("n").over(Window.orderBy("partition")) - F.col("n"))
                           .alias("before"))
    decoded = files.mapInArrow(
        documents, "partition int, doc_id bigint, start bigint, n_tokens bigint, ids binary")
    return (decoded.join(F.broadcast(before), "partition")
            .select("doc_id", (F.col("start") + F.col("before")).alias("start"), "n_tokens", "ids"))
