"""Pack documents into fixed-length training sequences with little padding.

Documents are cut into pieces of at most one sequence.  The histogram of piece
lengths, at most one row per length, is all that the plan needs: packing
patterns are built from it shortest pack first, and pieces find their place by
their rank among the pieces of equal length.
"""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from meetinghouse.llm.tables import stored
from meetinghouse.llm.tokens import id_bytes, library_encoder, text_slices, with_end

# Distinct words remembered by a worker; idle workers keep them in memory beside those of later jobs.
MEMO_WORDS = 500_000


def cut_documents(docs: DataFrame, tokenizer: str, length: int = 1024, end_id: int = 0,
                  text: str = "text") -> DataFrame:
    """Encode whole texts and cut them into pieces of at most ``length`` ids.

    Returns the other columns of ``docs`` with ``start`` (ids of the document
    before the piece), ``length``, ``doc_tokens`` and ``ids`` (little-endian
    unsigned 32-bit).  ``end_id`` closes every document, so a NULL or empty text
    gives one piece with that id alone.  Input columns of these names give way.
    """
    made = {"start": "bigint", "length": "bigint", "doc_tokens": "bigint", "ids": "binary"}
    kept = [c for c in docs.columns if c != text and c not in made]
    source = docs.select(*kept, F.col(text).alias("__text"))
    schema = ", ".join([f"`{c}` {docs.schema[c].dataType.simpleString()}" for c in kept]
                       + [f"{c} {t}" for c, t in made.items()])

    def pieces(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = library_encoder(tokenizer, MEMO_WORDS)
        for batch in text_slices(batches, "__text"):
            ids, rows = with_end(*encoder.encode(batch.column("__text")), end_id)
            sizes = np.diff(rows)
            counts = -(-sizes // length)
            row = np.repeat(np.arange(len(sizes)), counts)
            start = (np.arange(len(row)) - np.repeat(np.cumsum(counts) - counts, counts)) * length
            bounds = np.append(rows[row] + start, len(ids))
            columns = [batch.column(c).take(pa.array(row)) for c in kept]
            yield pa.RecordBatch.from_arrays(
                [*columns, pa.array(start), pa.array(np.diff(bounds)), pa.array(sizes[row]),
                 id_bytes(ids, bounds)], [*kept, *made])

    return source.mapInArrow(pieces, schema)


def plan_patterns(histogram: dict[int, int], capacity: int) -> list[tuple[int, tuple[int, ...]]]:
    """Packing patterns as (number of packs, piece lengths in each).

    Lengths are placed longest first, each piece into the shortest pack that has
    room for it; packs with equal content move together as one count.
    """
    open_packs: dict[int, list[tuple[int, tuple[int, ...]]]] = defaultdict(list)
    for size in sorted(histogram, reverse=True):
        left = histogram[size]
        while left:
            room = max((r for r, packs in open_packs.items() if packs), default=0)
            if room < size:
                each = capacity // size
                for packs, pieces in ((left // each, each), (1, left % each)):
                    if packs and pieces:
                        open_packs[capacity - pieces * size].append((packs, (size,) * pieces))
                break
            packs, pattern = open_packs[room].pop()
            used = min(packs, left)
            open_packs[room - size].append((used, (*pattern, size)))
            if packs > used:
                open_packs[room].append((packs - used, pattern))
            left -= used
    return [pack for room in sorted(open_packs) for pack in open_packs[room]]


def place_pieces(pieces: DataFrame, capacity: int = 1024, length: str = "length") -> DataFrame:
    """Give every piece its ``sequence_id`` and ``offset`` in that sequence.

    ``length`` must lie between 1 and ``capacity``.  Pieces in a sequence follow
    each other from offset 0 without gaps; what is left of ``capacity`` is
    padding.  Equal pieces keep separate places; an empty input gives an empty
    result.  Carry light columns here (digests, not ids): rows are shuffled.
    """
    pieces = pieces.drop("sequence_id", "offset")
    dealt = stored(pieces.withColumn("__part", F.spark_partition_id())
                   .withColumn("__row", F.monotonically_increasing_id()), "pieces")
    counts = dealt.groupBy(length, "__part").agg(F.count(F.lit(1)).alias("__n"))
    histogram = {r[0]: r[1] for r in counts.groupBy(length).agg(F.sum("__n")).collect()}

    places, first_sequence = [], 0
    next_rank: dict[int, int] = defaultdict(int)
    for packs, pattern in plan_patterns(histogram, capacity):
        offset = 0
        for size in pattern:
            rank = next_rank[size]
            places.append((size, rank, rank + packs, first_sequence - rank, offset))
            next_rank[size] += packs
            offset += size
        first_sequence += packs
    # Bounded by the capacity, not by the data: a few slots for each length.
    places = dealt.sparkSession.createDataFrame(
        places, f"`{length}` bigint, __from bigint, __to bigint, __shift bigint, offset bigint")

    before = F.sum("__n").over(Window.partitionBy(length).orderBy("__part")) - F.col("__n")
    position = F.row_number().over(Window.partitionBy(length, "__part").orderBy("__row")) - 1
    ranked = (dealt.withColumn("__position", position)
              .join(counts.select(length, "__part", before.alias("__before")), [length, "__part"])
              .withColumn("__rank", F.col("__before") + F.col("__position")))
    return (ranked.join(F.broadcast(places), (ranked[length] == places[length])
                        & (F.col("__rank") >= F.col("__from")) & (F.col("__rank") < F.col("__to")))
            .select(*[ranked[c] for c in pieces.columns],
                    (F.col("__rank") + F.col("__shift")).alias("sequence_id"), places["offset"]))


def build_sequences(placed: DataFrame, capacity: int = 1024, pad_id: int = 0) -> DataFrame:
    """The packed sequences themselves, from placed pieces that carry ``ids``:
    ``sequence_id``, ``ids`` padded with ``pad_id`` to ``capacity``, ``n_tokens``."""
    parts = F.array_sort(F.collect_list(F.struct("offset", "ids")))
    joined = placed.groupBy("sequence_id").agg(
        F.aggregate(parts, F.lit(b""), lambda out, x: F.concat(out, x["ids"])).alias("__ids"))
    pad = F.lit(pad_id.to_bytes(4, "little") * capacity)
    size = F.octet_length("__ids")
    return joined.select("sequence_id",
                         F.concat("__ids", F.substring(pad, F.lit(1), F.lit(4 * capacity) - size))
                         .alias("ids"), (size / 4).cast("bigint").alias("n_tokens"))
