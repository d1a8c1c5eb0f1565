"""Document quality by the perplexity of a character n-gram language model.

The model is an interpolated modified Kneser-Ney model of the trusted texts.  Its
n-grams are rows of a table that grows with those texts.  Each part of the corpus
looks up the n-grams that occur in it by joins, once each, and its texts are then
scored next to what was found.  A document is rejected if its perplexity exceeds
a high quantile of the good documents of its language.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import DoubleType, LongType, StructField, StructType

from meetinghouse.llm.tables import stored
from meetinghouse.llm.tokens import text_slices

# An n-gram is one number: the last 12 bits of each of its characters' code points.
ORDER = 4
BITS = 12
PADDING = "\0" * (ORDER - 1)

SLICE_BYTES = 1 << 20

# Up to this many trusted ids are sent to every task; more are joined by shuffling.
BROADCAST_IDS = 2_000_000

# One in so many trusted documents sets the thresholds instead of training the model,
# as a model finds the texts that it has seen too likely.
HELD_OUT = 4

# A text is scored as if this many typical characters were added to it, since the
# perplexity of a few words says little.
PRIOR_CHARS = 50

# With fewer held-out trusted documents, all documents of a language set its threshold.
TRUSTED = 20

# Good documents lie no further above the median log perplexity of their language than
# this many times the distance from the lower quartile to it.  Bad documents hardly move
# either.  With fewer documents than FEWEST that would reject more than 0.2% of good ones.
WIDTHS = 10
FEWEST = 15


def grams_of(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The n-gram ending at each character, and the bounds of the texts in them."""
    texts = [t or "" for t in texts.to_pylist()]
    codes = np.frombuffer("".join(PADDING + t for t in texts).encode("utf-32-le", "replace"), "<u4")
    codes = codes.astype(np.int64) & ((1 << BITS) - 1)
    sizes = np.array([len(t) for t in texts])
    ends = np.arange(sizes.sum()) + np.repeat(np.arange(1, len(texts) + 1) * len(PADDING), sizes)
    grams = np.zeros(len(ends), np.int64)
    for back in reversed(range(ORDER)):
        grams = grams << BITS | codes[ends - back]
    return grams, np.concatenate([[0], np.cumsum(sizes)])


def count_grams(texts: DataFrame) -> DataFrame:
    """How often each n-gram occurs in the ``text`` column: ``gram``, ``n``."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in text_slices(batches, "text", SLICE_BYTES):
            found = pc.value_counts(pa.array(grams_of(batch.column("text"))[0]))
            yield pa.RecordBatch.from_arrays(found.flatten(), ["gram", "n"])

    return (texts.select("text").mapInArrow(count, "gram bigint, n bigint")
            .groupBy("gram").agg(F.sum("n").alias("n")))


def grams_by_part(docs: DataFrame) -> DataFrame:
    """The different n-grams in each ``__part`` of the documents: ``__part``, ``gram``."""

    def collect(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        part, seen = 0, np.empty(0, np.int64)
        for batch in text_slices(batches, "text", SLICE_BYTES):
            part = batch.column("__part")[0].as_py()
            seen = np.union1d(seen, pc.unique(pa.array(grams_of(batch.column("text"))[0])).to_numpy())
        yield pa.RecordBatch.from_arrays([pa.array(np.full(len(seen), part, np.int32)), pa.array(seen)],
                                         ["__part", "gram"])

    return docs.select("__part", "text").mapInArrow(collect, "__part int, gram bigint")


def suffix(order: int) -> Column:
    """An n-gram of ``order`` characters without the first."""
    return F.col("gram").bitwiseAND(F.lit((1 << BITS * (order - 1)) - 1).cast("bigint"))


def train(texts: DataFrame) -> DataFrame:
    """The n-grams of all orders in the ``text`` column: ``size``, ``gram``, its
    count ``n`` and what is ``taken`` off it for n-grams not seen."""
    counts = stored(count_grams(texts), "grams")
    levels = counts.withColumn("size", F.lit(ORDER))
    for size in range(ORDER, 1, -1):
        # Lower orders count the different characters seen before, not occurrences.
        counts = counts.groupBy(suffix(size).alias("gram")).agg(F.count(F.lit(1)).alias("n"))
        levels = levels.unionByName(counts.withColumn("size", F.lit(size - 1)))
    levels = stored(levels, "levels")
    rare = {(r["size"], r["n"]): r["count"]
            for r in levels.filter("n <= 4").groupBy("size", "n").count().collect()}
    taken = F.lit(0.0)
    for size in range(1, ORDER + 1):
        n = [rare.get((size, i), 0) for i in (1, 2, 3, 4)]
        y = n[0] / (n[0] + 2 * n[1]) if n[0] else 0.5
        for i in (1, 2, 3):
            discount = i - (i + 1) * y * n[i] / n[i - 1] if n[i - 1] else i * y
            taken = F.when((F.col("size") == size) & (F.least("n", F.lit(3)) == i),
                           min(max(discount, 0.1), i - 0.1)).otherwise(taken)
    return levels.withColumn("taken", taken)


def chances(wanted: DataFrame, model: DataFrame, size: int = ORDER) -> DataFrame:
    """The probability of the last character of each ``gram`` in ``wanted``, after
    the others: ``gram``, ``chance``."""
    if size == 0:
        return wanted.withColumn("chance", F.lit(2.0 ** -BITS))
    wanted = wanted.select("gram", suffix(size).alias("suffix"), F.shiftright("gram", BITS).alias("context"))
    lower = chances(wanted.select(F.col("suffix").alias("gram")).distinct(), model, size - 1)
    known = model.filter(F.col("size") == size)
    contexts = (known.groupBy(F.shiftright("gram", BITS).alias("context"))
                .agg(F.sum("n").alias("total"), F.sum("taken").alias("spare")))
    own = F.coalesce(F.col("n") - F.col("taken"), F.lit(0.0))
    return (wanted.join(lower.select(F.col("gram").alias("suffix"), F.col("chance").alias("lower")), "suffix")
            .join(known.select("gram", "n", "taken"), "gram", "left").join(contexts, "context", "left")
            .select("gram", F.coalesce((own + F.col("spare") * F.col("lower")) / F.col("total"), "lower")
                    .alias("chance")))


def score(docs: DataFrame, known: DataFrame) -> DataFrame:
    """``docs`` with the ``__log`` probability of each whole text and its ``__chars``.

    ``known`` holds ``__part``, ``__gram`` and ``__chance`` for all n-grams in each
    part of the documents.  They reach a task ahead of the part's texts, which
    then pass through one batch at a time.
    """
    columns = docs.columns
    schema = StructType([*docs.schema.fields, StructField("__log", DoubleType()),
                         StructField("__chars", LongType())])

    def add(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        part, found = None, []
        for batch in batches:
            parts = batch.column("__part").to_numpy()
            texts = batch.column("__gram").is_null().to_numpy(zero_copy_only=False)
            starts = np.flatnonzero(np.diff(2 * parts + texts, prepend=-1))
            for start, stop in zip(starts, [*starts[1:], batch.num_rows]):
                run = batch.slice(start, stop - start)
                if parts[start] != part:
                    part, found = parts[start], []
                if not texts[start]:
                    found.append(run.select(["__gram", "__chance"]))
                    continue
                table = pa.Table.from_batches(found, run.select(["__gram", "__chance"]).schema)
                keys, logs = table["__gram"].combine_chunks(), np.log(table["__chance"].to_numpy())
                for rows in text_slices(iter([run]), "text", SLICE_BYTES):
                    grams, bounds = grams_of(rows.column("text"))
                    at = pc.index_in(pa.array(grams), keys)
                    if at.null_count:
                        raise ValueError("the documents changed places between two reads; store them first")
                    sums = np.concatenate([[0], np.cumsum(logs[at.to_numpy()])])
                    yield pa.RecordBatch.from_arrays(
                        [*(rows.column(c) for c in columns), pa.array(np.diff(sums[bounds])),
                         pa.array(np.diff(bounds))], schema.names)

    return (docs.unionByName(known, allowMissingColumns=True).repartition("__part")
            .sortWithinPartitions("__part", F.col("__gram").isNull()).mapInArrow(add, schema))


def thresholds(tried: DataFrame, perplexity: Column, quantile: float) -> DataFrame:
    """The highest ``__limit`` perplexity of good documents in each ``__lang``.

    That is the ``quantile`` of the ``__trusted`` documents.  If they are too few to
    reach it, their highest perplexity would reject good documents, so the limit is
    at least what the lower half of the language's documents leads to expect.
    """
    trusted = F.when(F.col("__trusted"), perplexity)
    quartile, median = (F.percentile_approx(F.log(perplexity), q, 10_000) for q in (0.25, 0.5))
    return (tried.groupBy("__lang")
            .agg(F.count(perplexity).alias("n"), F.count(trusted).alias("n_trusted"),
                 F.percentile_approx(trusted, quantile, 100_000).alias("own"),
                 F.exp(median + WIDTHS * (median - quartile)).alias("expected"))
            .filter(F.col("n") >= FEWEST)
            .select("__lang", F.when(F.col("n_trusted") * (1 - quantile) >= 1, F.col("own"))
                    .otherwise(F.greatest("own", "expected")).alias("__limit")))


def classify(docs: DataFrame, trusted: DataFrame, key: str = "doc_id", quantile: float = 0.998) -> DataFrame:
    """``docs`` with their ``perplexity`` and whether they are ``accepted``.

    ``docs`` is a stored table with ``text`` and ``lang``; it is read several times.
    ``trusted`` holds the ids of texts known to be good.  Every language has a
    threshold of its own, set so that about 1 - ``quantile`` of its good documents
    are lost.  Languages without trusted texts to train the model are accepted, as
    are those with a handful of documents.  Empty and NULL texts have no perplexity
    and are accepted.  A NULL language is one of its own.
    """
    ids = trusted.select(key).dropna().distinct()
    if ids.count() <= BROADCAST_IDS:
        ids = F.broadcast(ids)
    docs = docs.drop("perplexity", "accepted").withColumn("__part", F.spark_partition_id())
    language = F.coalesce("lang", F.lit("")).alias("__lang")
    good = docs.join(ids, key, "left_semi")
    held_out = F.pmod(F.xxhash64(key), F.lit(HELD_OUT)) == 0
    model = train(good.filter(~held_out))
    parts = stored(grams_by_part(docs), "parts")
    found = chances(parts.select("gram").distinct(), model)
    known = stored(parts.join(found, "gram").select("__part", F.col("gram").alias("__gram"),
                                                    F.col("chance").cast("float").alias("__chance")), "known")

    few = stored(good.groupBy(language)
                 .agg(F.count_if(held_out).alias("held_out"), F.count_if(~held_out).alias("trained"))
                 .filter((F.col("trained") > 0) & (F.col("held_out") < TRUSTED))
                 .select("__lang", F.lit(True).alias("__few")), "few")
    sample = (docs.join(ids.withColumn("__trusted", F.lit(True)), key, "left").withColumn("__lang", language)
              .join(few, "__lang", "left").filter(F.when(F.col("__trusted"), held_out).otherwise(F.col("__few"))))
    tried = stored(score(sample.select("__lang", "__trusted", "text", "__part"), known).drop("text"), "tried")
    typical = tried.filter("__trusted").agg(F.sum("__log") / F.nullif(F.sum("__chars"), F.lit(0))).first()[0] or 0.0
    perplexity = F.when(F.col("__chars") > 0, F.exp(-(F.col("__log") + PRIOR_CHARS * typical)
                                                    / (F.col("__chars") + PRIOR_CHARS)))
    # As a stored table its size is known, and a small one goes to every task.
    limits = stored(thresholds(tried, perplexity, quantile), "limits")
    return (score(docs, known).withColumn("perplexity", perplexity).withColumn("__lang", language)
            .join(limits, "__lang", "left")
            .withColumn("accepted", F.coalesce(F.col("perplexity") <= F.col("__limit"), F.lit(True)))
            .drop("__lang", "__limit", "__part", "__log", "__chars"))
