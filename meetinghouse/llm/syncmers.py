"""Document fingerprints of closed syncmers.

A text becomes a sequence of words, and a run of words is an anchor if its
smallest inner pair of words is the first or the last.  That depends on the run
alone, so texts that share a passage share its anchors wherever it stands.  All
of it is column expressions.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

RUN_WORDS = 5

# In longer words every character counts as a word.  They come from texts without white
# space, where a cut must not depend on how many characters stand before it.
WORD_CHARS = 24
WORDS = rf"(?<!\S)\S{{1,{WORD_CHARS}}}(?!\S)|\S"


def with_anchors(df: DataFrame, text: str, out: str) -> DataFrame:
    """Add the anchors of each text in order, as 32-bit hashes.  A text in which
    no run is an anchor, as in most short ones, has all its words as its only anchor;
    one without words, or NULL, has none.  Repeated rows get equal anchors, and a
    column called ``out`` is replaced."""
    pairs = "transform(sequence(0, size(__words) - 2), i -> xxhash64(__words[i], __words[i + 1]))"
    # Four pairs lie in a run of five words: i to i + 3.
    edges = ("filter(sequence(0, size(__pairs) - 4), i -> least(__pairs[i], __pairs[i + 3])"
             " <= least(__pairs[i + 1], __pairs[i + 2]))")
    runs = f"transform({edges}, i -> hash(__pairs[i], __pairs[i + 2], __pairs[i + 3]))"
    words = F.regexp_extract_all(F.coalesce(text, F.lit("")), F.lit(WORDS), F.lit(0))
    return (df.withColumn("__words", F.transform(words, lambda word: F.hash(word)))
            .withColumn("__pairs", F.expr(f"IF(size(__words) < {RUN_WORDS}, NULL, {pairs})"))
            .withColumn("__runs", F.expr(f"IF(__pairs IS NULL, NULL, {runs})"))
            .withColumn(out, F.expr("""CASE WHEN size(__words) = 0 THEN CAST(array() AS array<int>)
                                            WHEN size(__runs) > 0 THEN __runs ELSE array(hash(__words)) END"""))
            .drop("__words", "__pairs", "__runs"))


def likeness(a: str, b: str) -> Column:
    """Share of the anchors of two texts that both have; 1 if neither has any."""
    every = F.size(F.array_union(a, b))
    return F.when(every == 0, 1.0).otherwise(F.size(F.array_intersect(a, b)) / every)


def fingerprint_text(anchors: str) -> Column:
    """Anchors as text: hexadecimal numbers with spaces between them."""
    return F.array_join(F.transform(anchors, lambda x: F.hex(x.cast("bigint").bitwiseAND(0xFFFFFFFF))), " ")


def with_next(docs: DataFrame, columns: list[str], key: str = "doc_id") -> DataFrame:
    """Add ``next_<column>``: the value in the row with the next smaller ``key``,
    for the last row that of the first.  NULL keys come last.

    Rows are dealt to tasks by ranges of the key.  The first row of each range is
    also sent to the range before it, as what follows its last row.
    """
    spark = docs.sparkSession
    docs = docs.withColumn("__key", F.coalesce(F.col(key).cast("bigint"), F.lit(-2**63)))
    ranges = 4 * int(spark.conf.get("spark.sql.shuffle.partitions"))
    steps = [i / ranges for i in range(1, ranges)]
    cuts = sorted(set(docs.agg(F.percentile_approx("__key", steps, 10_000)).first()[0] or []))
    above = F.lit(0)
    if cuts:
        above = F.size(F.filter(F.array(*map(F.lit, cuts)), lambda cut: cut < F.col("__key")))
    dealt = docs.withColumn("__range", above).withColumn("__follows", F.lit(False))
    # One row per range.
    heads = dealt.groupBy("__range").agg(F.max("__key").alias("__key")).orderBy(F.desc("__range")).collect()
    moves = [(h["__key"], heads[i - 1]["__range"]) for i, h in enumerate(heads)]
    moves = F.broadcast(spark.createDataFrame(moves, "__key bigint, __before int"))
    followers = (dealt.join(moves, "__key").withColumn("__range", F.col("__before"))
                 .withColumn("__follows", F.lit(True)).select(dealt.columns))
    order = Window.partitionBy("__range").orderBy("__follows", F.desc("__key"))
    following = [F.lead(c).over(order).alias(f"next_{c}") for c in columns]
    return (dealt.union(followers).select("*", *following).filter("NOT __follows")
            .drop("__key", "__range", "__follows"))
