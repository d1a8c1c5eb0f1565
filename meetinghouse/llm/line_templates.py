"""Removal of lines that recur across documents, by a log-template tree.

A line goes down a tree of fixed depth: by its number of words, its leading words,
then by what its leaf compares.  Long lines are compared in several parts, so one that
was edited in a few places still has most of the original's templates.  In
another kind of leaf numbers are variable fields.  All of it is column expressions.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# Shorter lines, such as headings and single words, recur by chance.
MIN_WORDS = 4

# From this length on a line has ``PARTS`` templates, of which two must recur.
LONG_WORDS = 16
PARTS = 5

LEADING_WORDS = 2

# Short lines, and lines that differ in numbers only, are repeats if they stand in at
# least this many documents and this share of all.
FEWEST_DOCUMENTS = 8
LEAST_SHARE = 1 / 200


def line_templates(line: Column) -> Column:
    """The templates of a line, as an array of (``template``, ``weight``, ``loose``).

    A line repeats another if they share templates with a total weight of 2.  Loose
    templates count only where they are common.  Blank lines have none.
    """
    def template(weight: int, loose: bool, *parts: Column) -> Column:
        return F.struct(F.xxhash64(*parts).alias("template"), F.lit(weight).alias("weight"),
                        F.lit(loose).alias("loose"))

    def templates(words: Column) -> Column:
        size = F.size(words)
        cuts = [F.floor(size * i / PARTS).cast("int") for i in range(PARTS + 1)]
        parts = [template(1, False, size, F.slice(words, 1, LEADING_WORDS), F.lit(i),
                          F.slice(words, cuts[i] + 1, cuts[i + 1] - cuts[i])) for i in range(PARTS)]
        whole = template(2, False, line)
        fields = template(2, True, F.lit(PARTS), F.regexp_replace(line, r"\d+", "0"))
        none = F.array_remove(F.array(whole), whole)
        return (F.when(F.trim(line) == "", none)
                .when(size < MIN_WORDS, F.array(fields))
                .when(size >= LONG_WORDS, F.array(*parts))
                .when(line.rlike(r"\d"), F.array(whole, fields))
                .otherwise(F.array(whole)))

    # An array of one element binds the words, so they are split only once.
    return F.transform(F.array(F.split(line, " ")), templates)[0]


def drop_recurring_lines(docs: DataFrame, key: str = "doc_id", text: str = "text") -> DataFrame:
    """``docs`` without the lines that repeat one of an earlier document.

    Lines of four words or more go from the second document on, also with some words
    changed if they are long.  Shorter ones, and lines that differ only in numbers, go
    if they are common (see ``FEWEST_DOCUMENTS``).  The document with the smallest
    ``key``, a whole number, keeps its lines, so one copy of every passage stays.
    ``dropped_lines`` counts the lines taken out.  A document that only repeats others
    ends up empty; a NULL text stays NULL.  Repeated lines within one document stay,
    also if several rows share its key.  Rows without a key come after all others.
    Texts may be of any length, and an empty table gives an empty one.
    """
    order = F.coalesce(F.col(key).cast("bigint"), F.lit(2**63 - 1))
    docs = docs.drop("dropped_lines").withColumn("__doc", F.xxhash64(key, text))
    lines = docs.select(order.alias("order"), "__doc",
                        F.posexplode(F.split(text, "\n")).alias("at", "line"))
    keyed = lines.select("order", "__doc", "at", F.inline(line_templates(F.col("line"))))
    strict = (keyed.filter("NOT loose").groupBy("template")
              .agg(F.min("order").alias("first"), F.max("order").alias("last")).filter("first < last"))
    # Counted per document first, as one may repeat a short line many times.
    common = (keyed.filter("loose").groupBy("template", "order").agg(F.lit(1).alias("n"))
              .groupBy("template").agg(F.min("order").alias("first"), F.sum("n").alias("n"))
              .filter(F.col("n") >= F.greatest(F.lit(FEWEST_DOCUMENTS), docs.agg(F.count(F.lit(1))).scalar() * LEAST_SHARE)))
    recurring = strict.select("template", "first").unionByName(common.select("template", "first"))
    repeats = (keyed.join(recurring, "template").filter("order > first")
               .select("__doc", "at", "template", "weight").distinct()
               .groupBy("__doc", "at").agg(F.sum("weight").alias("weight")).filter("weight >= 2")
               .groupBy("__doc").agg(F.collect_set("at").alias("__repeats")))
    kept = F.filter(F.split(text, "\n"), lambda _, i: ~F.array_contains("__repeats", i))
    return (docs.join(repeats, "__doc", "left")
            .withColumn(text, F.when(F.col("__repeats").isNull(), F.col(text))
                        .otherwise(F.array_join(kept, "\n")))
            .withColumn("dropped_lines", F.coalesce(F.size("__repeats"), F.lit(0)))
            .drop("__doc", "__repeats"))
