"""Generic table operators: lookups, first row per key, global positions and
new ids, skew-safe running counts and ordered lists, last change per key,
idempotent inserts and deletes by key.

None of them collects a group into one task except where the result itself is
one row per group (an ordered list), and even then the sorting is done in
bounded chunks first.
"""

from __future__ import annotations

from functools import reduce
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from meetinghouse.session import materialize

# Width, in units of an integer ordering key, of the chunks that running counts
# and ordered lists are computed in.  A chunk never holds more rows than this
# when the key is unique, so a hot group is split into bounded pieces.
CHUNK_WIDTH = 1 << 16

_PID_SHIFT = 33


def lookup(df: DataFrame, keys: DataFrame, on: str | list[str], cols: list[str]) -> DataFrame:
    """Fetch ``cols`` of ``df`` for every key row, with ``found`` telling
    whether a row with that key exists.  ``df`` must be unique on ``on``."""
    on = [on] if isinstance(on, str) else list(on)
    right = df.select(*on, *cols).withColumn("__found", F.lit(True))
    return (keys.join(right, on, "left")
            .withColumn("found", F.coalesce(F.col("__found"), F.lit(False)))
            .drop("__found"))


def distinct_requests(df: DataFrame, key: str = "request_id") -> DataFrame:
    """Rows repeating a request id are identical copies (replays): keep one."""
    return df.dropDuplicates([key])


def sequence_rows(df: DataFrame, order: list[str | Column], out: str, start: Column | int = 1,
                  partitions: int | None = None) -> DataFrame:
    """Number rows ``start, start+1, ...`` in ``order`` (a total order) without
    funnelling them through one task.

    Rows are range-partitioned on ``order`` and sorted within each partition,
    so ``monotonically_increasing_id`` (partition index in the high bits, row
    index in the low bits) rises with the order.  Per-partition counts, at most
    one row per partition, give each partition's offset.  The numbered rows are
    written once to the shared checkpoint folder and read back, so the numbers
    are fixed once and survive the loss of an executor.
    """
    spark = df.sparkSession
    n = partitions or int(spark.conf.get("spark.sql.shuffle.partitions"))
    # Range bounds come from a sample, and a re-evaluated input may present its
    # rows in another order; writing the numbered rows once keeps every use of
    # the numbers (here and downstream) on the same partitioning.
    ranged = materialize(
        df.repartitionByRange(n, *order).sortWithinPartitions(*order)
        .withColumn("__mono", F.monotonically_increasing_id())
        .withColumn("__pid", F.shiftright(F.col("__mono"), _PID_SHIFT))
        .withColumn("__idx", F.col("__mono").bitwiseAND((1 << _PID_SHIFT) - 1)), "numbered")
    counts = ranged.groupBy("__pid").agg(F.count(F.lit(1)).alias("__n"))
    offsets = counts.withColumn(
        "__off", F.coalesce(F.sum("__n").over(
            Window.orderBy("__pid").rowsBetween(Window.unboundedPreceding, -1)), F.lit(0))
    ).drop("__n")
    start = F.lit(start) if isinstance(start, int) else start
    return (ranged.join(F.broadcast(offsets), "__pid")
            .withColumn(out, (start + F.col("__off") + F.col("__idx")).cast("bigint"))
            .drop("__mono", "__pid", "__idx", "__off"))


def high_water(ids: list[Column]) -> Column:
    """The largest of several scalar subqueries on ids, 0 when all are empty."""
    return F.greatest(F.lit(0).cast("bigint"), *ids)


def largest(df: DataFrame, column: str) -> Column:
    """The largest value of an id column (NULL when empty), as a scalar subquery."""
    return df.agg(F.max(column).cast("bigint")).scalar()


def assign_ids(df: DataFrame, order: list[str | Column], id_col: str, existing: DataFrame,
               existing_id: str, references: tuple[tuple[DataFrame, str], ...] = (),
               issued: int = 0) -> DataFrame:
    """Give rows new ids above every id ever issued, increasing in ``order``.
    ``issued`` is the highest id known to have been given out, deleted rows included.

    Deletes don't cascade, so rows that refer to a deleted parent stay.
    ``references`` names the (table, column) pairs that refer to these ids: new
    ids start above those too, or a new parent would inherit old children.
    """
    known = [largest(t, c) for t, c in ((existing, existing_id), *references)]
    return sequence_rows(df, order, id_col, start=high_water([F.lit(issued), *known]) + 1)


def running_count(df: DataFrame, group: list[str], order: str, flag: str | Column,
                  out: str, width: int = CHUNK_WIDTH) -> DataFrame:
    """For every row, how many rows of its group before it (in ``order``, an
    integer unique within the group) have ``flag`` set.

    The group is cut into chunks of ``width`` consecutive order values; counts
    inside a chunk use a window over at most ``width`` rows, and the chunks'
    totals are summed per group over the small chunk table.  A hot group thus
    never lands in one task.
    """
    flag = F.col(flag) if isinstance(flag, str) else flag
    chunked = (df.withColumn("__flag", F.when(flag, 1).otherwise(0))
               .withColumn("__chunk", F.floor(F.col(order) / F.lit(width))))
    inside = Window.partitionBy(*group, "__chunk").orderBy(order).rowsBetween(
        Window.unboundedPreceding, -1)
    chunked = chunked.withColumn("__in", F.coalesce(F.sum("__flag").over(inside), F.lit(0)))
    totals = chunked.groupBy(*group, "__chunk").agg(F.sum("__flag").alias("__total"))
    before = Window.partitionBy(*group).orderBy("__chunk").rowsBetween(
        Window.unboundedPreceding, -1)
    offsets = totals.withColumn(
        "__off", F.coalesce(F.sum("__total").over(before), F.lit(0))).drop("__total")
    return (chunked.join(offsets, [*group, "__chunk"])
            .withColumn(out, (F.col("__off") + F.col("__in")).cast("bigint"))
            .drop("__flag", "__chunk", "__in", "__off"))


def ordered_list(df: DataFrame, group: list[str], order: str, value: Column, out: str,
                 width: int = CHUNK_WIDTH) -> DataFrame:
    """One row per group with ``out`` = the group's ``value``s ordered by
    ``order`` (an integer, unique within the group).

    Values are first sorted in chunks of ``width`` order values, spread over
    many tasks; the final step only orders the few chunks of a group and
    concatenates them.  Rows whose ``order`` is NULL sort first in one chunk.
    """
    items = (df.withColumn("__chunk", F.floor(F.col(order) / F.lit(width)))
             .groupBy(*group, "__chunk")
             .agg(F.array_sort(F.collect_list(F.struct(F.col(order).alias("k"),
                                                       value.alias("v")))).alias("__items")))
    merged = items.groupBy(*group).agg(
        F.array_sort(F.collect_list(F.struct(F.col("__chunk").alias("c"),
                                             F.col("__items").alias("i")))).alias("__chunks"))
    return merged.select(
        *group,
        F.transform(F.flatten(F.transform("__chunks", lambda x: x["i"])),
                    lambda x: x["v"]).alias(out))


def attach_list(parents: DataFrame, key: str, lists: DataFrame, list_key: str, out: str,
                empty_as_null: bool = False) -> DataFrame:
    """Left-join per-parent lists onto ``parents``; childless parents get an
    empty list (or NULL).  Lists are built before the join, so a parent with no
    children never gets a phantom all-NULL element."""
    joined = parents.join(lists.withColumnRenamed(list_key, key), key, "left")
    if empty_as_null:
        return joined
    elem = lists.schema[out].dataType
    return joined.withColumn(out, F.coalesce(F.col(out), F.array().cast(elem)))


def last_change(changes: DataFrame, key: str, order: str = "request_id") -> DataFrame:
    """The last change per key, by ``order``: one aggregate with partial
    aggregation, so a key edited very often costs no more than any other."""
    payload = [c for c in changes.columns if c != key]
    latest = changes.groupBy(key).agg(
        F.max_by(F.struct(*payload), F.col(order)).alias("__last"))
    return latest.select(key, *[F.col("__last")[c].alias(c) for c in payload])


def insert_if_absent(df: DataFrame, seed: DataFrame, key: str) -> DataFrame:
    """Add the ``seed`` rows whose key ``df`` lacks; existing rows win."""
    return df.unionByName(seed.join(df.select(key), key, "left_anti"))


class Deleted(NamedTuple):
    remaining: DataFrame
    removed: DataFrame
    unknown: DataFrame


def delete_by_key(df: DataFrame, keys: DataFrame, key: str) -> Deleted:
    """Remove rows whose key is in ``keys``.  Returns the remaining rows, the
    removed rows and the keys that matched nothing.  Child tables are not
    touched: deletes do not cascade."""
    k = keys.select(key).distinct()
    return Deleted(
        remaining=df.join(k, key, "left_anti"),
        removed=df.join(k, key, "left_semi"),
        unknown=k.join(df.select(key), key, "left_anti"),
    )


class Link(NamedTuple):
    """Rows of ``child`` name rows of ``parent`` by their key in column ``link``."""

    child: str
    link: str
    parent: str


def delete_cascading(tables: dict[str, DataFrame], keys: dict[str, str], links: list[Link],
                     asked: dict[str, DataFrame]) -> DataFrame:
    """Every row to delete so that no row is left without its parent.

    ``asked`` has key values per table; ``keys`` names each table's key.  From there the
    ``links`` are followed down, each parent table before its children.  Returns
    ``table_name``, ``row_id`` and ``parent_id``, the removed row that it names (NULL
    for rows asked for).  Rows whose parent was missing before stay.
    """
    removed: dict[str, DataFrame] = {}
    waiting = list(tables)
    while waiting:
        name = next((n for n in waiting if not any(x.child == n and x.parent in waiting for x in links)), None)
        if name is None:
            raise ValueError(f"parent links form a ring among {waiting}")
        waiting.remove(name)
        rows, key = tables[name], keys[name]
        found = [rows.join(removed[x.parent].select(F.col("row_id").alias(x.link)), x.link, "left_semi")
                 .select(F.col(key).alias("row_id"), F.col(x.link).alias("parent_id"))
                 for x in links if x.child == name]
        if name in asked:
            found.append(rows.select(key).join(asked[name].select(key).distinct(), key, "left_semi")
                         .select(F.col(key).alias("row_id"), F.lit(None).cast("bigint").alias("parent_id")))
        if found:
            # A row reached in several ways is removed once; being asked for counts first.
            once = reduce(DataFrame.unionByName, found).groupBy("row_id").agg(
                F.min_by("parent_id", F.struct(F.col("parent_id").isNotNull(), "parent_id")).alias("parent_id"))
            removed[name] = materialize(once, "removed-rows")
        else:
            removed[name] = rows.select(F.col(key).alias("row_id"), F.lit(None).cast("bigint").alias("parent_id")).limit(0)
    return reduce(DataFrame.unionByName, [
        df.select(F.lit(name).alias("table_name"), "row_id", "parent_id") for name, df in removed.items()])


def row_counts(parts: dict[tuple[str, str], DataFrame]) -> DataFrame:
    """One row per table name with the row count of each of its named parts."""
    names = list(dict.fromkeys(part for _, part in parts))
    counts = reduce(DataFrame.unionByName, [
        df.agg(F.count(F.lit(1)).alias("n")).select(F.lit(table).alias("table_name"), F.lit(part).alias("part"), "n")
        for (table, part), df in parts.items()])
    return counts.groupBy("table_name").agg(
        *[F.coalesce(F.sum(F.when(F.col("part") == p, F.col("n"))), F.lit(0)).alias(p) for p in names])


def grams(text: Column, length: int) -> Column:
    """All distinct substrings of ``length`` characters."""
    starts = F.sequence(F.lit(1), F.char_length(text) - (length - 1))
    return F.when(F.char_length(text) >= length,
                  F.array_distinct(F.transform(starts, lambda i: F.substr(text, i, F.lit(length)))))


def search_terms(rows: DataFrame, key: str, cells: list[str], terms: DataFrame) -> DataFrame:
    """Search for many terms at once: each distinct ``term`` of ``terms`` with the
    ``key`` of every row that has it inside one of ``cells``, case-insensitively.

    Every cell lists its runs of three characters.  A term meets only the cells that
    have its rarest one, and a substring test decides.  Terms of one or two
    characters meet the cells that have just these.  Empty terms find nothing here.
    """
    asked = materialize(terms.select(F.lower("term").alias("term")).filter("term <> ''").distinct(), "terms")
    texts = materialize(rows.select(key, F.explode(F.array_distinct(F.transform(
        F.array(*[F.coalesce(F.col(c).cast("string"), F.lit("")) for c in cells]), F.lower))).alias("cell")), "cells")

    def cut(df: DataFrame, column: str, whole: bool) -> DataFrame:
        """Rows with each ``gram`` of the column; short terms are grams themselves."""
        sizes = [grams(F.col(column), n) if not whole or n == 3 else
                 F.when(F.char_length(column) == n, F.array(column)) for n in (1, 2, 3)]
        return df.select("*", F.explode(F.flatten(F.filter(F.array(*sizes), lambda x: x.isNotNull()))).alias("gram"))

    parts = materialize(cut(asked, "term", True), "term-grams")
    postings = materialize(cut(texts, "cell", False).join(parts.select("gram").distinct(), "gram", "left_semi"), "postings")
    found = postings.groupBy("gram").agg(F.count(F.lit(1)).alias("n"))
    # A term with a gram that no cell has matches nothing.
    rarest = (parts.join(found, "gram", "left").groupBy("term")
              .agg(F.min_by("gram", F.struct(F.coalesce("n", F.lit(0)), "gram")).alias("gram")))
    return (rarest.join(postings, "gram").filter(F.col("cell").contains(F.col("term")))
            .select("term", key).distinct())


def search_rows(df: DataFrame, term: str, cols: list[str]) -> DataFrame:
    """Rows where the lower-cased ``term`` is a literal substring of the
    lower-cased text of at least one of ``cols`` (NULL as empty text; a match
    never spans two cells).  An empty term matches every row."""
    if not term:
        return df
    cells = F.array(*[F.coalesce(F.col(c).cast("string"), F.lit("")) for c in cols])
    t = F.lower(F.lit(term))
    return df.filter(F.exists(cells, lambda x: F.lower(x).contains(t)))
