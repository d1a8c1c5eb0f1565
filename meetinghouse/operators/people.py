"""People across all tables that hold their contact details: households, and
copies of the tables in which nobody can be recognised."""

from __future__ import annotations

import hashlib
import hmac

import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from meetinghouse.functions import columns as C
from meetinghouse.operators import tables as TB
from meetinghouse.session import materialize

CONTACTS = ["name", "email", "phone"]


def email_key(email: str | Column) -> Column:
    """An email without outer white space and letter case; NULL if nothing is left."""
    return C.blank_to_null(F.lower(C.strip_ws(email)))


def phone_key(phone: str | Column) -> Column:
    """The ASCII digits of a phone, with ``+61`` at its start read as ``0``; NULL
    without digits or with zeros only."""
    digits = F.regexp_replace(F.regexp_replace(phone, r"^\+61", "0"), "[^0-9]", "")
    return F.when(digits.rlike("[1-9]"), digits)


def smallest_reachable(links: DataFrame) -> DataFrame:
    """``node`` and ``root``, the smallest node that links lead to, for each node of
    ``links`` (``a`` and ``b``, of one type that sorts).

    Each round hangs all larger neighbours of a node on its smallest one, then does the
    same for the smaller ones, until every node hangs on a root.  Neighbours are never
    gathered in one row, and each round is written once.
    """
    edges = materialize(links.filter("a <> b").select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b"))
                        .distinct(), "links")
    while True:
        hung = edges.groupBy("a").agg(F.min("b").alias("least"), F.max("b").alias("most"))
        loose = hung.filter("least <> most").select("a").union(
            hung.select("a").join(edges.select(F.col("b").alias("a")), "a", "left_semi"))
        if loose.isEmpty():
            break
        both = edges.union(edges.select("b", "a"))
        nearest = both.groupBy("a").agg(F.min("b").alias("least"))
        larger = (both.filter("b > a").join(nearest, "a")
                  .select(F.col("b").alias("a"), F.least("a", "least").alias("b")).distinct())
        nearest = larger.groupBy("a").agg(F.min("b").alias("least"))
        smaller = larger.join(nearest, "a").filter("b <> least").select(F.col("b").alias("a"), F.col("least").alias("b"))
        edges = materialize(smaller.union(nearest.select("a", "least")).distinct(), "links")
    return edges.select(F.col("a").alias("node"), F.col("b").alias("root"))


def household_groups(members: DataFrame, registrations: DataFrame) -> DataFrame:
    """The household of every account, with its accounts and bookings.

    Accounts and bookings with one email or one phone belong together, through any
    number of others.  Emails and phones are what gets linked, by the rows that hold
    both, so a phone that very many rows share costs one link for each email.
    """
    def keyed(df: DataFrame, *columns: str) -> DataFrame:
        email, phone = F.concat(F.lit("e"), email_key("email")), F.concat(F.lit("p"), phone_key("phone"))
        return df.select(*columns, email.alias("a"), phone.alias("b"))

    accounts, bookings = keyed(members, "user_id"), keyed(registrations)
    roots = smallest_reachable(accounts.select("a", "b").union(bookings).filter("a IS NOT NULL AND b IS NOT NULL"))

    def placed(df: DataFrame) -> DataFrame:
        df = df.withColumn("node", F.coalesce("a", "b")).drop("a", "b")
        return df.join(roots, "node", "left").withColumn("root", F.coalesce("root", "node")).drop("node")

    booked = placed(bookings.groupBy("a", "b").agg(F.count(F.lit(1)).alias("n")))
    booked = booked.filter("root IS NOT NULL").groupBy("root").agg(F.sum("n").alias("bookings"))
    accounts = materialize(placed(accounts), "households")
    linked = accounts.filter("root IS NOT NULL")
    households = (linked.groupBy("root").agg(F.min("user_id").alias("household_id"), F.count(F.lit(1)).alias("accounts"))
                  .join(booked, "root", "left"))
    alone = accounts.filter("root IS NULL").select(
        "user_id", F.col("user_id").alias("household_id"), F.lit(1).cast("bigint").alias("accounts"),
        F.lit(0).cast("bigint").alias("bookings"))
    return linked.join(households, "root").select(
        "user_id", "household_id", "accounts", F.coalesce("bookings", F.lit(0)).alias("bookings")).union(alone)


def pseudonymise(tables: dict[str, DataFrame], secret: str) -> dict[str, DataFrame]:
    """Copies of ``tables`` with tokens for names, emails and phones, and without
    passwords and free text.

    Equal texts of one column get one token in all tables, so joins and counts by it stay
    as they are; NULL and empty text stay too.  Tokens are keyed hashes (HMAC-SHA-256).
    They are made in Python because a key among column expressions would show in
    query plans and Spark's event log.
    """
    keys = {c: hmac.digest(secret.encode(), c.encode(), "sha256") for c in CONTACTS}

    def token(column: str) -> Column:
        key = keys[column]

        @F.pandas_udf("string")
        def keyed_hash(texts: pd.Series) -> pd.Series:
            return texts.map(lambda text: hmac.new(key, text.encode(), hashlib.sha256).hexdigest() if text else text,
                             na_action="ignore")

        return keyed_hash(column).alias(column)

    copies = {}
    for name, df in tables.items():
        if df.columns[0] == "request_id":
            df = TB.distinct_requests(df)
        copies[name] = df.select(*[token(c) if c in CONTACTS else c for c in df.columns
                                   if c not in ("password", "details")])
    return copies
