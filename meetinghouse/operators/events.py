"""Event listings, the event board and its status rules, availability, detail
pages, date checks, searches, and the event table changes (uploads, edits,
deletes and the expiry purge).

Three cutoff rules exist on purpose, as on the website:

* the board (``event_board``) compares the day as text and stays open on the
  cutoff day;
* the availability check (``event_availability``) compares cutoff midnight
  with a timestamp, so an event is closed from the start of its cutoff day;
* the detail page (``event_detail``) stays open on the cutoff day and ignores
  capacity.

Capacity always counts registration rows, not people.
"""

from __future__ import annotations

import datetime
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from meetinghouse.functions import columns as C
from meetinghouse.functions.names import media_path
from meetinghouse.operators import tables as TB

CATEGORIES = ("upcoming", "past")


def _day(as_of: str) -> str:
    """The run date as yyyy-MM-dd text (validated)."""
    return datetime.date.fromisoformat(str(as_of)).isoformat()


def registration_counts(events: DataFrame, regs: DataFrame) -> DataFrame:
    """Per event: registration rows and people booked, 0 when none.

    Registrations are aggregated per event first (partial aggregation on the
    map side, so a very popular event costs one row per task), then joined to
    the events.  Registrations of unknown events fall away in the join.
    """
    counts = regs.groupBy("event_id").agg(
        F.count(F.lit(1)).alias("registered_count"),
        F.sum("num_people").cast("bigint").alias("booked_people"))
    return (events.select("event_id").join(counts, "event_id", "left")
            .select("event_id",
                    F.coalesce("registered_count", F.lit(0)).cast("bigint").alias("registered_count"),
                    F.coalesce("booked_people", F.lit(0)).cast("bigint").alias("booked_people")))


def _with_counts(events: DataFrame, regs: DataFrame) -> DataFrame:
    counts = regs.groupBy("event_id").agg(F.count(F.lit(1)).alias("__n"))
    return (events.join(counts, "event_id", "left")
            .withColumn("registered_count", F.coalesce("__n", F.lit(0)).cast("bigint"))
            .drop("__n"))


def event_capacity(events: DataFrame, regs: DataFrame) -> DataFrame:
    """Per upcoming event with a guest limit: registration rows, places left
    (never below zero) and the share of the limit taken."""
    limited = (events.filter(F.col("category") == "upcoming")
               .select("event_id", "title", C.guest_limit("guest_limit").alias("limit"))
               .filter(F.col("limit").isNotNull()))
    counted = _with_counts(limited, regs.select("event_id"))
    return counted.select(
        "event_id", "title", "limit", "registered_count",
        F.greatest(F.col("limit") - F.col("registered_count"), F.lit(0)).alias("places_left"),
        (F.col("registered_count") / F.col("limit")).alias("fill_ratio"))


def readable_cutoff(c: str | Column = "cutoff_date") -> Column:
    """True when the cutoff is absent (NULL, empty, ``Not Provided``) or a valid date."""
    c = C.col(c)
    return c.isNull() | c.isin("", C.NOT_PROVIDED) | C.valid_date(c).isNotNull()


def visible_events(events: DataFrame, as_of: str) -> DataFrame:
    """Upcoming events published by ``as_of`` and not yet held, comparing the
    stored text (so an empty publish date counts as published; NULL hides)."""
    a = _day(as_of)
    return events.filter(
        (F.col("category") == "upcoming")
        & F.col("publish_date_from").isNotNull() & (F.col("publish_date_from") <= a)
        & F.col("date").isNotNull() & (F.col("date") >= a))


class Board(NamedTuple):
    board: DataFrame
    unreadable: DataFrame


def event_board(events: DataFrame, regs: DataFrame, as_of: str, show_all: bool = False) -> Board:
    """The event board on day ``as_of``, with booking counts and status.

    status is ``full`` when the event has a limit and at least that many
    registration rows; else ``closed`` when the cutoff is a valid date and the
    day is past it (compared as text); else ``open``.  Events with an
    unreadable cutoff are set aside in ``unreadable`` instead of failing.
    """
    a = _day(as_of)
    shown = (events.filter(F.col("category") == "upcoming") if show_all
             else visible_events(events, a))
    good = shown.filter(readable_cutoff())
    unreadable = shown.filter(~readable_cutoff()).select(
        "event_id", "title", "cutoff_date", F.lit("unreadable cutoff_date").alias("reason"))
    limit = C.guest_limit("guest_limit")
    counted = _with_counts(good, regs)
    status = (F.when(limit.isNotNull() & (F.col("registered_count") >= limit), "full")
              .when(C.valid_date("cutoff_date").isNotNull() & (F.lit(a) > F.col("cutoff_date")),
                    "closed")
              .otherwise("open"))
    board = (counted.withColumn("status", status)
             .withColumn("can_register", F.col("status") == "open"))
    return Board(board, unreadable)


def event_availability(events: DataFrame, regs: DataFrame, keys: DataFrame, now: str) -> DataFrame:
    """Whether sign-up is available at ``now`` for each requested event id.

    reason, first match: ``no_event``; ``full`` (limit reached, counting rows);
    ``closed`` (cutoff midnight before ``now``); ``open``.  Category and
    publish date play no part.
    """
    ts = F.lit(now).cast("timestamp_ntz")
    ids = keys.select("event_id").distinct()
    known = _with_counts(events.select("event_id", "guest_limit", "cutoff_date"),
                         regs.select("event_id")).withColumn("__known", F.lit(True))
    joined = ids.join(known, "event_id", "left")
    limit = C.guest_limit("guest_limit")
    cutoff = C.valid_date("cutoff_date").cast("timestamp_ntz")
    reason = (F.when(F.col("__known").isNull(), "no_event")
              .when(limit.isNotNull() & (F.col("registered_count") >= limit), "full")
              .when(cutoff.isNotNull() & (cutoff < ts), "closed")
              .otherwise("open"))
    return joined.select("event_id", (reason == "open").alias("available"), reason.alias("reason"))


def event_detail(events: DataFrame, regs: DataFrame, as_of: str) -> DataFrame:
    """Every event with its booking count; the register button shows unless a
    non-empty cutoff is before ``as_of`` as text.  Capacity plays no part."""
    a = _day(as_of)
    cut = F.col("cutoff_date")
    closed = cut.isNotNull() & (cut != "") & (cut < a)
    return _with_counts(events, regs.select("event_id")).withColumn("can_register", ~closed)


def event_category(events: DataFrame, keys: DataFrame) -> DataFrame:
    """The stored category of each key's event, or ``unknown``."""
    ids = keys.select("event_id").distinct()
    return (ids.join(events.select("event_id", "category"), "event_id", "left")
            .select("event_id", F.coalesce("category", F.lit("unknown")).alias("category")))


def events_by_category(events: DataFrame, category: str) -> DataFrame:
    """One category's events with their 1-based listing position: newest upload
    first, missing upload times last, ties by event id."""
    chosen = events.filter(F.col("category") == category)
    return TB.sequence_rows(
        chosen, [F.col("uploaded_at").desc_nulls_last(), F.col("event_id").asc()], "position")


def require_fields(df: DataFrame, cols: list[str]) -> DataFrame:
    """``missing`` = the names of ``cols`` whose value is NULL or empty (white
    space counts as present), in the given order; ``complete`` when none."""
    flags = F.array(*[F.when(F.col(c).isNull() | (F.col(c) == ""), F.lit(c)) for c in cols])
    return (df.withColumn("missing", F.filter(flags, lambda x: x.isNotNull()))
            .withColumn("complete", F.size("missing") == 0))


DATE_FIELDS = ("date", "publish_date_from", "cutoff_date")


def event_date_check(events: DataFrame) -> DataFrame:
    """Each event's three date texts classified as ``missing``, ``marker``,
    ``valid`` or ``malformed``, with the parsed date when valid."""
    long = events.select("event_id", F.explode(F.array(*[
        F.struct(F.lit(f).alias("field"), F.col(f).alias("raw")) for f in DATE_FIELDS
    ])).alias("d")).select("event_id", "d.field", "d.raw")
    value = C.valid_date("raw")
    state = (F.when(F.col("raw").isNull() | (F.col("raw") == ""), "missing")
             .when(F.col("raw") == C.NOT_PROVIDED, "marker")
             .when(value.isNotNull(), "valid")
             .otherwise("malformed"))
    return long.select("event_id", "field", "raw", state.alias("state"), value.alias("value"))


def quarantine_dates(checked: DataFrame) -> DataFrame:
    """Events with any malformed date, with the offending columns named."""
    bad = checked.filter(F.col("state") == "malformed")
    return bad.groupBy("event_id").agg(F.array_sort(F.collect_list("field")).alias("fields"))


def search_events(events: DataFrame, term: str) -> DataFrame:
    """Upcoming event cards (title, 50-character teaser, date, time) matching
    ``term`` case-insensitively; an empty term matches all."""
    up = events.filter(F.col("category") == "upcoming").withColumn(
        "teaser", C.teaser("description"))
    card = F.concat_ws(" ", *[F.coalesce(F.col(c), F.lit("")) for c in
                              ("title", "teaser", "date", "time")])
    return up.filter(C.contains_ci(card, term)) if term else up


def distinct_extras(events: DataFrame) -> DataFrame:
    """The past-events page: cover image and the distinct extra images, in
    first-seen order, without the cover."""
    past = events.filter(F.col("category") == "past")
    return past.select(
        "event_id", "title", "description", F.col("file_path").alias("main_image"),
        C.distinct_extras(C.split_raw("extra_images"), "file_path").alias("extra_images"))


class Ingested(NamedTuple):
    table: DataFrame
    outcomes: DataFrame


def _now_ts(now: str) -> Column:
    return F.lit(now).cast("timestamp_ntz")


def ingest_events(events: DataFrame, batch: DataFrame, now: str,
                  registrations: DataFrame) -> Ingested:
    """Validate event upload forms and append the accepted ones.

    outcome: ``missing_fields`` (title, category or image name NULL or empty),
    ``bad_category``, or ``accepted``.  Accepted forms get event ids that no row of
    ``registrations`` uses, the
    upload time ``now``, the image stored under its safe name, and a limit of
    ``0`` when the field is absent.
    """
    image = C.after_last_slash("main_image")
    judged = batch.withColumn("__image", image).withColumn(
        "outcome",
        F.when(F.col("title").isNull() | (F.col("title") == "")
               | F.col("category").isNull() | (F.col("category") == "")
               | F.col("__image").isNull() | (F.col("__image") == ""), "missing_fields")
        .when(~F.col("category").isin(*CATEGORIES), "bad_category")
        .otherwise("accepted"))
    accepted = TB.assign_ids(judged.filter(F.col("outcome") == "accepted"), ["request_id"],
                             "event_id", events, "event_id", ((registrations, "event_id"),))
    accepted = (accepted.withColumn("new_file_path", media_path("__image"))
                .withColumn("new_guest_limit", F.coalesce("guest_limit", F.lit("0"))))
    new_rows = accepted.select(
        "event_id", "title", "description", F.col("new_file_path").alias("file_path"),
        "category", _now_ts(now).alias("uploaded_at"), "date", "time", "publish_date_from",
        "cutoff_date", F.col("new_guest_limit").alias("guest_limit"),
        F.lit(None).cast("string").alias("extra_images"))
    outcomes = judged.select("request_id", "outcome").join(
        accepted.select("request_id", "event_id", "new_file_path",
                        F.col("new_guest_limit").alias("guest_limit")), "request_id", "left")
    return Ingested(events.unionByName(new_rows), outcomes)


def ingest_past_events(events: DataFrame, batch: DataFrame, now: str,
                       registrations: DataFrame) -> Ingested:
    """Record past events from photo sets (``files``: array of upload names).

    Empty names are skipped; each other file is stored as ``uploads/`` plus the
    safe form of its name after the last ``/``.  The cover is the first stored
    path (or empty text), and the list keeps every path, cover included.
    """
    files = batch.select("request_id", F.posexplode(F.coalesce("files", C.empty_strings()))
                         .alias("pos", "name")).filter(F.col("name") != "")
    files = files.withColumn("path", media_path(C.after_last_slash("name")))
    lists = TB.ordered_list(files, ["request_id"], "pos", F.col("path"), "__paths")
    stored = TB.attach_list(batch, "request_id", lists, "request_id", "__paths")
    stored = TB.assign_ids(stored, ["request_id"], "event_id", events, "event_id",
                           ((registrations, "event_id"),))
    stored = (stored.withColumn("file_path", F.coalesce(F.get("__paths", 0), F.lit("")))
              .withColumn("extra_images", C.join_list("__paths"))
              .withColumn("image_count", F.size("__paths").cast("int")))
    new_rows = stored.select(
        "event_id", "title", "description", "file_path", F.lit("past").alias("category"),
        _now_ts(now).alias("uploaded_at"), *[F.lit(None).cast("string").alias(c) for c in
                                             ("date", "time", "publish_date_from",
                                              "cutoff_date", "guest_limit")],
        "extra_images")
    outcomes = stored.select("request_id", "event_id", "file_path", "extra_images", "image_count")
    return Ingested(events.unionByName(new_rows), outcomes)


# What the edit form shows besides the event's id; the last two as dates.
EDIT_FORM = ("title", "description", "date", "time", "publish_date_from", "cutoff_date")


def edit_form(events: DataFrame, asked: DataFrame) -> DataFrame:
    """The edit form of every event id in ``asked``; ``found`` is false and the
    fields are NULL for unknown ids.  Publish and cutoff dates are given as
    yyyy-MM-dd, or NULL if the stored text is no valid date."""
    found = TB.lookup(events, asked, "event_id", list(EDIT_FORM))
    dates = {c: C.date_text(C.valid_date(c)) for c in EDIT_FORM[-2:]}
    return found.withColumns(dates).select("event_id", "found", *EDIT_FORM)


# Columns an edit overwrites; the last five turn blank into NULL.
EDITED = ("title", "description", "publish_date_from", "cutoff_date", "guest_limit", "date", "time")
_BLANKABLE = ("publish_date_from", "cutoff_date", "guest_limit", "date", "time")


def update_events(events: DataFrame, changes: DataFrame) -> Ingested:
    """Overwrite the edited columns from the last change per event.

    Values overwrite rather than patch: a NULL sent is stored as NULL, and
    blank dates, time and limit become NULL.  Edits of unknown events change
    nothing; ``outcomes`` says which edits applied.
    """
    last = TB.last_change(changes.select("event_id", "request_id", *EDITED), "event_id")
    last = last.select("event_id", *[
        (C.blank_to_null(c) if c in _BLANKABLE else F.col(c)).alias(f"__new_{c}")
        for c in EDITED], F.lit(True).alias("__hit"))
    joined = events.join(last, "event_id", "left")
    updated = joined.select(*[
        F.when(F.col("__hit"), F.col(f"__new_{c}")).otherwise(F.col(c)).alias(c)
        if c in EDITED else F.col(c) for c in events.columns])
    outcomes = changes.select("request_id", "event_id").join(
        events.select("event_id", F.lit(True).alias("__known")), "event_id", "left").select(
        "request_id", "event_id",
        F.when(F.col("__known"), "applied").otherwise("unknown_event").alias("outcome"))
    return Ingested(updated, outcomes)


class Purged(NamedTuple):
    remaining: DataFrame
    removed: DataFrame


def purge_expired_events(events: DataFrame, as_of: str, grace_days: int = 3) -> Purged:
    """Remove events whose cutoff text is <= ``as_of`` minus ``grace_days``
    (byte order), whatever the category; NULL cutoffs stay.  Idempotent."""
    d = (datetime.date.fromisoformat(str(as_of)) - datetime.timedelta(days=grace_days)).isoformat()
    expired = F.col("cutoff_date").isNotNull() & (F.col("cutoff_date") <= d)
    return Purged(events.filter(~expired), events.filter(expired).select("event_id", "cutoff_date"))


def delete_events(events: DataFrame, regs: DataFrame, keys: DataFrame) -> Ingested:
    """Delete events by id without cascading.  ``outcomes``: per key,
    ``removed`` or ``unknown`` and the bookings left behind."""
    ids = keys.select("event_id").distinct()
    gone = TB.delete_by_key(events, ids, "event_id")
    orphaned = (regs.select("event_id").join(ids, "event_id", "left_semi")
                .groupBy("event_id").agg(F.count(F.lit(1)).alias("__n")))
    outcomes = (ids.join(events.select("event_id", F.lit(True).alias("__known")), "event_id", "left")
                .join(orphaned, "event_id", "left")
                .select("event_id",
                        F.when(F.col("__known"), "removed").otherwise("unknown").alias("outcome"),
                        F.coalesce("__n", F.lit(0)).cast("bigint").alias("orphaned")))
    return Ingested(gone.remaining, outcomes)


def date_clashes(events: DataFrame, regs: DataFrame) -> DataFrame:
    """Pairs of upcoming events on one day that share people, with their number.

    Events meet only through the people who booked both, so events without a
    person in common are never paired.
    """
    days = (events.filter("category = 'upcoming'")
            .select("event_id", C.valid_date("date").alias("day")).dropna())
    booked = regs.select("event_id", "email").dropna().distinct().join(days, "event_id")
    other = booked.select("email", "day", F.col("event_id").alias("other_event_id"))
    return (booked.join(other, ["email", "day"]).filter("event_id < other_event_id")
            .groupBy("event_id", "other_event_id", "day").agg(F.count(F.lit(1)).alias("shared_people")))
