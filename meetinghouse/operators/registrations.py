"""Registrations: the ledger, rosters, member histories, identity checks and
sign-up admission.

Sign-up admission decides every request in arrival (``request_id``) order, as
the website does one form at a time, but as a handful of set operations:

1. replays (rows repeating a request id) count once;
2. each request is checked against the events and members (``no_event``,
   ``not_member``, ``mismatch``) and its counts parsed (``bad_count``);
3. without limits, the first valid request for an (email, event) pair that is
   not already booked is accepted, every other valid one is a ``duplicate``;
4. with limits, a request is also refused as ``full`` once the event's rows
   plus earlier acceptances reach the guest limit, or ``closed`` when the
   cutoff's midnight is before its ``ts``.  Only on-time, valid, unbooked
   first requests per pair can be accepted, and an event's acceptances are its
   first K such requests, where K is the room left; a running count per event,
   computed in bounded chunks, gives every request the number of such requests
   before it.

A rejected request blocks nothing.  Accepted requests get new registration ids
above every existing one, increasing with arrival order.
"""

from __future__ import annotations

from typing import NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from meetinghouse.functions import columns as C
from meetinghouse.operators import tables as TB
from meetinghouse.session import materialize

REG_COLUMNS = ["registration_id", "event_id", "name", "email", "phone", "num_people",
               "adults", "children"]


def registration_ledger(regs: DataFrame, events: DataFrame) -> DataFrame:
    """Registrations with their event title, newest id first; registrations
    of deleted events drop out."""
    return (regs.join(events.select("event_id", "title"), "event_id")
            .select("registration_id", "event_id", "title", "name", "email", "phone",
                    "num_people", "adults", "children")
            .orderBy(F.col("registration_id").desc()))


def search_registrations(ledger: DataFrame, term: str) -> DataFrame:
    """Ledger rows whose event title contains ``term``, case-insensitively."""
    return ledger.filter(C.contains_ci(F.col("title"), term)) if term else ledger


def upcoming_roster(regs: DataFrame, events: DataFrame, members: DataFrame,
                    event_id: int | None = None) -> DataFrame:
    """Members' registrations for upcoming events: the title, the member code,
    and the registration's own name, email, phone and counts."""
    up = events.filter(F.col("category") == "upcoming").select("event_id", "title")
    if event_id is not None:
        up = up.filter(F.col("event_id") == event_id)
    return (regs.join(up, "event_id")
            .join(members.select("email", "user_id"), "email")
            .withColumn("member_code", C.member_code("user_id"))
            .withColumn("report_name", F.concat(F.regexp_replace("title", " ", "_"),
                                                F.lit("_registrations"))))


def member_history(members: DataFrame, regs: DataFrame, events: DataFrame) -> DataFrame:
    """Every booking of a member (matched by exact email) with the event's
    title and upload time."""
    return (regs.select("registration_id", "event_id", "email")
            .join(members.select("email", "user_id"), "email")
            .join(events.select("event_id", "title", "uploaded_at"), "event_id")
            .select("user_id", "registration_id", "event_id", "title", "uploaded_at"))


def member_booking_totals(members: DataFrame, regs: DataFrame) -> DataFrame:
    """Per member (exact email): bookings, distinct events and people booked,
    0 for members who never booked.  Registrations are summed per email and
    event first, so a prolific booker is reduced on the map side."""
    per_event = regs.groupBy("email", "event_id").agg(
        F.count(F.lit(1)).alias("__n"), F.sum("num_people").alias("__p"))
    per_email = per_event.groupBy("email").agg(
        F.sum("__n").alias("bookings"), F.count(F.lit(1)).alias("events"),
        F.sum("__p").alias("people"))
    return (members.select("user_id", "email").join(per_email, "email", "left")
            .select("user_id", "email",
                    *[F.coalesce(c, F.lit(0)).cast("bigint").alias(c)
                      for c in ("bookings", "events", "people")]))


def verify_identity(requests: DataFrame, members: DataFrame) -> DataFrame:
    """``not_member`` for an unknown email; ``mismatch`` unless name and phone
    also equal the member's, byte for byte; else ``match``."""
    m = members.select("email", "user_id", F.col("name").alias("__m_name"),
                       F.col("phone").alias("__m_phone"))
    joined = requests.join(m, "email", "left")
    status = (F.when(F.col("user_id").isNull(), "not_member")
              .when(~F.col("name").eqNullSafe(F.col("__m_name"))
                    | ~F.col("phone").eqNullSafe(F.col("__m_phone")), "mismatch")
              .otherwise("match"))
    return joined.withColumn("status", status).drop("__m_name", "__m_phone")


def drop_repeat_signups(requests: DataFrame, regs: DataFrame) -> DataFrame:
    """Requests whose (email, event) pair is not already booked."""
    booked = regs.select("email", "event_id").distinct()
    return requests.join(booked, ["email", "event_id"], "left_anti")


def duplicate_bookings(regs: DataFrame) -> DataFrame:
    """(event, email) pairs holding two or more registrations, with their ids
    in ascending order and the people booked."""
    return regs.groupBy("event_id", "email").agg(
        F.count(F.lit(1)).alias("bookings"),
        F.array_sort(F.collect_list("registration_id")).alias("registration_ids"),
        F.sum("num_people").cast("bigint").alias("people")).filter("bookings >= 2")


_BOOKING = ["registration_id", "name", "email", "phone", "num_people", "adults", "children"]


def registrations_by_event(regs: DataFrame, events: DataFrame) -> DataFrame:
    """Per booked event, its title and bookings ordered by registration id."""
    known = regs.join(events.select("event_id"), "event_id", "left_semi")
    lists = TB.ordered_list(known, ["event_id"], "registration_id",
                            F.struct(*_BOOKING), "bookings")
    return lists.join(events.select("event_id", "title"), "event_id").select(
        "event_id", "title", "bookings")


_ROSTER = ["registration_id", "member_code", "name", "email", "phone", "num_people", "adults",
           "children"]


def upcoming_rosters_by_event(regs: DataFrame, events: DataFrame, members: DataFrame) -> DataFrame:
    """Per upcoming event, the nested roster of members' bookings."""
    roster = upcoming_roster(regs, events, members)
    lists = TB.ordered_list(roster, ["event_id"], "registration_id",
                            F.struct(*_ROSTER), "roster")
    return lists.join(events.select("event_id", "title"), "event_id").select(
        "event_id", "title", "roster")


COUNT_FIELDS = ("num_people", "adults", "children")


def bookings_with_person_totals(regs: DataFrame, events: DataFrame) -> DataFrame:
    """Each registration with its event title (NULL for deleted events) and the
    totals of its email over all registrations: bookings, events, people, names."""
    # Two steps of plain sums instead of distinct counts over one shuffle of all rows.
    per_name = regs.groupBy("email", "event_id", "name").agg(
        F.count(F.lit(1)).alias("n"), F.sum("num_people").alias("people"))
    totals = per_name.groupBy("email").agg(
        F.sum("n").alias("person_bookings"), F.count_distinct("event_id").alias("person_events"),
        F.sum("people").alias("person_people"), F.count_distinct("name").alias("person_names"))
    return (regs.join(totals, "email").join(events.select("event_id", "title"), "event_id", "left")
            .select("registration_id", "email", "event_id", "title", "name", "num_people",
                    "person_bookings", "person_events", "person_people", "person_names"))


def parse_counts(requests: DataFrame) -> DataFrame:
    """The three party counts as integers (NULL when not a number) and
    ``valid`` when all three parse."""
    out = requests.withColumns({c: C.parse_count(c, blank_is_zero=False) for c in COUNT_FIELDS})
    return out.withColumn("valid", F.col("num_people").isNotNull()
                          & F.col("adults").isNotNull() & F.col("children").isNotNull())


class Admission(NamedTuple):
    decisions: DataFrame
    new_registrations: DataFrame


def _checked(requests: DataFrame, events: DataFrame, members: DataFrame) -> DataFrame:
    """Requests (one per id) with the first failed check in ``__reject``."""
    reqs = TB.distinct_requests(requests)
    ev = events.select("event_id", "guest_limit", "cutoff_date",
                       F.lit(True).alias("__known"))
    mem = members.select("email", "user_id", F.col("name").alias("__m_name"),
                         F.col("phone").alias("__m_phone"))
    j = reqs.join(ev, "event_id", "left").join(mem, "email", "left")
    for c in COUNT_FIELDS:
        j = j.withColumn(f"__{c}", C.parse_count(c))
    bad_count = (F.col("__num_people").isNull() | F.col("__adults").isNull()
                 | F.col("__children").isNull())
    reject = (F.when(F.col("__known").isNull(), "no_event")
              .when(F.col("user_id").isNull(), "not_member")
              .when(~F.col("name").eqNullSafe(F.col("__m_name"))
                    | ~F.col("phone").eqNullSafe(F.col("__m_phone")), "mismatch")
              .when(bad_count, "bad_count"))
    return j.withColumn("__reject", reject)


def judge_requests(requests: DataFrame, events: DataFrame, members: DataFrame,
                   regs: DataFrame, enforce_limits: bool = False) -> DataFrame:
    """The ``outcome`` of every request id, in arrival order; see the module notes.
    Keeps the request's columns and its parsed counts."""
    # Intermediate tables used more than once are written once (``materialize``)
    # so that each step's plan stays small and nothing is computed twice.
    checked = materialize(_checked(requests, events, members), "checked-requests")
    candidates = checked.filter(F.col("__reject").isNull()).select(
        "request_id", "event_id", "email", "ts", "guest_limit", "cutoff_date")
    # Only registrations whose pair some request names can matter.  Requests
    # are far fewer than registrations, so this semi join (broadcast when
    # small enough) filters the big table before its pairs are deduplicated.
    asked = candidates.select("email", "event_id").distinct()
    booked = (regs.select("email", "event_id").join(asked, ["email", "event_id"], "left_semi")
              .distinct().withColumn("__booked", F.lit(True)))
    valid = materialize(
        candidates.join(booked, ["email", "event_id"], "left")
        .withColumn("__booked", F.coalesce("__booked", F.lit(False))), "valid-requests")

    if not enforce_limits:
        firsts = (valid.filter(~F.col("__booked"))
                  .groupBy("email", "event_id").agg(F.min("request_id").alias("request_id"))
                  .select("request_id", F.lit("accepted").alias("__verdict")))
        judged = valid.join(firsts, "request_id", "left").withColumn(
            "__verdict", F.coalesce("__verdict", F.lit("duplicate")))
    else:
        judged = _judge_with_limits(valid, events, regs)

    verdicts = judged.select("request_id", "__verdict")
    # Decisions feed both outputs; materialise them once so the rules are not
    # evaluated again for each output written.
    decided = (checked.join(verdicts, "request_id", "left")
               .withColumn("outcome", F.coalesce("__reject", "__verdict")))
    return materialize(decided, "decisions")


def admit_registrations(requests: DataFrame, events: DataFrame, members: DataFrame,
                        regs: DataFrame, enforce_limits: bool = False, issued: int = 0) -> Admission:
    """Judge sign-up requests and number the accepted ones, above ``issued`` too.

    ``decisions`` has one row per request id: request_id, event_id, email,
    outcome and the new registration_id (NULL unless accepted).
    ``new_registrations`` are the accepted requests as registration rows.
    """
    decided = judge_requests(requests, events, members, regs, enforce_limits)
    accepted = TB.assign_ids(decided.filter(F.col("outcome") == "accepted"), ["request_id"],
                             "registration_id", regs, "registration_id", issued=issued)
    new_regs = accepted.select(
        "registration_id", "event_id", "name", "email", "phone",
        F.col("__num_people").alias("num_people"), F.col("__adults").alias("adults"),
        F.col("__children").alias("children"))
    decisions = decided.select("request_id", "event_id", "email", "outcome").join(
        accepted.select("request_id", "registration_id"), "request_id", "left")
    return Admission(decisions, new_regs.select(*REG_COLUMNS))


def _judge_with_limits(valid: DataFrame, events: DataFrame, regs: DataFrame) -> DataFrame:
    asked = valid.select("event_id").distinct()
    base = (regs.select("event_id").join(asked, "event_id", "left_semi")
            .groupBy("event_id").agg(F.count(F.lit(1)).alias("__base")))
    room = (events.select("event_id", C.guest_limit("guest_limit").alias("__limit"))
            .join(asked, "event_id", "left_semi")
            .join(base, "event_id", "left")
            .withColumn("__room", F.greatest(F.col("__limit") - F.coalesce("__base", F.lit(0)),
                                             F.lit(0)))
            .select("event_id", "__limit", "__room"))
    cutoff = C.valid_date("cutoff_date").cast("timestamp_ntz")
    rows = (valid.filter(~F.col("__booked"))
            .withColumn("__late", F.coalesce(cutoff < F.col("ts"), F.lit(False))))
    cands = (rows.filter(~F.col("__late"))
             .groupBy("email", "event_id").agg(F.min("request_id").alias("request_id"))
             .select("request_id", F.lit(True).alias("__cand")))
    rows = (rows.join(cands, "request_id", "left")
            .withColumn("__cand", F.coalesce("__cand", F.lit(False))))
    rows = TB.running_count(rows, ["event_id"], "request_id", F.col("__cand"), "__before")
    rows = materialize(rows.join(room, "event_id", "left"), "ranked-requests")
    fits = F.col("__limit").isNull() | (F.col("__before") < F.col("__room"))
    rows = rows.withColumn("__won", F.col("__cand") & fits)
    winners = (rows.filter("__won")
               .select("email", "event_id", F.col("request_id").alias("__won_rid")))
    rows = rows.join(winners, ["email", "event_id"], "left")
    verdict = (F.when(F.col("__won_rid") < F.col("request_id"), "duplicate")
               .when(F.col("__won_rid") == F.col("request_id"), "accepted")
               .when(F.col("__limit").isNotNull() & (F.col("__before") >= F.col("__room")), "full")
               .when(F.col("__late"), "closed"))
    judged = rows.withColumn("__verdict", verdict).select("request_id", "__verdict")
    dup_booked = valid.filter(F.col("__booked")).select(
        "request_id", F.lit("duplicate").alias("__verdict"))
    return judged.unionByName(dup_booked)


def outcome_counts(decisions: DataFrame) -> DataFrame:
    """Requests per (event, outcome); decisions hold one row per request id."""
    return decisions.groupBy("event_id", "outcome").agg(F.count(F.lit(1)).alias("requests"))


def availability_timeline(requests: DataFrame, events: DataFrame, members: DataFrame,
                          regs: DataFrame) -> DataFrame:
    """Per event, when sign-up ended: ``state``, ``since`` and the ``request_id`` that
    took the last place.

    Requests are accepted under limits and cutoffs.  ``full_before``: the stored bookings
    reach the guest limit; ``full``: an accepted request did, at its ``ts``; ``closed``: at
    the cutoff's midnight; else ``open``.  The request that fills an event is the one with
    exactly its remaining places less one accepted before it, so no event is sorted as a whole.
    """
    accepted = (judge_requests(requests, events, members, regs, enforce_limits=True)
                .filter("outcome = 'accepted'").select("event_id", "request_id", "ts"))
    counted = TB.running_count(accepted, ["event_id"], "request_id", F.lit(True), "__before")
    booked = regs.groupBy("event_id").agg(F.count(F.lit(1)).alias("__booked"))
    room = (events.select("event_id", C.guest_limit("guest_limit").alias("__limit"),
                          C.valid_date("cutoff_date").cast("timestamp_ntz").alias("__cutoff"))
            .join(booked, "event_id", "left")
            .withColumn("__room", F.col("__limit") - F.coalesce("__booked", F.lit(0))))
    last = counted.select("event_id", (F.col("__before") + 1).alias("__room"), "request_id", "ts")
    state = (F.when(F.col("__room") <= 0, "full_before").when(F.col("request_id").isNotNull(), "full")
             .when(F.col("__cutoff").isNotNull(), "closed").otherwise("open"))
    return (room.join(last, ["event_id", "__room"], "left").withColumn("state", state)
            .select("event_id", "state",
                    F.when(F.col("state") == "full", F.col("ts"))
                    .when(F.col("state") == "closed", F.col("__cutoff")).alias("since"), "request_id"))
