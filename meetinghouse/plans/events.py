"""Jobs over club events: the public board and its admin view, availability,
detail pages, listings, searches, date checks and the expiry purge.

Each ``*_SQL`` constant states the same result in plain SQL over the tables
(DuckDB dialect), as an independent check of the job.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from meetinghouse.operators import events as EV
from meetinghouse.plans.common import DEFAULT_AS_OF, DEFAULT_NOW, table
from meetinghouse.plans.publish import publish
from meetinghouse.sources.tables import conform_events, read_event_archive

BOARD_COLUMNS = ["event_id", "title", "description", "file_path", "date", "time",
                 "publish_date_from", "cutoff_date", "guest_limit", "registered_count",
                 "status", "can_register"]


def event_board(spark: SparkSession, root: str, as_of: str = DEFAULT_AS_OF) -> DataFrame:
    """The public board: upcoming events visible on ``as_of`` with booking
    counts, status and whether sign-up is offered."""
    result = EV.event_board(table(spark, root, "club_events"),
                            table(spark, root, "registrations", "event_id"), as_of)
    return result.board.select(*BOARD_COLUMNS)


def event_board_all(spark: SparkSession, root: str, as_of: str = DEFAULT_AS_OF) -> DataFrame:
    """The admin board: every upcoming event, whatever its publish window."""
    result = EV.event_board(table(spark, root, "club_events"),
                            table(spark, root, "registrations", "event_id"), as_of, show_all=True)
    return result.board.select("event_id", "title", "date", "cutoff_date", "guest_limit",
                               "registered_count", "status", "can_register")


def unreadable_cutoffs(spark: SparkSession, root: str, as_of: str = DEFAULT_AS_OF) -> DataFrame:
    """Upcoming events left off the board because their cutoff cannot be read."""
    return EV.event_board(table(spark, root, "club_events"),
                          table(spark, root, "registrations", "event_id"), as_of,
                          show_all=True).unreadable


def event_availability(spark: SparkSession, root: str, now: str = DEFAULT_NOW) -> DataFrame:
    """Availability at ``now`` of every event someone asked to join."""
    return EV.event_availability(table(spark, root, "club_events"),
                                 table(spark, root, "registrations", "event_id"),
                                 table(spark, root, "signup_requests", "event_id"), now)


def event_detail(spark: SparkSession, root: str, as_of: str = DEFAULT_AS_OF) -> DataFrame:
    """The detail page of every event."""
    out = EV.event_detail(table(spark, root, "club_events"),
                          table(spark, root, "registrations", "event_id"), as_of)
    return out.select("event_id", "title", "description", "file_path", "category", "date",
                      "time", "publish_date_from", "cutoff_date", "guest_limit",
                      "registered_count", "can_register")


def registration_counts(spark: SparkSession, root: str) -> DataFrame:
    """Bookings and people per event, zero for unbooked events."""
    return EV.registration_counts(table(spark, root, "club_events", "event_id"),
                                  table(spark, root, "registrations", "event_id", "num_people"))


def event_capacity(spark: SparkSession, root: str) -> DataFrame:
    """How full each limited upcoming event is."""
    return EV.event_capacity(table(spark, root, "club_events", "event_id", "title", "category",
                                   "guest_limit"),
                             table(spark, root, "registrations", "event_id"))


def events_by_category(spark: SparkSession, root: str, category: str = "upcoming") -> DataFrame:
    """One category's listing, newest upload first, with its position."""
    out = EV.events_by_category(table(spark, root, "club_events"), category)
    return out.select("position", "event_id", "title", "description", "file_path", "date",
                      "time", "uploaded_at")


def event_category_lookup(spark: SparkSession, root: str) -> DataFrame:
    """The category of every event bookings refer to, ``unknown`` if deleted."""
    return EV.event_category(table(spark, root, "club_events", "event_id", "category"),
                             table(spark, root, "registrations", "event_id"))


def event_edit_lookup(spark: SparkSession, root: str) -> DataFrame:
    """The edit form's fields for every event that sign-up requests name."""
    asked = table(spark, root, "signup_requests", "event_id").distinct()
    return EV.edit_form(table(spark, root, "club_events", *EV.EDIT_FORM, "event_id"), asked)


def event_search(spark: SparkSession, root: str, term: str = "fest") -> DataFrame:
    """Upcoming event cards matching ``term``."""
    return EV.search_events(table(spark, root, "club_events"), term).select(
        "event_id", "title", "teaser")


def past_event_gallery(spark: SparkSession, root: str) -> DataFrame:
    """Past events with their cover and distinct extra images."""
    return EV.distinct_extras(table(spark, root, "club_events"))


def event_date_check(spark: SparkSession, root: str) -> DataFrame:
    """Every event's three stored dates, classified."""
    return EV.event_date_check(table(spark, root, "club_events", "event_id", *EV.DATE_FIELDS))


def malformed_date_events(spark: SparkSession, root: str) -> DataFrame:
    """Events quarantined for a malformed date, with the columns named."""
    return EV.quarantine_dates(event_date_check(spark, root))


def required_fields_check(spark: SparkSession, root: str) -> DataFrame:
    """Events missing a value the upload form requires."""
    out = EV.require_fields(table(spark, root, "club_events", "event_id", "title", "category",
                                  "file_path"), ["title", "category", "file_path"])
    return out.select("event_id", "missing", "complete")


def expired_event_purge(spark: SparkSession, root: str, as_of: str = DEFAULT_AS_OF) -> DataFrame:
    """Delete events whose cutoff is three or more days past; bookings stay.

    Writes the new club_events snapshot and the removed ids, and returns the
    snapshot as written."""
    purged = EV.purge_expired_events(table(spark, root, "club_events"), as_of)
    written = publish(spark, "expired-event-purge",
                      {"club_events": purged.remaining, "removed_events": purged.removed})
    return written["club_events"]


def event_schema_conform(spark: SparkSession, root: str) -> DataFrame:
    """The event table brought to the current layout."""
    return conform_events(spark.read.parquet(f"{root.rstrip('/')}/club_events.parquet"))


def event_archive_load(spark: SparkSession, folder: str) -> DataFrame:
    """One event table from a folder of files written under several layouts."""
    return read_event_archive(spark, folder)


def event_date_clashes(spark: SparkSession, root: str) -> DataFrame:
    """Upcoming events on the same day that the same people have booked."""
    return EV.date_clashes(table(spark, root, "club_events", "event_id", "category", "date"),
                           table(spark, root, "registrations", "event_id", "email"))


# --- Plain-SQL statements of the same results -------------------------------

_LIMIT = ("CASE WHEN regexp_full_match(regexp_replace(guest_limit, '^\\s+|\\s+$', '', 'g'), '[0-9]+')"
          " THEN TRY_CAST(regexp_replace(guest_limit, '^\\s+|\\s+$', '', 'g') AS BIGINT) END")
_CUT_VALID = ("coalesce(regexp_full_match(cutoff_date, '[0-9]{4}-[0-9]{1,2}-[0-9]{1,2}')"
              " AND try_strptime(cutoff_date, '%Y-%m-%d') IS NOT NULL, false)")

EVENT_BOARD_SQL = f"""
WITH c AS (SELECT event_id, count(*) AS n FROM registrations GROUP BY event_id),
e AS (
  SELECT e.*, CAST(coalesce(c.n, 0) AS BIGINT) AS registered_count,
         {_LIMIT} AS lim, {_CUT_VALID} AS cut_valid
  FROM club_events e LEFT JOIN c USING (event_id)
  WHERE category = 'upcoming'
    AND publish_date_from IS NOT NULL AND publish_date_from <= '2024-01-15'
    AND date IS NOT NULL AND date >= '2024-01-15'),
s AS (
  SELECT *, CASE WHEN lim > 0 AND registered_count >= lim THEN 'full'
                 WHEN cut_valid AND '2024-01-15' > cutoff_date THEN 'closed'
                 ELSE 'open' END AS status
  FROM e WHERE cutoff_date IS NULL OR cutoff_date IN ('', 'Not Provided') OR cut_valid)
SELECT event_id, title, description, file_path, date, time, publish_date_from, cutoff_date,
       guest_limit, registered_count, status, status = 'open' AS can_register
FROM s
"""

EVENT_BOARD_ALL_SQL = f"""
WITH c AS (SELECT event_id, count(*) AS n FROM registrations GROUP BY event_id),
e AS (
  SELECT e.*, CAST(coalesce(c.n, 0) AS BIGINT) AS registered_count,
         {_LIMIT} AS lim, {_CUT_VALID} AS cut_valid
  FROM club_events e LEFT JOIN c USING (event_id)
  WHERE category = 'upcoming'),
s AS (
  SELECT *, CASE WHEN lim > 0 AND registered_count >= lim THEN 'full'
                 WHEN cut_valid AND '2024-01-15' > cutoff_date THEN 'closed'
                 ELSE 'open' END AS status
  FROM e WHERE cutoff_date IS NULL OR cutoff_date IN ('', 'Not Provided') OR cut_valid)
SELECT event_id, title, date, cutoff_date, guest_limit, registered_count, status,
       status = 'open' AS can_register
FROM s
"""

EVENT_AVAILABILITY_SQL = f"""
WITH ids AS (SELECT DISTINCT event_id FROM signup_requests),
c AS (SELECT event_id, count(*) AS n FROM registrations GROUP BY event_id),
e AS (SELECT e.event_id, {_LIMIT} AS lim,
             CASE WHEN {_CUT_VALID} THEN CAST(strptime(cutoff_date, '%Y-%m-%d') AS TIMESTAMP) END AS cut,
             coalesce(c.n, 0) AS n
      FROM club_events e LEFT JOIN c USING (event_id)),
r AS (SELECT ids.event_id,
             CASE WHEN e.event_id IS NULL THEN 'no_event'
                  WHEN e.lim > 0 AND e.n >= e.lim THEN 'full'
                  WHEN e.cut IS NOT NULL AND e.cut < TIMESTAMP '2024-01-15 12:00:00' THEN 'closed'
                  ELSE 'open' END AS reason
      FROM ids LEFT JOIN e ON ids.event_id = e.event_id)
SELECT event_id, reason = 'open' AS available, reason FROM r
"""

EVENT_DETAIL_SQL = """
WITH c AS (SELECT event_id, count(*) AS n FROM registrations GROUP BY event_id)
SELECT e.event_id, title, description, file_path, category, date, time, publish_date_from,
       cutoff_date, guest_limit, CAST(coalesce(c.n, 0) AS BIGINT) AS registered_count,
       NOT coalesce(cutoff_date IS NOT NULL AND cutoff_date <> '' AND cutoff_date < '2024-01-15', false)
         AS can_register
FROM club_events e LEFT JOIN c USING (event_id)
"""

REGISTRATION_COUNTS_SQL = """
WITH c AS (SELECT event_id, count(*) AS n, sum(num_people) AS p FROM registrations GROUP BY event_id)
SELECT e.event_id, CAST(coalesce(c.n, 0) AS BIGINT) AS registered_count,
       CAST(coalesce(c.p, 0) AS BIGINT) AS booked_people
FROM club_events e LEFT JOIN c USING (event_id)
"""

EVENT_CAPACITY_SQL = f"""
WITH c AS (SELECT event_id, count(*) AS n FROM registrations GROUP BY event_id),
e AS (SELECT event_id, title, {_LIMIT} AS lim FROM club_events WHERE category = 'upcoming')
SELECT e.event_id, e.title, e.lim AS "limit", CAST(coalesce(c.n, 0) AS BIGINT) AS registered_count,
       greatest(e.lim - coalesce(c.n, 0), 0) AS places_left, coalesce(c.n, 0) / e.lim AS fill_ratio
FROM e LEFT JOIN c USING (event_id) WHERE e.lim > 0
"""

EVENTS_BY_CATEGORY_SQL = """
SELECT CAST(row_number() OVER (ORDER BY uploaded_at DESC NULLS LAST, event_id) AS BIGINT) AS position,
       event_id, title, description, file_path, date, time, uploaded_at
FROM club_events WHERE category = 'upcoming'
"""

EVENT_CATEGORY_LOOKUP_SQL = """
SELECT r.event_id, coalesce(e.category, 'unknown') AS category
FROM (SELECT DISTINCT event_id FROM registrations) r LEFT JOIN club_events e USING (event_id)
"""

EVENT_SEARCH_SQL = """
WITH t AS (
  SELECT event_id, title, date, time,
         CASE WHEN length(description) > 50 THEN substr(description, 1, 50) || '...'
              ELSE coalesce(description, '') END AS teaser
  FROM club_events WHERE category = 'upcoming')
SELECT event_id, title, teaser FROM t
WHERE contains(lower(concat_ws(' ', coalesce(title, ''), teaser, coalesce(date, ''), coalesce(time, ''))), 'fest')
"""

EVENT_DATE_CHECK_SQL = """
WITH l AS (
  SELECT event_id, 'date' AS field, date AS raw FROM club_events
  UNION ALL SELECT event_id, 'publish_date_from', publish_date_from FROM club_events
  UNION ALL SELECT event_id, 'cutoff_date', cutoff_date FROM club_events),
v AS (SELECT *, CASE WHEN regexp_full_match(raw, '[0-9]{4}-[0-9]{1,2}-[0-9]{1,2}')
                     THEN CAST(try_strptime(raw, '%Y-%m-%d') AS DATE) END AS value FROM l)
SELECT event_id, field, raw,
       CASE WHEN raw IS NULL OR raw = '' THEN 'missing' WHEN raw = 'Not Provided' THEN 'marker'
            WHEN value IS NOT NULL THEN 'valid' ELSE 'malformed' END AS state, value
FROM v
"""

REQUIRED_FIELDS_CHECK_SQL = """
WITH m AS (
  SELECT event_id, list_filter([CASE WHEN title IS NULL OR title = '' THEN 'title' END,
                                CASE WHEN category IS NULL OR category = '' THEN 'category' END,
                                CASE WHEN file_path IS NULL OR file_path = '' THEN 'file_path' END],
                               lambda x: x IS NOT NULL) AS missing
  FROM club_events)
SELECT event_id, missing, len(missing) = 0 AS complete FROM m
"""

EXPIRED_EVENT_PURGE_SQL = """
SELECT * FROM club_events WHERE cutoff_date IS NULL OR cutoff_date > '2024-01-12'
"""

EVENT_DATE_CLASHES_SQL = """
WITH e AS (SELECT event_id, CAST(try_strptime(date, '%Y-%m-%d') AS DATE) AS day FROM club_events
           WHERE category = 'upcoming' AND regexp_full_match(date, '[0-9]{4}-[0-9]{1,2}-[0-9]{1,2}')),
b AS (SELECT DISTINCT r.email, e.event_id, e.day FROM registrations r JOIN e ON r.event_id = e.event_id
      WHERE e.day IS NOT NULL)
SELECT a.event_id, b.event_id AS other_event_id, a.day, count(*) AS shared_people
FROM b a JOIN b ON a.email = b.email AND a.day = b.day AND a.event_id < b.event_id
GROUP BY a.event_id, b.event_id, a.day
"""
