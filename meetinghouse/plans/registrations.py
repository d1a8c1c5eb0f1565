"""Jobs over registrations and sign-up requests: the ledger and its search,
rosters and their export, member histories, identity and repeat checks, count
parsing, and sign-up admission with and without limits."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from meetinghouse import schemas
from meetinghouse.functions import columns as C
from meetinghouse.operators import registrations as RG
from meetinghouse.operators import tables as TB
from meetinghouse.plans.common import table
from meetinghouse.session import folder_exists, materialize, run_folder
from meetinghouse.sources.sinks import export_rosters, read_csv_exact, write_table
from meetinghouse.sources.tables import table_path


def registration_ledger(spark: SparkSession, root: str) -> DataFrame:
    """All bookings of existing events with their title, newest first."""
    return RG.registration_ledger(table(spark, root, "registrations"),
                                  table(spark, root, "club_events", "event_id", "title"))


def registration_search(spark: SparkSession, root: str, term: str = "gala") -> DataFrame:
    """Ledger rows whose event title contains ``term``."""
    regs = table(spark, root, "registrations", "registration_id", "event_id")
    ledger = regs.join(table(spark, root, "club_events", "event_id", "title"), "event_id")
    return RG.search_registrations(ledger, term).select("registration_id", "event_id", "title")


def member_history(spark: SparkSession, root: str) -> DataFrame:
    """Each member's bookings with the event title and upload time."""
    return RG.member_history(table(spark, root, "members", "user_id", "email"),
                             table(spark, root, "registrations", "registration_id", "event_id",
                                   "email"),
                             table(spark, root, "club_events", "event_id", "title", "uploaded_at"))


def member_booking_totals(spark: SparkSession, root: str) -> DataFrame:
    """Bookings, events and people per member."""
    return RG.member_booking_totals(table(spark, root, "members", "user_id", "email"),
                                    table(spark, root, "registrations", "event_id", "email",
                                          "num_people"))


def identity_check(spark: SparkSession, root: str) -> DataFrame:
    """Each distinct sign-up request's identity check against the members."""
    reqs = TB.distinct_requests(table(spark, root, "signup_requests", "request_id", "email",
                                      "name", "phone"))
    out = RG.verify_identity(reqs, table(spark, root, "members", "user_id", "name", "email",
                                         "phone"))
    return out.select("request_id", "user_id", "status")


def repeat_signup_filter(spark: SparkSession, root: str) -> DataFrame:
    """Distinct requests whose (email, event) is not already booked."""
    reqs = TB.distinct_requests(table(spark, root, "signup_requests", "request_id", "event_id",
                                      "email"))
    return RG.drop_repeat_signups(reqs, table(spark, root, "registrations", "email", "event_id")) \
        .select("request_id", "event_id", "email")


def duplicate_bookings(spark: SparkSession, root: str) -> DataFrame:
    """People holding more than one booking for one event."""
    return RG.duplicate_bookings(table(spark, root, "registrations", "registration_id",
                                       "event_id", "email", "num_people"))


def registrations_by_event(spark: SparkSession, root: str) -> DataFrame:
    """Per booked event, the nested list of its bookings."""
    return RG.registrations_by_event(table(spark, root, "registrations"),
                                     table(spark, root, "club_events", "event_id", "title"))


def upcoming_rosters_by_event(spark: SparkSession, root: str) -> DataFrame:
    """Per upcoming event, the nested roster of members' bookings."""
    return RG.upcoming_rosters_by_event(
        table(spark, root, "registrations"),
        table(spark, root, "club_events", "event_id", "title", "category"),
        table(spark, root, "members", "user_id", "email"))


ROSTER_COLUMNS = ["registration_id", "event_id", "title", "report_name", "member_code", "name",
                  "email", "phone", "num_people", "adults", "children"]


def roster_rows(spark: SparkSession, root: str) -> DataFrame:
    """Members' bookings of upcoming events, as the roster files hold them."""
    return RG.upcoming_roster(
        table(spark, root, "registrations"),
        table(spark, root, "club_events", "event_id", "title", "category"),
        table(spark, root, "members", "user_id", "email")).select(*ROSTER_COLUMNS)


def roster_export(spark: SparkSession, root: str, out: str | None = None) -> DataFrame:
    """Write one roster CSV per upcoming event (folders named by event id and
    report name) and return the rows as read back from the files."""
    rows = roster_rows(spark, root)
    path = export_rosters(rows, out or run_folder(spark, "rosters"))
    back = read_csv_exact(
        spark, path, "registration_id bigint, title string, member_code string, name string,"
        " email string, phone string, num_people int, adults int, children int,"
        " event_id bigint, report_name string", basePath=path)
    return back.select(*ROSTER_COLUMNS)


def count_parse(spark: SparkSession, root: str) -> DataFrame:
    """The party counts of every distinct request as integers."""
    reqs = TB.distinct_requests(table(spark, root, "signup_requests", "request_id",
                                      *RG.COUNT_FIELDS))
    return RG.parse_counts(reqs).select("request_id", *RG.COUNT_FIELDS, "valid")


def party_clamp(spark: SparkSession, root: str) -> DataFrame:
    """The form's party rule applied to every request with valid counts."""
    parsed = count_parse(spark, root).filter("valid")
    clamped = C.clamp_party(F.col("num_people"), F.col("adults"), F.col("children"))
    return parsed.select("request_id", "num_people", clamped["adults"].alias("adults"),
                         clamped["children"].alias("children"))


def registrations_by_person(spark: SparkSession, root: str) -> DataFrame:
    """Every booking beside its person's totals, to spot people who book for others."""
    return RG.bookings_with_person_totals(
        table(spark, root, "registrations", "registration_id", "email", "event_id", "name", "num_people"),
        table(spark, root, "club_events", "event_id", "title"))


def _admission_inputs(spark: SparkSession, root: str) -> list[DataFrame]:
    return [table(spark, root, "signup_requests"),
            table(spark, root, "club_events", "event_id", "guest_limit", "cutoff_date"),
            table(spark, root, "members", "user_id", "name", "email", "phone"),
            table(spark, root, "registrations", "registration_id", "event_id", "email")]


def _admit(spark: SparkSession, root: str, enforce_limits: bool, out: str | None) -> DataFrame:
    """Admit requests and append the accepted ones to ``<out>/registrations_added.parquet``.

    Rows that earlier runs appended there count as registrations too, so a
    second run finds them booked and goes on numbering above them.
    """
    out = out or run_folder(spark, "signup-admission")
    *others, regs = _admission_inputs(spark, root)
    added = table_path(out, "registrations_added")
    if folder_exists(spark, added):
        earlier = spark.read.schema(schemas.REGISTRATIONS).parquet(added)
        regs = regs.unionByName(earlier.select(regs.columns))
    result = RG.admit_registrations(*others, regs, enforce_limits=enforce_limits)
    decisions = materialize(result.decisions, "signup-decisions")
    new = materialize(result.new_registrations, "signup-registrations")
    write_table(new, out, "registrations_added", mode="append")
    return decisions


def signup_admission(spark: SparkSession, root: str, out: str | None = None) -> DataFrame:
    """Decide every sign-up request as the live form does (no capacity or
    cutoff check) and append the accepted ones to the registrations in ``out``."""
    return _admit(spark, root, False, out).select(
        "request_id", "event_id", "email", "outcome", "registration_id")


def signup_admission_with_limits(spark: SparkSession, root: str, out: str | None = None) -> DataFrame:
    """Decide sign-up requests enforcing guest limits and cutoffs at each
    request's time, and append the accepted ones to the registrations in ``out``."""
    return _admit(spark, root, True, out).select("request_id", "event_id", "email", "outcome")


def signup_outcome_counts(spark: SparkSession, root: str) -> DataFrame:
    """Requests per event and admission outcome."""
    return RG.outcome_counts(RG.judge_requests(*_admission_inputs(spark, root)))


def signup_availability_timeline(spark: SparkSession, root: str) -> DataFrame:
    """Since when each event takes no more sign-ups, and the request that filled it."""
    return RG.availability_timeline(*_admission_inputs(spark, root))


# --- Plain-SQL statements of the same results -------------------------------

REGISTRATION_LEDGER_SQL = """
SELECT r.registration_id, r.event_id, e.title, r.name, r.email, r.phone, r.num_people, r.adults,
       r.children
FROM registrations r JOIN club_events e ON r.event_id = e.event_id
"""

REGISTRATION_SEARCH_SQL = """
SELECT r.registration_id, r.event_id, e.title
FROM registrations r JOIN club_events e ON r.event_id = e.event_id
WHERE contains(lower(e.title), 'gala')
"""

MEMBER_HISTORY_SQL = """
SELECT m.user_id, r.registration_id, r.event_id, e.title, e.uploaded_at
FROM registrations r JOIN members m ON r.email = m.email JOIN club_events e ON r.event_id = e.event_id
"""

MEMBER_BOOKING_TOTALS_SQL = """
WITH r AS (SELECT email, count(*) AS bookings, count(DISTINCT event_id) AS events,
                  sum(num_people) AS people FROM registrations GROUP BY email)
SELECT m.user_id, m.email, CAST(coalesce(r.bookings, 0) AS BIGINT) AS bookings,
       CAST(coalesce(r.events, 0) AS BIGINT) AS events, CAST(coalesce(r.people, 0) AS BIGINT) AS people
FROM members m LEFT JOIN r ON m.email = r.email
"""

IDENTITY_CHECK_SQL = """
WITH r AS (SELECT DISTINCT request_id, email, name, phone FROM signup_requests)
SELECT r.request_id, m.user_id,
       CASE WHEN m.user_id IS NULL THEN 'not_member'
            WHEN r.name IS DISTINCT FROM m.name OR r.phone IS DISTINCT FROM m.phone THEN 'mismatch'
            ELSE 'match' END AS status
FROM r LEFT JOIN members m ON r.email = m.email
"""

REPEAT_SIGNUP_FILTER_SQL = """
SELECT DISTINCT request_id, event_id, email FROM signup_requests s
WHERE NOT EXISTS (SELECT 1 FROM registrations r WHERE r.email = s.email AND r.event_id = s.event_id)
"""

DUPLICATE_BOOKINGS_SQL = """
SELECT event_id, email, CAST(count(*) AS BIGINT) AS bookings,
       list(registration_id ORDER BY registration_id) AS registration_ids,
       CAST(sum(num_people) AS BIGINT) AS people
FROM registrations GROUP BY event_id, email HAVING count(*) >= 2
"""

REGISTRATIONS_BY_EVENT_SQL = """
SELECT e.event_id, e.title,
       list({'registration_id': r.registration_id, 'name': r.name, 'email': r.email,
             'phone': r.phone, 'num_people': r.num_people, 'adults': r.adults,
             'children': r.children} ORDER BY r.registration_id) AS bookings
FROM registrations r JOIN club_events e ON r.event_id = e.event_id
GROUP BY e.event_id, e.title
"""

UPCOMING_ROSTERS_BY_EVENT_SQL = """
SELECT e.event_id, e.title,
       list({'registration_id': r.registration_id, 'member_code': 'M' || CAST(m.user_id AS VARCHAR),
             'name': r.name, 'email': r.email, 'phone': r.phone, 'num_people': r.num_people,
             'adults': r.adults, 'children': r.children} ORDER BY r.registration_id) AS roster
FROM registrations r JOIN club_events e ON r.event_id = e.event_id AND e.category = 'upcoming'
JOIN members m ON r.email = m.email
GROUP BY e.event_id, e.title
"""

ROSTER_EXPORT_SQL = """
SELECT r.registration_id, r.event_id, e.title, replace(e.title, ' ', '_') || '_registrations' AS report_name,
       'M' || CAST(m.user_id AS VARCHAR) AS member_code, r.name, r.email, r.phone, r.num_people,
       r.adults, r.children
FROM registrations r JOIN club_events e ON r.event_id = e.event_id AND e.category = 'upcoming'
JOIN members m ON r.email = m.email
"""

_COUNT = ("CASE WHEN {c} IS NULL OR regexp_replace({c}, '^\\s+|\\s+$', '', 'g') = '' THEN 0"
          " WHEN regexp_full_match(regexp_replace({c}, '^\\s+|\\s+$', '', 'g'), '[0-9]+')"
          " THEN TRY_CAST(regexp_replace({c}, '^\\s+|\\s+$', '', 'g') AS INTEGER) END")

_COUNT_OR_EMPTY = "CASE WHEN {c} = '' THEN 0 WHEN trim({c}, ' \t\r\n') = '' THEN NULL ELSE (" + _COUNT + ") END"

COUNT_PARSE_SQL = f"""
WITH r AS (SELECT DISTINCT request_id, num_people, adults, children FROM signup_requests),
p AS (SELECT request_id, {_COUNT_OR_EMPTY.format(c='num_people')} AS num_people,
             {_COUNT_OR_EMPTY.format(c='adults')} AS adults,
             {_COUNT_OR_EMPTY.format(c='children')} AS children FROM r)
SELECT *, num_people IS NOT NULL AND adults IS NOT NULL AND children IS NOT NULL AS valid FROM p
"""

PARTY_CLAMP_SQL = f"""
WITH p AS ({COUNT_PARSE_SQL}),
a AS (SELECT request_id, num_people, least(adults, num_people) AS adults, children FROM p WHERE valid)
SELECT request_id, num_people, adults, least(children, num_people - adults) AS children FROM a
"""

REGISTRATIONS_BY_PERSON_SQL = """
WITH t AS (SELECT email, count(*) AS person_bookings, count(DISTINCT event_id) AS person_events,
                  CAST(sum(num_people) AS BIGINT) AS person_people, count(DISTINCT name) AS person_names
           FROM registrations GROUP BY email)
SELECT r.registration_id, r.email, r.event_id, e.title, r.name, r.num_people, t.person_bookings,
       t.person_events, t.person_people, t.person_names
FROM registrations r JOIN t ON r.email = t.email LEFT JOIN club_events e ON r.event_id = e.event_id
"""

SIGNUP_ADMISSION_SQL = f"""
WITH r AS (SELECT DISTINCT * FROM signup_requests),
j AS (
  SELECT r.request_id, r.event_id, r.email,
         CASE WHEN e.event_id IS NULL THEN 'no_event'
              WHEN m.user_id IS NULL THEN 'not_member'
              WHEN r.name IS DISTINCT FROM m.name OR r.phone IS DISTINCT FROM m.phone THEN 'mismatch'
              WHEN ({_COUNT.format(c='r.num_people')}) IS NULL OR ({_COUNT.format(c='r.adults')}) IS NULL
                   OR ({_COUNT.format(c='r.children')}) IS NULL THEN 'bad_count' END AS reject
  FROM r LEFT JOIN club_events e ON r.event_id = e.event_id LEFT JOIN members m ON r.email = m.email),
v AS (
  SELECT j.*, EXISTS (SELECT 1 FROM registrations g WHERE g.email = j.email AND g.event_id = j.event_id)
           AS booked,
         row_number() OVER (PARTITION BY email, event_id ORDER BY request_id) AS rn
  FROM j WHERE reject IS NULL),
d AS (
  SELECT j.request_id, j.event_id, j.email,
         coalesce(j.reject, CASE WHEN NOT v.booked AND v.rn = 1 THEN 'accepted' ELSE 'duplicate' END)
           AS outcome
  FROM j LEFT JOIN v ON j.request_id = v.request_id)
SELECT request_id, event_id, email, outcome,
       CASE WHEN outcome = 'accepted' THEN
         (SELECT max(registration_id) FROM registrations)
         + row_number() OVER (PARTITION BY outcome = 'accepted' ORDER BY request_id) END
         AS registration_id
FROM d
"""

SIGNUP_OUTCOME_COUNTS_SQL = f"""
SELECT event_id, outcome, CAST(count(*) AS BIGINT) AS requests
FROM ({SIGNUP_ADMISSION_SQL}) GROUP BY event_id, outcome
"""
