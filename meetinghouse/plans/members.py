"""Jobs over members, families and interests: the directory and its export,
profiles, searches, lookups, password hashing, the member file import and
membership onboarding."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from meetinghouse.functions import columns as C
from meetinghouse.functions.hashing import DEFAULT_ITERATIONS, hash_credentials
from meetinghouse.operators import members as MB
from meetinghouse.operators import tables as TB
from meetinghouse.plans.common import table
from meetinghouse.plans.publish import publish
from meetinghouse.session import run_folder
from meetinghouse.sources.sinks import export_directory, read_csv_exact
from meetinghouse.sources.tables import profile_table, read_member_csv


def member_directory(spark: SparkSession, root: str) -> DataFrame:
    """Every member with code, contact and family fields, defaults filled."""
    return MB.member_directory(table(spark, root, "members", "user_id", "name", "email", "phone"),
                               table(spark, root, "families"))


DIRECTORY_SCHEMA = ("user_id bigint, family_id bigint, member_code string, name string,"
                    " email string, phone string, nearest_city string, details string,"
                    " num_children int")


def member_directory_export(spark: SparkSession, root: str, out: str | None = None) -> DataFrame:
    """Write the directory as a CSV file with a header, text cells stripped of
    outer white space, and return it as read back."""
    path = export_directory(member_directory(spark, root), out or run_folder(spark, "directory"))
    return read_csv_exact(spark, path, DIRECTORY_SCHEMA)


def member_profiles(spark: SparkSession, root: str) -> DataFrame:
    """One profile per member with family defaults and joined interests."""
    return MB.member_profiles(table(spark, root, "members", "user_id", "name", "email", "phone"),
                              table(spark, root, "families"), table(spark, root, "interests"))


def member_search(spark: SparkSession, root: str, term: str = "ash") -> DataFrame:
    """Directory rows with ``term`` in any one cell."""
    return MB.search_members(member_directory(spark, root), term).select(
        "user_id", "family_id", "member_code", "name", "email")


def new_applicants(spark: SparkSession, root: str) -> DataFrame:
    """Membership forms whose email no member holds."""
    forms = TB.distinct_requests(table(spark, root, "applications", "request_id", "email"))
    return MB.new_members_only(forms, table(spark, root, "members", "email")).select(
        "request_id", "email")


def member_lookup(spark: SparkSession, root: str) -> DataFrame:
    """The member behind every email seen in sign-up requests."""
    return MB.member_lookup(table(spark, root, "signup_requests", "email"),
                            table(spark, root, "members", "user_id", "name", "email", "phone"))


def member_contact_by_id(spark: SparkSession, root: str) -> DataFrame:
    """The contact details of every member that a family names, with a flag for unknown ids."""
    asked = table(spark, root, "families", "user_id").distinct()
    found = TB.lookup(table(spark, root, "members", "user_id", "name", "email", "phone"), asked,
                      "user_id", ["name", "email", "phone"])
    return found.select("user_id", "found", "name", "email", "phone")


def interest_tokens(spark: SparkSession, root: str) -> DataFrame:
    """The interest values each membership form would store."""
    forms = TB.distinct_requests(table(spark, root, "applications", "request_id", "interests"))
    return forms.select("request_id", C.split_list("interests").alias("tokens"))


def credential_hashing(spark: SparkSession, root: str,
                       iterations: int = DEFAULT_ITERATIONS) -> DataFrame:
    """Salted one-way hashes of a member file's plain passwords.

    The hashes are written once and read back, so every consumer sees the
    same salted values; the plain text is never written."""
    rows = table(spark, root, "member_imports", "user_id", "password").filter(
        F.col("password").isNotNull())
    hashed = hash_credentials(rows, "password", "user_id", out="password_hash",
                              iterations=iterations)
    return publish(spark, "credential-hashing", {"member_credentials": hashed})[
        "member_credentials"]


def member_csv_load(spark: SparkSession, path: str, out: str | None = None) -> DataFrame:
    """Read a member file and tell which rows an import would keep.

    Writes the file's row count and missing values per column, and the incomplete and
    malformed rows without their passwords.
    """
    rows = read_member_csv(spark, path)
    judged = MB.judge_file_rows(rows)
    # A malformed line as it stands may hold a password.
    aside = judged.filter("outcome = 'missing_field' OR malformed IS NOT NULL").select(
        "user_id", "name", "email", "phone", "outcome", F.col("malformed").isNotNull().alias("malformed"))
    return publish(spark, "member-csv-load", {
        "member_rows": judged.select("user_id", "name", "email", "phone", "outcome"),
        "member_file_profile": profile_table("member_file", rows.drop("malformed")),
        "rows_set_aside": aside}, out)["member_rows"]


def member_file_import(spark: SparkSession, root: str, path: str,
                       iterations: int = DEFAULT_ITERATIONS) -> DataFrame:
    """Load the member file at ``path`` into members and write the new members snapshot,
    with the replaced members' old and new ids and the rejected rows."""
    result = MB.import_members(table(spark, root, "members"),
                               read_member_csv(spark, path).drop("malformed"),
                               table(spark, root, "families", "user_id"),
                               iterations=iterations)
    written = publish(spark, "member-file-import", {
        "members": result.members, "replaced_members": result.replaced,
        "rejected_member_rows": result.rejected})
    return written["members"]


def applicant_relatives(spark: SparkSession, root: str) -> DataFrame:
    """Members whom a search for the last names of all applicants finds."""
    return MB.relatives_of_applicants(table(spark, root, "applications", "request_id", "name"),
                                      member_directory(spark, root)).select("term", "user_id", "forms")


def member_onboarding(spark: SparkSession, root: str,
                      iterations: int = DEFAULT_ITERATIONS) -> DataFrame:
    """Turn membership forms into members, families and interests, written
    together as one snapshot of appended rows; returns each form's outcome."""
    result = MB.onboard_members(table(spark, root, "members"), table(spark, root, "families"),
                                table(spark, root, "interests"),
                                table(spark, root, "applications"),
                                iterations=iterations)
    written = publish(spark, "member-onboarding", {
        "onboarding_outcomes": result.outcomes, "members_added": result.members,
        "families_added": result.families, "interests_added": result.interests})
    return written["onboarding_outcomes"]


# --- Plain-SQL statements of the same results -------------------------------

MEMBER_CONTACT_BY_ID_SQL = """
SELECT f.user_id, m.user_id IS NOT NULL AS found, m.name, m.email, m.phone
FROM (SELECT DISTINCT user_id FROM families) f LEFT JOIN members m ON f.user_id = m.user_id
"""

MEMBER_DIRECTORY_SQL = """
SELECT m.user_id, f.family_id, 'M' || CAST(m.user_id AS VARCHAR) AS member_code, m.name, m.email,
       m.phone, coalesce(nullif(f.nearest_city, ''), 'N/A') AS nearest_city,
       coalesce(nullif(f.details, ''), 'N/A') AS details,
       CAST(coalesce(f.num_children, 0) AS INTEGER) AS num_children
FROM members m LEFT JOIN families f ON m.user_id = f.user_id
"""

MEMBER_DIRECTORY_EXPORT_SQL = """
WITH d AS (""" + MEMBER_DIRECTORY_SQL + """)
SELECT user_id, family_id, member_code, regexp_replace(name, '^\\s+|\\s+$', '', 'g') AS name,
       regexp_replace(email, '^\\s+|\\s+$', '', 'g') AS email,
       regexp_replace(phone, '^\\s+|\\s+$', '', 'g') AS phone,
       regexp_replace(nearest_city, '^\\s+|\\s+$', '', 'g') AS nearest_city,
       regexp_replace(details, '^\\s+|\\s+$', '', 'g') AS details, num_children
FROM d
"""

MEMBER_PROFILES_SQL = """
WITH f AS (
  SELECT user_id, nearest_city, details, num_children FROM (
    SELECT *, row_number() OVER (PARTITION BY user_id ORDER BY family_id) AS rn
    FROM families WHERE user_id IN (SELECT user_id FROM members)) WHERE rn = 1),
i AS (
  SELECT f.user_id, string_agg(i.interest, ',' ORDER BY i.interest_id) AS interests
  FROM interests i JOIN families f ON i.family_id = f.family_id GROUP BY f.user_id)
SELECT m.user_id, 'M' || CAST(m.user_id AS VARCHAR) AS member_code, m.name, m.email, m.phone,
       coalesce(f.nearest_city, 'Not Provided') AS nearest_city,
       coalesce(f.details, 'No family details available') AS details,
       CAST(coalesce(f.num_children, 0) AS INTEGER) AS num_children,
       coalesce(nullif(i.interests, ''), 'No interests listed') AS interests
FROM members m LEFT JOIN f ON m.user_id = f.user_id LEFT JOIN i ON m.user_id = i.user_id
"""

MEMBER_SEARCH_SQL = """
WITH d AS (""" + MEMBER_DIRECTORY_SQL + """)
SELECT user_id, family_id, member_code, name, email FROM d
WHERE contains(lower(member_code), 'ash') OR contains(lower(name), 'ash')
   OR contains(lower(email), 'ash') OR contains(lower(phone), 'ash')
   OR contains(lower(nearest_city), 'ash') OR contains(lower(details), 'ash')
   OR contains(CAST(num_children AS VARCHAR), 'ash')
"""

NEW_APPLICANTS_SQL = """
SELECT DISTINCT request_id, email FROM applications a
WHERE NOT EXISTS (SELECT 1 FROM members m WHERE m.email = a.email)
"""

MEMBER_LOOKUP_SQL = """
SELECT s.email, m.user_id IS NOT NULL AS found, m.user_id, m.name, m.phone
FROM (SELECT DISTINCT email FROM signup_requests) s LEFT JOIN members m ON s.email = m.email
"""

APPLICANT_RELATIVES_SQL = """
WITH d AS (""" + MEMBER_DIRECTORY_SQL + """),
t AS (SELECT lower(list_last(regexp_extract_all(name, '\\S+'))) AS term, count(DISTINCT request_id) AS forms
      FROM applications GROUP BY 1)
SELECT DISTINCT term, user_id, forms
FROM t JOIN d ON contains(lower(member_code), term) OR contains(lower(name), term)
   OR contains(lower(email), term) OR contains(lower(phone), term) OR contains(lower(nearest_city), term)
   OR contains(lower(details), term) OR contains(CAST(num_children AS VARCHAR), term)
"""
