"""Explicit schemas for the stored tables and the input batches.

Stored tables are kept as the website's database holds them: dates, limits and
lists are text, timestamps carry no zone.  Batches are form submissions, so
their numeric fields are text too; every batch carries a unique, ordered
``request_id``.
"""

from __future__ import annotations

from pyspark.sql import types as T


def from_ddl(ddl: str) -> T.StructType:
    """A StructType from ``name type, ...`` text (nullable fields)."""
    fields = []
    for part in ddl.split(","):
        name, kind = part.split()
        fields.append(T.StructField(name, _TYPES[kind](), True))
    return T.StructType(fields)


_TYPES = {
    "bigint": T.LongType,
    "int": T.IntegerType,
    "string": T.StringType,
    "timestamp_ntz": T.TimestampNTZType,
    "date": T.DateType,
    "boolean": T.BooleanType,
}

MEMBERS = from_ddl("user_id bigint, name string, email string, password string, phone string")
FAMILIES = from_ddl("family_id bigint, user_id bigint, nearest_city string, details string, num_children int")
INTERESTS = from_ddl("interest_id bigint, family_id bigint, interest string")
CLUB_EVENTS = from_ddl(
    "event_id bigint, title string, description string, file_path string, category string,"
    " uploaded_at timestamp_ntz, date string, time string, publish_date_from string,"
    " cutoff_date string, guest_limit string, extra_images string")
REGISTRATIONS = from_ddl(
    "registration_id bigint, event_id bigint, name string, email string, phone string,"
    " num_people int, adults int, children int")
SIGNUP_REQUESTS = from_ddl(
    "request_id bigint, ts timestamp_ntz, event_id bigint, name string, email string,"
    " phone string, num_people string, adults string, children string")
MEMBER_IMPORTS = from_ddl("user_id bigint, name string, email string, password string, phone string")
APPLICATIONS = from_ddl(
    "request_id bigint, name string, email string, password string, phone string, city string,"
    " details string, num_children string, interests string")
ALBUMS = from_ddl("id bigint, title string, description string, file_path string, uploaded_at string")
ALBUM_IMAGES = from_ddl("id bigint, album_id bigint, file_path string")
ARTICLES = from_ddl("id bigint, title string, description string, content string")
ARTICLE_IMAGES = from_ddl("id bigint, article_id bigint, image_filename string")
PHOTO_UPLOADS = from_ddl("photo_id bigint, event_id bigint, file_name string")
DELETE_REQUESTS = from_ddl("request_id bigint, album_id bigint, image_id bigint, article_id bigint")
MEDIA_FILES = from_ddl("file_id bigint, path string, size bigint, modified_at timestamp_ntz")

# A member file as exported by a spreadsheet: every column is text, so that
# phones keep their leading zeros and the file's own ids are only an order.
MEMBER_CSV_DDL = "user_id string, name string, email string, password string, phone string"

TABLES: dict[str, T.StructType] = {
    "members": MEMBERS,
    "families": FAMILIES,
    "interests": INTERESTS,
    "club_events": CLUB_EVENTS,
    "registrations": REGISTRATIONS,
    "signup_requests": SIGNUP_REQUESTS,
    "member_imports": MEMBER_IMPORTS,
    "applications": APPLICATIONS,
    "albums": ALBUMS,
    "album_images": ALBUM_IMAGES,
    "articles": ARTICLES,
    "article_images": ARTICLE_IMAGES,
    "photo_uploads": PHOTO_UPLOADS,
    "delete_requests": DELETE_REQUESTS,
    "media_files": MEDIA_FILES,
}

# Input batches of the change operators.
EVENT_UPLOADS = from_ddl(
    "request_id bigint, title string, description string, category string, date string,"
    " time string, publish_date_from string, cutoff_date string, guest_limit string,"
    " main_image string")
EVENT_CHANGES = from_ddl(
    "request_id bigint, event_id bigint, title string, description string,"
    " publish_date_from string, cutoff_date string, guest_limit string, date string, time string")
PROFILE_CHANGES = from_ddl(
    "request_id bigint, user_id bigint, name string, phone string, city string, details string,"
    " num_children string, interests string")
ALBUM_CHANGES = from_ddl("request_id bigint, id bigint, title string, description string")
