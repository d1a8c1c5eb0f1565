"""Jobs over albums, album images, articles and media files: gallery and
news listings, the album upload rule, upload name checks, safe names,
relative paths, the media folder listing and its reconciliation, and the JSON
export of the album summary."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from meetinghouse.operators import media as MD
from meetinghouse.plans.common import table
from meetinghouse.plans.publish import publish
from meetinghouse.session import materialize, run_folder
from meetinghouse.sources.sinks import export_json, read_json, scan_media


def album_summary(spark: SparkSession, root: str) -> DataFrame:
    """Every album with its image paths comma-joined, newest first."""
    return MD.album_summary(table(spark, root, "albums"),
                            table(spark, root, "album_images", "id", "album_id", "file_path"))


def album_summary_json_export(spark: SparkSession, root: str, out: str | None = None) -> DataFrame:
    """Write the album summary as JSON lines with explicit nulls and return
    it as read back with the same schema."""
    summary = album_summary(spark, root)
    path = export_json(summary, out or run_folder(spark, "album-summary-json"))
    return read_json(spark, path, summary.schema)


def album_details(spark: SparkSession, root: str) -> DataFrame:
    """Every album with its (image id, path) list."""
    return MD.album_details(table(spark, root, "albums"), table(spark, root, "album_images"))


def albums_by_day(spark: SparkSession, root: str) -> DataFrame:
    """The public gallery grouped by upload day."""
    return MD.albums_by_day(table(spark, root, "albums"), table(spark, root, "album_images"))


def album_first_images(spark: SparkSession, root: str) -> DataFrame:
    """The album upload rule applied to each album's images."""
    return MD.first_attachments(table(spark, root, "album_images"))


def article_feed(spark: SparkSession, root: str) -> DataFrame:
    """The news feed, highest id first, with image lists and covers."""
    return MD.article_feed(table(spark, root, "articles", "id", "title", "description"),
                           table(spark, root, "article_images"))


def article_details(spark: SparkSession, root: str) -> DataFrame:
    """Every article in full with its image names."""
    return MD.article_details(table(spark, root, "articles"), table(spark, root, "article_images"))


def upload_name_filter(spark: SparkSession, root: str) -> DataFrame:
    """Which article image names have an allowed upload extension."""
    return MD.upload_names(table(spark, root, "article_images", "id", "image_filename"))


def safe_media_names(spark: SparkSession, root: str) -> DataFrame:
    """The safe stored name of every article image name."""
    return MD.safe_media_names(table(spark, root, "article_images", "id", "image_filename"))


def static_relative_paths(spark: SparkSession, root: str) -> DataFrame:
    """Event and album image paths relative to the static folder."""
    return MD.static_relative_paths(table(spark, root, "club_events", "event_id", "file_path"),
                                    table(spark, root, "album_images", "id", "file_path"))


def media_scan(spark: SparkSession, root: str) -> DataFrame:
    """The files under ``root`` with sizes and modification times."""
    return scan_media(spark, root)


def media_reconcile(spark: SparkSession, root: str, media_root: str | None = None) -> DataFrame:
    """Every stored media reference, marked by whether its file exists: in the
    folder ``media_root`` if given, else in the stored listing of the upload folder."""
    refs = MD.media_references(table(spark, root, "club_events", "event_id", "file_path"),
                               table(spark, root, "albums", "id", "file_path"),
                               table(spark, root, "album_images", "id", "file_path"),
                               table(spark, root, "article_images", "id", "image_filename"))
    if media_root:
        return MD.reconcile_media(refs, scan_media(spark, media_root))
    listing = table(spark, root, "media_files", "path").withColumnRenamed("path", "relative")
    return MD.reconcile_media(refs, listing)


def content_deletion(spark: SparkSession, root: str, out: str | None = None) -> DataFrame:
    """Delete the albums, album images and articles asked for, publish what remains
    and list the uploaded files that nothing uses any more."""
    result = MD.delete_content(*(table(spark, root, name) for name in (
        "delete_requests", "albums", "album_images", "articles", "article_images", "club_events",
        "media_files")))
    outcomes = materialize(result.outcomes, "deletions")
    return publish(spark, "content-deletion", {
        "deletions": outcomes, "albums": result.albums, "album_images": result.album_images,
        "articles": result.articles,
        "files_to_remove": outcomes.filter("remove_file").select("file").distinct()}, out)["deletions"]


def past_event_image_append(spark: SparkSession, root: str, out: str | None = None) -> DataFrame:
    """Append newly sent photos to the image lists of past events and publish the events."""
    result = MD.append_event_photos(table(spark, root, "club_events"), table(spark, root, "photo_uploads"))
    return publish(spark, "event-photos", {"photo_outcomes": result.outcomes, "club_events": result.events},
                   out)["photo_outcomes"]


# --- Plain-SQL statements of the same results -------------------------------

ALBUM_SUMMARY_SQL = """
SELECT a.id, a.title, a.description, a.file_path, a.uploaded_at,
       (SELECT string_agg(i.file_path, ',' ORDER BY i.id) FROM album_images i WHERE i.album_id = a.id)
         AS extra_images
FROM albums a
"""

ALBUM_SUMMARY_JSON_EXPORT_SQL = ALBUM_SUMMARY_SQL

ALBUM_DETAILS_SQL = """
SELECT a.id, a.title, a.description, a.file_path, a.uploaded_at,
       coalesce((SELECT list({'id': i.id, 'file_path': i.file_path} ORDER BY i.id)
                 FROM album_images i WHERE i.album_id = a.id), []) AS images
FROM albums a
"""

ALBUMS_BY_DAY_SQL = """
WITH a AS (
  SELECT a.*, split_part(a.uploaded_at, ' ', 1) AS day,
         coalesce((SELECT list(i.file_path ORDER BY i.id) FROM album_images i WHERE i.album_id = a.id),
                  []) AS images
  FROM albums a)
SELECT day, list({'id': id, 'title': title, 'description': description, 'file_path': file_path,
                  'images': images} ORDER BY uploaded_at DESC, id) AS albums
FROM a GROUP BY day
"""

ALBUM_FIRST_IMAGES_SQL = """
WITH r AS (SELECT album_id, id, file_path,
                  row_number() OVER (PARTITION BY album_id ORDER BY id) AS rn
           FROM album_images WHERE album_id IS NOT NULL)
SELECT album_id,
       coalesce(list(file_path ORDER BY id) FILTER (WHERE rn <= 20 AND file_path <> ''), []) AS kept,
       CAST(count(*) - count(*) FILTER (WHERE rn <= 20 AND file_path <> '') AS BIGINT) AS dropped
FROM r GROUP BY album_id
"""

ARTICLE_FEED_SQL = """
WITH l AS (
  SELECT a.id, a.title, a.description,
         coalesce((SELECT list(i.image_filename ORDER BY i.id) FROM article_images i
                   WHERE i.article_id = a.id), []) AS images
  FROM articles a)
SELECT id, title, description, images, images[1] AS cover FROM l
"""

ARTICLE_DETAILS_SQL = """
SELECT a.id, a.title, a.description, a.content,
       coalesce((SELECT list(i.image_filename ORDER BY i.id) FROM article_images i
                 WHERE i.article_id = a.id), []) AS images
FROM articles a
"""

UPLOAD_NAME_FILTER_SQL = """
WITH e AS (SELECT id, image_filename,
                  CASE WHEN contains(image_filename, '.')
                       THEN lower(regexp_extract(image_filename, '\\.([^.]*)$', 1)) END AS extension
           FROM article_images)
SELECT id, image_filename, extension,
       coalesce(extension IN ('png', 'jpg', 'jpeg', 'gif', 'pdf', 'docx'), false) AS allowed
FROM e
"""

STATIC_RELATIVE_PATHS_SQL = """
WITH p AS (
  SELECT 'event' AS source, event_id AS id, file_path AS path FROM club_events
  UNION ALL SELECT 'album_image', id, file_path FROM album_images)
SELECT source, id, path,
       CASE WHEN contains(path, 'static/') THEN regexp_extract(path, '.*static/(.*)$', 1)
            ELSE path END AS relative
FROM p
"""

CONTENT_DELETION_SQL = """
WITH t AS (
  SELECT DISTINCT 'album' AS kind, album_id AS id FROM delete_requests WHERE album_id IS NOT NULL
  UNION ALL SELECT DISTINCT 'album_image', image_id FROM delete_requests WHERE image_id IS NOT NULL
  UNION ALL SELECT DISTINCT 'article', article_id FROM delete_requests WHERE article_id IS NOT NULL),
stored AS (
  SELECT 'album' AS kind, id, file_path AS path FROM albums
  UNION ALL SELECT 'album_image', id, file_path FROM album_images
  UNION ALL SELECT 'article', id, NULL FROM articles),
used AS (
  SELECT path FROM stored s WHERE NOT EXISTS (SELECT 1 FROM t WHERE t.kind = s.kind AND t.id = s.id)
  UNION ALL SELECT file_path FROM club_events
  UNION ALL SELECT unnest(string_split(extra_images, ',')) FROM club_events
  UNION ALL SELECT 'static/uploads/' || image_filename FROM article_images),
r AS (
  SELECT t.kind, t.id AS target_id, CASE WHEN s.id IS NULL THEN 'unknown' ELSE 'removed' END AS outcome,
         nullif(split_part(s.path, 'static/', -1), '') AS file
  FROM t LEFT JOIN stored s ON t.kind = s.kind AND t.id = s.id)
SELECT *, file IS NOT NULL AND EXISTS (SELECT 1 FROM media_files f WHERE f.path = r.file)
          AND NOT EXISTS (SELECT 1 FROM used u WHERE split_part(u.path, 'static/', -1) = r.file) AS remove_file
FROM r
"""
