"""Photo albums, their images, and news articles: listings with ordered image
lists, the album upload rule, uploads, appends and edits, and media paths.

Child lists are built on the child table first and then left-joined to the
parents, so a parent with no children gets an empty list (or NULL where the
website shows NULL), never a phantom all-NULL element.
"""

from __future__ import annotations

from typing import NamedTuple

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from meetinghouse.functions import columns as C
from meetinghouse.functions.names import media_path, safe_name
from meetinghouse.operators import tables as TB

# Attachments counted per album upload, before blanks are dropped.
ALBUM_ATTACHMENT_CAP = 20
ALBUM_COLUMNS = ["id", "title", "description", "file_path", "uploaded_at"]


def album_image_lists(images: DataFrame) -> DataFrame:
    """Per album id: image paths in image id order."""
    return TB.ordered_list(images.filter(F.col("album_id").isNotNull()), ["album_id"], "id",
                           F.col("file_path"), "paths")


def album_summary(albums: DataFrame, images: DataFrame) -> DataFrame:
    """Albums, newest upload text first, with their image paths joined by
    commas in image id order; NULL when an album has no images."""
    lists = album_image_lists(images).select(
        F.col("album_id").alias("id"), C.join_list("paths").alias("extra_images"))
    return (albums.select(*ALBUM_COLUMNS).join(lists, "id", "left")
            .orderBy(F.col("uploaded_at").desc(), F.col("id")))


def album_details(albums: DataFrame, images: DataFrame) -> DataFrame:
    """Albums with an array of (image id, path) in id order, empty when none."""
    lists = TB.ordered_list(images.filter(F.col("album_id").isNotNull()), ["album_id"], "id",
                            F.struct("id", "file_path"), "images")
    return TB.attach_list(albums.select(*ALBUM_COLUMNS), "id", lists, "album_id", "images")


def albums_by_day(albums: DataFrame, images: DataFrame) -> DataFrame:
    """The gallery grouped by upload day (text before the first space): each
    day's albums, newest upload text first and ties by id, each with its
    image paths in id order."""
    lists = album_image_lists(images)
    with_images = TB.attach_list(albums.select(*ALBUM_COLUMNS), "id", lists, "album_id", "paths")
    keyed = with_images.select(
        C.upload_day("uploaded_at").alias("day"),
        F.struct(F.col("uploaded_at").alias("k1"), (-F.col("id")).alias("k2"),
                 F.struct("id", "title", "description", "file_path",
                          F.col("paths").alias("images")).alias("v")).alias("item"))
    grouped = keyed.groupBy("day").agg(
        F.sort_array(F.collect_list("item"), asc=False).alias("__items"))
    return grouped.select("day", F.transform("__items", lambda x: x["v"]).alias("albums"))


def first_attachments(images: DataFrame, n: int = ALBUM_ATTACHMENT_CAP) -> DataFrame:
    """The album upload rule over each album's images in id order: only the
    first ``n`` count, then empty ones are dropped.  ``dropped`` counts the
    album's rows not kept.

    The per-album top-n is a ranking filter, which Spark limits per task before
    the shuffle, so a huge album costs no more than ``n`` rows per task.
    """
    rows = images.filter(F.col("album_id").isNotNull())
    totals = rows.groupBy("album_id").agg(F.count(F.lit(1)).alias("__total"))
    w = Window.partitionBy("album_id").orderBy("id")
    head = (rows.withColumn("__rn", F.row_number().over(w)).filter(F.col("__rn") <= n)
            .filter(F.col("file_path") != ""))
    kept = head.groupBy("album_id").agg(
        F.array_sort(F.collect_list(F.struct("id", "file_path"))).alias("__kept"))
    joined = totals.join(kept, "album_id", "left").withColumn(
        "kept", F.coalesce(F.transform("__kept", lambda x: x["file_path"]), C.empty_strings()))
    return joined.select("album_id", "kept",
                         (F.col("__total") - F.size("kept")).cast("bigint").alias("dropped"))


class AlbumIngest(NamedTuple):
    outcomes: DataFrame
    albums: DataFrame
    images: DataFrame


def ingest_albums(albums: DataFrame, images: DataFrame, batch: DataFrame, now: str) -> AlbumIngest:
    """Create albums from uploads (``cover``, ``attachments`` array).

    ``no_cover`` when the cover is empty; else ``accepted``: a missing upload
    time, or one under 10 characters, becomes ``now``; the first 20
    attachments minus empty ones are stored under their safe names.  Albums and
    images get new ids; the returned tables hold the new rows only.
    """
    stamp = F.date_format(F.lit(now).cast("timestamp_ntz"), "yyyy-MM-dd HH:mm:ss")
    judged = batch.withColumn(
        "outcome", F.when(F.col("cover").isNull() | (F.col("cover") == ""), "no_cover")
        .otherwise("accepted"))
    accepted = TB.assign_ids(judged.filter(F.col("outcome") == "accepted"), ["request_id"],
                             "id", albums, "id", ((images, "album_id"),))
    accepted = accepted.withColumn(
        "uploaded_at", F.when(F.coalesce(F.length("uploaded_at"), F.lit(0)) >= 10,
                              F.col("uploaded_at")).otherwise(stamp))
    files = accepted.select(
        "request_id", F.col("id").alias("album_id"),
        F.posexplode(F.slice(F.coalesce("attachments", C.empty_strings()), 1,
                             ALBUM_ATTACHMENT_CAP)).alias("pos", "name"))
    files = files.filter(F.col("name") != "").withColumn(
        "file_path", media_path(C.after_last_slash("name")))
    new_images = TB.assign_ids(files, ["request_id", "pos"], "id", images, "id")
    lists = TB.ordered_list(new_images, ["request_id"], "id", F.col("file_path"), "images")
    outcomes = (judged.select("request_id", "outcome")
                .join(accepted.select("request_id", "uploaded_at"), "request_id", "left")
                .join(lists, "request_id", "left")
                .withColumn("images", F.when(F.col("outcome") == "accepted",
                                             F.coalesce("images", C.empty_strings()))))
    new_albums = accepted.select("id", "title", "description",
                                 F.col("cover").alias("file_path"), "uploaded_at")
    return AlbumIngest(outcomes.select("request_id", "outcome", "uploaded_at", "images"),
                       new_albums, new_images.select("id", "album_id", "file_path"))


def append_album_images(images: DataFrame, batch: DataFrame) -> DataFrame:
    """New album_images rows for every non-empty file of each addition
    (``album_id``, ``images`` array): no cap, no duplicate or parent check."""
    files = batch.select("request_id", "album_id",
                         F.posexplode(F.coalesce("images", C.empty_strings())).alias("pos", "file_path"))
    files = files.filter(F.col("file_path") != "")
    return TB.assign_ids(files, ["request_id", "pos"], "id", images, "id").select(
        "id", "album_id", "file_path")


class AlbumUpdate(NamedTuple):
    albums: DataFrame
    outcomes: DataFrame


def update_albums(albums: DataFrame, changes: DataFrame) -> AlbumUpdate:
    """Overwrite album titles and descriptions.  An edit with a NULL or empty
    field is refused as ``missing_fields``; the last valid edit per album wins.
    Returns the albums after the batch and each edit's outcome."""
    missing = (F.col("title").isNull() | (F.col("title") == "")
               | F.col("description").isNull() | (F.col("description") == ""))
    judged = changes.withColumn("outcome", F.when(missing, "missing_fields").otherwise("updated"))
    valid = judged.filter(F.col("outcome") == "updated").select("id", "request_id", "title",
                                                                "description")
    last = TB.last_change(valid, "id").select(
        "id", F.col("title").alias("__t"), F.col("description").alias("__d"),
        F.lit(True).alias("__hit"))
    updated = albums.join(last, "id", "left").select(
        "id", F.when(F.col("__hit"), F.col("__t")).otherwise(F.col("title")).alias("title"),
        F.when(F.col("__hit"), F.col("__d")).otherwise(F.col("description")).alias("description"),
        "file_path", "uploaded_at")
    return AlbumUpdate(updated, judged.select("request_id", "id", "outcome"))


def article_image_lists(images: DataFrame) -> DataFrame:
    return TB.ordered_list(images, ["article_id"], "id", F.col("image_filename"), "images")


def article_feed(articles: DataFrame, images: DataFrame) -> DataFrame:
    """Articles, highest id first, with their image names and the first as cover."""
    lists = article_image_lists(images)
    feed = TB.attach_list(articles.select("id", "title", "description"), "id", lists,
                          "article_id", "images")
    return feed.withColumn("cover", F.get("images", 0)).orderBy(F.col("id").desc())


def article_details(articles: DataFrame, images: DataFrame) -> DataFrame:
    """Articles in full with their image names in id order."""
    return TB.attach_list(articles.select("id", "title", "description", "content"), "id",
                          article_image_lists(images), "article_id", "images")


class ArticleIngest(NamedTuple):
    outcomes: DataFrame
    articles: DataFrame
    images: DataFrame


def ingest_articles(articles: DataFrame, images: DataFrame, batch: DataFrame) -> ArticleIngest:
    """Publish posts (``files`` array) as articles with new ids N, and each
    non-empty file as an image named ``<N>_<name>`` exactly as given."""
    posts = TB.assign_ids(batch, ["request_id"], "new_id", articles, "id",
                          ((images, "article_id"),))
    files = posts.select("request_id", "new_id",
                         F.posexplode(F.coalesce("files", C.empty_strings())).alias("pos", "name"))
    files = files.filter(F.col("name") != "").withColumn(
        "image_filename", F.concat(F.col("new_id").cast("string"), F.lit("_"), F.col("name")))
    new_images = TB.assign_ids(files, ["request_id", "pos"], "id", images, "id")
    names = TB.ordered_list(new_images, ["request_id"], "id", F.col("image_filename"),
                            "image_names")
    outcomes = (posts.select("request_id", "new_id").join(names, "request_id", "left")
                .withColumn("image_names", F.coalesce("image_names", C.empty_strings()))
                .withColumn("image_count", F.size("image_names").cast("int"))
                .select("request_id", "new_id", "image_count", "image_names"))
    return ArticleIngest(
        outcomes,
        posts.select(F.col("new_id").alias("id"), "title", "description", "content"),
        new_images.select("id", F.col("new_id").alias("article_id"), "image_filename"))


def upload_names(images: DataFrame) -> DataFrame:
    """Each image name's lower-cased extension and whether uploads allow it."""
    return images.select("id", "image_filename",
                         C.file_extension("image_filename").alias("extension"),
                         C.allowed_upload("image_filename").alias("allowed"))


def allowed_uploads(files: DataFrame, name: str = "image_filename") -> DataFrame:
    """Only the rows whose file name has an allowed upload extension."""
    return files.filter(C.allowed_upload(name))


def safe_media_names(images: DataFrame) -> DataFrame:
    """The safe stored name and path of every image name."""
    return images.select("id", "image_filename").withColumn(
        "safe_name", safe_name("image_filename")).withColumn(
        "path", F.concat(F.lit("uploads/"), F.col("safe_name")))


def static_relative_paths(events: DataFrame, images: DataFrame) -> DataFrame:
    """Stored media paths of events and album images, relative to the static folder."""
    ev = events.select(F.lit("event").alias("source"), F.col("event_id").alias("id"),
                       F.col("file_path").alias("path"))
    im = images.select(F.lit("album_image").alias("source"), "id", F.col("file_path").alias("path"))
    both = ev.unionByName(im)
    return both.withColumn("relative", C.relative_path("path"))


def media_references(events: DataFrame, albums: DataFrame, album_images: DataFrame,
                     article_images: DataFrame) -> DataFrame:
    """Every stored media reference as (source, id, relative path)."""
    refs = (events.select(F.lit("event").alias("source"), F.col("event_id").alias("id"),
                          F.col("file_path").alias("path"))
            .unionByName(albums.select(F.lit("album").alias("source"), "id",
                                       F.col("file_path").alias("path")))
            .unionByName(album_images.select(F.lit("album_image").alias("source"), "id",
                                             F.col("file_path").alias("path")))
            .unionByName(article_images.select(
                F.lit("article_image").alias("source"), "id",
                F.concat(F.lit("uploads/"), F.col("image_filename")).alias("path"))))
    return refs.withColumn("relative", C.relative_path("path"))


def reconcile_media(refs: DataFrame, media: DataFrame, removed: DataFrame | None = None) -> DataFrame:
    """Mark which references name a file in ``media`` (from ``scan_media``),
    matching on the path relative to the static folder.  With ``removed``
    references (rows deleted from their tables), lists the files to remove:
    those no remaining reference still uses.  Nothing is deleted here."""
    files = media.select(F.col("relative").alias("__rel"), F.lit(True).alias("exists")).distinct()
    marked = (refs.join(files, refs["relative"] == files["__rel"], "left").drop("__rel")
              .withColumn("exists", F.coalesce("exists", F.lit(False))))
    if removed is None:
        return marked
    still_used = refs.join(removed.select("source", "id"), ["source", "id"], "left_anti") \
        .select("relative").distinct()
    gone = removed.select("relative").distinct().join(still_used, "relative", "left_anti")
    return gone.join(files, gone["relative"] == files["__rel"], "left_semi")


class ContentDeletion(NamedTuple):
    outcomes: DataFrame
    albums: DataFrame
    album_images: DataFrame
    articles: DataFrame


def delete_content(requests: DataFrame, albums: DataFrame, album_images: DataFrame, articles: DataFrame,
                   article_images: DataFrame, events: DataFrame, files: DataFrame) -> ContentDeletion:
    """Delete the albums, album images and articles that ``requests`` name.

    Deletes apply together and don't cascade.  ``outcomes`` has a row for each
    thing named, with its file and whether that file can go: it is among the
    uploaded ``files`` and no remaining row uses it.  No file is deleted here.
    """
    targets = {"album": (albums, "album_id"), "album_image": (album_images, "image_id"),
               "article": (articles, "article_id")}
    remaining, named = {}, None
    for kind, (rows, asked) in targets.items():
        ids = requests.select(F.col(asked).alias("id")).dropna().distinct()
        remaining[kind] = rows.join(ids, "id", "left_anti")
        path = F.lit(None).cast("string") if kind == "article" else F.col("file_path")
        found = rows.select("id", path.alias("path"), F.lit("removed").alias("found"))
        part = ids.join(found, "id", "left").select(
            F.lit(kind).alias("kind"), F.col("id").alias("target_id"),
            F.coalesce("found", F.lit("unknown")).alias("outcome"),
            F.nullif(C.relative_path("path"), F.lit("")).alias("file"))
        named = part if named is None else named.unionByName(part)

    used = (events.select(F.explode(F.concat(F.array("file_path"), F.coalesce(
                F.split("extra_images", ","), F.array().cast("array<string>")))).alias("path"))
            .unionByName(remaining["album"].select(F.col("file_path").alias("path")))
            .unionByName(remaining["album_image"].select(F.col("file_path").alias("path")))
            .select(C.relative_path("path").alias("file"))
            .unionByName(article_images.select(F.concat(F.lit("uploads/"), "image_filename").alias("file"))))
    # Few files are asked about, so both large sides are cut down to those first.
    asked = named.select("file").dropna().distinct()
    unused = (asked.join(files.select(F.col("path").alias("file")), "file", "left_semi")
              .join(used.join(asked, "file", "left_semi"), "file", "left_anti")
              .withColumn("remove_file", F.lit(True)))
    outcomes = named.join(unused, "file", "left").select(
        "kind", "target_id", "outcome", "file", F.coalesce("remove_file", F.lit(False)).alias("remove_file"))
    return ContentDeletion(outcomes, remaining["album"], remaining["album_image"], remaining["article"])


class PhotoAppend(NamedTuple):
    outcomes: DataFrame
    events: DataFrame


def append_event_photos(events: DataFrame, photos: DataFrame) -> PhotoAppend:
    """Append photos, in ``photo_id`` order, to the image lists of past events.

    Photos without a usable name are skipped; there is no limit and repeats are
    added again.  ``outcomes`` has a row for each event named.
    """
    name = safe_name("file_name")
    sent = photos.select("event_id", "photo_id", F.when(name != "", F.concat(F.lit("uploads/"), name)).alias("path"))
    # Photos without a path count as sent, so their event has an outcome.
    added = (TB.ordered_list(sent, ["event_id"], "photo_id", F.col("path"), "__paths")
             .withColumn("__paths", F.array_compact("__paths")))
    old = F.nullif("extra_images", F.lit(""))
    longer = (F.when(F.size("__paths") == 0, F.col("extra_images"))
              .otherwise(F.concat_ws(",", old, "__paths")))
    stored = events.select("event_id", "category", "extra_images", F.lit(True).alias("__known"))
    outcome = (F.when(F.col("__known").isNull(), "no_event")
               .when(F.col("category").eqNullSafe("past"), "appended").otherwise("not_past"))
    done = F.col("outcome") == "appended"
    outcomes = added.join(stored, "event_id", "left").withColumn("outcome", outcome).select(
        "event_id", "outcome", F.when(done, F.size("__paths")).otherwise(0).cast("bigint").alias("appended"),
        F.when(done, longer).alias("extra_images"))
    changed = outcomes.filter("appended > 0").select("event_id", F.col("extra_images").alias("__new"))
    return PhotoAppend(outcomes, events.join(changed, "event_id", "left")
                       .withColumn("extra_images", F.coalesce("__new", "extra_images")).select(events.columns))
