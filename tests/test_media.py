"""Albums, images and articles: lists, the upload rule, uploads and appends."""

from helpers import frame
from pyspark.sql import functions as F

from meetinghouse.operators import media as MD
from meetinghouse.plans import media

BATCH = ("request_id bigint, title string, description string, uploaded_at string, cover string,"
         " attachments array<string>")


def test_album_lists_and_empty_cases(spark):
    albums = frame(spark, "albums", [(1, "A", "d", "uploads/a.jpg", "2024-01-10 09:30:00"),
                                     (2, "B", "d", "uploads/b.jpg", "2024-01-10"),
                                     (3, "C", "d", "uploads/c.jpg", "")])
    images = frame(spark, "album_images", [(12, 1, "uploads/y.jpg"), (11, 1, ""),
                                           (13, None, "uploads/n.jpg"), (14, 9, "uploads/o.jpg")])
    summary = {r.id: r.extra_images for r in MD.album_summary(albums, images).collect()}
    assert summary == {1: ",uploads/y.jpg", 2: None, 3: None}
    details = {r.id: [tuple(x) for x in r.images] for r in MD.album_details(albums, images).collect()}
    assert details == {1: [(11, ""), (12, "uploads/y.jpg")], 2: [], 3: []}
    days = {r.day: [a.id for a in r.albums] for r in MD.albums_by_day(albums, images).collect()}
    assert days == {"2024-01-10": [1, 2], "": [3]}


def test_upload_rule_caps_before_dropping_blanks(spark):
    files = [f"uploads/p{i}.jpg" if i != 2 else "" for i in range(1, 23)]
    images = frame(spark, "album_images", [(i, 5, f) for i, f in enumerate(files, start=1)])
    row = MD.first_attachments(images).first()
    assert (len(row.kept), row.dropped) == (19, 3)
    albums = frame(spark, "albums", [(5, "A", "d", "c.jpg", "x")])
    batch = frame(spark, BATCH, [(1, "New", "d", "2024", "uploads/c.jpg", files),
                                 (2, "None", "d", "", "", files)])
    result = MD.ingest_albums(albums, images, batch, "2024-01-15 12:00:00")
    got = {r.request_id: r for r in result.outcomes.collect()}
    assert got[1].outcome == "accepted" and len(got[1].images) == 19
    assert got[1].uploaded_at == "2024-01-15 12:00:00"
    assert got[2].outcome == "no_cover" and got[2].images is None
    assert result.albums.first().id == 6 and result.images.agg(F.min("id")).first()[0] == 23
    adds = frame(spark, "request_id bigint, album_id bigint, images array<string>",
                 [(1, 5, files), (2, 77, ["uploads/a.jpg", "uploads/a.jpg"])])
    appended = MD.append_album_images(images, adds)
    per_album = {r.album_id: r.n for r in appended.groupBy("album_id").agg(F.count("*").alias("n")).collect()}
    assert per_album == {5: 21, 77: 2}


def test_article_feed_and_ingest(spark):
    articles = frame(spark, "articles", [(1, "T", None, "c"), (2, None, "d", None)])
    images = frame(spark, "article_images", [(5, 1, "1_b.png"), (4, 1, "1_a.png"), (6, 9, "x.png")])
    feed = {r.id: (r.images, r.cover) for r in MD.article_feed(articles, images).collect()}
    assert feed == {1: (["1_a.png", "1_b.png"], "1_a.png"), 2: ([], None)}
    batch = frame(spark, "request_id bigint, title string, description string, content string,"
                  " files array<string>", [(1, "N", None, "c", ["a b.png", "", "Fête.gif"]),
                                           (2, None, None, None, None)])
    result = MD.ingest_articles(articles, images, batch)
    got = {r.request_id: (r.new_id, r.image_count, r.image_names) for r in result.outcomes.collect()}
    assert got == {1: (10, 2, ["10_a b.png", "10_Fête.gif"]), 2: (11, 0, [])}


def test_album_updates(spark):
    albums = frame(spark, "albums", [(1, "A", "d", "a.jpg", "x"), (2, "B", "e", "b.jpg", "y")])
    changes = frame(spark, "request_id bigint, id bigint, title string, description string",
                    [(1, 1, "New", " "), (2, 2, "", "z")])
    result = MD.update_albums(albums, changes)
    assert {r.id: (r.title, r.description) for r in result.albums.collect()} == \
        {1: ("New", " "), 2: ("B", "e")}
    assert {r.id: r.outcome for r in result.outcomes.collect()} == {1: "updated", 2: "missing_fields"}


def test_allowed_uploads_filter(spark):
    files = frame(spark, "article_images", [(1, 1, "a.PNG"), (2, 1, "png"), (3, 1, "a.png.exe")])
    assert [r.id for r in MD.allowed_uploads(files).collect()] == [1]


def test_event_photos_are_appended_in_order(spark):
    blank = (None,) * 5
    events = frame(spark, "club_events", [
        (1, "A", None, "c.jpg", "past", None, *blank, "uploads/x.jpg,"),
        (2, "B", None, None, "past", None, *blank, None),
        (3, "C", None, None, "upcoming", None, *blank, "k"), (4, "D", None, None, "past", None, *blank, "")])
    photos = frame(spark, "photo_uploads", [(3, 1, "b b.png"), (1, 1, "é/a.png"), (2, 1, ""), (4, 2, "..."),
                                            (5, 3, "a.png"), (6, 9, "a.png"), (7, 4, "a.png"), (8, 4, "a.png")])
    result = MD.append_event_photos(events, photos)
    assert {r.event_id: tuple(r)[1:] for r in result.outcomes.collect()} == {
        1: ("appended", 2, "uploads/x.jpg,,uploads/e_a.png,uploads/b_b.png"), 2: ("appended", 0, None),
        3: ("not_past", 0, None), 4: ("appended", 2, "uploads/a.png,uploads/a.png"), 9: ("no_event", 0, None)}
    assert {r.event_id: r.extra_images for r in result.events.collect()} == {
        1: "uploads/x.jpg,,uploads/e_a.png,uploads/b_b.png", 2: None, 3: "k", 4: "uploads/a.png,uploads/a.png"}


def test_deleted_content_lists_only_unused_files(spark):
    albums = frame(spark, "albums", [(1, "A", None, "static/uploads/a.jpg", "x"), (2, "B", None, "uploads/b.jpg", "x")])
    images = frame(spark, "album_images", [(1, 1, "uploads/b.jpg"), (2, 1, "uploads/c.jpg")])
    result = MD.delete_content(
        frame(spark, "delete_requests", [(1, 1, 2, 7), (2, 2, None, None), (3, 1, None, None)]), albums, images,
        frame(spark, "articles", []), frame(spark, "article_images", [(1, 7, "c.jpg")]),
        frame(spark, "club_events", []),
        frame(spark, "media_files", [(i, f"uploads/{c}.jpg", 1, None) for i, c in enumerate("abc")]))
    assert sorted(tuple(r) for r in result.outcomes.collect() if r.outcome == "removed") == [
        ("album", 1, "removed", "uploads/a.jpg", True), ("album", 2, "removed", "uploads/b.jpg", False),
        ("album_image", 2, "removed", "uploads/c.jpg", False)]
    assert result.albums.count() == 0 and [r.id for r in result.album_images.collect()] == [1]


def test_references_are_looked_up_in_the_stored_listing(spark, data_dir, tmp_path):
    root = f"{data_dir}/sf0.001"
    listed = {r.path for r in spark.read.parquet(f"{root}/media_files.parquet").select("path").collect()}
    found = media.media_reconcile(spark, root).collect()
    assert any(r.exists for r in found) and not all(r.exists for r in found)
    assert all(r.exists == (r.relative in listed) for r in found)
    (tmp_path / "uploads").mkdir()
    name = next(r.relative for r in found if r.exists)
    (tmp_path / name).write_bytes(b"x")
    assert {r.relative for r in media.media_reconcile(spark, root, str(tmp_path)).collect() if r.exists} == {name}
