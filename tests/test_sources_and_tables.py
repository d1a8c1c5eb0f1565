"""Sources, sinks and generic table operators: round trips, layouts, numbering."""

import csv
import glob
import os
import random

import pytest
from helpers import event, frame, member
from pyspark.sql import functions as F

from meetinghouse import schemas
from meetinghouse.operators import tables as TB
from meetinghouse.plans import members
from meetinghouse.sources import sinks, tables


# Cells of made-up member files that break careless readers.
CELLS = ["", "a", '"', "\\", ",", "\n", "\r\n", "\r", " ", "\t", "é", "0", "'", '\\"', "#", "日本", "\x00"]


@pytest.mark.parametrize("end", ["\n", "\r\n"])
def test_member_csv_comes_back_exactly(spark, scratch, end):
    rng = random.Random(2)
    rows = [(i, *("".join(rng.choices(CELLS, k=rng.randint(0, 5))) for _ in range(4)), None) for i in range(300)]
    rows += [(300, None, "", None, "0400", None)]
    path = os.path.join(scratch, "members.csv")
    with open(path, "w", newline="", encoding="utf-8") as file:
        writer = csv.writer(file, lineterminator=end, quoting=csv.QUOTE_NOTNULL)
        writer.writerows([["user_id", "name", "email", "password", "phone"], *(r[:5] for r in rows)])
    assert [tuple(r) for r in tables.read_member_csv(spark, path).orderBy("user_id").collect()] == rows


def test_malformed_csv_lines_are_set_apart(spark, scratch):
    path = os.path.join(scratch, "members.csv")
    # A made-up member file; no final newline, as spreadsheets often write.
    with open(path, "w") as file:
        file.write("user_id,name,email,password,phone\n1,Ann,a@x,pw,04\n2,Bo\n1,Cy,c@x,pw,04,more\n4,Di,d@x,pw,")
    found = {r.name: (r.phone, r.malformed) for r in tables.read_member_csv(spark, path).collect()}
    assert found == {"Ann": ("04", None), "Bo": (None, "2,Bo"), "Cy": ("04", "1,Cy,c@x,pw,04,more"), "Di": (None, None)}


def test_member_file_rows_are_sorted_out(spark, scratch):
    path = os.path.join(scratch, "members.csv")
    with open(path, "w") as file:
        file.write('user_id,name,email,password,phone\n1,,a@x,pw,04\n2,Ann,a@x,pw,""\n3,Al,a@x,pw,04\n4,Al,A@x,pw,04\n')
    rows = members.member_csv_load(spark, path, os.path.join(scratch, "out"))
    assert {r.user_id: r.outcome for r in rows.collect()} == {1: "missing_field", 2: "kept", 3: "repeat", 4: "kept"}
    aside = spark.read.parquet(os.path.join(scratch, "out", "rows_set_aside.parquet"))
    assert "password" not in aside.columns and [r.user_id for r in aside.collect()] == [1]


def test_event_files_of_several_layouts_make_one_table(spark, scratch):
    path = os.path.join(scratch, "archive")
    full = frame(spark, "club_events", [event(i, description="" if i % 2 else None) for i in range(1, 4)])
    full.filter("event_id = 1").select("event_id", "title").write.parquet(path)
    full.filter("event_id = 2").select(F.col("event_id").alias("id"), "title", "cutoff_date", "date").write.mode("append").parquet(path)
    full.filter("event_id = 3").withColumn("event_datetime", F.lit("x")).write.mode("append").parquet(path)
    found = tables.read_event_archive(spark, path)
    assert found.schema == schemas.CLUB_EVENTS
    rows = {r.event_id: r for r in found.collect()}
    assert (rows[1].title, rows[1].date, rows[2].date, rows[3]) == (
        "Fair", None, "2024-01-20", full.filter("event_id = 3").first())


def test_many_terms_are_searched_like_each_alone(spark):
    rng = random.Random(8)
    letters = "aAbBéÉ %_'.1"
    rows = [(i, "".join(rng.choices(letters, k=rng.randint(0, 9))), None if i % 5 else "Ab%c", i % 12) for i in range(200)]
    df = spark.createDataFrame(rows, "id bigint, name string, note string, n int")
    terms = ["", "a", "É", "ab", "%", "b%c", "_", "aba", "abab", "zzz", "11", "1", "A b"] + [
        "".join(rng.choices(letters, k=rng.randint(1, 5))) for _ in range(60)]
    found = TB.search_terms(df, "id", ["name", "note", "n"], spark.createDataFrame([(t,) for t in terms], "term string"))
    expected = {(t.lower(), i) for t in terms if t for i, *cells in rows
                if any(t.lower() in str("" if c is None else c).lower() for c in cells)}
    got = [tuple(r) for r in found.collect()]
    assert len(got) == len(expected) and set(got) == expected


def test_json_export_keeps_nulls(spark, scratch):
    df = frame(spark, "albums", [(1, "Fête", None, "a.jpg", "")])
    path = sinks.export_json(df, os.path.join(scratch, "albums"))
    text = "".join(open(p, encoding="utf-8").read() for p in glob.glob(f"{path}/*.json"))
    assert '"description":null' in text
    assert sinks.read_json(spark, path, df.schema).collect() == df.collect()


def test_roster_export_one_file_per_event(spark, scratch):
    rows = spark.createDataFrame(
        [(1, 5, "Gala Night", "Gala_Night_registrations", "M1", " Ann ", "a@x", "", 1, 1, 0),
         (2, 5, "Gala Night", "Gala_Night_registrations", "M2", "Bo", "b@x", "0", 2, 1, 1),
         (3, 6, "Quiz", "Quiz_registrations", "M3", "Cy", "c@x", "0", 1, 1, 0)],
        "registration_id bigint, event_id bigint, title string, report_name string,"
        " member_code string, name string, email string, phone string, num_people int,"
        " adults int, children int")
    path = sinks.export_rosters(rows, os.path.join(scratch, "rosters"))
    files = sorted(os.path.relpath(p, path) for p in glob.glob(f"{path}/*/*/*.csv"))
    assert [os.path.dirname(f) for f in files] == [
        "event_id=5/report_name=Gala_Night_registrations", "event_id=6/report_name=Quiz_registrations"]
    back = sinks.read_csv_exact(spark, path, "registration_id bigint, title string, member_code string,"
                                " name string, email string, phone string, num_people int,"
                                " adults int, children int, event_id bigint, report_name string")
    got = {r.registration_id: (r.name, r.phone) for r in back.collect()}
    assert got[1] == (" Ann ", "")


def test_roster_files_are_written_in_place_as_spark_writes_them(spark, scratch):
    titles = ["Gala Night", "50% off: a/b?", "Fête {x} [y] #1 = 'q' * \\ \"z\" ^", "tab\tand\nline", "", None]
    cells = [" Ann ", "", None, 'say "hi"', "a,b", "back\\slash", "two\nlines", "Zoë", "\\\""]
    rows = spark.createDataFrame(
        [(i, i % 7, titles[i % 7 % len(titles)], cells[i % len(cells)], cells[i // 7 % len(cells)], i) for i in range(300)],
        "registration_id bigint, event_id bigint, report_name string, name string, email string, num_people int")
    ours, plain = os.path.join(scratch, "ours"), os.path.join(scratch, "plain")
    sinks.export_rosters(rows, ours)
    (rows.coalesce(1).sortWithinPartitions("event_id", "report_name", "registration_id").write
     .options(**sinks.CSV_EXACT).partitionBy("event_id", "report_name").csv(plain))

    def texts(root):
        return {os.path.relpath(os.path.dirname(p), root): open(p, "rb").read() for p in glob.glob(f"{root}/*/*/*.csv")}

    assert texts(ours) == texts(plain) and len(texts(ours)) == 7
    assert all(len(os.listdir(os.path.join(ours, folder))) == 1 for folder in texts(ours))
    assert os.path.exists(os.path.join(ours, "_SUCCESS"))


def test_directory_export_trims_cells(spark, scratch):
    df = spark.createDataFrame([(1, None, "M1", "\tAnn \n", "a@x", " ", "N/A", "x", 0)],
                               "user_id bigint, family_id bigint, member_code string, name string,"
                               " email string, phone string, nearest_city string, details string,"
                               " num_children int")
    path = sinks.export_directory(df, os.path.join(scratch, "dir"))
    row = sinks.read_csv_exact(spark, path, df.schema).first()
    assert (row.name, row.phone, row.family_id) == ("Ann", "", None)


def test_conform_old_event_layout(spark):
    old = spark.createDataFrame([(1, "T", "uploads/a.jpg", "upcoming", "2024-01-01", "x")],
                                "id bigint, title string, file_path string, category string,"
                                " publish_date_to string, event_datetime string")
    out = tables.conform_events(old)
    assert out.schema == schemas.CLUB_EVENTS
    row = out.first()
    assert (row.event_id, row.title, row.cutoff_date) == (1, "T", None)


def test_profile_table(spark):
    df = frame(spark, "members", [member(1), (2, None, "b", "", "0")])
    got = {r.column_name: (r.data_type, r.table_rows, r.non_null)
           for r in tables.profile_table("members", df).collect()}
    assert got["name"] == ("string", 2, 1) and got["password"] == ("string", 2, 2)
    assert got["user_id"][0] == "bigint"


def test_scan_media_lists_files_without_content(spark, scratch):
    os.makedirs(os.path.join(scratch, "uploads"))
    with open(os.path.join(scratch, "uploads", "a.jpg"), "wb") as fh:
        fh.write(b"12345")
    listed = sinks.scan_media(spark, scratch).collect()
    assert [(r.relative, r.length) for r in listed] == [("uploads/a.jpg", 5)]


def test_sequence_rows_across_partitions(spark):
    df = spark.range(0, 5000).withColumn("k", (F.col("id") * 7919) % 5000).drop("id")
    out = TB.sequence_rows(df, ["k"], "pos", start=10, partitions=7)
    rows = out.collect()
    assert sorted((r.k, r.pos) for r in rows) == [(k, k + 10) for k in range(5000)]


def test_running_count_and_ordered_list_in_small_chunks(spark):
    df = spark.range(0, 300).select((F.col("id") % 3).alias("g"), F.col("id").alias("k"))
    rc = TB.running_count(df, ["g"], "k", (F.col("k") % 2) == 0, "before", width=7).collect()
    for r in rc:
        assert r.before == sum(1 for k in range(r.g, r.k, 3) if k % 2 == 0)
    lists = {r.g: r.ks for r in TB.ordered_list(df, ["g"], "k", F.col("k"), "ks", width=5).collect()}
    assert lists == {g: list(range(g, 300, 3)) for g in range(3)}


def test_delete_and_insert_if_absent(spark):
    events = frame(spark, "club_events", [event(1), event(2)])
    keys = spark.createDataFrame([(2,), (9,)], "event_id bigint")
    gone = TB.delete_by_key(events, keys, "event_id")
    assert [r.event_id for r in gone.remaining.collect()] == [1]
    assert [r.event_id for r in gone.unknown.collect()] == [9]
    seed = frame(spark, "club_events", [event(2, title="Seed"), event(3)])
    merged = TB.insert_if_absent(events, seed, "event_id")
    assert sorted((r.event_id, r.title) for r in merged.collect()) == [(1, "Fair"), (2, "Fair"),
                                                                        (3, "Fair")]


def test_search_rows_single_cell_match(spark):
    df = spark.createDataFrame([(1, "Ann", "x"), (2, "b", "ANN"), (3, "an", "n"), (4, None, "z")],
                               "id int, a string, b string")
    assert sorted(r.id for r in TB.search_rows(df, "Ann", ["a", "b"]).collect()) == [1, 2]
    assert TB.search_rows(df, "", ["a", "b"]).count() == 4


def test_publish_snapshot_writes_every_table_and_a_listing(spark, scratch):
    tables_in = {f"t{i}": spark.range(i + 1).withColumnRenamed("id", "v") for i in range(5)}
    folder = os.path.join(scratch, "snap")
    paths = sinks.publish_snapshot(tables_in, folder, concurrent=3)
    assert sorted(paths) == sorted(tables_in)
    for name, path in paths.items():
        assert spark.read.parquet(path).count() == int(name[1:]) + 1
    listing = open(os.path.join(folder, "_PUBLISHED"), encoding="utf-8").read().splitlines()
    assert [line.split("\t")[0] for line in listing] == sorted(tables_in)
