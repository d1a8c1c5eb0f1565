"""Column expressions: parsing, defaults, lists, names and paths."""

import datetime

from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from meetinghouse.functions import columns as C
from meetinghouse.functions.names import safe_name, safe_name_py


def _one(spark, expr, value, ddl="v string"):
    return spark.createDataFrame([(value,)], ddl).select(expr.alias("r")).first().r


def _many(spark, expr, values, ddl="v string"):
    df = spark.createDataFrame([(i, v) for i, v in enumerate(values)], f"i int, {ddl}")
    return [r.r for r in df.select("i", expr.alias("r")).orderBy("i").collect()]


def test_parse_count(spark):
    values = [None, "", "3", " 2", "two", "-1", "3.0", "２", "1O", "12"]
    assert _many(spark, C.parse_count("v"), values) == [0, 0, 3, 2, None, None, None, None, None, 12]


def test_guest_limit(spark):
    values = [None, "", "0", " 135", "Not Provided", "20"]
    assert _many(spark, C.guest_limit("v"), values) == [None, None, None, 135, None, 20]


def test_valid_date(spark):
    values = ["2024-01-15", "2024-3-5", "2024-02-30", "15/03/2024", "TBC", " 2024-01-15", None]
    got = _many(spark, C.valid_date("v"), values)
    assert got == [datetime.date(2024, 1, 15), datetime.date(2024, 3, 5), None, None, None, None,
                   None]


def test_teaser_lengths(spark):
    fifty, fifty_one = "x" * 50, "y" * 51
    assert _one(spark, C.teaser("v"), fifty) == fifty
    assert _one(spark, C.teaser("v"), fifty_one) == "y" * 50 + "..."
    assert _one(spark, C.teaser("v"), None) == ""


def test_split_list_keeps_empty_pieces(spark):
    assert _one(spark, C.split_list("v"), "x, ,x,") == ["x", "", "x", ""]
    assert _one(spark, C.split_list("v"), "") == []
    assert _one(spark, C.split_list("v"), None) == []
    assert _one(spark, C.split_list("v"), "\tHiking ,Yoga\n") == ["Hiking", "Yoga"]


def test_distinct_extras_first_seen_order(spark):
    df = spark.createDataFrame([(["b", "a", "b", "c"], "a")], "imgs array<string>, cover string")
    assert df.select(C.distinct_extras("imgs", "cover").alias("r")).first().r == ["b", "c"]


def test_clamp_party(spark):
    df = spark.createDataFrame([(4, 6, 2), (4, 1, 5), (4, 1, 1)], "t int, a int, c int")
    got = [tuple(r.r) for r in df.select(C.clamp_party(F.col("t"), F.col("a"), F.col("c"))
                                         .alias("r")).collect()]
    assert got == [(4, 0), (1, 3), (1, 1)]


def test_allowed_upload(spark):
    assert _many(spark, C.allowed_upload("v"), ["a.PNG", "png", "a.png.exe", "b.docx"]) == \
        [True, False, False, True]
    assert _many(spark, C.file_extension("v"), ["a.PNG", "png"]) == ["png", None]


def test_relative_path_and_member_code(spark):
    assert _many(spark, C.relative_path("v"), ["static/uploads/a.jpg", "uploads/b.jpg", "",
                                               "x/static/y/static/z.png"]) == \
        ["uploads/a.jpg", "uploads/b.jpg", "", "z.png"]
    assert _one(spark, C.member_code("v"), 42, "v bigint") == "M42"


def test_upload_day(spark):
    assert _many(spark, C.upload_day("v"), ["2024-01-10 09:30:00", "2024-01-10",
                                            "2024-01-10T09:30", ""]) == \
        ["2024-01-10", "2024-01-10", "2024-01-10T09:30", ""]


def test_safe_name_examples(spark):
    names = ["Fête d'été.JPG", "a/b c.png", "  ..__x__..  ", "ünïcödé photo (1).jpeg", ""]
    assert _many(spark, safe_name("v"), names) == [safe_name_py(n) for n in names]
    assert safe_name_py("Fête d'été.JPG") == "Fete_dete.JPG"


@settings(max_examples=10, deadline=None)
@given(st.lists(st.text(max_size=20), min_size=1, max_size=8))
def test_safe_name_matches_rule_and_is_idempotent(spark, names):
    once = _many(spark, safe_name("v"), names)
    assert once == [safe_name_py(n) for n in names]
    assert _many(spark, safe_name("v"), once) == once
