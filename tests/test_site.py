"""Jobs that change several tables at once, run again and again on one store."""

import pytest
from helpers import event, frame, member, reg
from meetinghouse.operators import tables as TB


# Forms, sign-ups and accounts below are made up for the tests.
def form(rid, email, children="1", interests="chess, tea"):
    return (rid, "New Person", email, "secret", "0400000009", "Leeton", None, children, interests)


def signup(rid, event_id, email="a@example.org", n="2"):
    return (rid, None, event_id, "Ann", email, "0400000001", n, "1", "1")


@pytest.fixture
def root(spark, scratch):
    rows = {
        "members": [member(1), member(2, "b@example.org"), member(5, " A@Example.org ")],
        "families": [(1, 1, "Leeton", None, 2), (2, 5, "Griffith", None, 0), (9, 7, None, None, None)],
        "interests": [(1, 1, "tea"), (2, 9, "art"), (3, 2, "art")],
        "club_events": [event(1), event(2, "Fete", cutoff="2024-01-12"), event(3, "Fair", cutoff="2024-01-13")],
        "registrations": [reg(1, 1, "b@example.org"), reg(2, 2, " A@Example.org ", 3), reg(3, 8)],
        "applications": [form(1, "new@example.org"), form(2, "a@example.org"), form(3, "x@example.org", "two")],
        "signup_requests": [signup(1, 1), signup(2, 2), signup(3, 1), signup(3, 1), signup(4, 9)],
        "albums": [(1, "T", "", "a.jpg", ""), (2, "U", "", "b.jpg", "")],
        "album_images": [(1, 1, "x.jpg"), (2, None, "y.jpg"), (3, 2, "z.jpg"), (4, 7, "q.jpg")],
        "delete_requests": [(1, 2, None, None), (2, 2, None, None), (3, 99, None, None)],
        "member_imports": [member(1, "b@example.org"), (2, None, None, None, None)],
    }
    for name, values in rows.items():
        frame(spark, name, values).write.parquet(f"{scratch}/{name}.parquet")
    return scratch


def test_delete_with_and_without_cascade(spark):
    tables = {"members": frame(spark, "members", [member(1), member(2, "b")]),
              "families": frame(spark, "families", [(5, 1, None, None, 0), (6, 2, None, None, 0)]),
              "interests": frame(spark, "interests", [(7, 5, "tea"), (8, 6, "tea"), (9, 5, "art")])}
    asked = spark.createDataFrame([(1,), (1,), (77,)], "user_id bigint")
    plain = TB.delete_by_key(tables["members"], asked, "user_id")
    assert [r.user_id for r in plain.removed.collect()] == [1] and tables["families"].count() == 2
    links = [TB.Link("interests", "family_id", "families"), TB.Link("families", "user_id", "members")]
    keys = {"members": "user_id", "families": "family_id", "interests": "interest_id"}
    removed = TB.delete_cascading(tables, keys, links, {"members": asked})
    assert {tuple(r) for r in removed.collect()} == {
        ("members", 1, None), ("families", 5, 1), ("interests", 7, 5), ("interests", 9, 5)}
    with pytest.raises(ValueError, match="ring"):
        TB.delete_cascading(tables, keys, [*links, TB.Link("members", "user_id", "interests")], {})
