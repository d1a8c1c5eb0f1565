"""Sign-up admission: the set-based rules match a one-request-at-a-time model."""

import datetime
import re

from helpers import event, frame, member, reg
from hypothesis import given, settings
from hypothesis import strategies as st

from meetinghouse.operators import registrations as RG
from meetinghouse.plans import registrations

T0 = datetime.datetime(2024, 1, 10, 9, 0)


def _count(text):
    if text is None or text.strip() == "":
        return 0
    t = text.strip()
    return int(t) if re.fullmatch(r"[0-9]+", t) else None


def _date(text):
    if text is None or not re.fullmatch(r"[0-9]{4}-[0-9]{1,2}-[0-9]{1,2}", text):
        return None
    try:
        return datetime.datetime(*map(int, text.split("-")))
    except ValueError:
        return None


def _limit(text):
    t = (text or "").strip()
    return int(t) if re.fullmatch(r"[0-9]+", t) and int(t) > 0 else None


def sequential(requests, events, members, regs, limits):
    """The website's rule, applied to one request at a time in id order."""
    ev = {e[0]: e for e in events}
    mem = {m[2]: m for m in members}
    pairs = {(r[3], r[1]) for r in regs}
    count = {}
    for r in regs:
        count[r[1]] = count.get(r[1], 0) + 1
    out, seen = {}, set()
    for q in sorted(requests, key=lambda q: q[0]):
        rid, ts, eid, name, email, phone, n, a, c = q
        if rid in seen:
            continue
        seen.add(rid)
        e, m = ev.get(eid), mem.get(email)
        if e is None:
            o = "no_event"
        elif m is None:
            o = "not_member"
        elif m[1] != name or m[4] != phone:
            o = "mismatch"
        elif None in (_count(n), _count(a), _count(c)):
            o = "bad_count"
        elif (email, eid) in pairs:
            o = "duplicate"
        elif limits and _limit(e[10]) is not None and count.get(eid, 0) >= _limit(e[10]):
            o = "full"
        elif limits and _date(e[9]) is not None and _date(e[9]) < ts:
            o = "closed"
        else:
            o = "accepted"
            pairs.add((email, eid))
            count[eid] = count.get(eid, 0) + 1
        out[rid] = o
    return out


def _admit(spark, requests, events, members, regs, limits):
    result = RG.admit_registrations(frame(spark, "signup_requests", requests),
                                    frame(spark, "club_events", events),
                                    frame(spark, "members", members),
                                    frame(spark, "registrations", regs), enforce_limits=limits)
    return result, {r.request_id: r.outcome for r in result.decisions.collect()}


# Sign-up requests below are made up for the tests.
def _req(rid, eid, email="a@example.org", name="Ann", phone="0400000001", n="1", a="1", c="0",
         ts=None):
    return (rid, ts or T0 + datetime.timedelta(minutes=rid), eid, name, email, phone, n, a, c)


def test_mismatch_then_accepted_then_duplicate(spark):
    reqs = [_req(1, 1, phone="0499999999"), _req(2, 1), _req(3, 1)]
    result, got = _admit(spark, reqs, [event(1)], [member(5)], [reg(100, 2)], False)
    assert got == {1: "mismatch", 2: "accepted", 3: "duplicate"}
    ids = {r.request_id: r.registration_id for r in result.decisions.collect()}
    assert ids == {1: None, 2: 101, 3: None}


def test_limits_only_when_enforced(spark):
    reqs = [_req(1, 1, email="b@example.org", name="Bo"), _req(2, 1)]
    members = [member(5), member(6, email="b@example.org", name="Bo")]
    events, regs = [event(1, limit="2")], [reg(100, 1, email="c@example.org")]
    assert _admit(spark, reqs, events, members, regs, False)[1] == {1: "accepted", 2: "accepted"}
    assert _admit(spark, reqs, events, members, regs, True)[1] == {1: "accepted", 2: "full"}


def test_exact_email_and_blank_children(spark):
    reqs = [_req(1, 1, email="A@example.org"), _req(2, 1, c=""), _req(3, 2), _req(4, 1, n="two")]
    result, got = _admit(spark, reqs, [event(1)], [member(5)], [], False)
    assert got == {1: "not_member", 2: "accepted", 3: "no_event", 4: "bad_count"}
    row = result.new_registrations.first()
    assert (row.num_people, row.adults, row.children) == (1, 1, 0)


def test_replayed_rows_count_once(spark):
    reqs = [_req(1, 1), _req(1, 1), _req(2, 1)]
    _, got = _admit(spark, reqs, [event(1)], [member(5)], [], False)
    assert got == {1: "accepted", 2: "duplicate"}


_emails = st.sampled_from(["a@example.org", "b@example.org", "A@example.org", "z@example.org"])
_request = st.tuples(st.integers(1, 3), _emails, st.booleans(), st.sampled_from(["1", "", "x"]),
                     st.integers(-3000, 3000))


@settings(max_examples=12, deadline=None)
@given(st.lists(_request, max_size=14), st.lists(st.tuples(st.integers(1, 3), _emails), max_size=4),
       st.sampled_from([None, "", "0", "1", "2", " 3"]),
       st.sampled_from([None, "", "2024-01-10", "2024-1-9", "2024-02-30", "Not Provided"]))
def test_matches_sequential_model(spark, raw, booked, limit, cutoff):
    members = [member(1, "a@example.org", "Ann"), member(2, "b@example.org", "Bo"),
               member(3, "A@example.org", "Al")]
    names = {"a@example.org": "Ann", "b@example.org": "Bo", "A@example.org": "Al",
             "z@example.org": "Zed"}
    events = [event(1, limit=limit, cutoff=cutoff), event(2, limit="1", cutoff="2024-01-11")]
    requests = []
    for i, (eid, email, right_phone, count, minutes) in enumerate(raw, start=1):
        # A late request carries a ts earlier than requests before it.
        ts = T0 + datetime.timedelta(minutes=minutes)
        requests.append((i, ts, eid, names[email], email,
                         "0400000001" if right_phone else "0", count, "1", ""))
    regs = [reg(100 + i, eid, email=e) for i, (eid, e) in enumerate(booked)]
    for limits in (False, True):
        _, got = _admit(spark, requests, events, members, regs, limits)
        assert got == sequential(requests, events, members, regs, limits)


def test_result_does_not_depend_on_partitioning(spark):
    reqs = [_req(i, 1 + i % 2, email=f"m{i % 5}@example.org", name="N", phone="0") for i in range(1, 60)]
    members = [member(i, f"m{i}@example.org", "N", "0") for i in range(5)]
    events = [event(1, limit="7"), event(2, limit="3", cutoff="2024-01-10")]
    before = spark.conf.get("spark.sql.shuffle.partitions")
    try:
        outs = []
        for parts in ("1", "5"):
            spark.conf.set("spark.sql.shuffle.partitions", parts)
            outs.append(_admit(spark, reqs, events, members, [], True)[1])
        assert outs[0] == outs[1] == sequential(reqs, events, members, [], True)
    finally:
        spark.conf.set("spark.sql.shuffle.partitions", before)


def test_second_run_sees_what_the_first_appended(spark, data_dir, tmp_path):
    root, out = f"{data_dir}/sf0.001", str(tmp_path / "store")
    first = registrations.signup_admission(spark, root, out)
    accepted = first.filter("outcome = 'accepted'").count()
    again = registrations.signup_admission(spark, root, out)
    assert accepted > 0 and again.filter("outcome = 'accepted'").count() == 0
    assert again.filter("outcome = 'duplicate'").count() == first.filter(
        "outcome IN ('accepted', 'duplicate')").count()
    assert spark.read.parquet(f"{out}/registrations_added.parquet").count() == accepted


@given(st.lists(_request, max_size=25))
@settings(max_examples=8, deadline=None)
def test_timeline_names_the_request_that_fills_an_event(spark, drawn):
    events = [event(1, limit="3", cutoff="2024-01-11"), event(2, limit="1"), event(3, cutoff="2024-01-12"),
              event(4), event(5, limit="2")]
    members = [member(i, e, n) for i, (e, n) in enumerate(
        [("a@example.org", "Ann"), ("b@example.org", "Bo"), ("A@example.org", "Al")], 1)]
    names = {m[2]: m[1] for m in members}
    regs = [reg(1, 1, "z@example.org"), reg(2, 5), reg(3, 5, "z@example.org")]
    reqs = [_req(i, e, email, names.get(email, "Zed") if good else "Eve", n=n,
                 ts=T0 + datetime.timedelta(minutes=minutes))
            for i, (e, email, good, n, minutes) in enumerate(drawn, 1)]
    outcomes = sequential(reqs, events, members, regs, True)
    expected = {}
    for e in events:
        booked = sum(r[1] == e[0] for r in regs)
        taken = [q for q in reqs if q[2] == e[0] and outcomes[q[0]] == "accepted"]
        if _limit(e[10]) is not None and booked >= _limit(e[10]):
            expected[e[0]] = ("full_before", None, None)
        elif _limit(e[10]) is not None and booked + len(taken) == _limit(e[10]):
            expected[e[0]] = ("full", taken[-1][1], taken[-1][0])
        else:
            expected[e[0]] = ("closed", _date(e[9]), None) if _date(e[9]) else ("open", None, None)
    found = RG.availability_timeline(frame(spark, "signup_requests", reqs), frame(spark, "club_events", events),
                                     frame(spark, "members", members), frame(spark, "registrations", regs))
    assert {r.event_id: tuple(r[1:]) for r in found.collect()} == expected
