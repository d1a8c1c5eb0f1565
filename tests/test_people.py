"""Households against a plain search over all rows, and tokens that still join."""

import random

from helpers import frame, member, reg

from meetinghouse.operators import people as PE
from meetinghouse.plans import people


def _households(members, registrations):
    """Join rows that share a contact until nothing changes."""
    rows = [(uid, email, phone) for uid, _, email, _, phone in members]
    rows += [(None, r[3], r[4]) for r in registrations]
    groups = []
    for uid, email, phone in rows:
        digits = "".join(c for c in ("0" + phone[3:] if phone.startswith("+61") else phone) if c in "0123456789")
        keys = {("e", email.strip().lower())} - {("e", "")}
        keys |= {("p", digits)} if digits.strip("0") else set()
        touching = [g for g in groups if g[0] & keys]
        groups = [g for g in groups if not g[0] & keys]
        groups.append((keys.union(*[g[0] for g in touching]), sum([g[1] for g in touching], []) + [uid]))
    return {uid: (min(u for u in ids if u is not None), sum(u is not None for u in ids), ids.count(None))
            for _, ids in groups for uid in ids if uid is not None}


def test_households_equal_a_search_over_all_rows(spark):
    # Emails and phones are made up for the test.
    rng = random.Random(4)

    def contact():
        email = rng.choice(["", " ", *[f"{c}{i}@example.org" for c in " aA" for i in range(25)]])
        return email, rng.choice(["", "000", "none", *[f"{p}4{i:02} 7" for p in ("+61", "0", " 0") for i in range(25)]])

    # A chain of twenty accounts, each linked to the next one by a booking.
    members = [member(100 + i, f"chain{i}@example.org", phone=f"9{i:03}") for i in range(20)]
    bookings = [reg(100 + i, 1, f"chain{i}@example.org", phone=f"9{i + 1:03}") for i in range(19)]
    for i in range(40):
        email, phone = contact()
        members.append(member(i, email, phone=phone))
        email, phone = contact()
        bookings.append(reg(i, 1, email, phone=phone))
    found = PE.household_groups(frame(spark, "members", members), frame(spark, "registrations", bookings)).collect()
    assert len(found) == len(members)
    expected = _households(members, bookings)
    assert {r.user_id: (r.household_id, r.accounts, r.bookings) for r in found} == expected
    assert expected[119] == (100, 20, 19)
    empty = frame(spark, "registrations", [])
    assert PE.household_groups(frame(spark, "members", []), empty).count() == 0


def test_tokens_join_like_the_texts(spark, data_dir, scratch):
    root = f"{data_dir}/sf0.001"
    first, again, other = (sorted(people.pseudonymised_copy(spark, root, secret, f"{scratch}/{i}").collect(), key=str)
                           for i, secret in enumerate(("one", "one", "two")))
    assert first == again
    tokens = {(r.table_name, r.row_id): r for r in first}
    assert len(tokens) == len(first)
    assert not {r.email for r in first if r.email} & {r.email for r in other}
    for column in PE.CONTACTS:
        pairs = set()
        for name in people.PEOPLE_TABLES:
            for row in spark.read.parquet(f"{root}/{name}.parquet").collect():
                pairs.add((row[column], tokens[name, row[0]][column]))
        assert len(pairs) == len({a for a, _ in pairs}) == len({b for _, b in pairs})
        assert all((a == b) == (not a) for a, b in pairs)
    copy = spark.read.parquet(f"{scratch}/0/applications.parquet")
    assert not {"password", "details"} & set(copy.columns)
