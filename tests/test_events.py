"""Event rules: board status, availability, detail page, purge, edits, uploads."""

from helpers import event, frame, reg

from meetinghouse.operators import events as EV

AS_OF = "2024-01-15"
NOON = "2024-01-15 12:00:00"


def _status(result):
    return {r.event_id: r.status for r in result.board.collect()}


def test_capacity_counts_rows_not_people(spark):
    events = frame(spark, "club_events", [event(1, limit="2")])
    regs = frame(spark, "registrations", [reg(10, 1, people=5)])
    assert _status(EV.event_board(events, regs, AS_OF)) == {1: "open"}


def test_cutoff_day_rules_differ(spark):
    events = frame(spark, "club_events", [event(1, cutoff=AS_OF)])
    regs = frame(spark, "registrations", [])
    assert _status(EV.event_board(events, regs, AS_OF)) == {1: "open"}
    detail = EV.event_detail(events, regs, AS_OF).first()
    assert detail.can_register is True
    keys = spark.createDataFrame([(1,)], "event_id bigint")
    avail = EV.event_availability(events, regs, keys, NOON).first()
    assert (avail.available, avail.reason) == (False, "closed")


def test_full_wins_and_unlimited_limits(spark):
    events = frame(spark, "club_events", [
        event(1, limit="1", cutoff="2024-01-16"),     # full, cutoff tomorrow
        event(2, limit="0"), event(3, limit=None), event(4, limit=""),
        event(5, limit="1", cutoff="2024-01-10"),     # full and late: full wins
        event(6, cutoff="2024-01-10"),                # late only
    ])
    regs = frame(spark, "registrations", [reg(10 + i, i) for i in range(1, 7)])
    assert _status(EV.event_board(events, regs, AS_OF)) == {
        1: "full", 2: "open", 3: "open", 4: "open", 5: "full", 6: "closed"}
    keys = spark.createDataFrame([(1,), (99,)], "event_id bigint")
    avail = {r.event_id: r.reason for r in EV.event_availability(events, regs, keys, NOON).collect()}
    assert avail == {1: "full", 99: "no_event"}
    detail = {r.event_id: r.can_register for r in EV.event_detail(events, regs, AS_OF).collect()}
    assert detail[1] is True and detail[6] is False


def test_visibility_and_unreadable_cutoffs(spark):
    events = frame(spark, "club_events", [
        event(1, publish=None), event(2, publish=""), event(3, date=None),
        event(4, category="past"), event(5, cutoff="2024-02-30"), event(6, cutoff="Not Provided"),
    ])
    regs = frame(spark, "registrations", [])
    result = EV.event_board(events, regs, AS_OF)
    assert sorted(_status(result)) == [2, 6]
    assert [r.event_id for r in result.unreadable.collect()] == [5]
    all_up = EV.event_board(events, regs, AS_OF, show_all=True)
    assert sorted(_status(all_up)) == [1, 2, 3, 6]


def test_purge_is_idempotent(spark):
    events = frame(spark, "club_events", [event(1, cutoff="2024-01-12"), event(2, cutoff="2024-01-13"),
                                          event(3, cutoff=None), event(4, cutoff=""),
                                          event(5, cutoff="Not Provided")])
    once = EV.purge_expired_events(events, AS_OF)
    assert sorted(r.event_id for r in once.remaining.collect()) == [2, 3, 5]
    assert sorted(r.event_id for r in once.removed.collect()) == [1, 4]
    twice = EV.purge_expired_events(once.remaining, AS_OF)
    assert sorted(r.event_id for r in twice.remaining.collect()) == [2, 3, 5]


def test_update_events_overwrites_and_blanks_become_null(spark):
    events = frame(spark, "club_events", [event(1, cutoff="2024-01-20", limit="5")])
    changes = frame(spark, "request_id bigint, event_id bigint, title string, description string,"
                    " publish_date_from string, cutoff_date string, guest_limit string,"
                    " date string, time string",
                    [(1, 1, "Old", None, "", "", "0", "2024-02-01", ""),
                     (2, 1, "New", None, "", "", "0", "2024-02-01", ""),
                     (3, 99, "Ghost", "x", "", "", "", "", "")])
    result = EV.update_events(events, changes)
    row = result.table.first()
    assert (row.title, row.description, row.publish_date_from, row.cutoff_date, row.guest_limit,
            row.time) == ("New", None, None, None, "0", None)
    assert result.table.count() == 1
    outcomes = {r.request_id: r.outcome for r in result.outcomes.collect()}
    assert outcomes[3] == "unknown_event"


def test_ingest_events(spark):
    events = frame(spark, "club_events", [event(7)])
    batch = frame(spark, "request_id bigint, title string, description string, category string,"
                  " date string, time string, publish_date_from string, cutoff_date string,"
                  " guest_limit string, main_image string",
                  [(1, "Gala", "", "upcoming", "2024-03-01", "", "", "", None, "C:/x/Fête photo.JPG"),
                   (2, "", "d", "past", None, None, None, None, "5", "a.png"),
                   (3, "Quiz", "d", "future", None, None, None, None, "5", "a.png")])
    result = EV.ingest_events(events, batch, NOON, frame(spark, "registrations", [reg(1, 40)]))
    got = {r.request_id: (r.outcome, r.new_file_path, r.guest_limit, r.event_id)
           for r in result.outcomes.collect()}
    assert got[1] == ("accepted", "uploads/Fete_photo.JPG", "0", 41)
    assert got[2][0] == "missing_fields" and got[3][0] == "bad_category"
    assert result.table.count() == 2


def test_required_fields_and_date_check(spark):
    events = frame(spark, "club_events", [event(1, title="", file_path=" "),
                                          event(2, date="2024-3-5", publish="TBC", cutoff=None)])
    req = {r.event_id: (r.missing, r.complete)
           for r in EV.require_fields(events, ["title", "category", "file_path"]).collect()}
    assert req == {1: (["title"], False), 2: ([], True)}
    states = {(r.event_id, r.field): r.state for r in EV.event_date_check(events).collect()}
    assert states[(2, "date")] == "valid"
    assert states[(2, "publish_date_from")] == "malformed"
    assert states[(2, "cutoff_date")] == "missing"


def test_events_by_category_positions(spark):
    import datetime
    t = datetime.datetime
    events = frame(spark, "club_events", [
        event(1, uploaded_at=t(2024, 1, 1)), event(2, uploaded_at=None),
        event(3, uploaded_at=t(2024, 1, 2)), event(4, uploaded_at=t(2024, 1, 2)),
        event(5, category="past")])
    got = [(r.position, r.event_id) for r in
           EV.events_by_category(events, "upcoming").orderBy("position").collect()]
    assert got == [(1, 3), (2, 4), (3, 1), (4, 2)]
