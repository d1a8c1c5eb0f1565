"""Streaming admission and demand: any batching, restarts and replays give the
batch decisions, and no registration is added twice."""

import datetime
import os

from helpers import event, frame, member, reg

from meetinghouse import schemas
from meetinghouse.operators import registrations as RG
from meetinghouse.plans import streams
from meetinghouse.streaming import admission as ST

T0 = datetime.datetime(2024, 1, 10, 9, 0)


def _requests(n):
    """Made-up sign-up requests: repeated people, wrong phones, late rows."""
    rows = []
    for i in range(1, n + 1):
        email = f"m{i % 6}@example.org"
        rows.append((i, T0 + datetime.timedelta(hours=(i * 7) % 50 - 20), 1 + i % 3, "N", email,
                     "0" if i % 11 else "bad", str(1 + i % 3), "1", ""))
    return rows


def _write_parts(spark, rows, folder, parts):
    size = (len(rows) + parts - 1) // parts
    for p in range(parts):
        chunk = rows[p * size:(p + 1) * size]
        spark.createDataFrame(chunk, schemas.SIGNUP_REQUESTS).coalesce(1).write.parquet(
            os.path.join(folder, f"part{p:03d}"))


def _fixture(spark):
    events = frame(spark, "club_events", [event(1, limit="4"), event(2, cutoff="2024-01-10"),
                                          event(3, limit="2", cutoff="2024-01-11")])
    members = frame(spark, "members", [member(i, f"m{i}@example.org", "N", "0") for i in range(6)])
    regs = frame(spark, "registrations", [reg(500, 1, "m1@example.org")])
    return events, members, regs


def _stream(spark, scratch, source, out, limits, files_per_trigger):
    events, members, regs = _fixture(spark)
    stream = (spark.readStream.schema(schemas.SIGNUP_REQUESTS)
              .option("maxFilesPerTrigger", files_per_trigger)
              .option("recursiveFileLookup", True).parquet(source))
    q = ST.admit_stream(spark, stream, events, members, regs, out, f"{out}/_checkpoint",
                        enforce_limits=limits)
    q.awaitTermination()


def test_stream_matches_batch_in_any_batching_and_after_restart(spark, scratch):
    rows = _requests(40)
    # Replay: the first rows are delivered again in a later file.
    source = os.path.join(scratch, "requests")
    _write_parts(spark, rows + rows[:5], source, 5)
    events, members, regs = _fixture(spark)
    for limits in (False, True):
        batch = RG.admit_registrations(frame(spark, "signup_requests", rows), events, members, regs,
                                       enforce_limits=limits)
        expected = {r.request_id: r.outcome for r in batch.decisions.collect()}
        out = os.path.join(scratch, f"out-{limits}")
        _stream(spark, scratch, source, out, limits, files_per_trigger=2)
        decided = ST.read_decisions(spark, out).collect()
        assert len(decided) == len(expected)
        assert {r.request_id: r.outcome for r in decided} == expected
        added = ST.read_added(spark, out).collect()
        assert len(added) == sum(1 for v in expected.values() if v == "accepted")
        assert len({r.registration_id for r in added}) == len(added)
        assert min(r.registration_id for r in added) > 500
        # A restart over the same checkpoint finds nothing new and adds nothing.
        _stream(spark, scratch, source, out, limits, files_per_trigger=1)
        assert ST.read_added(spark, out).count() == len(added)


def test_rerun_of_a_micro_batch_is_idempotent(spark, scratch):
    events, members, regs = _fixture(spark)
    rows = _requests(12)
    batch = frame(spark, "signup_requests", rows)
    out = os.path.join(scratch, "rerun")
    for _ in range(2):
        ST.admission_batch(spark, batch, 0, out, events, members, regs, False)
    assert ST.read_decisions(spark, out).count() == 12
    assert ST.read_added(spark, out).count() == \
        sum(1 for r in ST.read_decisions(spark, out).collect() if r.outcome == "accepted")


def test_demand_stream_counts_replays_once(spark, scratch):
    rows = _requests(30)
    source = os.path.join(scratch, "demand-src")
    _write_parts(spark, rows + rows[:7], source, 4)
    out = os.path.join(scratch, "demand")
    stream = (spark.readStream.schema(schemas.SIGNUP_REQUESTS).option("maxFilesPerTrigger", 1)
              .option("recursiveFileLookup", True).parquet(source))
    for q in ST.demand_stream(spark, stream, out, f"{out}/_checkpoint"):
        q.awaitTermination()
    got = {r.event_id: (r.requests, r.people, r.first_ts, r.last_ts)
           for r in ST.read_demand(spark, out).collect()}
    expected = {}
    for rid, ts, eid, _, email, *_ in rows:
        n, people, lo, hi = expected.get(eid, (0, set(), ts, ts))
        people.add(email)
        expected[eid] = (n + 1, people, min(lo, ts), max(hi, ts))
    assert got == {k: (n, len(p), lo, hi) for k, (n, p, lo, hi) in expected.items()}


def test_jobs_take_many_batches_and_resume(spark, scratch):
    """The jobs over stored tables, with requests that arrive in several files."""
    events, members, regs = _fixture(spark)
    rows = _requests(40)

    def deliver(root, part):
        (spark.createDataFrame(part, schemas.SIGNUP_REQUESTS).coalesce(1)
         .write.mode("append").parquet(f"{root}/signup_requests.parquet"))

    for job, limits in ((streams.signup_stream, False), (streams.signup_stream_with_limits, True)):
        root = f"{scratch}/{job.__name__}"
        for name, df in (("club_events", events), ("members", members), ("registrations", regs)):
            df.write.parquet(f"{root}/{name}.parquet")
        out = f"{root}/out"
        for part in (rows[:10], rows[10:20], rows[20:30]):
            deliver(root, part)
        assert job(spark, root, out, max_files_per_trigger=1).count() == 30
        deliver(root, rows[30:] + rows[:5])
        found = job(spark, root, out, max_files_per_trigger=1).collect()
        batch = RG.admit_registrations(frame(spark, "signup_requests", rows), events, members, regs,
                                       enforce_limits=limits)
        assert {(r.request_id, r.outcome) for r in found} == \
            {(r.request_id, r.outcome) for r in batch.decisions.collect()}
        assert len(found) == 40
