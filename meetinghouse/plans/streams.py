"""Streaming jobs over the sign-up request feed: admission with and without
limits, and the running demand tally.  Each runs the stream to the end of the
available input (``availableNow``), keeping progress in a checkpoint so that a
stopped job resumes where it left off, and returns the written results."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from meetinghouse.plans.common import table
from meetinghouse.session import run_folder
from meetinghouse.streaming import admission as ST


def run_admission_stream(spark: SparkSession, root: str, enforce_limits: bool,
                         out: str | None = None,
                         max_files_per_trigger: int | None = None) -> str:
    """Run admission over ``<root>/signup_requests.parquet`` until the input
    is consumed; returns the output folder (its ``_checkpoint`` lets a later
    run resume)."""
    out = out or run_folder(spark, "signup-stream")
    requests = ST.stream_table(spark, root, "signup_requests",
                               max_files_per_trigger=max_files_per_trigger)
    query = ST.admit_stream(
        spark, requests,
        table(spark, root, "club_events", "event_id", "guest_limit", "cutoff_date"),
        table(spark, root, "members", "user_id", "name", "email", "phone"),
        table(spark, root, "registrations", "registration_id", "event_id", "email"),
        out, f"{out}/_checkpoint", enforce_limits=enforce_limits)
    query.awaitTermination()
    return out


def signup_stream(spark: SparkSession, root: str, out: str | None = None,
                  max_files_per_trigger: int | None = None) -> DataFrame:
    """Sign-up admission (no capacity or cutoff check) run as a stream.

    With the ``out`` folder of an earlier run it goes on where that one stopped."""
    out = run_admission_stream(spark, root, False, out, max_files_per_trigger)
    return ST.read_decisions(spark, out).select("request_id", "event_id", "email", "outcome")


def signup_stream_with_limits(spark: SparkSession, root: str, out: str | None = None,
                              max_files_per_trigger: int | None = None) -> DataFrame:
    """Capacity- and cutoff-checked sign-up admission run as a stream.

    With the ``out`` folder of an earlier run it goes on where that one stopped."""
    out = run_admission_stream(spark, root, True, out, max_files_per_trigger)
    return ST.read_decisions(spark, out).select("request_id", "event_id", "email", "outcome")


def signup_demand_stream(spark: SparkSession, root: str, out: str | None = None) -> DataFrame:
    """The running per-event demand tally over the request feed."""
    out = out or run_folder(spark, "signup-demand")
    requests = ST.stream_table(spark, root, "signup_requests")
    for query in ST.demand_stream(spark, requests, out, f"{out}/_checkpoint"):
        query.awaitTermination()
    return ST.read_demand(spark, out)


SIGNUP_DEMAND_STREAM_SQL = """
SELECT event_id, count(DISTINCT request_id) AS requests, count(DISTINCT email) AS people,
       min(ts) AS first_ts, max(ts) AS last_ts
FROM signup_requests GROUP BY event_id
"""
