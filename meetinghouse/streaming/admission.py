"""Sign-up admission and demand tallies as Structured Streaming jobs.

Admission runs the batch rules (``operators.registrations``) on every
micro-batch, against the state left by the earlier ones:

* the registrations table is the stored table plus every registration that an
  earlier micro-batch accepted;
* a request id seen before is dropped by the stream itself
  (``dropDuplicates`` keeps the seen ids in the state store, restored from the
  checkpoint), so a replayed delivery changes nothing and no micro-batch has
  to re-read earlier decisions.

Each micro-batch writes its decisions and accepted registrations into a new
folder ``batch_id=<id>/attempt=<unique>``, never over an existing one, and
reads state only from lower batch ids.  Readers take, per batch id, one
attempt that finished (it has a ``_SUCCESS`` marker).  Attempts of one batch
see the same earlier state, so they hold the same rows: a re-run micro-batch,
or a restart from the checkpoint, counts once.  There is no
watermark: a booking blocks repeats forever and late rows are judged on
arrival, as the form does.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from meetinghouse import schemas
from meetinghouse.operators import registrations as RG
from meetinghouse.session import folder_exists


def stream_table(spark: SparkSession, root: str, name: str, schema=None,
                 max_files_per_trigger: int | None = None) -> DataFrame:
    """Read ``<root>/<name>.parquet`` (a folder of files, or one file) as a
    stream with an explicit schema."""
    schema = schema or schemas.TABLES[name]
    reader = spark.readStream.schema(schema)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    path = f"{root.rstrip('/')}/{name}.parquet"
    if folder_exists(spark, path):
        return reader.parquet(path)
    return reader.option("pathGlobFilter", f"{name}.parquet").parquet(root)


def _finished_attempts(spark: SparkSession, folder: str) -> dict[int, str]:
    """Per batch id, the first finished attempt folder under ``folder``."""
    jvm = spark.sparkContext._jvm
    pattern = jvm.org.apache.hadoop.fs.Path(f"{folder}/batch_id=*/attempt=*/_SUCCESS")
    fs = pattern.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    found = fs.globStatus(pattern) or []
    chosen: dict[int, str] = {}
    for status in found:
        attempt_dir = status.getPath().getParent()
        batch = int(attempt_dir.getParent().getName().split("=", 1)[1])
        path = attempt_dir.toString()
        if batch not in chosen or path < chosen[batch]:
            chosen[batch] = path
    return chosen


def read_batches(spark: SparkSession, folder: str, ddl: str,
                 before: int | None = None) -> DataFrame | None:
    """The rows of one finished attempt per batch id (ids below ``before``),
    or None when there are none."""
    chosen = {b: p for b, p in _finished_attempts(spark, folder).items()
              if before is None or b < before}
    if not chosen:
        return None
    schema = schemas.from_ddl(ddl)
    return spark.read.schema(schema).parquet(*[chosen[b] for b in sorted(chosen)])


def _attempt_path(folder: str, batch_id: int) -> str:
    return f"{folder}/batch_id={batch_id}/attempt={uuid.uuid4().hex}"


DECISION_SCHEMA = ("request_id bigint, event_id bigint, email string, outcome string,"
                   " registration_id bigint")
REGISTRATION_DDL = ("registration_id bigint, event_id bigint, name string, email string,"
                    " phone string, num_people int, adults int, children int")


def admission_batch(spark: SparkSession, batch: DataFrame, batch_id: int, out: str,
                    events: DataFrame, members: DataFrame, registrations: DataFrame,
                    enforce_limits: bool) -> None:
    """Decide one micro-batch of first-seen requests against the state of the
    earlier ones.  Running it again for the same batch id writes a second,
    identical attempt, of which readers take one."""
    dec_dir, reg_dir = f"{out}/decisions", f"{out}/registrations_added"
    added = read_batches(spark, reg_dir, REGISTRATION_DDL, before=batch_id)
    regs = registrations if added is None else registrations.unionByName(added.select(registrations.columns))
    result = RG.admit_registrations(batch, events, members, regs, enforce_limits=enforce_limits)
    # Registrations first: a decisions attempt is only trusted once both exist.
    result.new_registrations.write.mode("errorifexists").parquet(_attempt_path(reg_dir, batch_id))
    result.decisions.write.mode("errorifexists").parquet(_attempt_path(dec_dir, batch_id))


def admit_stream(spark: SparkSession, requests: DataFrame, events: DataFrame, members: DataFrame,
                 registrations: DataFrame, out: str, checkpoint: str,
                 enforce_limits: bool = False, available_now: bool = True):
    """Start sign-up admission over the ``requests`` stream; returns the query.

    Decisions accumulate under ``<out>/decisions`` and accepted registrations
    under ``<out>/registrations_added``, one folder per micro-batch.
    """
    def run(batch: DataFrame, batch_id: int) -> None:
        admission_batch(spark, batch, batch_id, out, events, members, registrations,
                        enforce_limits)

    writer = (requests.dropDuplicates(["request_id"]).writeStream.foreachBatch(run)
              .option("checkpointLocation", checkpoint))
    writer = writer.trigger(availableNow=True) if available_now else writer
    return writer.start()


def read_decisions(spark: SparkSession, out: str) -> DataFrame:
    """Every decision written so far, one row per request id."""
    df = read_batches(spark, f"{out}/decisions", DECISION_SCHEMA)
    return df if df is not None else spark.createDataFrame([], schemas.from_ddl(DECISION_SCHEMA))


def read_added(spark: SparkSession, out: str) -> DataFrame:
    """Every registration the stream has accepted so far."""
    df = read_batches(spark, f"{out}/registrations_added", REGISTRATION_DDL)
    return df if df is not None else spark.createDataFrame([], schemas.from_ddl(REGISTRATION_DDL))


def demand_stream(spark: SparkSession, requests: DataFrame, out: str, checkpoint: str,
                  available_now: bool = True):
    """Start the running demand tally over the ``requests`` stream.

    Two stateful queries, each deduplicating on its own key before a streaming
    aggregate: requests and first/last ``ts`` per event over distinct request
    ids, and people per event over distinct (event, email) pairs.  Nothing is
    dropped for lateness.  Each micro-batch writes the complete tally (one row
    per event) into a new attempt folder of its batch id; returns both queries.
    """
    tally = (requests.dropDuplicates(["request_id"]).groupBy("event_id")
             .agg(F.count(F.lit(1)).alias("requests"), F.min("ts").alias("first_ts"),
                  F.max("ts").alias("last_ts")))
    people = (requests.select("event_id", "email").dropDuplicates(["event_id", "email"])
              .groupBy("event_id").agg(F.count(F.lit(1)).alias("people")))
    queries = []
    for name, df in (("tally", tally), ("people", people)):
        def sink(batch: DataFrame, batch_id: int, name=name) -> None:
            batch.write.mode("errorifexists").parquet(_attempt_path(f"{out}/{name}", batch_id))
        w = (df.writeStream.outputMode("complete").foreachBatch(sink)
             .option("checkpointLocation", f"{checkpoint}/{name}"))
        w = w.trigger(availableNow=True) if available_now else w
        queries.append(w.start())
    return queries


def _latest(spark: SparkSession, folder: str, ddl: str) -> DataFrame:
    """The complete tally of the last finished micro-batch."""
    chosen = _finished_attempts(spark, folder)
    return spark.read.schema(schemas.from_ddl(ddl)).parquet(chosen[max(chosen)])


def read_demand(spark: SparkSession, out: str) -> DataFrame:
    """The latest complete tally joined with the latest people counts."""
    tally = _latest(spark, f"{out}/tally",
                    "event_id bigint, requests bigint, first_ts timestamp_ntz, last_ts timestamp_ntz")
    people = _latest(spark, f"{out}/people", "event_id bigint, people bigint")
    return tally.join(people, "event_id", "left").select(
        "event_id", "requests", F.coalesce("people", F.lit(0)).cast("bigint").alias("people"),
        "first_ts", "last_ts")
