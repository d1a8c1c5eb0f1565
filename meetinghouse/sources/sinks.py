"""Writers: table snapshots, JSON lines, per-event roster files, the member
directory CSV, and listings of media folders."""

from __future__ import annotations

import itertools
import os
import sys
import uuid

import pyarrow as pa
from pyspark import cloudpickle
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from meetinghouse.functions.columns import strip_ws
from meetinghouse.session import local_folder, write_text_file
from meetinghouse.sources.tables import table_path

# Ship this module's functions to Python workers by value, so tasks run even
# where the package is not installed on the executors.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

# CSV options that keep text cells exactly as given (Spark's writer trims outer
# spaces by default) and keep empty text distinct from NULL.
CSV_EXACT = {"header": True, "ignoreLeadingWhiteSpace": False, "ignoreTrailingWhiteSpace": False}


def read_csv_exact(spark: SparkSession, path: str, schema, **options) -> DataFrame:
    """Read a CSV written with ``CSV_EXACT``: a quoted empty cell is empty text,
    an unquoted empty cell is NULL.  Cells may hold line breaks."""
    return (spark.read.options(**CSV_EXACT, nullValue="\u0000", multiLine=True, **options)
            .schema(schema).csv(path))


def write_table(df: DataFrame, root: str, name: str, mode: str = "errorifexists") -> str:
    """Persist a table as ``<root>/<name>.parquet``; returns the path.

    Snapshots go to a fresh ``root`` per run, never over a path being read.
    """
    path = table_path(root, name)
    df.write.mode(mode).parquet(path)
    return path


def publish_snapshot(tables: dict[str, DataFrame], root: str,
                     concurrent: int = 1) -> dict[str, str]:
    """Write several tables that change together into one new snapshot folder.

    Readers are handed ``root`` only after every table in it is written; a
    ``_PUBLISHED`` marker records that the snapshot is complete.  With
    ``concurrent`` > 1, independent tables are written as concurrent Spark
    jobs (from that many threads), so small outputs share the cluster.
    """
    if concurrent > 1:
        from concurrent.futures import ThreadPoolExecutor
        with ThreadPoolExecutor(max_workers=concurrent) as pool:
            futures = {name: pool.submit(write_table, df, root, name)
                       for name, df in tables.items()}
            paths = {name: f.result() for name, f in futures.items()}
    else:
        paths = {name: write_table(df, root, name) for name, df in tables.items()}
    spark = next(iter(tables.values())).sparkSession
    listing = "".join(f"{name}\t{path}\n" for name, path in sorted(paths.items()))
    write_text_file(spark, f"{root.rstrip('/')}/_PUBLISHED", listing)
    return paths


def export_json(df: DataFrame, path: str) -> str:
    """JSON lines, one object per row, writing NULL fields as explicit nulls."""
    df.write.mode("errorifexists").option("ignoreNullFields", False).json(path)
    return path


def read_json(spark: SparkSession, path: str, schema) -> DataFrame:
    return spark.read.schema(schema).json(path)


def export_rosters(roster: DataFrame, path: str) -> str:
    """One CSV file with a header per event, in folders named by event id and
    report name.  Rows are hash-partitioned by event so each event's rows are
    written by one task, giving exactly one file per event.

    In a local or mounted folder the tasks write the files directly: there Spark's
    writer may start a process for every new file and folder, and moves the folders
    one after another at the end."""
    spark, folders = roster.sparkSession, ["event_id", "report_name"]
    rows = roster.repartition("event_id").sortWithinPartitions(*folders, "registration_id")
    folder = local_folder(spark, path)
    if folder is None:
        rows.write.mode("errorifexists").options(**CSV_EXACT).partitionBy(*folders).csv(path)
        return path
    os.makedirs(folder)
    cells = [c for c in roster.columns if c not in folders]
    lines = rows.select(*folders, F.to_csv(F.struct(*cells), {k: str(v) for k, v in CSV_EXACT.items()})
                        .cast("binary").alias("line"))
    (lines.mapInArrow(_roster_writer(folder, ",".join(cells).encode()), "files bigint")
     .write.format("noop").mode("overwrite").save())
    write_text_file(spark, f"{path.rstrip('/')}/_SUCCESS", "")
    return path


# Characters that Spark writes as %XX in the names of partition folders.
_ESCAPED = {ord(c): f"%{ord(c):02X}" for c in [*map(chr, range(1, 32)), *"\"#%'*/:=?\\\x7f{[]^"]}


def _roster_writer(folder: str, header: bytes):
    """Writes sorted (event_id, report_name, line) rows to a file per event."""
    escaped = _ESCAPED

    def write_files(batches):
        def finish():
            # A repeated task replaces its files by equal ones.
            out.close()
            os.replace(out.name, os.path.join(os.path.dirname(out.name), "part-00000.csv"))

        current, out, files = None, None, 0
        for batch in batches:
            events, names, lines = (column.to_pylist() for column in batch.columns)
            start = 0
            for key, group in itertools.groupby(zip(events, names)):
                end = start + sum(1 for _ in group)
                if key != current:
                    if out:
                        finish()
                    event, name = key
                    name = name.translate(escaped) if name else "__HIVE_DEFAULT_PARTITION__"
                    target = os.path.join(folder, f"event_id={event}", f"report_name={name}")
                    os.makedirs(target, exist_ok=True)
                    out = open(os.path.join(target, f".{uuid.uuid4().hex}"), "xb")
                    out.write(header + b"\n")
                    current, files = key, files + 1
                out.writelines(line + b"\n" for line in lines[start:end])
                start = end
        if out:
            finish()
        yield pa.RecordBatch.from_pydict({"files": pa.array([files], pa.int64())})

    return write_files


def export_directory(directory: DataFrame, path: str) -> str:
    """The member directory as CSV with a header, every text cell stripped of
    outer Unicode white space."""
    cells = [strip_ws(c).alias(c) if t == "string" else F.col(c)
             for c, t in directory.dtypes]
    directory.select(*cells).write.mode("errorifexists").options(**CSV_EXACT).csv(path)
    return path


def scan_media(spark: SparkSession, root: str) -> DataFrame:
    """Every file under ``root`` as (path, relative, length, modified), without
    reading file contents: only metadata columns of ``binaryFile`` are selected."""
    base = root.rstrip("/")
    files = (spark.read.format("binaryFile").option("recursiveFileLookup", True).load(base)
             .select("path", "length", "modificationTime"))
    return files.select(
        "path",
        F.regexp_replace(F.col("path"), r"^.*?" + _escape(base.lstrip("/")) + "/", "")
        .alias("relative"),
        F.col("length"),
        F.col("modificationTime").alias("modified"),
    )


def _escape(text: str) -> str:
    import re
    return re.escape(text)
