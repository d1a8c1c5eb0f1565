"""Scans of the stored tables and of the member file."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from meetinghouse import schemas


def table_path(root: str, name: str) -> str:
    return f"{root.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, root: str, name: str,
               cols: list[str] | None = None) -> DataFrame:
    """Scan ``<root>/<name>.parquet`` with its declared schema.

    Naming the columns lets the Parquet reader skip the others; filters applied
    later are pushed into the scan by the optimizer.
    """
    df = spark.read.schema(schemas.TABLES[name]).parquet(table_path(root, name))
    return df.select(*cols) if cols else df


# Cells are read as they stand: quotes double inside quoted cells, backslashes mean
# nothing, and only an empty cell without quotes is NULL.  The two code points given
# are no characters, so no text holds them.
CSV_CELLS = {"header": True, "multiLine": True, "quote": '"', "escape": '"', "nullValue": "\ufdd0",
             "charToEscapeQuoteEscaping": "\uffff"}


def line_end(spark: SparkSession, path: str) -> str:
    """How the lines of a CSV file end, by its header."""
    first = spark.read.text(path, lineSep="\n").first()
    return "\r\n" if first and first[0].endswith("\r") else "\n"


def read_member_csv(spark: SparkSession, path: str) -> DataFrame:
    """Read a member file (header row, five columns), or a folder of them, as text.

    Every value comes back exactly: leading zeros, outer spaces, quotes, backslashes,
    commas and line breaks.  ``user_id`` becomes a number for ordering, and
    ``malformed`` holds the text of a line whose cells don't fit the columns (else NULL).
    """
    schema = schemas.from_ddl(schemas.MEMBER_CSV_DDL + ", malformed string")
    raw = spark.read.csv(path, schema=schema, lineSep=line_end(spark, path), enforceSchema=True,
                         columnNameOfCorruptRecord="malformed", **CSV_CELLS)
    return raw.withColumn("user_id", F.col("user_id").try_cast("bigint"))


def profile_table(name: str, df: DataFrame) -> DataFrame:
    """Row count and, per column, its Spark SQL type and non-NULL count, in one pass."""
    fields = df.schema.fields
    counts = df.agg(F.count(F.lit(1)).alias("__rows"),
                    *[F.count(F.col(f.name)).alias(f"__nn{i}") for i, f in enumerate(fields)])
    stack = ", ".join(
        f"'{f.name}', '{f.dataType.simpleString()}', __nn{i}" for i, f in enumerate(fields))
    return counts.selectExpr(
        f"'{name}' AS table_name", "__rows AS table_rows",
        f"stack({len(fields)}, {stack}) AS (column_name, data_type, non_null)",
    ).select("table_name", "column_name", "data_type", "table_rows", "non_null")


# Columns older event layouts carried and the current one does not.
RETIRED_EVENT_COLUMNS = ("publish_date_to", "event_datetime")


def read_event_archive(spark: SparkSession, folder: str) -> DataFrame:
    """All event files of ``folder`` as one current table, whatever layout each has.

    Spark merges the columns found in the footers of all files, so no column is
    lost because another file lacks it; a row's missing columns are NULL.
    """
    return conform_events(spark.read.option("mergeSchema", True).parquet(folder))


def conform_events(raw: DataFrame) -> DataFrame:
    """Bring an event table written under older layouts to the current schema.

    Accepts ``id`` where ``event_id`` is missing, drops retired columns, adds missing
    columns as typed NULLs and casts the rest to the stored types.
    """
    df = raw
    if "id" in df.columns:
        known = ["event_id"] if "event_id" in df.columns else []
        df = df.withColumn("event_id", F.coalesce(*known, "id"))
    present = set(df.columns)
    out = []
    for field in schemas.CLUB_EVENTS.fields:
        if field.name in present:
            out.append(F.col(field.name).cast(field.dataType).alias(field.name))
        else:
            out.append(F.lit(None).cast(field.dataType).alias(field.name))
    return df.select(*out)


def conform_event_tables(*raw: DataFrame) -> DataFrame:
    """Several event tables, each in any older layout, as one current table."""
    out = conform_events(raw[0])
    for more in raw[1:]:
        out = out.unionByName(conform_events(more))
    return out
