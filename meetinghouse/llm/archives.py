"""Convert legacy ARC web archives to WARC files, and read WARC files.

An ARC file is a chain of records: a header line, then as many bytes as the line
declares.  The first record names the file and the version, which fixes the
fields of all other header lines.  Everything that WARC asks for beyond those
fields (record ids, ISO dates, types, digests) is derived from the content.
"""

from __future__ import annotations

import base64
import hashlib
import re
import zlib
from collections.abc import Callable, Iterator

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

# Header fields by version; the length comes last in both.
ARC_FIELDS = {
    b"1": ("url", "ip", "date", "mime", "length"),
    b"2": ("url", "ip", "date", "mime", "status", "checksum", "location", "offset", "filename",
           "length"),
}

ARC_SCHEMA = ("url string, ip string, date string, mime string, http binary, payload binary, "
              "digest string")
WARC_SCHEMA = ("record_id string, type string, date string, url string, digest string, "
               "payload_bytes bigint, refers_to string, http binary, payload binary")

REVISIT_PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"


def split_http(content: bytes) -> tuple[bytes, bytes]:
    """The header block of an HTTP response, with its blank line, and its payload."""
    if not content.startswith(b"HTTP/"):
        return b"", content
    found = re.search(rb"\r?\n\r?\n", content)
    cut = found.end() if found else len(content)
    return content[:cut], content[cut:]


def arc_records(data: bytes) -> Iterator[dict]:
    """The captures in the bytes of one ARC file, without the file's own record.

    An HTTP response is split into its header block and its payload; of other
    protocols all content is payload.  A cut-off last record gives what there is,
    and lines that declare no length are skipped.
    """
    at, fields = 0, ARC_FIELDS[b"1"]
    while at < len(data):
        end = data.find(b"\n", at)
        line = data[at:end if end >= 0 else len(data)].strip()
        at = end + 1 if end >= 0 else len(data)
        if not line:
            continue
        own = line.startswith(b"filedesc://")
        if own:
            fields = ARC_FIELDS.get(data[at:at + 1], fields)
        # URLs of old crawls may hold spaces; the other fields don't.
        parts = line.rsplit(b" ", (4 if own and len(line.split()) == 5 else len(fields) - 1))
        if not parts[-1].isdigit():
            continue
        length = int(parts[-1])
        content = data[at:at + length]
        at += length
        if own:
            continue
        record = dict(zip(fields, (p.decode("utf-8", "replace") for p in parts)))
        http, payload = split_http(content)
        yield {**{k: record[k] for k in ("url", "ip", "date", "mime")}, "http": http,
               "payload": payload, "digest": base64.b32encode(hashlib.sha1(payload).digest()).decode()}


def parsed(files: DataFrame, records: Callable[[bytes], Iterator[dict]], schema: str) -> DataFrame:
    """The records in files whose bytes stand in ``content``, gzipped or not."""
    names = {"string": pa.string(), "binary": pa.binary(), "bigint": pa.int64()}
    fields = pa.schema([(n, names[t]) for n, t in (f.split() for f in schema.split(", "))])

    def parse(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for content in batch.column("content"):
                held, size = [], 0
                for record in records(unzipped(content.as_py() or b"")):
                    held.append(record)
                    size += len(record["payload"])
                    if size > 4 << 20:
                        yield pa.RecordBatch.from_pylist(held, fields)
                        held, size = [], 0
                yield pa.RecordBatch.from_pylist(held, fields)

    return files.select("content").mapInArrow(parse, schema)


def unzipped(data: bytes) -> bytes:
    """The content of all gzip members in the data, or the data if it has none."""
    parts = []
    while data.startswith(b"\x1f\x8b"):
        member = zlib.decompressobj(31)
        parts.append(member.decompress(data))
        data = member.unused_data
    return b"".join(parts) or data


def read_arc(files: DataFrame) -> DataFrame:
    """All captures in ARC files given as rows with their bytes in ``content``:
    ``url``, ``ip``, ``date`` (14 digits), ``mime``, ``http``, ``payload`` and the
    payload's ``digest``, SHA-1 in upper-case base32."""
    return parsed(files, arc_records, ARC_SCHEMA)


def record_id(*parts: Column) -> Column:
    """A UUID derived from the given columns."""
    return F.regexp_replace(F.md5(F.concat_ws(" ", *parts)), "^(.{8})(.{4}).(.{3}).(.{3})(.{12})$",
                            "urn:uuid:$1-$2-3$3-8$4-$5")


def to_warc(records: DataFrame, order: str, least_bytes: int = 0) -> DataFrame:
    """WARC records, one ``record`` (binary) for each row of ``read_arc``.

    ``order`` names a further column, unique and never NULL.  Of records with
    equal payloads of at least ``least_bytes``, the first in that order holds the
    payload and the others refer to it; shorter payloads are always kept.
    """
    records = (records.withColumn("size", F.octet_length("payload"))
               .withColumn("id", record_id(F.col(order), F.col("date"), F.col("url"), F.col("digest"))))
    firsts = (records.filter(F.col("size") >= least_bytes).groupBy("digest")
              .agg(F.min_by("id", order).alias("first_id"), F.count(F.lit(1)).alias("n"))
              .filter("n > 1").drop("n"))
    joined = (records.join(firsts, "digest", "left")
              .withColumn("again", (F.col("size") >= least_bytes) & F.coalesce(F.col("first_id") != F.col("id"),
                                                                               F.lit(False)))
              .withColumn("block", F.when(F.col("again"), F.col("http")).otherwise(F.concat("http", "payload"))))
    http = F.octet_length("http") > 0
    line = "\r\n"

    def field(name: str, value: Column | str) -> Column:
        return F.concat(F.lit(f"{name}: "), value, F.lit(line))

    moment = F.regexp_replace(F.rpad("date", 14, "0"), r"^(\d{4})(\d\d)(\d\d)(\d\d)(\d\d)(\d\d)$",
                              "$1-$2-$3T$4:$5:$6Z")
    kind = F.when(F.col("again"), "revisit").when(http, "response").otherwise("resource")
    head = F.concat(
        F.lit("WARC/1.1" + line), field("WARC-Type", kind),
        field("WARC-Record-ID", F.concat(F.lit("<"), "id", F.lit(">"))), field("WARC-Date", moment),
        field("WARC-Target-URI", "url"), field("WARC-IP-Address", "ip"),
        field("WARC-Payload-Digest", F.concat(F.lit("sha1:"), "digest")),
        field("Payload-Length", F.col("size").cast("string")),
        F.when(F.col("again"), F.concat(field("WARC-Refers-To", F.concat(F.lit("<"), "first_id", F.lit(">"))),
                                        field("WARC-Profile", F.lit(REVISIT_PROFILE)))).otherwise(""),
        field("Content-Type", F.when(http, "application/http;msgtype=response").otherwise(F.col("mime"))),
        field("Content-Length", F.octet_length("block").cast("string")), F.lit(line))
    return joined.select(F.concat(F.encode(head, "UTF-8"), "block").alias("record"))


def write_warc(records: DataFrame, path: str, records_per_file: int = 1000) -> None:
    """Write the records of ``to_warc`` as gzipped WARC files.  Two line breaks
    end each record.  Files stay small, as a reader takes in one at a time."""
    (records.select(F.col("record").cast("string"))
     .write.option("lineSep", "\r\n\r\n").option("compression", "gzip")
     .option("maxRecordsPerFile", records_per_file).text(path))


def warc_records(data: bytes) -> Iterator[dict]:
    """The records in the bytes of one WARC file."""
    at = 0
    while (at := data.find(b"WARC/", at)) >= 0:
        end = data.index(b"\r\n\r\n", at)
        lines = data[at:end].decode("utf-8", "replace").split("\r\n")[1:]
        fields = {k.lower(): v for k, v in (line.split(": ", 1) for line in lines)}
        at = end + 4 + int(fields["content-length"])
        http, payload = split_http(data[end + 4:at])
        refers = fields.get("warc-refers-to")
        yield {"record_id": fields["warc-record-id"].strip("<>"), "type": fields["warc-type"],
               "date": fields["warc-date"], "url": fields.get("warc-target-uri"),
               "digest": fields.get("warc-payload-digest", "").removeprefix("sha1:") or None,
               "payload_bytes": int(fields.get("payload-length", len(payload))),
               "refers_to": refers and refers.strip("<>"), "http": http, "payload": payload}


def read_warc(spark: SparkSession, path: str) -> DataFrame:
    """The records of WARC files, gzipped or not: ``record_id``, ``type``, ``date``,
    ``url``, ``digest``, ``payload_bytes`` (of the full payload, also for revisits),
    ``refers_to`` (a record id), ``http`` and ``payload``."""
    return parsed(spark.read.format("binaryFile").load(path), warc_records, WARC_SCHEMA)
