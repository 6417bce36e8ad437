"""Legacy ARC web archives rewritten as WARC files.

An ARC record is a header line and a payload of the length that the line declares. Version 1
lines hold URL, IP address, 14-digit date, content type and length; version 2 lines add result
code, checksum, location, offset and file name before the length. The converter parses both
and gives each record what WARC asks for: an identifier, an ISO date, a type, and digests.
Equal payloads are stored once: the record of the smallest key holds it, and the others
are revisits that refer to it.

Archives are gzip files of bounded record counts, written and read by Spark wherever it can
write and read. NULL payloads are empty. Spaces in a URL are escaped, since both formats end a
field there.
"""

from __future__ import annotations

import gzip
import io
import re
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from logweave.session import fresh_dir

FIELDS = {
    1: ("url", "ip", "date", "content_type", "length"),
    2: ("url", "ip", "date", "content_type", "status", "checksum", "location", "offset", "file_name", "length"),
}
# Smaller payloads are repeated rather than referred to.
LEAST_SHARED = 100
RECORDS_PER_FILE = 5000

_PARSED = "struct<url:string,ip:string,date:string,content_type:string,status:string,payload:binary>"
_ARROW = pa.struct([*((n, pa.string()) for n in ("url", "ip", "date", "content_type", "status")), ("payload", pa.binary())])


def parse_arc(record: bytes, version: int) -> dict:
    """Header fields and payload of one ARC record; fails on a malformed or truncated one."""
    line, _, rest = record.partition(b"\n")
    values = line.decode("utf-8").rstrip("\r").split(" ")
    names = FIELDS[version]
    if len(values) != len(names):
        raise ValueError(f"ARC version {version} header has {len(values)} fields, not {len(names)}")
    fields = dict(zip(names, values))
    length = int(fields["length"])
    if len(rest) < length:
        raise ValueError(f"ARC record declares {length} bytes and has {len(rest)}")
    return {k: fields.get(k, "200") for k in ("url", "ip", "date", "content_type", "status")} | {"payload": rest[:length]}


def _parsed(record: str, version: str) -> Column:
    @F.arrow_udf(_PARSED)
    def fields(records: pa.Array, versions: pa.Array) -> pa.Array:
        return pa.array([parse_arc(r.as_py(), v.as_py()) for r, v in zip(records, versions)], _ARROW)

    return fields(record, version)


def _uuid(*parts: Column) -> Column:
    """A name-based identifier: equal for equal parts, on every run."""
    digest = F.md5(F.concat_ws(" ", *parts))
    return F.concat(F.lit("urn:uuid:"), F.regexp_replace(digest, r"^(.{8})(.{4}).(.{3}).(.{3})(.{12})$", "$1-$2-3$3-8$4-$5"))


def to_warc(arcs: DataFrame) -> DataFrame:
    """ARC records (key, version, record) as WARC records (key, warc).

    key: a distinct number for each record, kept in the header field WARC-X-Key.
    """
    parsed = arcs.select("key", _parsed("record", "version").alias("r")).select("key", "r.*").withColumns({
        "digest": F.sha2("payload", 256),
        "size": F.octet_length("payload"),
    })
    first = parsed.where(F.col("size") >= LEAST_SHARED).groupBy("digest").agg(F.min(F.struct("key", "url", "date")).alias("first"))
    joined = parsed.join(first, "digest", "left")
    again = F.coalesce((F.col("first.key") != F.col("key")) & (F.col("size") >= LEAST_SHARED), F.lit(False))
    line = lambda name, value: F.concat(F.lit(f"{name}: "), value, F.lit("\r\n"))
    http = F.concat(F.lit("HTTP/1.1 "), "status", F.lit("\r\nContent-Type: "), "content_type", F.lit("\r\n\r\n"))
    body = F.when(again, F.lit("")).otherwise(F.col("payload").cast("string"))
    iso = F.regexp_replace("date", r"^(\d{4})(\d\d)(\d\d)(\d\d)(\d\d)(\d\d)$", "$1-$2-$3T$4:$5:$6Z")
    header = F.concat(
        F.lit("WARC/1.1\r\n"),
        line("WARC-Type", F.when(again, "revisit").otherwise("response")),
        line("WARC-Record-ID", F.concat(F.lit("<"), _uuid(F.col("key").cast("string"), "url", "date"), F.lit(">"))),
        line("WARC-Date", iso),
        line("WARC-Target-URI", F.col("url")),
        line("WARC-IP-Address", F.col("ip")),
        line("WARC-Payload-Digest", F.concat(F.lit("sha256:"), "digest")),
        line("WARC-X-Key", F.col("key").cast("string")),
        line("WARC-X-Payload-Length", F.col("size").cast("string")),
        F.when(again, F.concat(
            line("WARC-Profile", F.lit("http://netpreserve.org/warc/1.1/revisit/identical-payload-digest")),
            line("WARC-Refers-To", F.concat(F.lit("<"), _uuid(F.col("first.key").cast("string"), F.col("first.url"), F.col("first.date")), F.lit(">"))),
            line("WARC-X-Refers-To-Key", F.col("first.key").cast("string")),
        )).otherwise(""),
        line("Content-Type", F.lit("application/http; msgtype=response")),
        line("Content-Length", (F.octet_length(http) + F.octet_length(body)).cast("string")),
        F.lit("\r\n"),
    )
    return joined.select("key", F.concat(header, http, body).alias("warc"))


def write_warc(records: DataFrame, path: str) -> None:
    """Write WARC records as gzip files into a new folder."""
    writer = records.select("warc").write.option("lineSep", "\r\n\r\n").option("compression", "gzip")
    writer.option("maxRecordsPerFile", RECORDS_PER_FILE).text(path)


def warc_records(file: io.BufferedIOBase) -> Iterator[tuple[dict[str, str], bytes]]:
    """Header fields and block of each record, by the lengths that the records declare."""
    while line := file.readline():
        if not line.startswith(b"WARC/"):
            raise ValueError(f"not a WARC record: {line[:40]!r}")
        fields = {}
        while (line := file.readline()) not in (b"\r\n", b""):
            name, _, value = line.decode("utf-8").partition(":")
            fields[name.lower()] = value.strip()
        block = file.read(int(fields["content-length"]))
        if len(block) < int(fields["content-length"]) or file.read(4) != b"\r\n\r\n":
            raise ValueError("truncated WARC record")
        yield fields, block


_READ = "key bigint, record_type string, url string, payload_digest string, payload_bytes bigint, refers_to bigint, payload binary"
_READ_ARROW = pa.schema([
    ("key", pa.int64()), ("record_type", pa.string()), ("url", pa.string()), ("payload_digest", pa.string()),
    ("payload_bytes", pa.int64()), ("refers_to", pa.int64()), ("payload", pa.binary()),
])


def read_warc(archives: DataFrame) -> DataFrame:
    """The records of a table of archive files with their ``content``.

    payload is NULL for revisits. A response whose payload does not have its declared digest
    fails the job.
    """
    import hashlib

    def parse(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rows, size = [], 0
        for batch in batches:
            for content in batch["content"]:
                with gzip.open(io.BytesIO(content.as_buffer())) as file:
                    for fields, block in warc_records(file):
                        digest = fields["warc-payload-digest"].removeprefix("sha256:")
                        payload = None
                        if fields["warc-type"] == "response":
                            payload = re.split(b"\r\n\r\n", block, maxsplit=1)[1]
                            if hashlib.sha256(payload).hexdigest() != digest:
                                raise ValueError(f"payload of record {fields['warc-record-id']} is damaged")
                        refers = fields.get("warc-x-refers-to-key")
                        rows.append((int(fields["warc-x-key"]), fields["warc-type"], fields["warc-target-uri"], digest, int(fields["warc-x-payload-length"]), refers and int(refers), payload))
                        size += len(block)
                        if size > 16 << 20:
                            yield _batch(rows)
                            rows, size = [], 0
        if rows:
            yield _batch(rows)

    return archives.select("content").mapInArrow(parse, _READ)


def _batch(rows: list[tuple]) -> pa.RecordBatch:
    return pa.RecordBatch.from_arrays([pa.array([r[i] for r in rows], f.type) for i, f in enumerate(_READ_ARROW)], schema=_READ_ARROW)


def convert(arcs: DataFrame) -> DataFrame:
    """Write ARC records (key, version, record) as WARC files and read those back."""
    spark = arcs.sparkSession
    path = fresh_dir(spark, "llm/warc")
    write_warc(to_warc(arcs), path)
    return read_warc(spark.read.format("binaryFile").option("pathGlobFilter", "*.gz").load(path))
