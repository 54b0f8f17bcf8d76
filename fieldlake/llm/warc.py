"""Legacy crawl archives (ARC) converted to WARC, and WARC archives read back.

An ARC file is a sequence of records, each a header line followed by as many
bytes as the line declares.  The file's first record, ``filedesc://``, gives the
version that decides which fields a header line has.  The converter keeps block
and address and synthesises what ARC lacks: record id, ISO timestamp, record
type, block and payload lengths and SHA-1 digests.
"""

from __future__ import annotations

import base64
import gzip
import hashlib
import io
import uuid
from collections.abc import Iterator
from typing import NamedTuple

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fieldlake.llm import common
from fieldlake.session import work_dir

#: Fields of a record's header line, by the archive's version.
ARC_FIELDS = {
    1: ("url", "ip", "date", "type", "length"),
    2: ("url", "ip", "date", "type", "status", "checksum", "location", "offset", "filename", "length"),
}
CRLF = b"\r\n"


class ArcRecord(NamedTuple):
    url: str
    ip: str
    date: str
    type: str
    block: bytes


def arc_header(version: int, name: str = "pages.arc") -> bytes:
    """The version record that opens an ARC file."""
    body = f"{version} 0 fieldlake\n{' '.join(ARC_FIELDS[version])}\n".encode()
    rest = "" if version == 1 else f"200 - - 0 {name} "
    return f"filedesc://{name} 0.0.0.0 19700101000000 text/plain {rest}{len(body)}\n".encode() + body + b"\n"


def arc_record(url: str | None, block: bytes, version: int, date: str = "19700101000000") -> bytes:
    """One record; white space in the address is escaped, a missing one becomes `-`."""
    url = "%20".join((url or "").split()) or "-"
    rest = "" if version == 1 else "200 - - 0 pages.arc "
    return f"{url} 0.0.0.0 {date} text/html {rest}{len(block)}\n".encode() + block + b"\n"


def read_arc(source) -> Iterator[ArcRecord]:
    """Parse an ARC stream.  Raises ValueError on a bad header line or a short record."""
    fields = None
    while line := source.readline():
        if not line.strip():
            continue
        parts = line.decode("utf-8", "replace").rstrip("\r\n").split(" ")
        if fields is None:
            if not parts[0].startswith("filedesc://"):
                raise ValueError("an ARC file starts with a filedesc record")
            body = source.read(int(parts[-1]))
            fields = ARC_FIELDS[int(body.split(b" ", 1)[0])]
            continue
        if len(parts) != len(fields):
            raise ValueError(f"header line has {len(parts)} fields instead of {len(fields)}")
        head = dict(zip(fields, parts, strict=True))
        block = source.read(int(head["length"]))
        if len(block) != int(head["length"]):
            raise ValueError("record is shorter than its declared length")
        yield ArcRecord(head["url"], head["ip"], head["date"], head["type"], block)


def digest(payload: bytes) -> str:
    return base64.b32encode(hashlib.sha1(payload).digest()).decode()


def to_warc(record: ArcRecord, record_id: str | None = None, refers_to: str | None = None) -> bytes:
    """The WARC record of an ARC record.

    A block that starts with an HTTP status line becomes a ``response``, any other
    a ``resource``.  With `refers_to`, an HTTP record becomes a ``revisit`` that
    keeps the HTTP header alone.  Without `record_id` one is derived from the
    record's content, so conversions of one archive agree.
    """
    http = record.block.startswith(b"HTTP/")
    head, gap, payload = record.block.partition(CRLF * 2) if http else (b"", b"", record.block)
    found = digest(payload)
    record_id = record_id or uuid.uuid5(uuid.NAMESPACE_URL, f"{record.url} {record.date} {found}").urn
    d = record.date.ljust(14, "0")
    kind = ("revisit" if refers_to else "response") if http else "resource"
    block = head + gap if kind == "revisit" else record.block
    lines = [
        "WARC/1.1", f"WARC-Type: {kind}", f"WARC-Record-ID: <{record_id}>",
        f"WARC-Date: {d[:4]}-{d[4:6]}-{d[6:8]}T{d[8:10]}:{d[10:12]}:{d[12:14]}Z",
        f"WARC-Target-URI: {record.url}", f"WARC-IP-Address: {record.ip}",
        f"WARC-Payload-Digest: sha1:{found}", f"WARC-Block-Digest: sha1:{digest(block)}",
        f"Content-Type: {'application/http; msgtype=response' if http else record.type}",
    ]
    if kind == "revisit":
        lines += [f"WARC-Refers-To: <{refers_to}>",
                  "WARC-Profile: http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"]
    lines.append(f"Content-Length: {len(block)}")
    return "\r\n".join(lines).encode() + CRLF * 2 + block + CRLF * 2


def read_warc(source) -> Iterator[tuple[dict[str, str], bytes]]:
    """Headers (lower-case names) and block of each record of an uncompressed stream."""
    while line := source.readline():
        if not line.startswith(b"WARC/"):
            continue
        head = {}
        while (line := source.readline()).strip():
            name, _, value = line.decode().partition(":")
            head[name.lower()] = value.strip()
        yield head, source.read(int(head["content-length"]))


def _page_urn(page_id: int | None) -> str:
    return f"urn:page:{'' if page_id is None else page_id}"


def write_pages(pages: DataFrame, folder: str, min_revisit_bytes: int = 0, arc_version: int = 2) -> list[str]:
    """Write one WARC record per page and return the archives' paths, one per task.

    Of pages with equal payloads of at least `min_revisit_bytes`, the one with the
    largest id holds the payload and the others revisit it; repeated ids with equal
    payloads are written as responses each.  A null page is an empty payload, a null
    id the smallest.  Only (digest, id) pairs are grouped; a payload shared by very
    many pages is split over tasks by the join.
    """
    rows = pages.select(F.col("page_id").cast("long").alias("page_id"), F.col("url").cast("string").alias("url"),
                        F.coalesce(F.col("html"), F.lit("")).alias("html")).withColumn("payload", F.sha1("html"))
    holders = (rows.groupBy("payload").agg(F.max("page_id").alias("holder"), F.count("*").alias("n"))
               .where("n > 1").select("payload", "holder"))
    rows = rows.join(holders, "payload", "left").select("page_id", "url", "html", "holder")

    def write(batches):
        path, out = f"{folder}/{common.attempt_name()}.warc.gz", None
        for batch in batches:
            columns = [c.to_pylist() for c in batch.columns]
            for page_id, url, html, holder in zip(*columns, strict=True):
                out = out or common.create(path)
                payload = html.encode()
                http = f"HTTP/1.1 200 OK\r\nContent-Type: text/html\r\nContent-Length: {len(payload)}\r\n\r\n"
                arc = arc_header(arc_version) + arc_record(url, http.encode() + payload, arc_version)
                again = holder is not None and holder != page_id and len(payload) >= min_revisit_bytes
                for record in read_arc(io.BytesIO(arc)):
                    out.write(gzip.compress(
                        to_warc(record, _page_urn(page_id), _page_urn(holder) if again else None), 1))
        if out:
            out.close()
            yield pa.RecordBatch.from_pydict({"path": [path]})

    return sorted(r.path for r in rows.mapInArrow(write, "path string").collect())


def read_pages(spark: SparkSession, paths: list[str]) -> DataFrame:
    """Read archives of `write_pages`: ids, payload length and digest, type and reference."""
    schema = "page_id long, payload_bytes long, payload_digest string, record_type string, refers_to long, url string"

    def number(urn: str | None) -> int | None:
        tail = (urn or "").strip("<>").rpartition(":")[2]
        return int(tail) if tail else None

    def read(i):
        rows = []
        with common.read_stream(paths[i]) as raw, gzip.open(raw) as source:
            for head, block in read_warc(source):
                http, _, payload = block.partition(CRLF * 2)
                size, found = len(payload), head["warc-payload-digest"].removeprefix("sha1:")
                if head["warc-type"] == "revisit":
                    size = int(http.rpartition(b"Content-Length: ")[2])
                elif digest(payload) != found:
                    raise ValueError(f"damaged record {head['warc-record-id']} in {paths[i]}")
                rows.append((number(head["warc-record-id"]), size, found, head["warc-type"],
                             number(head.get("warc-refers-to")), head["warc-target-uri"]))
        for at in range(0, len(rows), 10_000):
            part = zip(*rows[at:at + 10_000], strict=True)
            kinds = (pa.int64(), pa.int64(), pa.string(), pa.string(), pa.int64(), pa.string())
            yield pa.RecordBatch.from_arrays([pa.array(c, k) for c, k in zip(part, kinds, strict=True)],
                                             names=[x.split()[0] for x in schema.split(", ")])

    return common.for_each_file(spark, len(paths), read, schema)


def archived_pages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Archive every page as WARC and return what the archives hold of each."""
    paths = write_pages(common.table(spark, tables_dir, "pages"), work_dir(spark, "warc"))
    return read_pages(spark, paths)
