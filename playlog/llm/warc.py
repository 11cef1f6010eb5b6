"""Web archives in ZIP packages: write pages as WARC records, and read records where they lie.

A package is a ZIP file that stores its members as they are: archives of WARC records,
each record compressed by itself, and an index with one line per record.  Stored members
keep their bytes in one piece, so the reader needs only the package's directory to turn an
index line into a byte range of the package.  It never unpacks a member: tasks share the
ranges and read each with one request, whatever the size of a package.
"""

from __future__ import annotations

import base64
import gzip
import hashlib
import io
import json
import struct
import uuid
import zipfile
import zlib
from collections.abc import Iterator
from datetime import datetime, timezone
from typing import BinaryIO, NamedTuple

import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from playlog.llm.common import read_table, stored
from playlog.session import scratch_dir
from playlog.sources.files import open_folder

ARCHIVE, INDEX = "archive/pages.warc.gz", "indexes/index.cdxj"
#: Bytes of records after which a writing task begins a new package.
PACKAGE_BYTES = 1 << 30
#: Bytes of neighbouring records that one request reads.
RANGE_BYTES = 8 << 20

#: What the reader tells about each record.
RECORDS = pa.schema([
    ("package", pa.string()), ("record_offset", pa.int64()), ("record_type", pa.string()), ("record_id", pa.string()),
    ("target_uri", pa.string()), ("refers_to", pa.string()), ("payload_digest", pa.string()), ("payload_bytes", pa.int64()),
    ("intact", pa.bool_()), ("payload", pa.binary())])
_SPARK_RECORDS = ("package string, record_offset bigint, record_type string, record_id string, target_uri string, refers_to string, "
                  "payload_digest string, payload_bytes bigint, intact boolean, payload binary")


def payload_digest(payload: bytes) -> str:
    """The SHA-1 of a payload in upper-case base32, as WARC headers carry it."""
    return base64.b32encode(hashlib.sha1(payload).digest()).decode()


# Writing ----------------------------------------------------------------------

def with_references(pages: DataFrame, min_bytes: int = 0) -> DataFrame:
    """``page_id, url, payload`` and ``refers_to``: the greatest ``page_id`` with the same payload, null for that page itself.

    Payloads under ``min_bytes`` are never referred to, and pages without an id refer to
    nothing.  Repeated rows of the page that others refer to are none the less whole.  Only digests are grouped; payloads stay where they are while the referring
    pages are few enough to be sent to every task.
    """
    keyed = pages.select("page_id", "url", "payload", F.sha1("payload").alias("digest"))
    known = stored(keyed.filter((F.octet_length("payload") >= min_bytes) & F.col("page_id").isNotNull()).select("page_id", "digest"), "warc-digests")
    repeated = known.groupBy("digest").agg(F.max("page_id").alias("refers_to"), F.min("page_id").alias("least")).filter("refers_to > least")
    referring = stored(known.join(repeated, "digest").filter("page_id < refers_to").select("page_id", "digest", "refers_to").distinct(), "warc-references")
    return keyed.join(referring, ["page_id", "digest"], "left").drop("digest")


def _record(page_id: int | None, uri: str | None, payload: bytes, refers_to: int | None, date: str) -> bytes:
    """One WARC record.  One that refers to another keeps the HTTP head of its page, without the payload."""
    head = f"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: {len(payload)}\r\n\r\n".encode()
    block = head if refers_to is not None else head + payload
    fields = {"WARC-Type": "response" if refers_to is None else "revisit", "WARC-Record-ID": f"<urn:page:{page_id}>", "WARC-Date": date,
              "WARC-Target-URI": uri and "".join(uri.splitlines()), "WARC-Payload-Digest": f"sha1:{payload_digest(payload)}",
              "WARC-Refers-To": None if refers_to is None else f"<urn:page:{refers_to}>",
              "WARC-Profile": None if refers_to is None else "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest",
              "Content-Type": "application/http; msgtype=response", "Content-Length": len(block)}
    lines = "".join(f"{name}: {value}\r\n" for name, value in fields.items() if value is not None)
    return b"WARC/1.1\r\n" + lines.encode("utf-8", "replace") + b"\r\n" + block + b"\r\n\r\n"


def _write_package(rows: Iterator[tuple], folder: str, date: str, package_bytes: int) -> tuple[str, int]:
    """Write rows to a new package until it is full; its name and its number of records."""
    files, base = open_folder(folder)
    files.create_dir(base, recursive=True)
    name, index, offset = f"{uuid.uuid4().hex}.wacz", [], 0
    with files.open_output_stream(f"{base}/{name}") as out, zipfile.ZipFile(out, "w", zipfile.ZIP_STORED) as package:
        with package.open(ARCHIVE, "w", force_zip64=True) as archive:
            for page_id, uri, payload, refers_to in rows:
                packer = zlib.compressobj(wbits=31)
                data = packer.compress(_record(page_id, uri, payload or b"", refers_to, date)) + packer.flush()
                archive.write(data)
                index.append(json.dumps({"url": uri, "filename": ARCHIVE.rsplit("/", 1)[1], "offset": str(offset), "length": str(len(data))}))
                offset += len(data)
                if offset >= package_bytes:
                    break
        stamp = "".join(c for c in date if c.isdigit())
        package.writestr(INDEX, "".join(f"- {stamp} {entry}\n" for entry in index))
    return name, len(index)


def write_packages(pages: DataFrame, folder: str, at: datetime, package_bytes: int = PACKAGE_BYTES) -> DataFrame:
    """Write every row as one WARC record and return the packages: ``package`` (its path) and ``records``.

    ``pages`` has ``page_id, url, payload, refers_to`` (see :func:`with_references`).  A
    null payload is empty.  A package counts only once it is in the result, which is
    stored: an attempt that is lost or repeated leaves a file that no reader looks at.
    """
    date = at.astimezone(timezone.utc).strftime("%Y-%m-%dT%H:%M:%SZ")

    def write(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rows = (tuple(value.as_py() for value in row) for batch in batches for row in zip(*batch.columns))
        for first in rows:
            name, count = _write_package(_with_first(first, rows), folder, date, package_bytes)
            yield pa.RecordBatch.from_pydict({"package": [f"{folder}/{name}"], "records": [count]})

    columns = pages.select(F.col("page_id").cast("bigint"), "url", "payload", F.col("refers_to").cast("bigint"))
    return stored(columns.mapInArrow(write, "package string, records bigint"), "warc-packages")


def _with_first(first: tuple, rest: Iterator[tuple]) -> Iterator[tuple]:
    yield first
    yield from rest


# Reading ----------------------------------------------------------------------

class Member(NamedTuple):
    """A stored member of a package: where its bytes lie."""

    name: str
    start: int
    size: int


def stored_members(package: BinaryIO, size: int) -> list[Member]:
    """The members of a ZIP file of ``size`` bytes, from its central directory, ZIP64 fields included.

    Compressed members have no byte ranges of their own and are an error.
    """
    tail_at = max(0, size - 65_557)  # the end record and the longest comment behind it
    package.seek(tail_at)
    tail = package.read(size - tail_at)
    end = tail.rfind(b"PK\x05\x06")
    if end < 0:
        raise ValueError("not a ZIP file")
    length, at = struct.unpack_from("<II", tail, end + 12)
    if end >= 20 and tail[end - 20:end - 16] == b"PK\x06\x07":
        package.seek(struct.unpack_from("<Q", tail, end - 12)[0])
        length, at = struct.unpack_from("<QQ", package.read(56), 40)
    package.seek(at)
    directory, members, place = package.read(length), [], 0
    while directory[place:place + 4] == b"PK\x01\x02":
        method, = struct.unpack_from("<H", directory, place + 10)
        packed, unpacked, n_name, n_extra, n_comment = struct.unpack_from("<IIHHH", directory, place + 20)
        header, = struct.unpack_from("<I", directory, place + 42)
        name = directory[place + 46:place + 46 + n_name].decode("utf-8")
        extra = directory[place + 46 + n_name:place + 46 + n_name + n_extra]
        wide = _zip64_values(extra)
        # Each field that does not fit has its value in the extra part, in this order.
        unpacked, packed, header = (next(wide) if value == 0xFFFFFFFF else value for value in (unpacked, packed, header))
        if method and not name.endswith("/") and name.startswith(("archive/", "indexes/")):
            raise ValueError(f"{name} is compressed, so its records cannot be read in place")
        package.seek(header + 26)
        members.append(Member(name, header + 30 + sum(struct.unpack("<HH", package.read(4))), packed))
        place += 46 + n_name + n_extra + n_comment
    return members


def _zip64_values(extra: bytes) -> Iterator[int]:
    place = 0
    while place + 4 <= len(extra):
        kind, length = struct.unpack_from("<HH", extra, place)
        if kind == 1:
            yield from struct.unpack_from(f"<{length // 8}Q", extra, place + 4)
        place += 4 + length


def _index_lines(package: BinaryIO, member: Member) -> Iterator[dict]:
    package.seek(member.start)
    data = io.BytesIO(package.read(member.size))
    for line in gzip.open(data) if member.name.endswith(".gz") else data:
        if b"{" in line:
            yield json.loads(line[line.index(b"{"):])


def _locate(paths: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    """Where each record of a package lies; an archive without an index is one range, to be read to its end."""
    for batch in paths:
        for path in batch["package"]:
            files, place = open_folder(path)
            with files.open_input_file(place) as package:
                members = stored_members(package, package.size())
                archives = {m.name.removeprefix("archive/"): m for m in members if m.name.startswith("archive/") and m.size}
                indexed = set()
                for member in members:
                    if member.name.startswith("indexes/") and member.name.endswith((".cdxj", ".cdx", ".cdxj.gz", ".cdx.gz")):
                        entries = [(archives[e["filename"]], int(e["offset"]), int(e["length"])) for e in _index_lines(package, member)]
                        indexed.update(a.name for a, _, _ in entries)
                        yield pd.DataFrame([(path, a.start + at, length, False) for a, at, length in entries], columns=["package", "at", "length", "whole"])
                rest = [(path, a.start, a.size, True) for a in archives.values() if a.name not in indexed]
                yield pd.DataFrame(rest, columns=["package", "at", "length", "whole"])


def _fields(stream: BinaryIO) -> dict[str, str]:
    """Header lines up to the empty one, by lower-case name."""
    found = {}
    while (line := stream.readline().strip(b"\r\n")):
        name, _, value = line.decode("utf-8", "replace").partition(":")
        found[name.strip().lower()] = value.strip()
    return found


def _read_record(stream: BinaryIO) -> dict | None:
    """The next WARC record of an unpacked stream; None at its end."""
    line = stream.readline()
    while line in (b"\r\n", b"\n"):
        line = stream.readline()
    if not line:
        return None
    if not line.startswith(b"WARC/"):
        raise ValueError("no WARC record here")
    fields = _fields(stream)
    block = io.BytesIO(stream.read(int(fields["content-length"])))
    is_http = fields.get("content-type", "").startswith("application/http") and block.readline()
    http = _fields(block) if is_http else {}
    payload = block.read()
    recorded = fields.get("warc-payload-digest", "").removeprefix("sha1:") or None
    revisit = fields.get("warc-type") == "revisit"
    digest = recorded if revisit else payload_digest(payload)
    n_bytes = int(http["content-length"]) if revisit and "content-length" in http else None if revisit else len(payload)
    return {"record_type": fields.get("warc-type"), "record_id": fields.get("warc-record-id", "").strip("<>"), "target_uri": fields.get("warc-target-uri"),
            "refers_to": fields["warc-refers-to"].strip("<>") if "warc-refers-to" in fields else None, "payload_digest": digest,
            "payload_bytes": n_bytes, "intact": recorded is None or recorded == digest, "payload": None if revisit else payload}


def read_packages(packages: DataFrame, payloads: bool = True) -> DataFrame:
    """Every record of the packages whose paths are in the column ``package``.

    ``payload_digest`` and ``payload_bytes`` describe the full payload, also for a
    ``revisit``, which has none of its own and ``refers_to`` the record with the same one.
    ``intact`` is false where a payload does not match the digest recorded with it.
    Without ``payloads`` that column is null.  Packages of other tools work too if their
    members are stored; an archive that no index covers is read from start to end.
    """
    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for path, spots, whole in zip(*(c.to_pylist() for c in batch.columns)):
                files, place = open_folder(path)
                with files.open_input_file(place) as package:
                    rows, held = [], 0
                    for at, record in _whole_archive(package, spots[0]) if whole else _records_at(package, spots):
                        held += record["payload_bytes"] or 0
                        rows.append(record | {"package": path, "record_offset": at} | ({} if payloads else {"payload": None}))
                        if held >= RANGE_BYTES:
                            yield pa.RecordBatch.from_pylist(rows, schema=RECORDS)
                            rows, held = [], 0
                    yield pa.RecordBatch.from_pylist(rows, schema=RECORDS)

    tasks = int(packages.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    spots = packages.select("package").repartition(tasks, "package").mapInPandas(_locate, "package string, at bigint, length bigint, whole boolean")
    block = F.when(F.col("whole"), -1 - F.col("at")).otherwise(F.floor(F.col("at") / RANGE_BYTES))
    ranges = (spots.withColumn("block", block).repartition(tasks, "package", "block").groupBy("package", "block", "whole")
              .agg(F.sort_array(F.collect_list(F.struct("at", "length"))).alias("spots")))
    return ranges.select("package", "spots", "whole").mapInArrow(read, _SPARK_RECORDS)


def _records_at(package: BinaryIO, spots: list[dict]) -> Iterator[tuple[int, dict]]:
    """Records at places near each other, read with one request."""
    start = spots[0]["at"]
    package.seek(start)
    data = package.read(max(s["at"] + s["length"] for s in spots) - start)
    for spot in spots:
        piece = data[spot["at"] - start:spot["at"] - start + spot["length"]]
        yield spot["at"], _read_record(io.BytesIO(gzip.decompress(piece) if piece[:2] == b"\x1f\x8b" else piece))


class _Slice(io.RawIOBase):
    """One member of an open package as a stream."""

    def __init__(self, package: BinaryIO, start: int, size: int):
        self.package, self.left = package, size
        package.seek(start)

    def readable(self) -> bool:
        return True

    def readinto(self, buffer) -> int:
        data = self.package.read(min(len(buffer), self.left))
        buffer[:len(data)] = data
        self.left -= len(data)
        return len(data)


def _whole_archive(package: BinaryIO, spot: dict) -> Iterator[tuple[int, dict]]:
    """All records of an archive, one after the other; their place is that of the archive."""
    stream = io.BufferedReader(_Slice(package, spot["at"], spot["length"]), 1 << 20)
    stream = io.BufferedReader(gzip.GzipFile(fileobj=stream)) if stream.peek(2)[:2] == b"\x1f\x8b" else stream
    while (record := _read_record(stream)) is not None:
        yield spot["at"], record


# Runner over a folder of tables -----------------------------------------------

def run_archive_pages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Archive all raw web pages, repeated ones as references, and list what the archives hold."""
    pages = read_table(spark, tables_dir, "pages").select("page_id", "url", F.coalesce("html", F.lit("")).cast("binary").alias("payload"))
    packages = write_packages(with_references(pages), scratch_dir(spark, "archives"), datetime.now(timezone.utc))
    page_of = {c: F.regexp_extract(c, r"^urn:page:(-?\d+)$", 1).try_cast("bigint") for c in ("record_id", "refers_to")}
    return read_packages(packages, payloads=False).select(
        page_of["record_id"].alias("page_id"), "payload_bytes", "payload_digest", "record_type", page_of["refers_to"].alias("refers_to"), "intact")
