"""Web archives: what is written comes back, and packages of other tools are read."""

import gzip
import zipfile
from datetime import datetime, timezone

import pytest
from pyspark.sql import functions as F

from playlog.llm.warc import payload_digest, read_packages, stored_members, with_references, write_packages

CAPTURED = datetime(2024, 5, 1, 12, tzinfo=timezone.utc)
# Made-up pages: equal and empty payloads, a repeated row, missing values, and a line end in an address.
PAGES = [(1, "http://a.test/1", b"same"), (2, "http://a.test/2", b"same"), (9, "http://a.test/9", b"same"), (9, "http://a.test/9", b"same"),
         (3, None, None), (4, "http://a.test/4", b""), (5, "http://a.test/5\r\nX: y", "é\r\n\r\n".encode() * 5000), (None, "http://a.test/n", b"same"),
         (6, "http://a.test/6", b"WARC/1.1\r\n\r\n")]


def table(spark, rows):
    return spark.createDataFrame([(*r, "extra") for r in rows], "page_id long, url string, payload binary, digest string")


def test_records_come_back_with_their_payloads(spark, scratch):
    pages = with_references(table(spark, PAGES).withColumn("payload", F.coalesce("payload", F.lit(b""))))
    for package_bytes in (1, 1 << 30):  # one package per record, and one per task
        records = read_packages(write_packages(pages, scratch, CAPTURED, package_bytes)).collect()
        got = sorted((r["record_id"], r["record_type"], r["refers_to"], r["payload_bytes"], r["payload_digest"]) for r in records)
        refers = {1: 9, 2: 9, 3: 4}
        assert got == sorted((f"urn:page:{i}", "revisit" if i in refers else "response", f"urn:page:{refers[i]}" if i in refers else None,
                              len(p or b""), payload_digest(p or b"")) for i, _, p in PAGES)
        assert all(r["intact"] for r in records)
        assert {(r["record_id"], bytes(r["payload"])) for r in records if r["record_type"] == "response"} == {
            (f"urn:page:{i}", p or b"") for i, _, p in PAGES if i not in refers}


def test_small_payloads_are_never_referred_to(spark):
    got = with_references(table(spark, [(1, "", b"abc"), (2, "", b"abc"), (3, "", b"abcd"), (4, "", b"abcd")]), min_bytes=4).collect()
    assert {r["page_id"]: r["refers_to"] for r in got} == {1: None, 2: None, 3: 4, 4: None}


def test_no_pages_give_no_packages(spark, scratch):
    packages = write_packages(with_references(table(spark, [])), scratch, CAPTURED)
    assert packages.isEmpty() and read_packages(packages).isEmpty()


def record(payload, digest):
    return (f"WARC/1.0\r\nWARC-Type: resource\r\nWARC-Record-ID: <urn:x:1>\r\nWARC-Payload-Digest: sha1:{digest}\r\n"
            f"Content-Type: text/plain\r\nContent-Length: {len(payload)}\r\n\r\n").encode() + payload + b"\r\n\r\n"


@pytest.mark.parametrize("wide", [False, True])
def test_packages_without_an_index_are_read_from_start_to_end(spark, tmp_path, monkeypatch, wide):
    if wide:  # makes the writer use ZIP64 fields for small members too
        monkeypatch.setattr(zipfile, "ZIP64_LIMIT", 5)
        monkeypatch.setattr(zipfile, "ZIP_FILECOUNT_LIMIT", 1)
    whole, damaged = record(b"one", payload_digest(b"one")), record(b"two", payload_digest(b"2"))
    with zipfile.ZipFile(tmp_path / "other.wacz", "w") as package:
        package.comment = b"made for a test"
        package.writestr("archive/a.warc.gz", gzip.compress(whole) + gzip.compress(damaged))
        package.writestr("archive/b.warc", whole + damaged)
        package.writestr("pages/pages.jsonl", "{}", zipfile.ZIP_DEFLATED)
    with open(tmp_path / "other.wacz", "rb") as file:
        members = {m.name: m for m in stored_members(file, (tmp_path / "other.wacz").stat().st_size)}
        file.seek(members["archive/b.warc"].start)
        assert file.read(members["archive/b.warc"].size) == whole + damaged
    got = read_packages(spark.createDataFrame([(str(tmp_path / "other.wacz"),)], "package string")).collect()
    assert sorted((bytes(r["payload"]), r["intact"]) for r in got) == [(b"one", True)] * 2 + [(b"two", False)] * 2


def test_compressed_archives_are_refused(tmp_path):
    with zipfile.ZipFile(tmp_path / "packed.wacz", "w", zipfile.ZIP_DEFLATED) as package:
        package.writestr("archive/a.warc", "x" * 100)
    with open(tmp_path / "packed.wacz", "rb") as file, pytest.raises(ValueError, match="compressed"):
        stored_members(file, (tmp_path / "packed.wacz").stat().st_size)
