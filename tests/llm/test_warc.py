import base64
import gzip
import hashlib
import pathlib
import re

import pytest

from cartwise.llm import warc
from cartwise.session import scratch_path

PAGES = [(3, "http://a", "<p>é</p>", "x"), (1, "http://b", "<p>é</p>", "x"), (2, None, None, "x"), (5, "http://c", "", "x"),
         (7, "http://d", "a\r\n\r\nWARC/1.1\r\n\r\nb", None), (7, "http://d", "a\r\n\r\nWARC/1.1\r\n\r\nb", None),
         (None, "http://e", "<p>é</p>", "x"), (None, "http://f", "only", "x")]


def archived(spark, table, rows=PAGES):
    path = scratch_path(spark, "test-archive")
    warc.write_archive(table(rows, "page_id long, url string, html string, payload string"), path)
    return path


def test_payloads_are_stored_once_and_come_back(spark, table):
    path = archived(spark, table)
    assert warc.read_payloads(spark, path).count() == 4
    got = sorted((r["page_id"] or 0, r["payload"].decode()) for r in warc.read_records(spark, path).collect())
    assert got == sorted((i or 0, html or "") for i, _, html, _ in PAGES)
    for r in warc.describe_archive(spark, path).collect():
        if r["page_id"]:
            html = next(html or "" for i, _, html, _ in PAGES if i == r["page_id"]).encode()
            assert r["payload_digest"] == base64.b32encode(hashlib.sha1(html).digest()).decode()
            assert r["payload_bytes"] == len(html)
    kinds = sorted((r["page_id"] or 0, r["record_type"], r["refers_to"]) for r in warc.describe_archive(spark, path).collect())
    assert kinds == [(0, "response", None), (0, "revisit", 1), (1, "response", None), (2, "response", None),
                     (3, "revisit", 1), (5, "revisit", 2), (7, "response", None), (7, "revisit", 7)]
    assert warc.describe_archive(spark, archived(spark, table, [])).count() == 0


def test_files_are_valid_warc(spark, table):
    out = scratch_path(spark, "test-warc")
    warc.write_warc_files(spark, archived(spark, table), out)
    found = {}
    for file in pathlib.Path(out.removeprefix("file:")).glob("*.gz"):
        data = gzip.decompress(file.read_bytes())
        while data:
            head, _, data = data.partition(b"\r\n\r\n")
            fields = dict(re.findall(r"([\w-]+): (.*)\r?", head.decode()))
            size = int(fields["Content-Length"])
            assert head.startswith(b"WARC/1.1\r\n") and data[size:size + 4] == b"\r\n\r\n"
            found[fields["WARC-Record-ID"].strip()] = fields, data[:size]
            data = data[size + 4:]
    assert len(found) == len(PAGES)
    for fields, _ in found.values():
        if "WARC-Refers-To" in fields:
            assert found[fields["WARC-Refers-To"].strip()][0]["WARC-Payload-Digest"] == fields["WARC-Payload-Digest"]


def test_damage_is_noticed(spark, table):
    path = scratch_path(spark, "test-damage")
    table([("00", b"changed")], "address string, payload binary").write.parquet(f"{path}/payloads")
    with pytest.raises(Exception, match="damaged payload"):
        warc.read_payloads(spark, path).collect()
