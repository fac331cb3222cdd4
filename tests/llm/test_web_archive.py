"""WARC bundles: everything comes back, copies are stored once, and any Zstandard reader can read a bundle."""

from __future__ import annotations

import glob
import hashlib
import io
import os

import pytest
import zstandard
from pyspark.sql import functions as F

from adrecon.llm import jobs, web_archive

SCHEMA = "page_id long, url string, html string, record_type int"


def _pages():
    shared, short = "<p>Shared page</p>\r\n\r\nWARC/1.1\r\n" * 9, "<p>short</p>"
    rows = [(i, f"http://a.example/{i}", f"<p>page {i} é\n</p>" * (i % 7 + 1), 1) for i in range(40)]
    rows += [(100 + i, "http://b.example/", shared, 1) for i in range(30)] + [(200 + i, None, short, None) for i in range(3)]
    return rows + [(300, "http://c.example/a b\r\nWARC-Type: x", None, 1), (301, "", "", 1), (302, "u", "L" * 3_000_000, 1), (None, "u", shared, 1),
                   (99, "u", shared, 1), (99, "u", shared, 1)]


@pytest.fixture(scope="module")
def bundles(spark, tmp_path_factory):
    path = str(tmp_path_factory.mktemp("bundles") / "archive")
    web_archive.write_bundles(spark.createDataFrame(_pages(), SCHEMA).repartition(3), path, frame_bytes=2_000, bundle_bytes=500)
    return path


def test_round_trip(spark, bundles):
    found = web_archive.read_bundles(spark, bundles).collect()
    assert len(found) == len(_pages())
    expected = set()
    for i, url, html, _ in _pages():
        payload = (html or "").encode()
        refers = "99" if len(payload) >= 100 and html == _pages()[40][2] and i != 99 else None
        url = url and url.replace(" ", "%20").replace("\r", "%0D").replace("\n", "%0A")
        expected.add((str(i).replace("None", "null"), "revisit" if refers else "response", url, refers, len(payload), hashlib.sha256(payload).hexdigest(),
                      None if refers else payload))
    as_bytes = lambda r: tuple(bytes(x) if isinstance(x, bytearray) else x for x in r)
    assert {as_bytes(r) for r in found} == expected


def test_bundles_are_plain_zstandard_and_seekable(spark, bundles):
    files = [f for f in glob.glob(os.path.join(bundles, "part-*")) if os.path.getsize(f)]
    index = web_archive.read_index(spark, bundles).collect()
    assert len(files) > 3 and len(index) == len(_pages())
    for name in files:
        with open(name, "rb") as f:
            content = f.read()
        whole = zstandard.ZstdDecompressor().stream_reader(io.BytesIO(content), read_across_frames=True).read()
        frames = web_archive.seek_table(memoryview(content))
        assert sum(length for *_, length in frames) == len(whole) and frames[-1][2] == 0
        for r in (r for r in index if r["path"].endswith(os.path.basename(name))):
            frame = zstandard.ZstdDecompressor().decompress(content[r["frame_at"]:r["frame_at"] + r["frame_bytes"]])
            record = frame[r["record_at"]:r["record_at"] + r["record_bytes"]]
            assert record.startswith(b"WARC/1.1\r\n") and record in whole and f"page:{r['record_id']}>".encode() in record


def test_reading_some_records(spark, bundles):
    wanted = spark.createDataFrame([(3,), (302,), (105,), (3,), (-5,)], "page_id long")
    found = {r["record_id"]: r["payload_bytes"] for r in web_archive.read_records(spark, bundles, wanted).collect()}
    assert found == {"3": len("<p>page 3 é\n</p>".encode()) * 4, "302": 3_000_000, "105": len(_pages()[40][2])}


def test_damage_is_noticed():
    record = web_archive.warc_record("2026-01-01T00:00:00Z", "1", "u", hashlib.sha256(b"abc").hexdigest(), None, 3, "abd")
    with pytest.raises(ValueError, match="digest"):
        list(web_archive.parse_records(record))


def test_no_pages(spark, tmp_path):
    web_archive.write_bundles(spark.createDataFrame([], SCHEMA), str(tmp_path / "none"))
    assert web_archive.read_bundles(spark, str(tmp_path / "none")).isEmpty()


def test_job(spark, tiny):
    found = jobs.archived_pages(spark, tiny)
    pages = jobs.read(spark, tiny, "pages").select("page_id", F.sha2(F.coalesce("html", F.lit("")), 256)).collect()
    assert sorted((r["page_id"], r["payload_digest"]) for r in found.collect()) == sorted(map(tuple, pages))
