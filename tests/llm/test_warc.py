"""Exact round trips through archives."""

from __future__ import annotations

import hashlib
import os
import tempfile
from collections import defaultdict

from authorlens.llm import warc


def test_payloads_come_back_whole(spark, monkeypatch):
    monkeypatch.setattr(warc, "CHUNK", 1000)
    twin, short = "é" * 60, "x" * 99
    rows = [(1, "http://a/ b\r\nX: y", None), (2, None, ""), (9, "u", twin), (4, "u", twin), (5, "u", twin), (6, "u", short), (7, "u", short),
            (8, "u", "WARC/1.1\r\n\r\n" * 3000), (10, "ü", "\r\n" * 500)]
    pages = spark.createDataFrame([(*r, "clash") for r in rows], "page_id long, url string, html string, digest string").repartition(3)
    folder = tempfile.mkdtemp(prefix="authorlens-warc-")
    files = warc.write_archives(pages, folder)
    assert sorted(os.listdir(folder)) == sorted(r.file for r in files.collect())
    got = defaultdict(list)
    for r in warc.read_archives(files, folder).collect():
        got[r.record_id].append(r)
    assert set(got) == {r[0] for r in rows}
    for page_id, _, html in rows:
        chunks, payload = sorted(got[page_id], key=lambda r: r.chunk), (html or "").encode()
        assert [c.chunk for c in chunks] == list(range(len(chunks))) and [c.last for c in chunks] == [False] * (len(chunks) - 1) + [True]
        assert chunks[-1].payload_bytes == len(payload) and chunks[-1].payload_digest == hashlib.sha256(payload).hexdigest()
        again = html == twin and page_id != 4
        assert (chunks[0].record_type, chunks[0].refers_to) == (("revisit", 4) if again else ("response", None))
        assert again or b"".join(bytes(c.data) for c in chunks) == payload
        assert all(len(c.data) <= 1000 for c in chunks)


def test_null_and_repeated_ids(spark):
    folder = tempfile.mkdtemp(prefix="authorlens-warc-")
    twin = "y" * 200
    pages = spark.createDataFrame([(None, "u", twin), (3, "u", twin), (3, "u", twin), (None, "u", "z")], "page_id long, url string, html string")
    rows = warc.read_archives(warc.write_archives(pages, folder), folder).filter("last").collect()
    assert sorted((str(r.record_id), r.payload_bytes, r.refers_to) for r in rows if r.record_type == "response") == [("3", 200, None), ("3", 200, None), ("None", 1, None)]
    assert [(r.record_id, r.refers_to) for r in rows if r.record_type == "revisit"] == [(None, 3)]


def test_empty_table(spark):
    folder = tempfile.mkdtemp(prefix="authorlens-warc-")
    files = warc.write_archives(spark.createDataFrame([], "page_id long, url string, html string"), folder)
    assert files.count() == 0 and warc.read_archives(files, folder).count() == 0
