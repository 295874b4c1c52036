from __future__ import annotations

import hashlib

import pytest

from gridlock.llm import webarchive


def pages():
    """Made-up pages: copies, missing values, and payloads that look like archives themselves."""
    inner = "WARC/1.0\r\nWARC-Type: response\r\nWARC-Record-ID: <urn:page:7777>\r\nContent-Length: 5\r\n\r\nabcde\r\n\r\n"
    rows = [(i, f"http://x.example/{i}", f"<p>é{i}</p>" * (i % 90)) for i in range(300)]
    rows += [(1000 + i, "http://copy.example/", "<b>same</b>" * 200) for i in range(6)] + [(1100 + i, "u", "short") for i in range(3)]
    rows += [(2000, "u", inner), (2001, "u", "a" + inner * 3 + "b"), (2002, "u", "WARC/1.0\r\n"), (2003, "u", inner * 40), (2004, "u", "\r\n\r\n" + "WARC/1.0\r\n" * 50)]
    return rows + [(3000, None, None), (3001, "line\r\nbreak: 1", ""), (3002, "u", "x" * 300_000)]


def expected(rows):
    best = {}
    for i, _, html in rows:
        best[html or ""] = max(i, best.get(html or "", i))
    out = {}
    for i, _, html in rows:
        data, first = (html or "").encode(), best[html or ""]
        again = len(data) >= 1000 and first != i
        out[i] = ("revisit" if again else "response", len(data), hashlib.sha1(data).hexdigest(), first if again else None)
    return out


@pytest.mark.parametrize("split", ["128m", "4k"])
def test_round_trip(spark, tmp_path, split):
    frame = spark.createDataFrame([(*r, "x") for r in pages()], "page_id long, url string, html string, value string").repartition(3)
    before = {k: spark.conf.get(k) for k in ("spark.sql.files.maxPartitionBytes", "spark.sql.files.openCostInBytes")}
    try:
        spark.conf.set("spark.sql.files.maxPartitionBytes", split)
        spark.conf.set("spark.sql.files.openCostInBytes", "1")
        webarchive.write_archives(frame, str(tmp_path / "a"))
        rows = webarchive.read_archives(spark, str(tmp_path / "a")).collect()
    finally:
        for key, value in before.items():
            spark.conf.set(key, value)
    assert len(rows) == len(pages())
    assert {r.page_id: (r.record_type, r.payload_bytes, r.payload_digest, r.refers_to) for r in rows} == expected(pages())


def test_rows_without_id_and_empty_table(spark, tmp_path):
    frame = spark.createDataFrame([(None, None, "a"), (1, "u", "b"), (1, "u", "b")], "page_id long, url string, html string")
    webarchive.write_archives(frame, str(tmp_path / "a"))
    assert sorted((r.page_id or 0, r.payload_bytes) for r in webarchive.read_archives(spark, str(tmp_path / "a")).collect()) == [(0, 1), (1, 1), (1, 1)]
    webarchive.write_archives(frame.limit(0), str(tmp_path / "b"))
    assert webarchive.read_archives(spark, str(tmp_path / "b")).count() == 0
