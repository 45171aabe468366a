from __future__ import annotations

import base64
import hashlib

from gatehouse.llm.warc import archive_pages, archive_pages_job, read_warc, store_uri

# Made-up pages: copies, nulls, text that looks like a record, line ends, a repeated row.
PAGES = [
    (5, "http://a", "<p>one</p>"), (2, "http://b\r\nX: y", "<p>one</p>"), (3, None, None), (4, "http://d", ""),
    (7, "http://e", "x\r\n\r\nWARC/1.1\r\nWARC-Type: response\r\n\r\n"), (8, "http://é", "ünï 北京\n"), (2, "http://b", "<p>one</p>"),
    (9, "http://long", "long " * 200_000),
]


def expected(revisit_bytes):
    first = {}
    for i, _, html in PAGES:
        first[html or ""] = min(i, first.get(html or "", i))
    out = []
    for i, _, html in PAGES:
        body = (html or "").encode()
        again = first[html or ""] != i and len(body) >= revisit_bytes
        digest = "sha1:" + base64.b32encode(hashlib.sha1(body).digest()).decode()
        out.append((f"<urn:page:{i}>", "revisit" if again else "response", len(body), digest,
                    f"<urn:page:{first[html or '']}>" if again else None, None if again else body))
    return sorted(out, key=repr)


def test_archives_round_trip(spark, out_dir):
    pages = spark.createDataFrame([(*p, "x") for p in PAGES], "page_id long, url string, html string, digest string").repartition(3)
    for revisit_bytes in (0, 5):
        path = f"{out_dir}/{revisit_bytes}"
        archive_pages(pages, path, revisit_bytes)
        rows = read_warc(spark, path).select("record_id", "record_type", "payload_bytes", "payload_digest", "refers_to", "payload").collect()
        assert sorted([(*r[:5], None if r[5] is None else bytes(r[5])) for r in rows], key=repr) == expected(revisit_bytes)


def test_filters_and_columns(spark, out_dir):
    archive_pages(spark.createDataFrame(PAGES, "page_id long, url string, html string"), f"{out_dir}/w")
    narrow = read_warc(spark, f"{out_dir}/w", "record_id string, record_type string, payload_bytes long")
    revisits = narrow.filter("record_type = 'revisit' and payload_bytes > 1")
    assert [r.record_id for r in revisits.collect()] == ["<urn:page:5>"]
    plan = revisits._jdf.queryExecution().executedPlan().toString()
    assert not [line for line in plan.splitlines() if "Filter (" in line and "record_type" in line]  # the reader decides it


def test_empty_table(spark, out_dir):
    archive_pages(spark.createDataFrame([], "page_id long, url string, html string"), f"{out_dir}/e")
    assert read_warc(spark, f"{out_dir}/e").count() == 0


def test_hadoop_names_of_object_stores():
    assert [store_uri(p) for p in ("s3a://b/s3a://x", "s3n://b", "s3://b", "file:///s3a", "/tmp/x")] == ["s3://b/s3a://x", "s3://b", "s3://b", "file:///s3a", "/tmp/x"]


def test_report_of_archived_pages(spark, out_dir):
    rows = [(3, "u3", "same é"), (1, "u1", "same é"), (2, "u2", None), (5, None, ""), (4, "u4\nx", "other\r\n\r\nWARC/1.1\r\n"), (9, "u", "same é")]
    spark.createDataFrame(rows, "page_id long, url string, html string").write.parquet(f"{out_dir}/pages.parquet")
    first, expected = {}, []
    for page, _, html in sorted(rows):
        payload = (html or "").encode()
        origin = first.setdefault(payload, page)
        expected.append((page, len(payload), base64.b32encode(hashlib.sha1(payload).digest()).decode(), *(("response", None) if origin == page else ("revisit", origin))))
    assert sorted(map(tuple, archive_pages_job(spark, out_dir).collect())) == expected
