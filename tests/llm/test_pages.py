"""Archives and URL lists on small made-up pages."""

from __future__ import annotations

import os
from datetime import datetime, timezone

from platescope.llm import url_filter, warc

SCHEMA = "page_id long, url string, html string"


def test_archives_round_trip_with_revisits(spark, scratch_dir):
    body = "<p>é made up</p>" * 50
    rows = [(i, f"http://example.com/{i}", f"{body}{i % 40}") for i in range(200)] + [(200, None, None), (201, "no scheme", ""), (202, "x", "P*M\x18\0\0\0\0" * 9)]
    folder = os.path.join(scratch_dir, "archives")
    warc.write_archives(spark.createDataFrame(rows, SCHEMA), folder, datetime(2025, 1, 1, tzinfo=timezone.utc))
    found = {r.page_id: r for r in warc.read_archives(spark, folder).collect()}
    first = {}
    for page_id, _, html in rows:
        payload = (html or "").encode()
        original = first.setdefault(payload, page_id)
        got = found[page_id]
        assert (got.payload_bytes, got.payload_digest, got.intact) == (len(payload), warc.payload_digest(payload), True)
        assert (got.record_type, got.refers_to) == (("response", None) if original == page_id else ("revisit", original))


def test_records_decompress_one_by_one():
    import zstandard

    records = [warc.warc_record(i, "http://example.com/", b"made up payload %d " % i * 40, None, "2025-01-01T00:00:00Z") for i in range(300)]
    head, *frames = warc.compressed(iter(records))
    assert head[:4] == warc.DICTIONARY_MAGIC
    shared = zstandard.ZstdCompressionDict(head[8:])
    assert [zstandard.ZstdDecompressor(dict_data=shared).decompress(f) for f in frames] == records


def test_empty_table_gives_no_archive_rows(spark, scratch_dir):
    folder = os.path.join(scratch_dir, "none")
    warc.write_archives(spark.createDataFrame([], SCHEMA), folder, datetime(2025, 1, 1, tzinfo=timezone.utc))
    assert warc.read_archives(spark, folder).count() == 0


def test_long_lists_are_exact_over_the_corpus(spark):
    rules = [(f"host{i}.example", "/", "block" if i % 3 else "allow") for i in range(0, 3_000, 2)] + [("host1.example", "/a/", "block")]
    urls = [(i, f"HTTPS://Www.Host{i}.example/a/{i}?q#f", None) for i in range(3_000)] + [(3_000, None, None), (3_001, "host2.example/", None), (3_002, "x://host2.example", None)]
    judged = url_filter.judge_urls(spark.createDataFrame(urls, SCHEMA), spark.createDataFrame(rules, "host string, path string, verdict string"), default="other")
    found = {r.page_id: (r.rule, r.verdict) for r in judged.collect()}
    for i in range(3_000):
        want = (f"host{i}.example/", "block" if i % 3 else "allow") if i % 2 == 0 else (None, "other")
        assert found[i] == (("host1.example/a/", "block") if i == 1 else want)
    assert {found[i] for i in (3_000, 3_001, 3_002)} == {(None, "other")}
