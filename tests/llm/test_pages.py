"""Operators on web pages, on rows made up for the tests."""

import gzip
import hashlib

from postledger.llm.archives import archive_pages, read_archives, record_chunks, write_archives
from postledger.llm.link_trust import judge_urls
from postledger.session import new_workspace

SCHEMA = "page_id long, url string, html string, host string"


def verdicts(spark, rows):
    return {r.page_id: (r.host, r.path, r.rule, r.verdict) for r in judge_urls(spark.createDataFrame(rows, SCHEMA)).collect()}


def test_longest_rule_decides(spark):
    rows = [
        (1, "http://Sub.Example.ORG/es/x?y#z", None, "x"), (2, "https://example.org/en/17", "", "x"), (3, "ftp://example.org/en/2", "", "x"), (4, "a://b.org", "", "x"),
        (5, "http://notexample.org?/es/", "", "x"), (6, "http://q.com/de/1#a", "", "x"), (7, "http://q.com/fr/1", "", "x"), (8, None, None, None), (9, "no-scheme/org/", "", "x"),
        (10, "http://org/a\nb", "", "x"), (11, "x://y://org/", "", "x"),
    ]
    assert verdicts(spark, rows) == {
        1: ("sub.example.org", "/es/x", "example.org/es/", "block"), 2: ("example.org", "/en/17", "example.org/en/1", "block"), 3: ("example.org", "/en/2", "org/", "allow"),
        4: ("b.org", "", None, "allow"), 5: ("notexample.org", "", None, "allow"), 6: ("q.com", "/de/1", "com/de/", "block"), 7: ("q.com", "/fr/1", "com/fr/", "allow"),
        8: ("", "", None, "allow"), 9: ("", "", None, "allow"), 10: ("org", "/a\nb", "org/", "allow"), 11: ("y:", "//org/", None, "allow"),
    }


def test_trust_follows_links_and_distrust_goes_against_them(spark):
    link = lambda *hosts: " ".join(f'<a HREF="//{h}/x">l</a>' for h in hosts)
    rows = [
        (1, "http://bad.com/de/1", "", None), (2, "http://farm.net/1", link("bad.com"), None), (3, "http://farm-of-farm.net/1", link("farm.net"), None),
        (4, "http://good.org/1", link("friend.net", "friend.net"), None), (5, "http://friend.net/1", link("bad.com", "other.net", "other.net"), None),
        (6, "http://bad.com/en/1", link("innocent.net"), None), (7, "http://innocent.net/", None, None),
    ]
    found = {page: x[3] for page, x in verdicts(spark, rows).items()}
    assert found == {1: "block", 2: "block", 3: "block", 4: "allow", 5: "allow", 6: "block", 7: "allow"}
    assert judge_urls(spark.createDataFrame([], SCHEMA)).count() == 0


def test_pages_without_links_do_not_change_how_far_distrust_goes(spark):
    link = lambda host: f'<a href="//{host}/x">l</a>'
    rows = [(1, "http://bad.com/de/1", "", None), (2, "http://farm.net/1", link("bad.com"), None), (3, "http://farm-of-farm.net/1", link("farm.net"), None)]
    found = verdicts(spark, rows + [(i, "http://quiet.org/1", "", None) for i in range(10, 1000)])
    assert [found[i][3] for i in (1, 2, 3, 10)] == ["block", "block", "block", "allow"]


def test_archives_give_back_every_payload(spark):
    same = "ü" * 700
    rows = [
        (1, "http://a/ü x\r\nInjected: 1", same, "x"), (2, None, same, "x"), (3, "u", same, "x"), (4, "u", "short", "x"), (5, "u", "short", "x"), (6, "u", None, "x"),
        (7, "u", "\r\n\r\nWARC/1.1\r\nWARC-Type: response\r\n" * 900, "x"), (8, "u", "", None),
    ]
    pages = spark.createDataFrame(rows, SCHEMA)
    files = write_archives(record_chunks(pages, chunk_bytes=1000), new_workspace(spark, "warc"), archive_bytes=100)
    chunks = read_archives(files, chunk_bytes=700).collect()
    assert max(len(c.data) for c in chunks) <= 700 and all(c.intact for c in chunks)
    text = {}
    for c in sorted(chunks, key=lambda c: (c.record_id, c.chunk)):
        text[int(c.record_id)] = text.get(int(c.record_id), b"") + bytes(c.data)
        if c.record_type == "response":
            assert c.payload_bytes == len(text[int(c.record_id)]) and c.payload_digest == hashlib.sha1(text[int(c.record_id)]).hexdigest()
    last = {int(c.record_id): c for c in chunks if c.last}
    for page, _, html, _ in rows:
        data = (html or "").encode()
        assert (last[page].payload_bytes, last[page].payload_digest) == (len(data), hashlib.sha1(data).hexdigest())
        assert text[page] == (b"" if page in (1, 2) else data)
    assert {p: c.refers_to for p, c in last.items() if c.record_type == "revisit"} == {1: "3", 2: "3"}
    with gzip.open(files.first().file.removeprefix("file://").removeprefix("file:")) as f:
        assert f.readline() == b"WARC/1.1\r\n"


def test_no_pages_make_no_archives(spark):
    files = archive_pages(spark.createDataFrame([], SCHEMA))
    assert files.count() == 0 and read_archives(files).count() == 0
