"""Archives return every page and report damage; URLs follow rules and learned templates."""

import hashlib
import io

import zstandard
from starforge.llm.url_filter import judge_urls
from starforge.llm.warc import decode_record, encode_record, read_archives, read_frames, write_archives, write_frames


def test_pages_survive_the_archive(spark):
    long = "repeated content " * 20
    pages = {1: long, 2: long, 3: "", 4: None, 5: "short", 6: "short", 7: "é\r\n\r\nWARC/1.1\r\n" * 9000, 8: long}
    table = spark.createDataFrame([(i, f"http://a/{i}\r\nX: y", t, "x") for i, t in pages.items()], "page_id long, url string, html string, digest string")
    rows = {int(r.id): r for r in read_archives(write_archives(table.repartition(3))).collect()}
    assert rows.keys() == pages.keys()
    for i, text in pages.items():
        data = (text or "").encode()
        assert (rows[i].payload_bytes, rows[i].payload_digest, rows[i].problem) == (len(data), hashlib.sha256(data).hexdigest(), None)
        revisit = i in (2, 8)
        assert (rows[i].record_type, rows[i].refers_to) == (("revisit", "1") if revisit else ("response", None))
        assert rows[i].payload == (None if revisit else data)
    assert read_archives(write_archives(table.limit(0))).count() == 0


def test_damage_is_reported():
    record = lambda i: encode_record({"id": str(i), "url": None, "payload": b"text" * 50, "digest": hashlib.sha256(b"text" * 50).hexdigest(), "refers_to": None}, "2020-01-01T00:00:00Z")
    out = io.BytesIO()
    assert write_frames(out, iter([record(i) for i in range(300)])) == (300, False)
    data = out.getvalue()
    assert [decode_record(x)["id"] for x in read_frames(io.BytesIO(data))] == [str(i) for i in range(300)]
    assert list(read_frames(io.BytesIO(data[:-5])))[-1] is None
    assert decode_record(record(1)[:-6])["problem"] and decode_record(b"no record")["problem"]
    assert decode_record(record(1).replace(b"texttext", b"textTEXT", 1))["problem"] == "content differs from its digest"
    assert decode_record(record(1).replace(b"WARC-Date", b"WARC-Dote"))["problem"] == "missing WARC-Date"


def test_compressed_dictionary_is_read():
    words = zstandard.train_dictionary(2048, [f"record number {i} of many ".encode() * 5 for i in range(200)])
    packed = zstandard.compress(words.as_bytes())
    frame = zstandard.ZstdCompressor(dict_data=words).compress(b"record number 7")
    data = b"\x5d\x2a\x4d\x18" + len(packed).to_bytes(4, "little") + packed + frame
    assert list(read_frames(io.BytesIO(data))) == [b"record number 7"]


def test_urls_follow_the_longest_rule_then_their_template(spark):
    rules = {"com/": "allow", "a.com/bad/": "block", "org/spam/known/": "block"}
    urls = ["http://X.A.com/bad/1", "http://a.com/bad", "https://notcom/x", "nothing", None, "http://b.com?q=://c", "HTTP://b.com"]
    urls += [f"http://n.org/spam/known/{i}" for i in range(20)] + ["http://n.org/spam/other", "http://n.org/fine/1"]
    table = spark.createDataFrame([(i, u, "x", "y") for i, u in enumerate(urls)], "page_id long, url string, host string, template string")
    rows = {r.page_id: r for r in judge_urls(table, rules).collect()}
    assert len(rows) == len(urls)
    assert [(rows[i].host, rows[i].path, rows[i].rule, rows[i].verdict) for i in range(7)] == [
        ("x.a.com", "/bad/1", "a.com/bad/", "block"), ("a.com", "/bad", "com/", "allow"), ("notcom", "/x", None, "allow"),
        ("", "", None, "allow"), ("", "", None, "allow"), ("b.com", "", None, "allow"), ("b.com", "", None, "allow"),
    ]
    # All that is known of the host is blocked, which its pages without labels inherit.
    assert rows[7].template == "/spam/known/*" and rows[27].verdict == rows[28].verdict == "block"
    assert judge_urls(table.limit(0), rules).count() == 0


def test_a_template_with_blocked_pages_is_rejected(spark):
    # One of many numbered pages has no rule; the others teach its template.
    rules = {f"n.org/item/{i}": "block" for i in range(10, 40)}
    table = spark.createDataFrame([(f"http://n.org/item/{i}",) for i in range(5, 40)], "url string")
    assert {r.verdict for r in judge_urls(table, rules).where("rule is null").collect()} == {"block"}
