"""Web archives: written and read back, and broken ones.  All pages are made up for these tests."""

import hashlib

import pytest
import zstandard

from feedwright.llm import web_archive as wa

SCHEMA = "page_id long, url string, html string, refers_to string, payload string"


def test_pages_come_back(spark, tmp_path):
    body = "".join(f"<p>line {i} of a page" for i in range(60))
    html = {1: body, 2: body, 3: None, 4: "", 5: "<p>é\r\n\r\nx", 6: "<p>é\r\n\r\nx", 7: body, 8: body + "!", 9: "long é" * 300_000}
    html |= {i: f"<html><body><h1>Story {i}</h1>{body[i:]}" for i in range(10, 90)}
    pages = spark.createDataFrame([(i, None if i == 5 else f"http://a.example/{i}\n", h, "x", "y") for i, h in html.items()], SCHEMA)
    path = str(tmp_path / "archives")
    wa.write_archives(pages.repartition(3), path)
    rows = {r["record_id"]: r for r in wa.read_archives(spark, path).collect()}
    assert len(rows) == len(html) and not any(r["error"] for r in rows.values())
    for i, h in html.items():
        row, content = rows[f"urn:page:{i}"], (h or "").encode()
        repeats = i in (1, 2)
        assert (row["record_type"], row["refers_to"]) == (("revisit", "urn:page:7") if repeats else ("response", None))
        assert (row["payload_bytes"], row["payload_digest"]) == (len(content), hashlib.sha1(content).hexdigest())
        assert row["payload"] == (None if repeats else content)
        assert row["target_uri"] == ("urn:page:5" if i == 5 else f"http://a.example/{i}%0A")
    files = [f.read_bytes() for f in (tmp_path / "archives").glob("part-*")]
    assert len({r["archive"] for r in rows.values()}) == len([f for f in files if f])
    assert any(next(wa.frames_of(f))[0] == 0x184D2A5D for f in files if f)


def test_no_pages(spark, tmp_path):
    wa.write_archives(spark.createDataFrame([], SCHEMA), str(tmp_path / "none"))
    assert wa.read_archives(spark, str(tmp_path / "none")).count() == 0


def record(**changed):
    fields = {"WARC-Type": "resource", "WARC-Record-ID": "<urn:x:1>", "WARC-Date": "2020-01-01T00:00:00Z", "Content-Length": "4"} | changed
    return ("WARC/1.0\r\n" + "".join(f"{k}: {v}\r\n" for k, v in fields.items() if v) + "\r\nbody\r\n\r\n").encode()


def test_archives_of_other_writers():
    """Frames without their size, a compressed dictionary, and records of several kinds."""
    dictionary = zstandard.train_dictionary(2000, [record(**{"WARC-Record-ID": f"<urn:x:{i * 7919}>", "Note": f"{i * i}"}) for i in range(3000)])
    packed = zstandard.ZstdCompressor().compress(dictionary.as_bytes())
    head = (0x184D2A5D).to_bytes(4, "little") + len(packed).to_bytes(4, "little") + packed
    writer = zstandard.ZstdCompressor(dict_data=dictionary, write_content_size=False)
    digest = "sha1:" + hashlib.sha1(b"body").hexdigest().upper()
    archive = head + b"".join(writer.compress(record(**{"WARC-Payload-Digest": d})) for d in ("", digest))
    assert [(r["record_type"], r["payload"], r["payload_bytes"]) for r in wa.records_of(archive)] == [("resource", b"body", 4)] * 2


@pytest.mark.parametrize(("changed", "error"), [
    ({"Content-Length": "5"}, "as long as"), ({"WARC-Date": ""}, "warc-date"),
    ({"WARC-Payload-Digest": "sha1:" + "0" * 40}, "digest"), ({"WARC-Payload-Digest": "sha1:" + "1" * 32}, "")])
def test_a_broken_record_does_not_stop_the_rest(changed, error):
    write = zstandard.ZstdCompressor().compress
    first, second = wa.records_of(write(record(**changed)) + write(record()))
    assert error in first["error"] and second["payload"] == b"body"


def test_a_broken_archive_ends_with_an_error():
    good = zstandard.ZstdCompressor(write_checksum=True).compress(record())
    for rest in (good[:-1], good[:10], good[:2], b"<html>"):
        found = list(wa.records_of(good + rest))
        assert len(found) == 2 and found[0]["payload"] == b"body" and found[1]["error"]
    assert list(wa.records_of(b"")) == []
