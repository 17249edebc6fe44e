import hashlib
import os

import pytest

from coview.llm import archives

SCHEMA = "page_id long, url string, html string, record_type string, digest string"


def pages(spark, rows):
    return spark.createDataFrame([(*r, "x", "y") for r in rows], SCHEMA)


def test_round_trip(spark, scratch):
    page = "<html><body>" + "<p>paragraph with é and 🙂</p>" * 60 + "</body></html>"
    rows = [(i, f"https://host.example/{i}?q=a b\r\nc", f"<p>{i}</p>" + page) for i in range(300)]
    rows += [(2**60 + i, None, page) for i in range(5)] + [(900, "u", "short"), (901, "u", "short"), (902, "u", None), (903, "u", "")]
    rows += [(None, "u", page), (904, "u", "y" * 2_000_000), (904, "u", "y" * 2_000_000)]
    path = os.path.join(scratch, "archives")
    archives.write_archives(pages(spark, rows), path)
    found = archives.read_archives(spark, path).collect()
    assert len(found) == len(rows)
    html = {}
    for i, _, text in rows:
        html.setdefault(i, (text or "").encode())
    for r in found:
        body = html[r.page_id]
        assert (r.payload_bytes, r.payload_digest) == (len(body), hashlib.sha1(body).hexdigest())
        shared = body == page.encode() and r.page_id not in (None, 2**60 + 4)
        assert (r.record_type, r.refers_to) == (("revisit", 2**60 + 4) if shared else ("response", None))
        assert r.payload == (None if shared else body)
    assert {r.url for r in found if r.page_id == 7} == {"https://host.example/7?q=a%20b%0D%0Ac"}


def test_files_begin_with_their_dictionary(spark, scratch):
    path = os.path.join(scratch, "archives")
    archives.write_archives(pages(spark, [(i, "u", f"<html>{i} " + "same text " * 20) for i in range(500)]), path)
    files = [os.path.join(path, f) for f in os.listdir(path) if f.startswith("part-")]
    size = 0
    for file in files:
        content = open(file, "rb").read()
        assert content[:4] == bytes([0x5D, 0x2A, 0x4D, 0x18])
        size += len(content)
    assert size < 500 * 120 + archives.DICTIONARY_BYTES * len(files)


def test_empty_table_and_damage(spark, scratch):
    path = os.path.join(scratch, "archives")
    archives.write_archives(pages(spark, []), path)
    assert archives.read_archives(spark, path).count() == 0
    record = archives.record_bytes(1, "u", b"payload", "0" * 40, None)
    with pytest.raises(ValueError, match="damaged"):
        list(archives.parse_archive(archives.zstandard.compress(record)))
