import base64
import hashlib
import io
from collections import defaultdict

import pytest

from fieldlake.llm import warc


@pytest.mark.parametrize("version", [1, 2])
def test_arc_records_convert_by_declared_length(version):
    blocks = [b"HTTP/1.1 200 OK\r\nA: b\r\n\r\nhello\nhttp://x 1 2 3 4\n", b"", b"plain"]
    data = warc.arc_header(version) + b"".join(warc.arc_record(f"http://a/{i} b", b, version, "20240102030405")
                                               for i, b in enumerate(blocks))
    records = list(warc.read_arc(io.BytesIO(data)))
    assert [r.block for r in records] == blocks
    assert records[0].url == "http://a/0%20b"
    found = list(warc.read_warc(io.BytesIO(b"".join(map(warc.to_warc, records)))))
    assert [h["warc-type"] for h, _ in found] == ["response", "resource", "resource"]
    assert found[0][0]["warc-date"] == "2024-01-02T03:04:05Z"
    assert [b for _, b in found] == blocks


def test_short_arc_record_is_refused():
    with pytest.raises(ValueError):
        list(warc.read_arc(io.BytesIO(warc.arc_header(1) + b"http://a 0.0.0.0 2024 text/html 50\nshort\n")))


def test_pages_round_trip(spark, tmp_path):
    rows = [(1, "u", "same"), (2, "a b", "same"), (9, None, "same"), (3, "u", None), (4, "u", ""), (5, "u", "é\r\n\r\nx"),
            (None, "u", "same"), (6, "u", "long " * 50_000), (7, "u", "own"), (7, "u", "own")]
    pages = spark.createDataFrame([(*r, "z") for r in rows], "page_id long, url string, html string, payload string")
    got = warc.read_pages(spark, warc.write_pages(pages, str(tmp_path))).collect()
    largest = defaultdict(lambda: -1)
    for i, _, html in rows:
        largest[html or ""] = max(largest[html or ""], -1 if i is None else i)
    want = []
    for i, _, html in rows:
        data = (html or "").encode()
        top = largest[html or ""]
        again = i != top
        want.append((i, len(data), base64.b32encode(hashlib.sha1(data).digest()).decode(),
                     "revisit" if again else "response", top if again else None))
    assert sorted(map(str, want)) == sorted(str(tuple(r[:5])) for r in got)


def test_no_pages(spark, tmp_path):
    pages = spark.createDataFrame([], "page_id long, url string, html string")
    assert warc.read_pages(spark, warc.write_pages(pages, str(tmp_path))).count() == 0
