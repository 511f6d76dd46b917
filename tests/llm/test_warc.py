import base64
import hashlib
import io
import struct

import zstandard

from corespan.llm import queries, warc


def expected(rows, least=0):
    first = {}
    for i, html in rows:
        if i is not None:
            first[html or ""] = min(i, first.get(html or "", i))
    out = []
    for i, html in rows:
        data = (html or "").encode()
        origin = first.get(html or "") if len(data) >= least and i is not None else i
        digest = base64.b32encode(hashlib.sha1(data).digest()).decode()
        out.append((i, len(data), digest, "response" if origin == i else "revisit", None if origin == i else origin))
    return sorted(out, key=str)


def test_all_pages_come_back(spark, small):
    rows = [(r.page_id, r.html) for r in spark.read.parquet(f"{small}/pages.parquet").collect()]
    assert sorted(map(tuple, queries.archived_pages(spark, small).collect()), key=str) == expected(rows)


def test_odd_pages_and_the_seek_table(spark, monkeypatch):
    rows = [(1, "same"), (2, "same"), (0, "same"), (3, None), (4, ""), (None, "same"), (5, "é\r\n\r\n\x00"), (6, "y" * 3_000_000), (2, "same")]
    pages = spark.createDataFrame([(i, None if i == 1 else f"http://a/{i}\r\nX: 1", h, 9) for i, h in rows],
                                  "page_id long, url string, html string, frame int")
    index = warc.write_archives(pages, least_revisit=2)
    found = warc.read_archives(index).collect()
    digests = [(r.page_id, r.payload_bytes, r.payload_digest, r.record_type, r.refers_to) for r in found]
    assert sorted(digests, key=str) == expected(rows, 2)
    assert {r.html for r in found if r.record_type == "response"} == {h or "" for _, h in rows}
    one = warc.read_archives(index.where("page_id = 5")).collect()
    assert [r.html for r in one] == ["é\r\n\r\n\x00"]

    place = index.where("page_id = 6").first()
    data = open(place.archive.removeprefix("file:"), "rb").read()
    frames, _, magic = struct.unpack("<IBI", data[-9:])
    assert magic == warc.SEEK_TABLE_MAGIC
    sizes = struct.unpack(f"<{2 * frames}I", data[-9 - 8 * frames:-9])
    assert sum(sizes[::2]) + 8 + 8 * frames + 9 == len(data)
    whole = zstandard.ZstdDecompressor().stream_reader(io.BytesIO(data), read_across_frames=True).read()
    assert len(whole) == sum(sizes[1::2])


def test_empty_table(spark):
    pages = spark.createDataFrame([], "page_id long, url string, html string")
    assert warc.read_archives(warc.write_archives(pages)).collect() == []
