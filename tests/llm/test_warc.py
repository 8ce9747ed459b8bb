import base64
import hashlib
import io

import pytest

from pricepaths.llm.warc import ArchiveError, encode_record, read_archives, read_records, write_archives


def test_pages_come_back(spark):
    rows = [(3, "http://a/1", "<p>é</p>"), (1, "http://a/2 x\r\nX: y", "<p>é</p>"), (2, None, None), (5, "u", "")]
    rows += [(7, "u", "x\r\n\r\ny"), (8, "u", "long " * 200_000), (None, "u", "<p>é</p>")]
    rows += [(9, "u", "alone"), (9, "u", "alone"), (None, "u", "nameless"), (None, "u", "nameless")]
    pages = spark.createDataFrame(rows, "page_id long, url string, html string")
    archives = write_archives(pages, archive_bytes=500)
    assert archives.count() > 1
    got = read_archives(archives).collect()
    want = []
    for place, (page, _, html) in enumerate(rows):
        data = (html or "").encode()
        same = [(p is None, p or 0, i) for i, (p, _, h) in enumerate(rows) if (h or "") == (html or "")]
        first = rows[min(same)[2]][0]
        revisit = min(same)[2] != place
        digest = base64.b32encode(hashlib.sha1(data).digest()).decode()
        name = lambda p: None if p is None else str(p)
        want.append((name(page), len(data), digest, "revisit" if revisit else "response", name(first) if revisit else None, None if revisit else data))
    found = [(r.page, r.payload_bytes, r.payload_digest, r.record_type, r.refers_to, r.payload and bytes(r.payload)) for r in got]
    found = [f[:5] + (b"" if f[3] == "response" and f[1] == 0 else f[5],) for f in found]
    assert sorted(found, key=str) == sorted(want, key=str)
    assert read_archives(write_archives(pages.limit(0))).count() == 0


def test_damage_is_noticed():
    good = encode_record("1", "u", b"payload", None, "d") + encode_record("2", "u", b"", None, "d")
    assert [r.payload for r in read_records(io.BytesIO(good), chunk=7)] == [b"payload", b""]
    flipped = good[:60] + bytes([good[60] ^ 1]) + good[61:]
    for broken in (good[:-5], flipped, good + b"rest"):
        with pytest.raises(ArchiveError):
            list(read_records(io.BytesIO(broken)))
