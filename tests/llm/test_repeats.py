import hashlib
import random

import pytest

from pricepaths.llm import repeats
from pricepaths.llm.repeats import anchors, remove_repeats, repeated_spans


def by_every_start(rows, length):
    """Mark every passage that starts twice, by listing all of them."""
    starts = {}
    datas = [(t or "").encode() for _, t in rows]
    for n, data in enumerate(datas):
        for s in range(len(data) - length + 1):
            starts.setdefault(data[s : s + length], []).append((n, s))
    hit = [bytearray(len(d)) for d in datas]
    for places in starts.values():
        if len(places) > 1:
            for n, s in places:
                hit[n][s : s + length] = b"\x01" * length
    out = []
    for (i, _), data, mask in zip(rows, datas, hit):
        left = bytes(b for b, m in zip(data, mask) if not m)
        runs = len([r for r in bytes(mask).split(b"\x00") if r])
        out.append((i, len(data), mask.count(1), runs, hashlib.sha256(left).hexdigest()))
    return sorted(out, key=str)


def collected(docs, length):
    columns = ["id", "n_bytes", "n_removed", "n_spans", "kept_sha256"]
    return sorted((tuple(r) for r in remove_repeats(docs, length=length).select(*columns).collect()), key=str)


def test_removal_matches_listing_all_passages(documents):
    rng = random.Random(6)
    text = lambda n: "".join(rng.choices("abcdé ", k=n))
    shared = [text(n) for n in (60, 90, 150, 400)]
    rows = [(i, text(rng.randint(0, 300))) for i in range(40)]
    for i in range(100, 180):  # passages in changing surroundings, whole and cut
        piece = rng.choice(shared)
        cut = rng.randint(0, 40)
        rows.append((i, text(rng.randint(0, 50)) + piece[cut:] + text(rng.randint(0, 50))))
    edited = list(shared[3])
    for i in range(200, 230):  # near copies
        edited[rng.randrange(400)] = "x"
        rows.append((i, "".join(edited)))
    rows += [(300, None), (301, ""), (302, "a" * 500), (303, "ab" * 200), (304, shared[2]), (304, shared[2])]
    docs = documents(rows)
    assert collected(docs, 80) == by_every_start(rows, 80)


def test_crowded_anchors_give_the_same(spark, documents):
    rng = random.Random(7)
    common = "".join(rng.choices("abcdef", k=100))
    rows = [(i, "".join(rng.choices("abc", k=30)) + common + "".join(rng.choices("abc", k=30))) for i in range(120)]
    texts = repeats._keyed(documents(rows), "doc_id", "text")

    def covered(crowd):
        out = {}
        for r in repeated_spans(texts, 80, crowd).collect():
            out.setdefault(r.row, set()).update(range(r.start, r.end))
        return out

    assert covered(2) == covered(1000) and len(covered(2)) == 120


def test_anchors_cover_every_start_across_segments(monkeypatch):
    monkeypatch.setattr(repeats, "SEGMENT", 100)
    data = random.Random(8).randbytes(1234)
    runs = list(anchors(data, 70))
    assert [s for a, b, _ in runs for s in range(a, b + 1)] == list(range(1234 - 69))
    assert all(a <= p and b >= p - 70 + repeats.GRAM for a, b, p in runs)


def test_limits(documents):
    assert collected(documents([]), 80) == []
    with pytest.raises(ValueError):
        remove_repeats(documents([]), length=10)
