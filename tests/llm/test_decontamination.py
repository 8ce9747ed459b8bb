import random
import re

from pricepaths.llm.decontamination import benchmark_hits

WORD = re.compile(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+")


def split(text):
    return WORD.findall(re.sub("[A-Z]", lambda m: m.group().lower(), text or ""))


def compared_everywhere(text, items, window):
    words, hit, found = split(text), set(), set()
    for item, other in items:
        other = split(other)
        size = min(window, len(other))
        passages = {tuple(other[i : i + size]) for i in range(len(other) - size + 1)} if other else set()
        for start in range(len(words) - size + 1 if size else 0):
            if tuple(words[start : start + size]) in passages:
                hit.update(range(start, start + size))
                found.add("" if item is None else str(item))
    return len(words), len(hit), sorted(found)


def test_hits_match_comparing_every_position(spark, documents):
    rng = random.Random(5)
    text = lambda n: " ".join(rng.choice(["ab", "Ba", "c", "É", "7"]) for _ in range(n))
    items = [(i, text(rng.randint(0, 14))) for i in range(12)] + [(None, "c c c"), (3, None), (20, "?!"), (4, text(9))]
    rows = [(i, text(rng.randint(0, 60))) for i in range(60)] + [(100, None), (101, ""), (102, "-- ++")]
    rows += [(200 + n, text(5) + ",\n" + (t or "") + "; " + text(5)) for n, (_, t) in enumerate(items)]
    benchmark = spark.createDataFrame(items, "item_id long, text string")
    for block_words in (200_000, 20):  # one pass, and several
        got = benchmark_hits(documents(rows), benchmark, window=4, block_words=block_words)
        got = {r.doc_id: (r.hits.n_words, r.hits.n_hit, r.hits["items"]) for r in got.collect()}
        assert got == {i: compared_everywhere(t, items, 4) for i, t in rows}


def test_empty_tables(spark, documents):
    none = spark.createDataFrame([], "item_id long, text string")
    assert [r.hits.n_hit for r in benchmark_hits(documents([(1, "a b")]), none).collect()] == [0]
    assert benchmark_hits(documents([]), none).count() == 0
