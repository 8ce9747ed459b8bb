import re

from pyspark.sql import functions as F

from pricepaths.llm.mixing import WORDS, mix_sources, mixed_documents, source_targets


def shared_out(sizes, weights=(5, 2, 1), epochs=1.5, most=2.0):
    """Share words by weight, again and again, until no source is above its limit."""
    names = sorted(sizes, key=lambda s: (s is None, (s or "").encode()))
    weight = {s: weights[i % len(weights)] for i, s in enumerate(names)}
    left, fixed = set(names), {}
    while left:
        rest = epochs * sum(sizes.values()) - sum(fixed.values())
        level = rest / sum(weight[s] for s in left)
        over = {s for s in left if level * weight[s] > most * sizes[s]}
        if not over:
            return fixed | {s: level * weight[s] for s in left}
        fixed |= {s: most * sizes[s] for s in over}
        left -= over
    return fixed


def test_targets_match_repeated_sharing(spark):
    for sizes in (
        {"a": 100, "b": 100, "c": 100, None: 100},
        {"a": 10, "b": 1000, "ä": 0, "Z": 500, "~": 3, None: 7},
        {"x": 5},
        {"x": 0, None: 0},
    ):
        table = spark.createDataFrame(list(sizes.items()), "source string, source_size long")
        got = {r.source: r.target for r in source_targets(table).collect()}
        want = shared_out(sizes)
        assert got.keys() == want.keys()
        assert all(abs(got[s] - want[s]) < 1e-6 for s in want)


def test_mix_reaches_its_targets_and_repeats(documents):
    rows = [(i, "w " * (1 + i * 7 % 90), "en", [None, "a", "b", "c", "d"][min(i % 9, 4)]) for i in range(3000)]
    rows += [(9001, None, None, "a"), (9002, "", None, None), (9003, "x\x0by z \t q", None, "b")]
    docs = documents(rows)
    copies = mix_sources(docs, seed=3)
    out = {r.id: r for r in copies.collect()}
    assert len(out) == len(rows)
    words = {i: len(re.findall(WORDS, t or "", re.ASCII)) for i, t, *_ in rows}
    assert {i: r["size"] for i, r in out.items()} == words
    for source in (None, "a", "b", "c", "d"):
        mine = [r for r in out.values() if r.source == source]
        assert abs(sum(r.copies * r["size"] for r in mine) - mine[0].target) <= 2
        assert max(r.copies for r in mine) <= 2
    again = mix_sources(docs.repartition(7), seed=3)
    assert {r.id: r.copies for r in again.collect()} == {i: r.copies for i, r in out.items()}
    corpus = mixed_documents(docs, seed=3)
    assert corpus.columns == docs.columns
    assert {r.doc_id: r["count"] for r in corpus.groupBy("doc_id").count().collect()} == {
        i: r.copies for i, r in out.items() if r.copies
    }


def test_chances_follow_importance_and_add_up_to_the_target(documents):
    docs = documents([(i, "w " * (1 + i % 50), None, "s" if i % 4 else "t") for i in range(8000)])
    docs = docs.withColumn("liked", F.when(F.col("doc_id") % 3 == 0, 4.0).otherwise(1.0))
    for settings in ({"importance": "liked"}, {}):
        rows = mix_sources(docs, weights=(1, 2), epochs=0.6, **settings).collect()
        for source in "st":
            mine = [r for r in rows if r.source == source]
            certain = int(mine[0].target // mine[0].source_size) if mine[0].source_size else 0
            wanted = mine[0].target - certain * mine[0].source_size
            assert abs(sum(r.chance * r["size"] for r in mine) - wanted) < 0.01 * wanted
            assert abs(sum(r.copies * r["size"] for r in mine) - mine[0].target) <= 2
            # Documents are taken about as often as their chance says.
            for low, high in ((0, 0.3), (0.3, 0.6), (0.6, 1)):
                some = [r for r in mine if low < r.chance <= high]
                if len(some) > 400:
                    assert abs(sum(r.copies - certain - r.chance for r in some)) < 0.06 * len(some)
        assert len({r.chance for r in rows if r.source == "s"}) > 1


def test_rows_that_share_an_id_or_have_none_are_drawn_one_by_one(documents):
    text = lambda i: "w " * (1 + i % 20)
    rows = [(7, text(i), None, "a") for i in range(500)] + [(None, text(i), None, "a") for i in range(500)]
    rows += [(8, "the same words", None, "b")] * 500 + [(None, "the same words", None, "b")] * 500
    rows += [(i + 10, text(i), None, "c") for i in range(3000)]
    copies = mix_sources(documents(rows)).collect()
    assert len(copies) == len(rows)
    for source in "abc":
        mine = [r for r in copies if r.source == source]
        assert abs(sum(r.copies * r["size"] for r in mine) - mine[0].target) <= 3
        assert len({r.copies for r in mine}) > 1 or mine[0].target == 2 * mine[0].source_size


def test_no_documents(documents):
    docs = documents([])
    assert mix_sources(docs).count() == 0 and mixed_documents(docs).columns == docs.columns
