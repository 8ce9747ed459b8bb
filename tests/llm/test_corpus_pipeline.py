"""The stages one by one and in a row; all texts are made up."""

import random

import pytest

import corpus_pipeline as pipeline

TEXT = {
    "en": "the house by the river was old and the people who lived there were kind to everyone",
    "de": "das haus am fluss war alt und die leute die dort wohnten waren freundlich zu allen",
}
PASSAGE = "seven green parrots quietly read a very long letter about winter weather"


@pytest.fixture()
def warehouse(spark, scratch):
    """A folder with a benchmark table; returns it and a function that makes documents with clashing columns."""
    spark.createDataFrame([("q1", PASSAGE), ("q2", None)], "item_id string, text string").write.parquet(f"{scratch}/benchmark.parquet")
    schema = "doc_id long, text string, lang string, source string, n_chars long, "
    schema += "language string, hits int, _row int, more int, mask string, document string"

    def make(rows):
        return spark.createDataFrame([(*r, len(r[1] or ""), "mine", 1, 2, 3, "m", "d") for r in rows], schema)

    return scratch, make


def rows():
    rng = random.Random(2)
    out = []
    for i in range(120):
        lang = "en" if i % 3 else "de"
        words = TEXT[lang].split() + [f"{lang}{rng.randint(0, 10**6)}x" for _ in range(12)]
        rng.shuffle(words)
        out.append((i, " ".join(words), lang if i % 5 else None, f"s{i % 4}"))
    return out


ODD = [(None, None, None, None), (900, "", "en", "s1"), (901, "12 34 !", None, None), (1, "same words here", "en", None), (1, "same words here", "en", None)]


@pytest.mark.parametrize("place", range(len(pipeline.STAGES)))
def test_each_stage_keeps_columns_and_handles_odd_rows(spark, warehouse, place):
    folder, make = warehouse
    name, stage = pipeline.STAGES[place]
    docs = make(rows() + ODD)
    out = stage(spark, docs, folder)
    assert out.columns == docs.columns + ["shard"] * (name == "sharding")
    kept = out.collect()
    assert {(r.language, r.hits, r._row, r.more, r.mask, r.document) for r in kept} == {("mine", 1, 2, 3, "m", "d")}
    ids = {r.doc_id for r in kept}
    if name in ("near_duplicates", "benchmark_decontamination", "language_id"):
        assert ids >= set(range(120))
    if name == "language_id":
        assert not ids & {None, 900, 901} and all(r.lang for r in kept)
        assert [r.lang for r in kept if r.doc_id == 0] == ["de"]
    if name == "near_duplicates":
        assert sum(r.text == "same words here" for r in kept) == 1
    empty = stage(spark, make([]), folder)
    assert empty.columns == out.columns and empty.count() == 0


def test_whole_run(spark, warehouse):
    folder, make = warehouse
    copies = [(500 + i, rows()[i][1], None, "s1") for i in range(20)]
    leaked = [(700, f"{TEXT['en']} {PASSAGE} {TEXT['en']}", "en", "s2")]
    make(rows() + ODD + copies + leaked).write.parquet(f"{folder}/documents.parquet")
    out = pipeline.run(spark, folder).collect()
    ids = {r.doc_id for r in out}
    assert ids and not ids & {None, 700, 900, 901, *range(500, 520)}
    assert {r.shard for r in out} <= set(range(8))
