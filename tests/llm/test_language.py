import random

from pyspark.sql import functions as F

from pricepaths.llm.language import fit_languages, identify_languages

# Made-up syllables stand in for two languages.
SYLLABLES = {"xx": ["ka", "to", "mi", "ru", "sen"], "yy": ["blö", "gred", "stro", "fim", "wup"]}


def prose(rng, lang, n):
    return " ".join("".join(rng.choices(SYLLABLES[lang], k=rng.randint(1, 3))) for _ in range(n))


def test_held_out_texts_mixtures_and_odd_rows(documents):
    rng = random.Random(4)
    train = documents([(i, prose(rng, lang, 80), lang) for i in range(60) for lang in SYLLABLES])
    model = fit_languages(train)
    rows = [(i, prose(rng, ["xx", "yy"][i % 2], 3 + i)) for i in range(80)]
    rows += [(100, prose(rng, "xx", 300) + " " + prose(rng, "yy", 100)), (101, None), (102, ""), (103, "12 -- !")]
    rows += [(104, prose(rng, "yy", 60000))]
    found = {r.doc_id: r.language for r in identify_languages(documents(rows), model).collect()}
    assert all(found[i].lang == ["xx", "yy"][i % 2] and len(found[i].langs) == 1 for i in range(80))
    assert found[100].lang == "xx" and found[100].langs == ["xx", "yy"] and 0.65 < found[100].share < 0.85
    assert all(found[i].lang == "und" and found[i].share == 0 for i in (101, 102, 103))
    assert found[104].lang == "yy"


def test_nothing_to_learn_from(documents):
    docs = documents([(1, "some text"), (2, None, "xx")]).withColumn("language", F.lit(1))
    model = fit_languages(docs)
    assert model is None
    assert {r.language.lang for r in identify_languages(docs, model).collect()} == {"und"}
    assert fit_languages(documents([])) is None
