import random
from dataclasses import replace

from pyspark.sql import functions as F

from pricepaths.llm.toxicity import calibrate, fit_toxicity, judge_toxicity, score_toxicity

# Made-up words stand in for insults.
RUDE = ["grumf", "blarg", "snork"]


def prose(rng, rude, n=40):
    words = ["".join(rng.choices("abcdeo", k=rng.randint(1, 3))) for _ in range(n)]
    for _ in range(3 if rude else 0):
        words[rng.randrange(n)] = rng.choice(RUDE).upper()
    return " ".join(words)


def test_held_out_texts_and_odd_rows(spark, documents):
    rng = random.Random(9)
    docs = documents([(i, prose(rng, i % 3 == 0), "xx", None) for i in range(600)])
    labels = spark.createDataFrame([(i, int(i % 3 == 0)) for i in range(600)] + [(9999, 1), (1, None)], "doc_id long, toxic int")
    model = fit_toxicity(docs, labels)
    fresh = [(i, prose(rng, i % 2 == 0, 20 + i)) for i in range(100)]
    fresh += [(200, None), (201, ""), (202, prose(rng, False, 50_000) + " grumf, blarg! snork")]
    scores = {r.doc_id: r.toxicity for r in score_toxicity(documents(fresh), model).collect()}
    assert all(0 <= s <= 1 for s in scores.values())
    assert sum((scores[i] >= 0.5) == (i % 2 == 0) for i in range(100)) >= 95
    assert scores[200] == scores[201] < 0.5 <= scores[202]


def test_every_language_gets_the_threshold_that_suits_it(spark, documents):
    rng = random.Random(3)
    docs = documents([(i, prose(rng, i % 3 == 0)) for i in range(400)])
    labels = spark.createDataFrame([(i, int(i % 3 == 0)) for i in range(400)], "doc_id long, toxic int")
    model = replace(fit_toxicity(docs, labels, sample=50), learned={0: -(1 << 63), 1: -(1 << 63)})
    # Made-up chances: toxic texts lie above 0.8 in the common language, above 0.3 in the rare one.
    rows = [(i, int(i % 3 == 0), "common" if i < 3000 else "rare") for i in range(3120)]
    judged = [(i, (0.8 if lang == "common" else 0.3) + rng.uniform(0, 0.15) if y else rng.uniform(0, 0.3), lang) for i, y, lang in rows]
    table = spark.createDataFrame(judged, "doc_id long, chance double, lang string").select("doc_id", F.struct("chance", "lang").alias("judged"))
    known = spark.createDataFrame([(i, y) for i, y, _ in rows] + [(0, None), (-1, 1)], "doc_id long, toxic int")
    found = calibrate(model, table, known).thresholds
    assert 0.3 <= found["common"] <= 0.81 and 0.28 <= found["rare"] <= 0.33
    assert calibrate(model, table.limit(0), known).thresholds == {}


def test_chance_follows_the_definition(spark, documents):
    """Scores against a plain walk over words, places and filters."""
    import numpy as np

    from pricepaths.llm.toxicity import PAD, WIDTHS, word_numbers

    rng = random.Random(7)
    docs = documents([(i, prose(rng, i % 2 == 0)) for i in range(200)] + [(500, None), (501, "")])
    labels = spark.createDataFrame([(i, int(i % 2 == 0)) for i in range(200)], "doc_id long, toxic int")
    model = fit_toxicity(docs, labels)
    for row in judge_toxicity(docs, model).collect():
        numbers = word_numbers((row.text or "").encode()).tolist()
        words = numbers[: len(numbers) - max(WIDTHS) + 1]
        hidden = []
        for width, filters in zip(WIDTHS, model.filters):
            for f in range(filters.shape[2]):
                places = [(words + [PAD] * 2)[i : i + width] for i in range(len(words))]
                hidden.append(max(sum(float(np.dot(model.embeddings[w], filters[k, :, f])) for k, w in enumerate(p)) for p in places))
        active = [max(0.0, h + o) for h, o in zip(hidden, model.offsets)]
        chance = 1 / (1 + np.exp(-np.clip(np.dot(active, model.weights) + model.bias, -30, 30)))
        assert abs(chance - row.judged.chance) < 1e-3


def test_nothing_to_learn_from(spark, documents):
    docs = documents([(1, "a b")])
    one = spark.createDataFrame([(1, 0)], "doc_id long, toxic int")
    assert fit_toxicity(docs, one) is None
    assert [r.toxicity for r in score_toxicity(docs, None).collect()] == [0.0]
    assert score_toxicity(documents([]), None).count() == 0
