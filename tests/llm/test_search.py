import math
import random
import re
from collections import Counter

import pytest

from pricepaths.llm.search import search_items

TERMS = re.compile("[^\\x00-\\x2F\\x3A-\\x40\\x5B-\\x60\\x7B-\\x7F]+")


def terms(text):
    return [re.sub("[A-Z]", lambda m: m[0].lower(), t) for t in TERMS.findall(text or "")]


def by_hand(docs, items, most):
    """Every document scored for every item."""
    bags = [(key, Counter(terms(text))) for key, text in docs if terms(text)]
    total, corpus = sum(sum(bag.values()) for _, bag in bags), len(bags)
    holding = Counter(t for _, bag in bags for t in bag)
    wanted = {}
    for item, text in items:
        wanted.setdefault(item, set()).update(terms(text))
    out = []
    for item, query in wanted.items():
        scored = []
        for key, bag in bags:
            m = 50 + 50 * sum(bag.values()) * corpus // total
            score = 0
            for t in query & bag.keys():
                weight = math.floor(1000 * math.log((2 * corpus + 2) / (2 * holding[t] + 1)))
                score += weight * (10**9 * bag[t] // (1000 * bag[t] + 20 * m))
            if score > 0:
                scored.append((-score, key is None, key))
        out += [(item, i, key, -score) for i, (score, _, key) in enumerate(sorted(scored, key=lambda s: s[:2] + (s[2] or 0,))[:most], 1)]
    return sorted(out, key=str)


@pytest.mark.parametrize("settings", [{}, {"block_terms": 30, "cells": 500}])
def test_ranks_match_scoring_every_pair(spark, documents, settings):
    rng = random.Random(8)
    names = [f"w{i}" for i in range(80)] + ["É", "é", "12", "Word", "WORD"]
    text = lambda longest: rng.choice(" .\n_").join(rng.choices(names, [1 / (i + 1) for i in range(len(names))], k=rng.randint(0, longest)))
    docs = [(i, text(60)) for i in range(700)] + [(None, "w1 w2"), (None, None), (3, "w70"), (3, "w70"), (9000, "w1 " * 30_000), (-5, "")]
    docs += [(i, "w79 same text") for i in range(2000, 2100)]
    items = [(i, text(25)) for i in range(40)] + [(None, "w3 w4"), (7, "w9 w79"), (7, "w9 w79"), (50, None), (51, "nowhere"), (52, "text w79")]
    table = spark.createDataFrame(items, "item_id long, text string")
    for most in (1, 20):
        found = search_items(documents(docs).repartition(5), table, most, **settings).collect()
        assert sorted(((r.item, r.rank, r.id, r.score) for r in found), key=str) == by_hand(docs, items, most)


def test_nothing_to_search(spark, documents):
    items = spark.createDataFrame([("a", "one")], "item_id string, text string")
    docs = documents([(1, "one two")])
    assert [tuple(r)[:3] for r in search_items(docs, items).collect()] == [("a", 1, 1)]
    assert search_items(documents([]), items).count() == search_items(docs, items.limit(0)).count() == 0
