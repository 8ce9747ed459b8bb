import random
import re
import zlib
from collections import Counter

import pytest

from pricepaths.llm.variants import count_words, group_variants, near_words


def one_edit(a, b):
    if abs(len(a) - len(b)) > 1 or a == b:
        return False
    start = next((i for i, (x, y) in enumerate(zip(a, b)) if x != y), min(len(a), len(b)))
    return a[start + (len(a) >= len(b)) :] == b[start + (len(b) >= len(a)) :]


def by_hand(vocabulary, ratio=10):
    """Every pair compared."""
    out = {}
    for word, n in vocabulary.items():
        near = [w for w in vocabulary if one_edit(word, w)]
        best = min(near, key=lambda w: (-vocabulary[w], w), default=None)
        follows = best is not None and vocabulary[best] >= ratio * n
        out[word] = [n, len(near), best if follows else None, vocabulary[best] if follows else None]
    for word, row in out.items():
        root = word
        while out[root][2] is not None:
            root = out[root][2]
        row.append(root)
    return {w: tuple(r) for w, r in out.items()}


@pytest.mark.parametrize("symbols", [None, 2, 7])
def test_groups_match_comparing_every_pair(spark, symbols):
    rng = random.Random(4)
    vocabulary = {"": 3, "a": 40, "b": 40, "ab": 400, "\U0001d400b": 4, "x" * 5000: 1, "x" * 5001: 20, "x" * 4999 + "y": 9}
    while len(vocabulary) < 600:
        word = list(rng.choice(sorted(vocabulary))[:12] if rng.random() < 0.8 else rng.choices("abcdeéÿ", k=8))
        for _ in range(rng.randint(1, 2)):
            place = rng.randint(0, len(word))
            word[place : place + rng.randint(0, 1)] = rng.choices("abcdeéÿ", k=rng.randint(0, 1))
        vocabulary.setdefault("".join(word), 10 ** rng.randint(0, 5) * rng.randint(1, 3))
    table = spark.createDataFrame([*vocabulary.items(), (None, 5)], "word string, n long")
    got = {r.word: (r.n, r.n_near, r.form, r.form_n, r.root) for r in group_variants(table, symbols=symbols).collect()}
    assert got == by_hand(vocabulary)


def test_words_are_counted_with_a_letter_lost_now_and_then(documents):
    rng = random.Random(6)
    texts = [None, "", "short", "Straße ÉCOLIER×÷ Wörterbuch-Wörterbuch_WÖRTERBUCH", "a" * 100_000]
    texts += [" ".join(rng.choices(["Window", "windows", "WINDOWS", "curtains", "léopards"], k=50)) for _ in range(60)]
    rows = [*enumerate(texts), (7, texts[7]), (None, "nothing nothing")]
    want = Counter()
    for key, text in rows:
        for run in re.findall("[A-Za-z\u00c0-\u00ff]+", text or ""):
            word = re.sub("[A-Z]", lambda m: m[0].lower(), run)
            code = zlib.crc32(f"{'' if key is None else key}:{word}".encode())
            if code % 5 == 0:
                word = word[: code % len(word)] + word[code % len(word) + 1 :]
            want[word] += len(word) >= 7
    got = {r.word: r.n for r in count_words(documents(rows), dropped=5).collect()}
    assert got == {w: n for w, n in want.items() if n}


def test_no_words(spark, documents):
    words = count_words(documents([]))
    assert words.count() == near_words(words).count() == group_variants(words).count() == 0
    with pytest.raises(ValueError):
        group_variants(words, ratio=1)
