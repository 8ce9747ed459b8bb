import random

import numpy as np
import xxhash

from pricepaths.llm.components import connected_components
from pricepaths.llm.simhash import GrayIndex, fingerprint, fingerprint_links, keep_one_of_each, simhash_groups


def voted(text, shingle=3):
    words = (text or "").encode().lower().split()
    runs = [words[i : i + shingle] for i in range(len(words) - shingle + 1)] or [words]
    votes = [xxhash.xxh64_intdigest(b" ".join(r), 42) for r in runs] if words else []
    return sum(1 << b for b in range(64) if 2 * sum(v >> b & 1 for v in votes) > len(votes))


def reachable(nodes, linked):
    """Smallest node reachable from each, by walking all pairs."""
    out = {}
    for start in sorted(nodes):
        todo = [start]
        while todo:
            node = todo.pop()
            if node not in out:
                out[node] = start
                todo += [n for n in nodes if n not in out and linked(node, n)]
    return out


def test_fingerprint_is_the_majority_vote():
    rng = random.Random(1)
    texts = [None, "", " \n ", "one", "One two", "a b c", "É x y z É"]
    texts += [" ".join(rng.choices("abcdefgh", k=rng.randint(1, 80))) for _ in range(40)]
    for text in texts:
        bits = fingerprint(None if text is None else text.encode())
        assert bits % (1 << 64) == voted(text)


def test_index_finds_every_close_pair():
    rng = np.random.default_rng(2)
    centres = rng.integers(0, 1 << 63, 40, dtype=np.uint64)
    flips = np.uint64(1) << rng.integers(0, 64, (40, 30, 3)).astype(np.uint64)
    bits = np.unique(np.concatenate([centres, (centres[:, None] ^ np.bitwise_xor.reduce(flips, axis=2)).ravel()]))
    index = GrayIndex(bits)
    for distance in (0, 2, 3):
        found = {(int(q), int(p)) for qs, ps in index.within(index.bits, distance, step=64) for q, p in zip(qs, ps)}
        close = np.bitwise_count(index.bits[:, None] ^ index.bits) <= distance
        assert found == set(zip(*map(np.ndarray.tolist, np.nonzero(close))))


def test_links_connect_what_is_close(spark):
    rng = random.Random(3)
    bits = {rng.getrandbits(64) for _ in range(30)}
    for _ in range(400):  # chains and clusters of close fingerprints
        bits.add(rng.choice(sorted(bits)) ^ (1 << rng.randrange(64)) ^ (1 << rng.randrange(64)) * rng.randrange(2))
    signed = lambda b: b - (1 << 64) if b >> 63 else b
    table = spark.createDataFrame([(signed(b),) for b in bits], "fingerprint long")
    found = {r.node: r.component for r in connected_components(fingerprint_links(table, 2, groups=16)).collect()}
    want = reachable({signed(b) for b in bits}, lambda a, b: ((a ^ b) % (1 << 64)).bit_count() <= 2)
    assert {n: found.get(n, n) for n in want} == want


def test_groups_are_named_by_their_smallest_id(documents):
    long = " ".join(f"w{i}" for i in range(400))
    rows = [(9, long), (3, long + " end"), (7, long), (5, "other words here"), (11, None), (12, ""), (13, "\t")]
    docs = documents(rows)
    out = {r.id: r.component for r in simhash_groups(docs).collect()}
    marks = {i: voted(t) for i, t in rows}
    assert out == reachable(set(marks), lambda a, b: (marks[a] ^ marks[b]).bit_count() <= 2)
    assert out[9] == out[7] and out[11] == out[12] == out[13] == 11
    kept = keep_one_of_each(docs)
    assert kept.columns == docs.columns
    assert {r.doc_id for r in kept.collect()} == {i for i, c in out.items() if i == c}
    assert simhash_groups(documents([])).count() == 0


def test_one_row_of_each_group_stays_whatever_its_id(documents):
    texts = {name: " ".join(f"{name}{i}" for i in range(50)) for name in "abcd"}
    rows = [(1, "a"), (1, "a"), (2, "a"), (2, "b"), (None, "b"), (None, "c"), (None, "c"), (None, "d"), (4, "d")]
    kept = keep_one_of_each(documents([(i, texts[name]) for i, name in rows])).collect()
    assert sorted((r.text[0], r.doc_id) for r in kept) == [("a", 1), ("b", 2), ("c", None), ("d", 4)]


def test_components_of_chains_stars_and_repeats(spark):
    links = [(i, i + 1) for i in range(50)] + [(100, i) for i in range(101, 140)] + [(7, 7), (200, 201), (201, 200)]
    table = spark.createDataFrame(links, "a long, b long")
    out = {r.node: r.component for r in connected_components(table).collect()}
    want = {i: 0 for i in range(1, 51)} | {i: 100 for i in range(101, 140)} | {201: 200}
    assert out == want
