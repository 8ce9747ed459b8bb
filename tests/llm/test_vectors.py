import numpy as np

from pricepaths.llm.vectors import FlatGraph, duplicate_vectors, recall

SCHEMA = "vec_id long, embedding array<float>, label int"


def near_copies(seed, centres, copies, noise=0.03, size=16):
    rng = np.random.default_rng(seed)
    base = rng.normal(size=(centres, size))
    out = np.repeat(base / np.linalg.norm(base, axis=1, keepdims=True), copies, axis=0)
    return (out + rng.normal(0, noise, out.shape)).astype(np.float32)


def compared(rows, least=0.93):
    """Links and components from all pairs."""
    good = [(i, np.array(v, dtype=np.float64), l) for i, v, l in rows if l is not None and v and None not in v and np.isfinite(v).all() and any(v)]
    ids = [i for i, _, _ in good]
    unit = np.stack([v / np.linalg.norm(v) for _, v, _ in good])
    labels = np.array([l for _, _, l in good])
    near = (unit @ unit.T >= least) & (labels[:, None] == labels)
    out = {i: (0, i) for i, _, _ in rows}
    part = list(ids)
    for _ in ids:
        new = [min(part[j] for j in np.flatnonzero(row)) for row in near]
        if new == part:
            break
        part = new
    return out | {i: (int(near[n].sum()) - 1, part[n]) for n, i in enumerate(ids)}


def test_links_and_odd_rows(spark):
    vectors = near_copies(1, 60, 6).tolist()
    rows = [(i, v, i % 12 // 6) for i, v in enumerate(vectors)]
    rows += [(1000 + i, vectors[0], 0) for i in range(5)]  # exact copies
    rows += [(2000, None, 0), (2001, [0.0] * 16, 0), (2002, vectors[0], None), (2003, [float("nan")] * 16, 0)]
    rows += [(2004, [None] * 16, 0), (2005, [], 0), (2006, [float("inf")] + [1.0] * 15, 0)]
    got = duplicate_vectors(spark.createDataFrame(rows, SCHEMA)).collect()
    assert {r.id: (r.n_links, r.component) for r in got} == compared(rows)


def test_vectors_of_two_lengths_and_without_id(spark):
    long, short, other = [1.0] * 16, [1.0] * 8, [1.0, -1.0] * 8
    rows = [(1, long, 0), (2, long, 0), (3, long, 0), (4, short, 0), (5, short, 0), (None, other, 0), (None, short, 0)]
    got = duplicate_vectors(spark.createDataFrame(rows, SCHEMA)).collect()
    assert sorted((r.id or 0, r.n_links, r.component) for r in got if r.component) == [
        (0, 2, 4), (1, 2, 1), (2, 2, 1), (3, 2, 1), (4, 2, 4), (5, 2, 4)
    ]
    assert [(r.id, r.n_links) for r in got if r.component is None] == [(None, 0)]


def test_recall_over_several_clusters(spark):
    rows = [(i, v, 0) for i, v in enumerate(near_copies(2, 1200, 3, size=32).tolist())]
    table = spark.createDataFrame(rows, SCHEMA)
    found = duplicate_vectors(table, cluster_size=500)
    got = {r.id: r.n_links for r in found.collect()}
    want = compared(rows)
    assert all(got[i] <= want[i][0] for i in got)
    assert sum(got.values()) >= 0.95 * sum(n for n, _ in want.values())
    assert recall(table, found) >= 0.95


def test_recall_with_many_clusters(spark):
    # Pairs at a cosine of about 0.935, with some 60 clusters to fall apart into.
    rng = np.random.default_rng(4)
    one, aside = rng.normal(size=(2, 3000, 64))
    one /= np.linalg.norm(one, axis=1, keepdims=True)
    aside -= (aside * one).sum(axis=1, keepdims=True) * one
    aside /= np.linalg.norm(aside, axis=1, keepdims=True)
    both = np.concatenate((one, 0.935 * one + np.sqrt(1 - 0.935**2) * aside))
    table = spark.createDataFrame([(i, v, 0) for i, v in enumerate(both.tolist())], SCHEMA)
    assert recall(table, duplicate_vectors(table, cluster_size=100), queries=6000) >= 0.9


def test_a_crowd_of_close_vectors_is_searched_in_blocks(spark):
    crowd = near_copies(5, 1, 700, noise=0.05)
    rows = [(i, v, 0) for i, v in enumerate(np.concatenate((crowd, near_copies(6, 50, 4))).tolist())]
    rows += [(5000, rows[0][1], 0)]
    got = duplicate_vectors(spark.createDataFrame(rows, SCHEMA), cluster_size=100, most_vectors=90).collect()
    want = compared(rows)
    found = {r.id: r.n_links for r in got}
    assert all(found[i] <= want[i][0] for i in found)
    assert sum(found.values()) >= 0.98 * sum(n for n, _ in want.values())


def test_graph_finds_nearest(spark):
    vectors = near_copies(3, 500, 4, noise=0.08, size=24)
    vectors /= np.linalg.norm(vectors, axis=1, keepdims=True)
    graph = FlatGraph(vectors)
    graph.build()
    score = vectors @ vectors.T
    np.fill_diagonal(score, -1)
    found = graph.search(vectors, own=np.arange(len(vectors)))
    hit = [(score.argmax(axis=1)[i] == row[:4]).any() for i, row in enumerate(found)]
    assert np.mean(hit) > 0.95
    assert (graph.out >= 0).sum(axis=1).max() <= 2 * graph.degree


def test_no_vectors(spark):
    assert duplicate_vectors(spark.createDataFrame([], SCHEMA)).count() == 0
