"""Near-duplicate embeddings through a robust-pruned flat graph.

Vectors are dealt to overlapping clusters.  Every cluster builds a graph in
which each vector points to a few close ones in different directions; the
lists a vector gets in several clusters are united.  A search walks the graph
greedily from its medoid, widens to everything within range, and verifies
each link in double precision.
"""

from __future__ import annotations

import math

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from pricepaths.llm.components import connected_components
from pricepaths.llm.simhash import _spanning
from pricepaths.llm.texts import unit_interval
from pricepaths.plans.workspace import materialise, new_run_dir


class FlatGraph:
    """A navigable graph over the rows of a matrix of unit vectors."""

    def __init__(self, vectors: np.ndarray, degree: int = 24, width: int = 32, spread: float = 1.2):
        self.vectors = vectors
        self.degree, self.width, self.spread = degree, width, spread
        self.out = np.full((len(vectors), 2 * degree), -1, dtype=np.int64)
        self.medoid = int(np.argmax(vectors @ vectors.mean(axis=0)))

    def build(self, seed: int = 0) -> None:
        """Insert the vectors in growing batches, then search all of them once more.

        The second pass lets vectors of one batch find each other.
        """
        order = np.random.default_rng(seed).permutation(len(self.vectors))
        order = np.concatenate(([self.medoid], order[order != self.medoid]))
        done = 1
        while done < len(order):
            size = min(done, 512)
            self._insert(order[done : done + size])
            done += size
        for start in range(0, len(order), 512):
            self._insert(order[start : start + 512])

    def search(self, queries: np.ndarray, width: int | None = None, own: np.ndarray | None = None) -> np.ndarray:
        """The closest vectors found for every query, best first, -1 where there are fewer.

        ``own`` names a row that is no answer to the query.
        """
        width = width or self.width
        rows = np.arange(len(queries))[:, None]
        beam = np.full((len(queries), width), -1, dtype=np.int64)
        beam[:, 0] = self.medoid
        close = np.where(beam >= 0, queries @ self.vectors[self.medoid][:, None], -np.inf)
        opened = beam < 0
        while not opened.all():
            # The best places not opened yet, a few at a time.
            pick = np.argsort(opened, axis=1, kind="stable")[:, :4]
            nodes = np.where(opened[rows, pick], -1, beam[rows, pick])
            opened[rows, pick] = True
            near = np.where(nodes[:, :, None] >= 0, self.out[nodes], -1).reshape(len(queries), -1)
            near = np.sort(near, axis=1)
            near[:, 1:][near[:, 1:] == near[:, :-1]] = -1
            known = (near[:, :, None] == beam[:, None, :]).any(axis=2)
            near[known] = -1
            score = np.einsum("qnd,qd->qn", self.vectors[near], queries)
            score[near < 0] = -np.inf
            beam = np.concatenate((beam, near), axis=1)
            close = np.concatenate((close, score), axis=1)
            opened = np.concatenate((opened, near < 0), axis=1)
            best = np.argsort(-close, axis=1, kind="stable")[:, :width]
            beam, close, opened = beam[rows, best], close[rows, best], opened[rows, best]
        if own is not None:
            beam[beam == own[:, None]] = -1
        return beam

    def _insert(self, nodes: np.ndarray) -> None:
        found = self.search(self.vectors[nodes], own=nodes)
        self._prune(nodes, np.concatenate((found, self.out[nodes]), axis=1))
        # Links back, into free places; full lists are pruned.
        source = np.repeat(nodes, self.out.shape[1])
        target = self.out[nodes].ravel()
        source, target = source[target >= 0], target[target >= 0]
        new = ~(self.out[target] == source[:, None]).any(axis=1)
        order = np.argsort(target[new], kind="stable")
        source, target = source[new][order], target[new][order]
        place = np.arange(len(target)) - np.searchsorted(target, target)
        place += (self.out[target] >= 0).sum(axis=1)
        fits = place < self.out.shape[1]
        self.out[target[fits], place[fits]] = source[fits]
        full = np.unique(target)
        full = full[(self.out[full] >= 0).sum(axis=1) > self.degree]
        for start in range(0, len(full), 512):
            part = full[start : start + 512]
            self._prune(part, self.out[part])

    def _prune(self, nodes: np.ndarray, candidates: np.ndarray) -> None:
        """Keep close candidates, but none that a kept one is much closer to."""
        candidates = np.sort(candidates, axis=1)
        candidates[:, 1:][candidates[:, 1:] == candidates[:, :-1]] = -1
        vectors = self.vectors[candidates]
        far = 1 - np.einsum("qcd,qd->qc", vectors, self.vectors[nodes])
        far[candidates < 0] = np.inf
        between = 1 - vectors @ vectors.transpose(0, 2, 1)
        rows = np.arange(len(nodes))
        kept = np.full((len(nodes), self.out.shape[1]), -1, dtype=np.int64)
        alive = np.isfinite(far)
        for place in range(self.degree):
            best = np.where(alive, far, np.inf).argmin(axis=1)
            some = alive[rows, best]
            if not some.any():
                break
            kept[some, place] = candidates[some, best[some]]
            alive &= ~((self.spread * between[rows, best] <= far) & some[:, None])
            alive[rows, best] = False
        self.out[nodes] = kept


def _unit(column: pd.Series) -> np.ndarray:
    vectors = np.stack(column.to_numpy()).astype(np.float64)
    # Scaled first, so that very long and very short vectors keep a finite norm.
    vectors /= np.abs(vectors).max(axis=1, keepdims=True)
    return vectors / np.linalg.norm(vectors, axis=1, keepdims=True)


def _range_links(graph: FlatGraph, exact: np.ndarray, least: float):
    """All links of at least ``least`` inside the regions that the search finds in range."""
    n = len(exact)
    region = np.arange(n)
    for start in range(0, n, 512):
        nodes = np.arange(start, min(start + 512, n))
        near = np.concatenate((graph.search(graph.vectors[nodes], own=nodes), graph.out[nodes]), axis=1)
        score = np.einsum("qnd,qd->qn", graph.vectors[near], graph.vectors[nodes])
        row, place = np.nonzero((near >= 0) & (score >= least - 1e-4))
        _spanning(nodes[row], near[row, place], region)
    # Links of some vectors by brute force: if regions split too many of them, everything is compared.
    some = np.random.default_rng(0).permutation(n)[:256]
    row, other = np.nonzero(exact[some] @ exact.T >= least)
    row = some[row]
    row, other = row[row != other], other[row != other]
    if len(row) and np.mean(region[row] == region[other]) < 0.98:
        region[:] = 0
    order = np.argsort(region, kind="stable")
    for members in np.split(order, np.flatnonzero(np.diff(region[order])) + 1):
        if len(members) == 1:
            continue
        # Compared block by block, so that memory does not grow with the square of a region.
        blocks = [members[start : start + 2048] for start in range(0, len(members), 2048)]
        for part in blocks:
            for others in blocks:
                row, place = np.nonzero(exact[part] @ exact[others].T >= least)
                one, other = part[row], others[place]
                yield one[one != other], other[one != other]


def _centres(vectors: DataFrame, size: int, most: int) -> dict[str, np.ndarray]:
    """Cluster centres of every label with more than about ``size`` vectors.

    They are drawn from the vectors, at most about ``most`` in all, and no two
    are close, so that a crowd of near copies stays in one cluster.
    """
    counts = {r["label"]: r["count"] for r in vectors.groupBy("label").count().where(F.col("count") > size).collect()}
    if not counts:
        return {}
    size = max(size, math.ceil(sum(counts.values()) / most))
    drawn = vectors.where(F.col("label").isin(list(counts))).where(unit_interval(7, F.col("vector")) < 1 / size)
    found: dict[str, np.ndarray] = {}
    for row in drawn.select("label", "vector").orderBy("label", "id").toLocalIterator():
        centre = _unit(pd.Series([row.vector]))
        others = found.get(row.label)
        if others is None:
            found[row.label] = centre
        elif (others @ centre[0]).max() < 0.8:
            found[row.label] = np.concatenate((others, centre))
    return found


def _reach(need: np.ndarray, weight: np.ndarray, covered: float) -> float:
    """The least margin that is enough for the share ``covered`` of the weight."""
    order = np.argsort(need)
    total = np.cumsum(weight[order])
    return float(need[order][np.searchsorted(total, covered * total[-1])]) if len(need) else 0.0


def _margins(
    vectors: DataFrame, centres: dict[str, np.ndarray], least: float, covered: float = 0.96, most: int = 16384
) -> dict[str, float]:
    """How far behind its nearest centre another one may be to get a vector too, by label.

    A link is found if the one vector is also in the nearest cluster of the
    other.  The margin is enough for the share ``covered`` of the links that
    some vectors of the label have to all others, counted by link and by
    vector, and of invented links at the cosine ``least``, since real ones can
    be too rare to be drawn.  At most about ``most`` vectors are drawn.
    """
    centres = {label: c for label, c in centres.items() if len(c) > 1}
    if not centres:
        return {}
    each = min(400, most / len(centres))
    crowds = vectors.where(F.col("label").isin(list(centres)))
    counts = crowds.groupBy("label").count()
    drawn = crowds.join(counts, "label").where(unit_interval(13, F.col("vector")) < each / F.col("count"))
    drawn = drawn.select("label", "id", "vector").toPandas().sort_values(["label", "id"])
    asked, needs = {}, {}
    rng = np.random.default_rng(0)
    for label, part in drawn.groupby("label"):
        unit, c = _unit(part["vector"]), centres[label]
        home = (unit @ c.T).argmax(axis=1)
        asked[label] = part["id"].to_numpy(), unit, home
        unit, home = np.repeat(unit, 5, axis=0), np.repeat(home, 5)
        aside = rng.normal(size=unit.shape)
        aside -= (aside * unit).sum(axis=1, keepdims=True) * unit
        aside /= np.maximum(np.linalg.norm(aside, axis=1, keepdims=True), 1e-12)
        score = (least * unit + math.sqrt(max(0.0, 1 - least**2)) * aside) @ c.T
        needs[label] = _reach(score.max(axis=1) - score[np.arange(len(score)), home], np.ones(len(score)), covered)
    shared = vectors.sparkSession.sparkContext.broadcast((centres, asked))

    def measure(batches):
        centres, asked = shared.value
        for batch in batches:
            for label, part in batch.groupby("label"):
                if label not in asked:
                    continue
                ids, unit, home = asked[label]
                others = _unit(part["vector"])
                score = others @ centres[label].T
                one, other = np.nonzero((unit @ others.T >= least) & (ids[:, None] != part["id"].to_numpy()))
                need = score[other].max(axis=1) - score[other, home[one]]
                links = pd.DataFrame({"label": label, "id": ids[one], "need": np.ceil(need * 100).astype(np.int64)})
                yield links.groupby(["label", "id", "need"]).size().reset_index(name="links")

    true = crowds.select("label", "id", "vector").mapInPandas(measure, "label string, id long, need long, links long")
    true = true.groupBy("label", "id", "need").agg(F.sum("links").alias("links")).toPandas()
    for label, part in true.groupby("label"):
        links, need = part["links"].to_numpy(), part["need"].to_numpy() / 100
        alike = links / part.groupby("id")["links"].transform("sum").to_numpy()
        needs[label] = max(needs[label], _reach(need, links, covered), _reach(need, alike, covered))
    return needs


def duplicate_vectors(
    table: DataFrame,
    key: str = "vec_id",
    vector: str = "embedding",
    label: str = "label",
    least: float = 0.93,
    cluster_size: int = 4000,
    most_centres: int = 16384,
    most_vectors: int = 16000,
) -> DataFrame:
    """``id``, ``n_links`` and ``component`` of every vector.

    Vectors of one label and length link when their cosine is at least ``least``.
    Equal vectors are one node of the graph, however many there are.  Every
    vector is searched for in its nearest cluster, and is also in all clusters
    that are nearly as close; how nearly is measured for each label, see
    :func:`_margins`.  No link below ``least`` is returned; a few above may be
    missed, at most about one in ten, see :func:`recall`.

    A cluster of more than ``most_vectors`` is searched in blocks.  Each block
    has a graph of its own, and every two blocks are compared by one task, so
    no group exceeds twice that size.

    A vector that is null, empty, zero or not finite, or without a label, has
    no links and is its own component.  Rows without an id belong to their
    component but never name it.
    """
    run = new_run_dir(table.sparkSession, "vectors")
    plain = table.select(F.col(key).alias("name"), F.col(label).alias("label"), F.col(vector).cast("array<double>").alias("vector"))
    finite = F.forall("vector", lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    good = F.col("label").isNotNull() & finite & F.exists("vector", lambda x: x != 0)
    plain = plain.withColumn("good", F.coalesce(good, F.lit(False)))
    # From here on a label is one only together with the length of its vectors.
    plain = plain.withColumn("label", F.concat(F.size("vector").cast("string"), F.lit(":"), F.col("label").cast("string")))
    plain = materialise(plain, f"{run}/vectors")
    nodes = plain.where("good").groupBy("label", "vector").agg(F.min("name").alias("name"), F.count("*").alias("copies"))
    # Numbered in the order of their names, so the smallest node of a component has its smallest name.
    nodes = nodes.orderBy(F.asc_nulls_last("name"), "label", "vector").withColumn("id", F.monotonically_increasing_id())
    nodes = materialise(nodes, f"{run}/nodes")
    centres = _centres(nodes, cluster_size, most_centres)
    shared = table.sparkSession.sparkContext.broadcast((centres, _margins(nodes, centres, least)))

    @F.pandas_udf(T.ArrayType(T.IntegerType()))
    def clusters(labels: pd.Series, vectors: pd.Series) -> pd.Series:
        centres, margins = shared.value
        out = pd.Series([[0]] * len(labels), index=labels.index)
        for name, part in vectors.groupby(labels):
            if name in margins:
                score = _unit(part) @ centres[name].T
                order = np.argsort(-score, axis=1, kind="stable").astype(np.int32)
                many = (score >= score.max(axis=1, keepdims=True) - margins[name] - 1e-9).sum(axis=1)
                out[part.index] = pd.Series([row[:k] for row, k in zip(order, many)], index=part.index)
        return out

    dealt = nodes.withColumn("clusters", clusters("label", "vector")).select(
        "label", "id", "vector", "copies", F.posexplode("clusters").alias("rank", "cluster")
    )
    dealt = materialise(dealt, f"{run}/clusters")
    # A crowd of close vectors is one cluster, however large; it is dealt out in blocks that fit a task.
    crowds = dealt.groupBy("label", "cluster").count().where(F.col("count") > most_vectors)
    crowds = materialise(crowds.select("label", "cluster", F.ceil(F.col("count") / most_vectors).cast("int").alias("blocks")), f"{run}/crowds")
    dealt = dealt.join(crowds, ["label", "cluster"], "left").withColumn("blocks", F.coalesce("blocks", F.lit(1)))
    dealt = dealt.withColumn("block", F.pmod(F.xxhash64("id", F.lit(17)), F.col("blocks")).cast("int"))

    def build(group: pd.DataFrame) -> pd.DataFrame:
        group = group.sort_values("id", ignore_index=True)
        graph = FlatGraph(_unit(group["vector"]).astype(np.float32))
        graph.build()
        ids = group["id"].to_numpy()
        return pd.DataFrame({"id": ids, "near": [ids[row[row >= 0]] for row in graph.out]})

    lists = materialise(
        dealt.groupBy("label", "cluster", "block").applyInPandas(build, "id long, near array<long>"), f"{run}/lists"
    )
    united = materialise(
        lists.groupBy("id").agg(F.array_distinct(F.flatten(F.collect_list("near"))).alias("near")), f"{run}/graph"
    )

    def search(group: pd.DataFrame) -> pd.DataFrame:
        group = group.sort_values("id", ignore_index=True)
        ids, exact = group["id"].to_numpy(), _unit(group["vector"])
        graph = FlatGraph(exact.astype(np.float32))
        near = [np.searchsorted(ids, x) for x in group["near"]]
        near = [p[(p < len(ids)) & (ids[np.minimum(p, len(ids) - 1)] == x)] for p, x in zip(near, group["near"])]
        graph.out = np.full((len(ids), max(1, *map(len, near))), -1, dtype=np.int64)
        for row, places in enumerate(near):
            graph.out[row, : len(places)] = places
        copies, links, part = group["copies"].to_numpy(), np.zeros(len(ids)), np.arange(len(ids))
        for a, b in _range_links(graph, exact, least):
            links += np.bincount(a, weights=copies[b], minlength=len(ids))
            _spanning(a, b, part)
        home = group["rank"].to_numpy() == 0
        return pd.DataFrame(
            {"id": ids, "links": np.where(home, links, 0).astype(np.int64), "to": ids[part]}
        )

    def compare(group: pd.DataFrame) -> pd.DataFrame:
        """Links between two blocks of a crowd; most of its vectors are close, so all are compared."""
        first = group["block"].to_numpy() == group["block"].min()
        ids, exact, copies = group["id"].to_numpy(), _unit(group["vector"]), group["copies"].to_numpy()
        links, part = np.zeros(len(ids)), np.arange(len(ids))
        one, two = np.flatnonzero(first), np.flatnonzero(~first)
        for start in range(0, len(one), 2048):
            rows = one[start : start + 2048]
            near = exact[rows] @ exact[two].T >= least
            links[rows] += near @ copies[two]
            links[two] += copies[rows] @ near
            row, other = np.nonzero(near)
            _spanning(rows[row], two[other], part)
        home = group["rank"].to_numpy() == 0
        return pd.DataFrame({"id": ids, "links": np.where(home, links, 0).astype(np.int64), "to": ids[part]})

    inside = dealt.join(united, "id").groupBy("label", "cluster", "block").applyInPandas(search, "id long, links long, to long")
    other = F.explode(F.sequence(F.lit(0), F.col("blocks") - 1)).alias("other")
    pairs = dealt.where("blocks > 1").select("*", other).where("other != block")
    pairs = pairs.groupBy("label", "cluster", F.least("block", "other").alias("low"), F.greatest("block", "other").alias("high"))
    across = pairs.applyInPandas(compare, "id long, links long, to long")
    found = materialise(inside.unionByName(across), f"{run}/found")
    parts = connected_components(found.where(F.col("id") != F.col("to")).select("id", "to"))
    totals = found.groupBy("id").agg(F.sum("links").alias("links"))
    roots = parts.select("component").distinct().join(nodes.select(F.col("id").alias("component"), F.col("name").alias("root")), "component")
    result = (
        nodes.join(totals, "id")
        .join(parts.join(roots, "component").withColumnRenamed("node", "id"), "id", "left")
        .select(
            "label",
            "vector",
            (F.col("links") + F.col("copies") - 1).alias("n_links"),
            F.when(F.col("component").isNull(), F.col("name")).otherwise(F.col("root")).alias("component"),
        )
    )
    result = materialise(result, f"{run}/result")
    linked = plain.where("good").join(result, ["label", "vector"]).select(F.col("name").alias("id"), "n_links", "component")
    alone = plain.where("not good").select(
        F.col("name").alias("id"), F.lit(0).cast("long").alias("n_links"), F.col("name").alias("component")
    )
    return linked.unionByName(alone)


def recall(
    table: DataFrame,
    found: DataFrame,
    key: str = "vec_id",
    vector: str = "embedding",
    label: str = "label",
    least: float = 0.93,
    queries: int = 1000,
) -> float:
    """The share of true links that ``found`` has, by brute force for some vectors.

    At most about ``queries`` vectors, drawn by a hash of their id, are
    compared with all rows.  Their vectors must be valid and of one length.
    """
    share = min(1.0, queries / max(1, table.count()))
    drawn = table.where(unit_interval(11, F.col(key)) < share).select(key, vector, label).toPandas()
    drawn = drawn[drawn[label].notna()]
    if drawn.empty:
        return 1.0
    ids, exact, labels = drawn[key].to_numpy(), _unit(drawn[vector]), drawn[label].to_numpy()

    def compare(batches):
        for batch in batches:
            batch = batch[batch[label].notna()]
            if len(batch):
                near = exact @ _unit(batch[vector]).T >= least
                near &= labels[:, None] == batch[label].to_numpy()
                near &= ids[:, None] != batch[key].to_numpy()
                yield pd.DataFrame({"id": ids, "links": near.sum(axis=1)})

    true = table.select(key, vector, label).mapInPandas(compare, "id long, links long").groupBy("id").agg(F.sum("links").alias("links"))
    row = true.join(found, "id").agg(F.sum("links"), F.sum(F.least("links", "n_links"))).first()
    return row[1] / row[0] if row[0] else 1.0
