"""Ranked lexical search: the best documents for every query item, by a dual-tree search.

A document is a point whose coordinates are what each term would add to a
score; an item is the set of its terms.  Both lie in trees whose nodes hold
the coordinate maxima of everything below.  If not even the maxima of a pair
of nodes reach the weakest score that the items still have to beat, the whole
batch of documents is skipped for the whole batch of items.
"""

from __future__ import annotations

import math
from collections import Counter
from collections.abc import Iterator
from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from pricepaths.llm.decontamination import words
from pricepaths.llm.texts import int_lists, text_parts, utf8
from pricepaths.plans.workspace import materialise, new_run_dir


class MaxTree:
    """Rows of coordinates, below nodes that hold the maxima of ``fan`` nodes each."""

    def __init__(self, rows: np.ndarray, fan: int):
        self.levels, self.fan = [rows], fan
        while len(self.levels[-1]) > 1:
            last = self.levels[-1]
            self.levels.append(np.maximum.reduceat(last, np.arange(0, len(last), fan), axis=0))
        self.top = len(self.levels) - 1

    def below(self, level: int, nodes: np.ndarray) -> np.ndarray:
        """The nodes one level down."""
        children = (nodes[:, None] * self.fan + np.arange(self.fan)).ravel()
        return children[children < len(self.levels[level - 1])]


class DualSearch:
    """The ``most`` best documents of every item among all that were added."""

    def __init__(self, items: list[np.ndarray], terms: int, most: int):
        wanted = np.zeros((len(items), terms), bool)
        for row, numbers in enumerate(items):
            wanted[row, numbers] = True
        self.items, self.most = MaxTree(wanted, fan=4), most
        self.terms = [[np.flatnonzero(node) for node in level] for level in self.items.levels]
        # Scores, whether the id is missing, and ids of the best documents, best first.
        self.best = [(np.zeros(0, np.int64), np.zeros(0, bool), np.zeros(0, np.int64)) for _ in items]
        self.weakest = np.ones(len(items), np.int64)

    def add(self, ids: np.ndarray, missing: np.ndarray, coordinates: np.ndarray) -> None:
        """Search some documents, a row of coordinates each."""
        # Documents with the same strongest term share a node, which keeps its maxima low.
        order = np.argsort(coordinates.argmax(axis=1), kind="stable")
        ids, missing, docs = ids[order], missing[order], MaxTree(coordinates[order], fan=8)
        todo = [(docs.top, np.zeros(1, np.int64), self.items.top, 0)]
        while todo:
            depth, nodes, level, item = todo.pop()
            width = self.items.fan**level
            bound = docs.levels[depth][np.ix_(nodes, self.terms[level][item])].sum(axis=1)
            # A document as good as the weakest may still come before it by its id.
            alive = bound >= self.weakest[item * width : (item + 1) * width].min()
            nodes = nodes[alive]
            if not len(nodes):
                continue
            if depth == level == 0:
                # The bound of a single item and a single document is their score.
                self._keep(item, bound[alive], missing[nodes], ids[nodes])
                continue
            if depth:
                nodes, depth = docs.below(depth, nodes), depth - 1
            below = self.items.below(level, np.array([item])).tolist() if level else [item]
            todo.extend((depth, nodes, max(level - 1, 0), child) for child in below)

    def _keep(self, item: int, *found: np.ndarray) -> None:
        score, missing, ids = (np.concatenate(pair) for pair in zip(self.best[item], found))
        order = np.lexsort((ids, missing, -score))[: self.most]
        self.best[item] = score[order], missing[order], ids[order]
        if len(order) == self.most:
            self.weakest[item] = score[order[-1]]


def _item_blocks(items: DataFrame, item: str, text: str, block_terms: int) -> Iterator[list[tuple[str | None, set[bytes]]]]:
    """Items and their terms, in blocks of about ``block_terms`` terms."""
    texts = items.groupBy(F.col(item).cast("string").alias("item")).agg(F.array_join(F.sort_array(F.collect_set(text)), " ").alias("text"))
    block, size = [], 0
    for row in texts.select("item", utf8("text").alias("text")).orderBy("item").toLocalIterator():
        terms = set(words(bytes(row.text)))
        if terms:
            block.append((row.item, terms))
            size += len(terms)
        if size >= block_terms:
            yield block
            block, size = [], 0
    if block:
        yield block


def _count_terms(docs: DataFrame, key: str, text: str, terms: list[bytes]) -> DataFrame:
    """``id``, number of words ``n``, and the given ``terms`` of every document with words, with their ``counts``."""
    shared = docs.sparkSession.sparkContext.broadcast(terms)

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        number = {term: i for i, term in enumerate(shared.value)}.get
        for batch in batches:
            sizes, terms, counts = [], [], []
            for value in batch.column(1):
                size, found = 0, Counter()
                for part in text_parts(value.as_py() or b""):
                    run = words(part)
                    size += len(run)
                    found.update(map(number, run))
                found.pop(None, None)
                sizes.append(size)
                terms.append(np.fromiter(found.keys(), np.int32, len(found)))
                counts.append(np.fromiter(found.values(), np.int32, len(found)))
            yield pa.RecordBatch.from_arrays(
                [batch.column(0), pa.array(sizes, pa.int64()), int_lists(terms), int_lists(counts)], ["id", "n", "terms", "counts"]
            )

    rows = docs.select(F.col(key).cast("long").alias("id"), utf8(text).alias("text"))
    return rows.mapInArrow(count, "id long, n long, terms array<int>, counts array<int>").where("n > 0")


def _search_block(docs: DataFrame, block: list[tuple[str | None, set[bytes]]], key: str, text: str, most: int, cells: int) -> DataFrame:
    terms = sorted(set().union(*(t for _, t in block)))
    run = new_run_dir(docs.sparkSession, "search")
    counted = materialise(_count_terms(docs, key, text, terms), f"{run}/terms")
    corpus, total = counted.agg(F.count("*"), F.coalesce(F.sum("n"), F.lit(0))).first()
    holding = np.zeros(len(terms), np.int64)
    for row in counted.select(F.explode("terms").alias("term")).groupBy("term").count().toLocalIterator():
        holding[row["term"]] = row["count"]
    weights = np.array([math.floor(1000 * math.log((2 * corpus + 2) / (2 * int(n) + 1))) for n in holding], np.int64)
    # Items that share frequent terms, such as those of one language, become neighbours.
    place = {term: i for i, term in enumerate(terms)}
    numbered = [(name, np.array(sorted((place[t] for t in found), key=lambda i: (-holding[i], i)))) for name, found in block]
    numbered.sort(key=lambda pair: pair[1].tolist())
    shared = docs.sparkSession.sparkContext.broadcast((numbered, weights))

    def rank(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        items, weights = shared.value
        search = DualSearch([numbers for _, numbers in items], len(weights), most)
        step = max(64, cells // len(weights))
        for batch in batches:
            for start in range(0, batch.num_rows, step):
                ids, n, terms, counts = batch.slice(start, step).columns
                row = np.repeat(np.arange(len(n)), np.diff(terms.offsets.to_numpy()))
                term, tf = terms.flatten().to_numpy(), counts.flatten().to_numpy().astype(np.int64)
                length = 50 + 50 * n.to_numpy() * corpus // total
                coordinates = np.zeros((len(n), len(weights)), np.int64)
                coordinates[row, term] = weights[term] * (1_000_000_000 * tf // (1000 * tf + 20 * length[row]))
                search.add(ids.fill_null(0).to_numpy(), ids.is_null().to_numpy(zero_copy_only=False), coordinates)
        for (name, _), (scores, missing, ids) in zip(items, search.best):
            yield pa.RecordBatch.from_arrays(
                [pa.array([name] * len(ids), pa.string()), pa.array(ids, mask=missing), pa.array(scores)], ["item", "id", "score"]
            )

    return counted.where(F.size("terms") > 0).mapInArrow(rank, "item string, id long, score long")


def search_items(
    docs: DataFrame,
    items: DataFrame,
    most: int = 50,
    key: str = "doc_id",
    text: str = "text",
    item: str = "item_id",
    item_text: str = "text",
    block_terms: int = 20_000,
    cells: int = 4_000_000,
) -> DataFrame:
    """``item``, ``rank``, ``id`` and ``score`` of the ``most`` best documents for every item.

    Terms are runs of ASCII letters (A-Z in lower case), digits and
    characters outside ASCII.  A score adds up, over the item's different
    terms, the term's rarity times a share that grows with its count in the
    document and shrinks with the document's length.  All of it is in whole
    numbers, so every run gives the same ranks.  Equal scores go by ascending
    id, which must be a whole number; documents without one come last.

    Items are sent to every task, so they are searched in blocks of about
    ``block_terms`` terms, with one pass over the documents each; ``cells``
    bounds the coordinates a task holds at once.  Rows that repeat an item's
    id are one item with the terms of all.  Items and documents without terms
    are not in the result, repeated documents are ranked one by one.
    """
    kind = items.schema[item].dataType
    found = [_search_block(docs, block, key, text, most, cells) for block in _item_blocks(items, item, item_text, block_terms)]
    if not found:
        return docs.sparkSession.createDataFrame([], "item string, rank int, id long, score long").withColumn("item", F.col("item").cast(kind))
    order = Window.partitionBy("item").orderBy(F.desc("score"), F.asc_nulls_last("id"))
    ranked = reduce(DataFrame.unionByName, found).withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= most)
    return ranked.select(F.col("item").cast(kind).alias("item"), "rank", "id", "score")
