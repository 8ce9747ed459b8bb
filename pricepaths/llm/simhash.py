"""SimHash near-duplicates through a Gray-order hierarchical index.

Fingerprints that differ in few bits tend to be close in Gray-code order.
Sorted that way they fall into groups that share many bits; each group keeps
the shared bits once, in a node above its members.  A search adds up the
differences on the way down and drops a whole group as soon as the shared
bits alone differ too much.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from pricepaths.llm.components import connected_components
from pricepaths.llm.texts import per_batch, utf8
from pricepaths.plans.workspace import materialise, new_run_dir

ALL_BITS = np.uint64(0xFFFFFFFFFFFFFFFF)


def fingerprint(text: bytes | None, shingle: int = 3, seed: int = 42) -> int:
    """The 64-bit SimHash of a UTF-8 text, as a signed number.

    Words are runs of anything but ASCII white space, with A-Z lower-cased.
    Every run of ``shingle`` words votes with its XXH64; a bit is set if more
    than half of the votes set it.  A shorter text votes once as a whole, a
    text without words has fingerprint 0.
    """
    words = (text or b"").lower().split()
    if not words:
        return 0
    line = b" ".join(words)
    ends = np.cumsum([len(w) + 1 for w in words]) - 1
    starts = np.concatenate(([0], ends[:-1] + 1))
    last = max(1, len(words) - shingle + 1)
    digest = xxhash.xxh64_intdigest
    spans = zip(starts[:last].tolist(), ends[min(shingle, len(words)) - 1 :].tolist())
    votes = np.array([digest(line[a:b], seed) for a, b in spans], dtype="<u8")
    counts = np.zeros(64, dtype=np.int64)
    for part in np.array_split(votes, len(votes) // 65536 + 1):
        bits = np.unpackbits(part.view(np.uint8).reshape(-1, 8), axis=1, bitorder="little")
        counts += bits.sum(axis=0, dtype=np.int32)
    chosen = np.packbits(counts * 2 > len(votes), bitorder="little")
    return int(chosen.view("<i8")[0])


def fingerprints(docs: DataFrame, key: str = "doc_id", text: str = "text", shingle: int = 3) -> DataFrame:
    """``id`` and ``fingerprint`` (signed 64-bit) of every row of ``docs``."""
    schema = T.StructType([T.StructField("fingerprint", T.LongType())])
    compute = per_batch(lambda: lambda texts: [(fingerprint(t, shingle),) for t in texts], schema)
    return docs.select(F.col(key).alias("id"), compute(utf8(text)).alias("f")).select("id", "f.fingerprint")


def gray_rank(bits: Column) -> Column:
    """The place of a bit pattern in Gray-code order, as a sortable signed number."""
    for step in (1, 2, 4, 8, 16, 32):
        bits = bits.bitwiseXOR(F.shiftrightunsigned(bits, step))
    return bits.bitwiseXOR(F.lit(-(1 << 63)))


def _gray_rank(bits: np.ndarray) -> np.ndarray:
    bits = bits.copy()
    for step in (1, 2, 4, 8, 16, 32):
        bits ^= bits >> np.uint64(step)
    return bits


class GrayIndex:
    """The hierarchical index over some distinct fingerprints.

    Level 0 are the fingerprints in Gray order; every node above covers
    ``fan`` nodes below.  A node stores the bits that all its fingerprints
    share and that no node above it has stored yet.
    """

    def __init__(self, bits: np.ndarray, fan: int = 8):
        self.bits = bits[np.argsort(_gray_rank(bits), kind="stable")]
        self.fan = fan
        ones, any_ones = self.bits, self.bits
        values, shared = [self.bits], [np.full(len(bits), ALL_BITS)]
        while len(ones) > 1:
            starts = np.arange(0, len(ones), fan)
            ones = np.bitwise_and.reduceat(ones, starts)
            any_ones = np.bitwise_or.reduceat(any_ones, starts)
            values.append(ones)
            shared.append(~(ones ^ any_ones))
        for level in range(len(shared) - 1):
            above = np.repeat(shared[level + 1], fan)[: len(shared[level])]
            shared[level] = shared[level] & ~above
        self.values, self.shared = values, shared

    def within(self, queries: np.ndarray, distance: int, step: int = 1 << 14) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        """Pairs (query number, place in ``bits``) at most ``distance`` bits apart, in parts."""
        todo = [(len(self.values) - 1, np.arange(a, min(a + step, len(queries))), None, None) for a in range(0, len(queries), step)]
        while todo:
            level, query, node, apart = todo.pop()
            if node is None:
                node, apart = np.zeros(len(query), dtype=np.int64), np.zeros(len(query), dtype=np.int64)
            differs = (queries[query] ^ self.values[level][node]) & self.shared[level][node]
            apart = apart + np.bitwise_count(differs)
            near = apart <= distance
            query, node, apart = query[near], node[near], apart[near]
            if not len(query):
                continue
            if level == 0:
                yield query, node
                continue
            below = (node[:, None] * self.fan + np.arange(self.fan)).ravel()
            real = below < len(self.values[level - 1])
            query, apart = np.repeat(query, self.fan)[real], np.repeat(apart, self.fan)[real]
            below = below[real]
            # A crowd of survivors goes on in parts, so memory stays bounded.
            for a in range(0, len(query), step * self.fan):
                part = slice(a, a + step * self.fan)
                todo.append((level - 1, query[part], below[part], apart[part]))


def _spanning(first: np.ndarray, second: np.ndarray, label: np.ndarray) -> None:
    """Merge the groups that the pairs connect; a group is named by its smallest member."""
    while len(first):
        a, b = label[first], label[second]
        open_ = a != b
        first, second, a, b = first[open_], second[open_], a[open_], b[open_]
        np.minimum.at(label, np.maximum(a, b), np.minimum(a, b))
        while True:
            shorter = label[label]
            if np.array_equal(shorter, label):
                break
            label[:] = shorter


def fingerprint_links(distinct: DataFrame, distance: int = 2, groups: int = 1024) -> DataFrame:
    """Links that connect all fingerprints within ``distance`` bits of each other.

    ``distinct`` has one column of different fingerprints.  The Gray order is
    cut into ``groups`` ranges of about equal size, whose shared bits form the
    top of the index (``groups`` rows, sent to every task).  A fingerprint is
    looked up in each range, up to its own, whose shared bits it nearly has.
    Every range returns only as many links as it takes to connect what it
    found connected, so dense groups do not multiply.
    """
    spark = distinct.sparkSession
    (name,) = distinct.columns
    ranked = distinct.select(F.col(name).alias("bits"), gray_rank(F.col(name)).alias("rank"))
    cuts = ranked.agg(F.percentile_approx("rank", [i / groups for i in range(1, groups)], 10000)).first()[0]
    cuts = np.unique(np.array(cuts or [], dtype=np.int64))

    def place(ranks: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for rank in ranks:
            yield pa.array(np.searchsorted(cuts, rank.to_numpy(), side="right").astype(np.int32))

    home = F.arrow_udf(place, T.IntegerType())
    placed = materialise(
        ranked.select("bits", home("rank").alias("home")), new_run_dir(spark, "simhash")
    )
    top = placed.groupBy("home").agg(F.bit_and("bits"), F.bit_or("bits")).orderBy("home").collect()
    homes = np.array([r[0] for r in top], dtype=np.int32)
    ones = np.array([r[1] for r in top], dtype=np.int64).view(np.uint64)
    shared = ~(ones ^ np.array([r[2] for r in top], dtype=np.int64).view(np.uint64))

    def route(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in range(0, batch.num_rows, 2048):
                rows = batch.slice(part, 2048)
                bits = rows.column(0).to_numpy().view(np.uint64)
                own = rows.column(1).to_numpy()
                apart = np.bitwise_count((bits[:, None] ^ ones) & shared)
                row, group = np.nonzero((apart <= distance) & (homes <= own[:, None]))
                yield pa.RecordBatch.from_arrays(
                    [pa.array(homes[group]), pa.array(bits[row].view(np.int64)), pa.array(homes[group] == own[row])],
                    ["range", "bits", "member"],
                )

    def search(group: pd.DataFrame) -> pd.DataFrame:
        bits = np.ascontiguousarray(group["bits"].to_numpy()).view(np.uint64)
        member = group["member"].to_numpy()
        index = GrayIndex(bits[member])
        # Members first, so that their places in the index are their numbers.
        everyone = np.concatenate([index.bits, bits[~member]])
        label = np.arange(len(everyone))
        for query, found in index.within(everyone, distance):
            _spanning(query, found, label)
        linked = label != np.arange(len(label))
        signed = everyone.view(np.int64)
        return pd.DataFrame({"a": signed[linked], "b": signed[label[linked]]})

    routed = placed.mapInArrow(route, "range int, bits long, member boolean")
    return routed.groupBy("range").applyInPandas(search, "a long, b long")


def simhash_groups(
    docs: DataFrame, key: str = "doc_id", text: str = "text", shingle: int = 3, distance: int = 2
) -> DataFrame:
    """``id``, ``fingerprint`` and ``component`` of every document.

    Documents link when their fingerprints differ in at most ``distance``
    bits; the component is the smallest id reachable over links.  Equal
    fingerprints are one node of the index, however many documents have them.

    Null and wordless texts have fingerprint 0 and link like any other.  Rows
    without an id belong to their group but never name it.  An empty table
    gives an empty result.
    """
    run = new_run_dir(docs.sparkSession, "simhash")
    marked = materialise(fingerprints(docs, key, text, shingle), f"{run}/fingerprints")
    nodes = materialise(marked.groupBy("fingerprint").agg(F.min("id").alias("first")), f"{run}/nodes")
    links = fingerprint_links(nodes.select("fingerprint"), distance)
    parts = connected_components(links)
    # Components are joined over fingerprints, then named by their smallest id.
    member = nodes.join(parts, nodes["fingerprint"] == parts["node"], "left").select(
        "fingerprint", "first", F.coalesce("component", "fingerprint").alias("part")
    )
    member = materialise(member, f"{run}/members")
    names = materialise(member.groupBy("part").agg(F.min("first").alias("component")), f"{run}/names")
    named = materialise(member.join(names, "part").select("fingerprint", "component"), f"{run}/named")
    return marked.join(named, "fingerprint").select("id", "fingerprint", "component")


def keep_one_of_each(docs: DataFrame, key: str = "doc_id", text: str = "text", **settings) -> DataFrame:
    """``docs`` with one row, the one with the smallest id, of every SimHash group.

    Rows are told apart by a number of their own, so rows that share an id
    are judged each by its text.  A row without an id is kept only if its
    whole group has none.
    """
    run = new_run_dir(docs.sparkSession, "simhash_copies")
    place = F.struct(F.col(key).isNull().alias("unnamed"), F.col(key).alias("key"), F.monotonically_increasing_id().alias("row"))
    # Written, so that a row has the same number in every later read.
    numbered = materialise(docs.select(F.struct(*docs.columns).alias("document"), F.col(text).alias("text"), place.alias("place")), f"{run}/rows")
    groups = simhash_groups(numbered, "place", "text", **settings)
    copies = materialise(groups.where(F.col("id.row") != F.col("component.row")).select(F.col("id.row").alias("copy")), f"{run}/copies")
    return numbered.join(copies, F.col("place.row") == F.col("copy"), "left_anti").select("document.*")
