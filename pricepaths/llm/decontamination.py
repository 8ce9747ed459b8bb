"""Benchmark decontamination: test passages found in documents by Wu-Manber search.

The passages of all benchmark items are searched for together.  A table of
shifts, keyed by pairs of words, says how far the search may skip; where it
may not skip, the pair selects the few passages that end in it, and a direct
comparison confirms them.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from pricepaths.llm.texts import per_batch, utf8
from pricepaths.plans.workspace import materialise, new_run_dir

HITS = T.StructType(
    [
        T.StructField("n_words", T.LongType()),
        T.StructField("n_hit", T.LongType()),
        T.StructField("items", T.ArrayType(T.StringType())),
        T.StructField("mask", T.BinaryType()),
    ]
)

#: Digits, letters and everything outside ASCII make words; A-Z are folded to a-z.
_KEPT = set(range(0x30, 0x3A)) | set(range(0x61, 0x7B)) | set(range(0x80, 0x100))
_FOLD = bytes(b if b in _KEPT else 0x20 for b in bytes(range(256)).lower())


def words(text: bytes) -> list[bytes]:
    """The words of a UTF-8 text: runs of ASCII letters (lower-cased), digits and non-ASCII characters."""
    return text.translate(_FOLD).split()


def passages(item: list[bytes], window: int) -> Iterator[tuple[bytes, ...]]:
    """Every run of ``window`` words; a shorter item is one passage, an empty one has none."""
    if item:
        for start in range(max(1, len(item) - window + 1)):
            yield tuple(item[start : start + window])


class PassageSearch:
    """Wu-Manber tables for passages of one length, in words."""

    def __init__(self, patterns: dict[tuple[bytes, ...], list[str]]):
        self.length = len(next(iter(patterns)))
        self.block = min(2, self.length)
        self.skip = self.length - self.block + 1
        self.shifts: dict[tuple[bytes, ...], int] = {}
        # Suffix block -> first block -> the passages with both.
        self.buckets: dict[tuple[bytes, ...], dict[tuple[bytes, ...], list]] = {}
        for pattern, items in patterns.items():
            for end in range(self.block, self.length + 1):
                block = pattern[end - self.block : end]
                self.shifts[block] = min(self.shifts.get(block, self.skip), self.length - end)
            bucket = self.buckets.setdefault(pattern[-self.block :], {})
            bucket.setdefault(pattern[: self.block], []).append((pattern, items))

    def occurrences(self, text: list[bytes]) -> Iterator[tuple[int, list[str]]]:
        """The first word of every occurrence, and the items that have the passage."""
        length, block, skip = self.length, self.block, self.skip
        shift = self.shifts.get
        end, n = length, len(text)
        while end <= n:
            suffix = tuple(text[end - block : end])
            step = shift(suffix, skip)
            if step:
                end += step
                continue
            start = end - length
            for pattern, items in self.buckets[suffix].get(tuple(text[start : start + block]), ()):
                if pattern == tuple(text[start:end]):
                    yield start, items
            end += 1


def _finder(searches: list[PassageSearch]) -> Callable[[list[bytes | None]], Iterator[tuple]]:
    def find(texts: list[bytes | None]) -> Iterator[tuple]:
        for text in texts:
            found = words(text or b"")
            mask, items = None, set()
            for search in searches:
                for start, owners in search.occurrences(found):
                    mask = mask or bytearray(len(found))
                    mask[start : start + search.length] = b"\x01" * search.length
                    items.update(owners)
            yield len(found), mask.count(1) if mask else 0, sorted(items), bytes(mask) if mask else None

    return find


def _search_blocks(benchmark: DataFrame, item: str, text: str, window: int, block_words: int):
    """Search tables for the items, in blocks of about ``block_words`` words each."""
    patterns: dict[int, dict[tuple[bytes, ...], list[str]]] = {}
    size = 0
    rows = benchmark.select(F.coalesce(F.col(item).cast("string"), F.lit("")).alias("i"), utf8(text).alias("t"))
    for row in rows.distinct().toLocalIterator():
        found = words(bytes(row.t or b""))
        for passage in passages(found, window):
            patterns.setdefault(len(passage), {}).setdefault(passage, []).append(row.i)
        size += len(found)
        if size >= block_words:
            yield [PassageSearch(p) for p in patterns.values()]
            patterns, size = {}, 0
    if patterns:
        yield [PassageSearch(p) for p in patterns.values()]


def benchmark_hits(
    docs: DataFrame,
    benchmark: DataFrame,
    item: str = "item_id",
    text: str = "text",
    window: int = 10,
    block_words: int = 200_000,
) -> DataFrame:
    """``docs`` with a struct column ``hits``: what each text shares with the benchmark.

    ``n_words`` counts the text's words, ``n_hit`` those inside any occurrence
    of a benchmark passage of ``window`` words, ``items`` lists the items with
    such passages (ids as strings, sorted) and ``mask`` marks the words that
    were hit, one byte per word (null: none).

    The search tables go to every task, so they are built from at most
    ``block_words`` benchmark words (and one item) at a time; a larger
    benchmark takes one pass over the documents per block.

    A null or wordless text has no hits, a null or wordless item no passages.
    Repeated items count once; items without an id share the empty id.  An
    existing column ``hits`` is replaced.
    """
    out = docs.drop("hits")
    spark = docs.sparkSession
    hits: Column = F.lit(None).cast(HITS)
    passes = 0
    for searches in _search_blocks(benchmark, item, text, window, block_words):
        tables = spark.sparkContext.broadcast(searches)
        find = per_batch(lambda tables=tables: _finder(tables.value), HITS)
        if passes:
            out = materialise(out, new_run_dir(spark, "benchmark_hits"))
            out = _merged(out.withColumn("hits", F.struct("hits", find(utf8(text)).alias("more"))))
        else:
            out = out.withColumn("hits", find(utf8(text)))
        passes += 1
    if not passes:
        out = out.withColumn("hits", per_batch(lambda: _finder([]), HITS)(utf8(text)))
    return out


def _merged(out: DataFrame) -> DataFrame:
    """Add the hits of the last pass, ``more``, to those of earlier ones."""

    def union(pairs: Iterator[tuple[pa.Array, pa.Array]]) -> Iterator[pa.Array]:
        for first, second in pairs:
            masks = []
            for a, b in zip(first.to_pylist(), second.to_pylist()):
                both = int.from_bytes(a or b"") | int.from_bytes(b or b"")
                masks.append(both.to_bytes(max(len(a or b""), len(b or b""))) if a or b else None)
            yield pa.array(masks, type=pa.binary())

    either = F.arrow_udf(union, T.BinaryType()).asNondeterministic()
    both = F.struct("hits.hits", "hits.more", either("hits.hits.mask", "hits.more.mask").alias("mask"))
    marked = F.regexp_count(F.hex("hits.mask"), F.lit("01")).cast("long")
    return out.withColumn("hits", both).withColumn(
        "hits",
        F.struct(
            F.col("hits.hits.n_words").alias("n_words"),
            F.coalesce(marked, F.lit(0).cast("long")).alias("n_hit"),
            F.array_sort(F.array_union("hits.hits.items", "hits.more.items")).alias("items"),
            F.col("hits.mask").alias("mask"),
        ),
    )
