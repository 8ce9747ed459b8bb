"""Long repeated passages across a corpus, found with enhanced suffix arrays.

A passage of ``length`` bytes is found by the text around its *anchor*, the
short byte string in it whose hash is lowest.  Equal passages have equal
anchors, so only texts around equal anchors are ever compared:

1. Texts around an anchor that are equal as a whole repeat entirely.  They
   are counted and never compared.
2. The different texts around one anchor are sorted as suffixes.  A stack
   scan over their common prefixes yields the interval tree, whose nodes are
   the groups that share a string from the anchor on; what members also share
   before the anchor completes the repeat.
3. Where very many different texts surround one anchor, their passages are
   counted by hash instead, so that no group is ever held by one task.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from pricepaths.llm.texts import per_batch
from pricepaths.plans.workspace import materialise, new_run_dir

#: Bytes of an anchor, a power of two.
GRAM = 32
SEGMENT = 1 << 20
_PLACE = np.uint64(SEGMENT * 2 - 1)
_BYTES = np.random.default_rng(1).integers(0, 1 << 63, 256, dtype=np.uint64)
_ODD = np.random.default_rng(2).integers(0, 1 << 63, 8, dtype=np.uint64) | np.uint64(1)


def anchors(data: bytes, length: int) -> Iterator[tuple[int, int, int]]:
    """Runs of passages with one anchor: first and last start, and the anchor's place.

    Together the runs hold every start of a passage of ``length`` bytes.  Long
    texts are scanned in segments, so memory does not grow with the text.
    """
    window = length - GRAM + 1
    for base in range(0, len(data) - length + 1, SEGMENT):
        part = np.frombuffer(data, dtype=np.uint8, offset=base, count=min(SEGMENT + length - 1, len(data) - base))
        code, size = _BYTES[part], 1
        while size < GRAM:
            code = code[:-size] * _ODD[size.bit_length()] + code[size:]
            size *= 2
        code = (code ^ (code >> np.uint64(31))) * _ODD[7]
        # The place in the low bits makes the first of equal anchors the lowest.
        low = (code & ~_PLACE) | np.arange(len(code), dtype=np.uint64)
        size = 1
        while size < window:
            step = min(size, window - size)
            low = np.minimum(low[:-step], low[step:])
            size += step
        place = (low & _PLACE).astype(np.int64)
        first = np.concatenate(([0], np.flatnonzero(np.diff(place)) + 1))
        last = np.concatenate((first[1:] - 1, [len(place) - 1]))
        yield from zip((first + base).tolist(), (last + base).tolist(), (place[first] + base).tolist())


def _common(a: bytes, b: bytes) -> int:
    """Length of the common prefix."""
    low, high = 0, min(len(a), len(b))
    if a[:high] == b[:high]:
        return high
    while high - low > 1:
        middle = (low + high) // 2
        if a[low:middle] == b[low:middle]:
            low = middle
        else:
            high = middle
    return low


def repeat_groups(before: list[bytes], after: list[bytes], length: int) -> Iterator[tuple[int, int, int]]:
    """All occurrences of repeats of at least ``length`` bytes around common anchors.

    Text ``i`` reads ``before[i]`` up to its anchor and ``after[i]`` from there
    on.  Yields ``(i, left, right)``: from ``left`` bytes before the anchor to
    ``right`` bytes after its start, text ``i`` repeats in another text.
    """
    order = sorted(range(len(after)), key=after.__getitem__)
    shared = [0] + [_common(after[a], after[b]) for a, b in zip(order, order[1:])] + [0]
    mirrored = [b[::-1] for b in before]
    reached = [-1] * len(after)
    stack = [(0, 0)]
    for place in range(1, len(shared)):
        start = place - 1
        while shared[place] < stack[-1][0]:
            right, start = stack.pop()
            # Below an anchor's length, texts only share the start by chance.
            if right >= GRAM:
                yield from _occurrences(order[start:place], mirrored, right, length, reached)
        if shared[place] > stack[-1][0]:
            stack.append((shared[place], start))


def _occurrences(group, mirrored, right, length, reached):
    """The members of one node of the interval tree that also agree far enough to the left.

    The nodes come from the longest common strings to the shortest.  A node
    whose members reach no further left than in the nodes below it has no
    diversity there and adds nothing.
    """
    group = sorted(group, key=mirrored.__getitem__)
    left = [_common(mirrored[a], mirrored[b]) for a, b in zip(group, group[1:])]
    for i, member in enumerate(group):
        reach = max(left[max(0, i - 1) : i + 1])
        if reach + right >= length and reach > reached[member]:
            reached[member] = reach
            yield member, reach, right


TEXT_KEY = ["row", "crc"]


def _keyed(docs: DataFrame, key: str, text: str) -> DataFrame:
    """Texts as bytes under a 96-bit key; equal rows share it, and so they may."""
    data = F.coalesce(F.col(text).cast("string"), F.lit("")).cast("binary")
    return docs.select(F.col(key).alias("id"), data.alias("data")).select(
        "id", "data", F.xxhash64("id", "data").alias("row"), F.crc32("data").alias("crc")
    )


def repeated_spans(texts: DataFrame, length: int, crowd: int = 1000) -> DataFrame:
    """``row``, ``crc``, ``start`` and ``end`` of byte ranges made of repeats of ``length`` bytes.

    ``texts`` has ``row``, ``crc`` and ``data``.  Ranges of one text may
    overlap; together they hold every byte of every repeated passage and no
    other.  Anchors with more than ``crowd`` different surroundings are
    resolved by counting passages.
    """
    run = new_run_dir(texts.sparkSession, "repeats")

    def scan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        digest = xxhash.xxh3_64_intdigest
        for batch in batches:
            rows: list[tuple] = []
            for row, crc, data in zip(*(batch.column(i) for i in range(3))):
                row, crc, data = row.as_py(), crc.as_py(), data.as_py()
                for first, last, place in anchors(data, length):
                    gram = digest(data[place : place + GRAM])
                    whole = digest(data[first : last + length])
                    rows.append((row, crc, first, last, place, gram, whole))
                    if len(rows) >= 100_000:
                        yield _anchor_batch(rows)
                        rows = []
            yield _anchor_batch(rows)

    found = materialise(
        texts.select(*TEXT_KEY, "data").mapInArrow(
            scan, "row long, crc long, first long, last long, place long, gram long, whole long"
        ),
        f"{run}/anchors",
    )
    around = materialise(
        found.groupBy("gram", "whole").agg(
            F.count("*").alias("n"), F.min(F.struct(*TEXT_KEY, "first", "last", "place")).alias("one")
        ),
        f"{run}/around",
    )
    again = materialise(around.where("n > 1").select("gram", "whole"), f"{run}/again")
    same = found.join(again, ["gram", "whole"]).select(
        *TEXT_KEY, F.col("first").alias("start"), (F.col("last") + length).alias("end")
    )

    kinds = materialise(
        around.groupBy("gram").agg(F.count("*").alias("kinds")).where("kinds > 1"), f"{run}/kinds"
    )
    compared = around.join(kinds, "gram").select("gram", "kinds", "one.*")
    wanted = materialise(
        compared.groupBy(*TEXT_KEY).agg(F.collect_list(F.struct("gram", "kinds", "first", "last", "place")).alias("cuts")),
        f"{run}/wanted",
    )
    cut = F.col("cut")
    pieces = (
        texts.join(wanted, TEXT_KEY)
        .select(*TEXT_KEY, "data", F.explode("cuts").alias("cut"))
        .select(
            *TEXT_KEY,
            "cut.gram",
            "cut.kinds",
            "cut.place",
            F.substring("data", (cut["first"] + 1).cast("int"), (cut["place"] - cut["first"]).cast("int")).alias("before"),
            F.substring("data", (cut["place"] + 1).cast("int"), (cut["last"] + length - cut["place"]).cast("int")).alias("after"),
        )
    )
    pieces = materialise(pieces, f"{run}/pieces")
    few = (
        pieces.where(F.col("kinds") <= crowd)
        .repartition("gram")
        .sortWithinPartitions("gram")
        .select(*TEXT_KEY, "gram", "place", "before", "after")
        .mapInArrow(_compare(length), "row long, crc long, start long, end long")
    )
    return (
        same.distinct().unionByName(few).unionByName(_counted(pieces.where(F.col("kinds") > crowd), length, run))
    )


def _anchor_batch(rows: list[tuple]) -> pa.RecordBatch:
    columns = list(zip(*rows)) or [()] * 7
    plain = [pa.array(c, pa.int64()) for c in columns[:5]]
    hashes = [pa.array(np.array(c, dtype=np.uint64).view(np.int64)) for c in columns[5:]]
    return pa.RecordBatch.from_arrays(
        plain + hashes, ["row", "crc", "first", "last", "place", "gram", "whole"]
    )


def _compare(length: int):
    """Search the surroundings of each anchor, which arrive sorted by anchor."""

    def spans(held: list[dict]) -> pa.RecordBatch:
        found = repeat_groups([h["before"] for h in held], [h["after"] for h in held], length)
        rows = [(held[i]["row"], held[i]["crc"], held[i]["place"] - a, held[i]["place"] + b) for i, a, b in found]
        columns = list(zip(*rows)) or [()] * 4
        return pa.RecordBatch.from_arrays([pa.array(c, pa.int64()) for c in columns], ["row", "crc", "start", "end"])

    def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held: list[dict] = []
        for batch in batches:
            for row in batch.to_pylist():
                # One suffix array holds many anchors, but never half of one.
                if len(held) >= 2000 and row["gram"] != held[-1]["gram"]:
                    yield spans(held)
                    held = []
                held.append(row)
        if held:
            yield spans(held)

    return search


def _counted(pieces: DataFrame, length: int, run: str) -> DataFrame:
    """Repeated passages among crowded anchors, by counting the hash of every passage."""

    def passages(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        digest = xxhash.xxh3_64_intdigest
        for batch in batches:
            for part in range(0, batch.num_rows, 256):
                for_row, starts, hashes = [], [], []
                rows = batch.slice(part, 256).to_pylist()
                for i, row in enumerate(rows):
                    whole = row["before"] + row["after"]
                    n = len(whole) - length + 1
                    hashes += [digest(whole[s : s + length]) for s in range(n)]
                    first = row["place"] - len(row["before"])
                    starts += range(first, first + n)
                    for_row += [i] * n
                take = np.array(for_row, dtype=np.int64)
                yield pa.RecordBatch.from_arrays(
                    [pa.array(np.array([r[k] for r in rows], dtype=np.int64)[take]) for k in TEXT_KEY]
                    + [pa.array(starts, pa.int64()), pa.array(np.array(hashes, dtype=np.uint64).view(np.int64))],
                    ["row", "crc", "start", "passage"],
                )

    listed = materialise(
        pieces.select(*TEXT_KEY, "place", "before", "after").mapInArrow(
            passages, "row long, crc long, start long, passage long"
        ),
        f"{run}/passages",
    )
    again = materialise(listed.groupBy("passage").count().where("count > 1").select("passage"), f"{run}/repeated")
    return listed.join(again, "passage").select(*TEXT_KEY, "start", (F.col("start") + length).alias("end"))


CLEANED = T.StructType(
    [
        T.StructField("n_removed", T.LongType()),
        T.StructField("n_spans", T.LongType()),
        T.StructField("kept", T.BinaryType()),
        T.StructField("kept_sha256", T.StringType()),
    ]
)


def _cleaner(keep_bytes: bool):
    def clean(packed: list[bytes]) -> Iterator[tuple]:
        for item in packed:
            count = int.from_bytes(item[:4], "big")
            spans = np.frombuffer(item, dtype=">i8", count=2 * count, offset=4).reshape(-1, 2)
            data = memoryview(item)[4 + 16 * count :]
            removed = runs = at = 0
            digest, kept = hashlib.sha256(), []
            for start, end in sorted(map(tuple, spans.tolist())):
                if start > at or not runs:
                    kept.append(data[at:start])
                    runs += 1
                    removed -= start
                else:
                    removed -= at
                at = max(at, end)
                removed += at
            kept.append(data[at:])
            for piece in kept:
                digest.update(piece)
            yield removed, runs, b"".join(kept) if keep_bytes else None, digest.hexdigest()

    return clean


def remove_repeats(
    docs: DataFrame, key: str = "doc_id", text: str = "text", length: int = 400, kept: bool = True
) -> DataFrame:
    """Every text without the passages of ``length`` bytes that occur anywhere else too.

    All occurrences go, the first one included; a second start in the same
    text counts, also where the two overlap.  Returns ``id``, ``n_bytes``,
    ``n_removed``, ``n_spans`` (runs of removed bytes), ``kept`` (the bytes
    left, null if ``kept`` is false) and ``kept_sha256``.  Cuts may fall within
    a character, so ``kept`` is binary.

    A null text is an empty one.  Repeated rows repeat each other.  An empty
    table gives an empty result.
    """
    if length < 2 * GRAM:
        raise ValueError(f"length must be at least {2 * GRAM}")
    texts = _keyed(docs, key, text)
    spans = repeated_spans(texts.where(F.octet_length("data") >= length), length)
    per_text = materialise(
        spans.groupBy(*TEXT_KEY).agg(F.collect_set(F.struct("start", "end")).alias("spans")),
        new_run_dir(docs.sparkSession, "repeats"),
    )
    # The ranges travel in front of their text: a count, then pairs of numbers.
    numbers = F.transform(
        "spans", lambda s: F.concat(F.lpad(F.hex(s["start"]), 16, "0"), F.lpad(F.hex(s["end"]), 16, "0"))
    )
    head = F.unhex(F.concat(F.lpad(F.hex(F.size("spans")), 8, "0"), F.array_join(numbers, "")))
    packed = F.concat(F.coalesce(head, F.lit(bytes(4))), F.col("data"))
    clean = per_batch(lambda: _cleaner(kept), CLEANED)
    return (
        texts.join(per_text, TEXT_KEY, "left")
        .select("id", F.octet_length("data").cast("long").alias("n_bytes"), clean(packed).alias("c"))
        .select("id", "n_bytes", "c.*")
    )
