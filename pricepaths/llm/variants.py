"""Spelling variants: words one edit apart, found through a reduced alphabet.

Every letter is hashed to one of a few symbols.  Words that differ by one
edit have reduced words that differ by one edit at most, and a reduced word
has few such neighbours, so all of them can be listed and joined with the
reduced vocabulary.  What meets there is compared letter by letter.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from pricepaths.plans.workspace import materialise, new_run_dir

#: Symbol s at place i of a reduced word adds (s + 1) * BASE**i to its number, modulo 2**64.
BASE = 0x9E3779B97F4A7C15
_INVERSE = np.uint64(pow(BASE, -1, 1 << 64))


def _powers(count: int) -> np.ndarray:
    out = np.full(count, BASE, np.uint64)
    out[:1] = 1
    return np.multiply.accumulate(out)


def _letters(words: list[str]) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Words of equal length together: their places in the list, and their code points as a matrix."""
    lengths = np.array([len(w) for w in words], np.int64)
    order = np.argsort(lengths, kind="stable")
    for rows in np.split(order, np.flatnonzero(np.diff(lengths[order])) + 1):
        # A few million letters at a time.
        for part in np.array_split(rows, 1 + len(rows) * int(lengths[rows[0]]) // 1_000_000) if len(rows) else ():
            joined = "".join([words[i] for i in part]).encode("utf-32-le", "surrogatepass")
            yield part, np.frombuffer(joined, "<u4").astype(np.uint64).reshape(len(part), -1)


def reduced_words(words: list[str], symbols: int) -> list[str]:
    """Every letter as its code point modulo ``symbols``, written from "0" on in code-point order."""
    out = [""] * len(words)
    for rows, letters in _letters(words):
        line = (letters % symbols + ord("0")).astype("<u4").tobytes().decode("utf-32-le")
        for place, row in enumerate(rows.tolist()):
            out[row] = line[place * letters.shape[1] : (place + 1) * letters.shape[1]]
    return out


def _values(letters: np.ndarray) -> np.ndarray:
    return letters - np.uint64(ord("0") - 1)


def numbers(reduced: list[str]) -> np.ndarray:
    """One number for every reduced word."""
    out = np.zeros(len(reduced), np.uint64)
    for rows, letters in _letters(reduced):
        out[rows] = (_values(letters) * _powers(letters.shape[1])).sum(axis=1, dtype=np.uint64)
    return out.view(np.int64)


def neighbourhoods(reduced: list[str], symbols: int) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """The numbers of all reduced words within one edit of each given one, as (place in the list, number) pairs.

    Its own number is among them: an edit may turn a letter into another with
    the same symbol.
    """
    for rows, letters in _letters(reduced):
        length = letters.shape[1]
        power = _powers(length + 1)
        worth = _values(letters) * power[:-1]
        before = np.zeros((len(rows), length + 1), np.uint64)
        np.cumsum(worth, axis=1, dtype=np.uint64, out=before[:, 1:])
        after = before[:, -1:] - before
        own = before[:, -1:]
        found = [own, before[:, :-1] + after[:, 1:] * _INVERSE]
        for symbol in range(1, symbols + 1):
            found.append(own - worth + np.uint64(symbol) * power[:-1])
            found.append(before + np.uint64(symbol) * power + after * np.uint64(BASE))
        near = np.sort(np.concatenate(found, axis=1), axis=1)
        new = np.ones(near.shape, bool)
        new[:, 1:] = near[:, 1:] != near[:, :-1]
        yield np.repeat(rows, new.sum(axis=1)), near[new].view(np.int64)


def count_words(
    docs: DataFrame, key: str = "doc_id", text: str = "text", least_letters: int = 7, dropped: int | None = None
) -> DataFrame:
    """``word`` and ``n``: how often every word of at least ``least_letters`` letters occurs.

    Words are runs of Latin letters, A-Z in lower case.  With ``dropped``,
    about one word of a document in that many loses a letter, always the same
    one for a document and word; this gives known misspellings to measure
    with.  Rows without a key count as key ``""``.  Null texts have no words.
    """
    run = F.explode(F.regexp_extract_all(text, F.lit(f"([A-Za-zÀ-ÿ]{{{least_letters},}})"))).alias("run")
    found = docs.select(F.coalesce(F.col(key).cast("string"), F.lit("")).alias("key"), run)
    capitals = "".join(map(chr, range(65, 91)))
    found = found.select("key", F.translate("run", capitals, capitals.lower()).alias("word"))
    if dropped:
        code = F.crc32(F.concat("key", F.lit(":"), "word").cast("binary"))
        place = (F.col("code") % F.length("word")).cast("int")
        shorter = F.concat(F.substring("word", F.lit(1), place), F.substring("word", place + 2, F.length("word")))
        found = found.withColumn("code", code).select(
            F.when(F.col("code") % dropped == 0, shorter).otherwise(F.col("word")).alias("word")
        )
    return found.where(F.length("word") >= least_letters).groupBy("word").agg(F.count("*").alias("n"))


def near_words(vocabulary: DataFrame, symbols: int | None = None) -> DataFrame:
    """All pairs ``word``, ``near`` exactly one edit apart, in both directions, with ``n`` and ``near_n``.

    An edit inserts, deletes or replaces one letter.  ``vocabulary`` has
    different words in ``word`` and their numbers in ``n``; null words are
    ignored.  ``symbols`` is the size of the reduced alphabet.  It changes
    only the speed: with few symbols many words share a reduced word, with
    many the neighbourhoods are large.  By default it grows slowly with the
    vocabulary, so that words of eight letters keep enough reduced words.
    """
    run = new_run_dir(vocabulary.sparkSession, "variants")
    if symbols is None:
        symbols = max(3, math.ceil(vocabulary.count() ** (1 / 8)))

    @F.arrow_udf(T.StringType())
    def reduce(words: pa.Array) -> pa.Array:
        return pa.array(reduced_words(words.to_pylist(), symbols), pa.string())

    @F.arrow_udf(T.LongType())
    def number(reduced: pa.Array) -> pa.Array:
        return pa.array(numbers(reduced.to_pylist()))

    def neighbours(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            own = batch.column(0).to_numpy()
            for row, near in neighbourhoods(batch.column(1).to_pylist(), symbols):
                for start in range(0, len(row), 1 << 18):
                    part = slice(start, start + (1 << 18))
                    yield pa.RecordBatch.from_arrays([pa.array(own[row[part]]), pa.array(near[part])], ["own", "other"])

    words = vocabulary.where(F.col("word").isNotNull()).select("word", "n", reduce("word").alias("reduced"))
    words = materialise(words.withColumn("own", number("reduced")), f"{run}/words")
    # A neighbourhood is listed once, however many words share the reduced word.
    met = (
        words.select("own", "reduced")
        .distinct()
        .mapInArrow(neighbours, "own long, other long")
        .join(words.select(F.col("own").alias("other")).distinct(), "other", "left_semi")
        .distinct()
    )
    left = words.select("own", "word", "n")
    right = words.select(F.col("own").alias("other"), F.col("word").alias("near"), F.col("n").alias("near_n"))
    return (
        left.join(materialise(met, f"{run}/met"), "own")
        .join(right, "other")
        .where((F.abs(F.length("word") - F.length("near")) <= 1) & (F.levenshtein("word", "near", 1) == 1))
        .select("word", "n", "near", "near_n")
    )


def group_variants(vocabulary: DataFrame, ratio: float = 10, symbols: int | None = None) -> DataFrame:
    """Every word with the spelling it is probably a variant of.

    ``form`` is the most frequent word one edit away (of equally frequent
    ones the first in code-point order) if it is at least ``ratio`` times as
    frequent, ``form_n`` its number and ``n_near`` the number of all words one
    edit away.  ``root`` is where the forms lead, the word itself if it has
    none.  ``ratio`` must be above 1, so that forms cannot lead in a circle.
    """
    if ratio <= 1:
        raise ValueError("ratio must be above 1")
    run = new_run_dir(vocabulary.sparkSession, "variants")
    best = F.min(F.struct((-F.col("near_n")).alias("rank"), "near"))
    near = near_words(vocabulary, symbols).groupBy("word").agg(F.count("*").alias("n_near"), best.alias("best"))
    joined = vocabulary.where(F.col("word").isNotNull()).join(near, "word", "left")
    follows = -F.col("best.rank") >= F.col("n") * ratio
    table = materialise(
        joined.select(
            "word",
            "n",
            F.coalesce("n_near", F.lit(0)).cast("long").alias("n_near"),
            F.when(follows, F.col("best.near")).alias("form"),
            F.when(follows, -F.col("best.rank")).alias("form_n"),
        ),
        f"{run}/forms",
    )
    # Each step is at least ``ratio`` times as frequent, which bounds the way to a root; every join doubles it.
    most = table.agg(F.max("n")).first()[0] or 1
    steps = math.log(most, ratio) + 1
    roots = table.where("form is not null").select("word", F.col("form").alias("root"))
    for turn in range(math.ceil(math.log2(steps)) if steps > 1 else 0):
        further = roots.select(F.col("word").alias("root"), F.col("root").alias("further"))
        roots = roots.join(further, "root", "left").select("word", F.coalesce("further", "root").alias("root"))
        roots = materialise(roots, f"{run}/roots-{turn}")
    return table.join(roots, "word", "left").select(
        "word", "n", "n_near", "form", "form_n", F.coalesce("root", "word").alias("root")
    )
