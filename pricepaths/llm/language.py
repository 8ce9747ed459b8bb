"""Language identification as a mixture: which languages a text is written in, and how much of each.

Every language has a model of its letter n-grams.  Expectation maximisation
estimates a document's language shares from the n-gram likelihoods, and a
penalised likelihood decides how many languages the document really has.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from pricepaths.llm.texts import per_batch, utf8

UNKNOWN = "und"
BINS = 1 << 16
#: Bytes per n-gram.
ORDER = 4
#: N-grams per passage; a passage is taken to be in one language.
PASSAGE = 64

MIXTURE = T.StructType(
    [
        T.StructField("lang", T.StringType()),
        T.StructField("share", T.DoubleType()),
        T.StructField("langs", T.ArrayType(T.StringType())),
    ]
)


def ngrams(data: bytes) -> np.ndarray:
    """The bin of every n-gram of a lower-cased UTF-8 text."""
    letters = np.frombuffer(data.lower(), dtype=np.uint8).astype(np.uint32)
    n = max(0, len(letters) - ORDER + 1)
    code = np.zeros(n, dtype=np.uint32)
    for place in range(ORDER):
        code = (code << np.uint32(8)) | letters[place : place + n]
    return (code * np.uint32(2654435761)) >> np.uint32(16)


@dataclass
class LanguageModel:
    """Log likelihoods of the n-gram bins, a column per language."""

    langs: list[str]
    log_likelihood: np.ndarray

    def mixtures(self, texts: list[bytes | None], rounds: int = 12) -> Iterable[tuple]:
        """Main language, its share and the set of languages, for every text."""
        datas = [t or b"" for t in texts]
        bins = [ngrams(b" " + d + b" " * ORDER) for d in datas]
        # Passages of all texts in one table: text number and log likelihoods.
        counts = np.array([len(b) for b in bins])
        passages = -(-counts // PASSAGE)
        starts = np.repeat(np.cumsum(counts) - counts, passages)
        first = np.cumsum(passages) - passages
        starts = starts + (np.arange(len(starts)) - np.repeat(first, passages)) * PASSAGE
        scores = np.add.reduceat(self.log_likelihood[np.concatenate(bins)], starts, axis=0).astype(np.float64)
        best = scores.max(axis=1, keepdims=True)
        likely = np.exp(np.maximum(scores - best, -700.0))
        return self._select(likely, first, passages, rounds)

    def _select(self, likely, first, passages, rounds):
        n, k = len(passages), len(self.langs)
        everywhere = np.ones((n, k), dtype=bool)
        full, _ = _shares(likely, first, passages, everywhere, rounds)
        order = np.argsort(-full, axis=1, kind="stable")
        chosen, chosen_shares, best = None, None, None
        allowed = np.zeros((n, k), dtype=bool)
        for size in range(1, k + 1):
            allowed[np.arange(n), order[:, size - 1]] = True
            shares, fit = _shares(likely, first, passages, allowed, rounds if size > 1 else 1)
            # Each further language must explain more than chance would give it.
            value = fit - (size - 1) * np.log(passages + 1.0)
            if best is None:
                chosen, chosen_shares, best = allowed.copy(), shares, value
                continue
            better = value > best
            if not better.any():
                break
            chosen[better], chosen_shares[better] = allowed[better], shares[better]
            best = np.maximum(best, value)
        main = chosen_shares.argmax(axis=1)
        for i in range(n):
            langs = [self.langs[j] for j in np.flatnonzero(chosen[i])]
            yield self.langs[main[i]], float(min(1.0, full[i, main[i]])), langs


def _shares(likely, first, passages, allowed, rounds):
    """Language shares per text by expectation maximisation, and the log likelihood reached."""
    text = np.repeat(np.arange(len(passages)), passages)
    share = allowed / allowed.sum(axis=1, keepdims=True)
    for _ in range(rounds):
        joint = likely * share[text]
        total = joint.sum(axis=1, keepdims=True)
        share = np.add.reduceat(joint / np.maximum(total, 1e-300), first, axis=0) / passages[:, None]
        share = np.where(allowed, np.maximum(share, 1e-9), 0.0)
        share /= share.sum(axis=1, keepdims=True)
    total = np.maximum((likely * share[text]).sum(axis=1), 1e-300)
    return share, np.add.reduceat(np.log(total), first)


def fit_languages(docs: DataFrame, text: str = "text", lang: str = "lang") -> LanguageModel | None:
    """The n-gram model of every language among ``docs``; null if none has a language.

    All labelled texts are counted.  Each task adds up its own texts first, so
    what is moved, and what reaches the Spark driver, is at most ``BINS``
    numbers per language.
    """

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        totals: dict[str, np.ndarray] = {}
        for batch in batches:
            for data, name in zip(batch.column(0), batch.column(1).to_pylist()):
                seen = totals.setdefault(name, np.zeros(BINS, dtype=np.int64))
                seen += np.bincount(ngrams(data.as_py()), minlength=BINS)
        for name, seen in totals.items():
            used = np.flatnonzero(seen)
            yield pa.RecordBatch.from_arrays(
                [pa.array([name] * len(used), pa.string()), pa.array(used.astype(np.int32)), pa.array(seen[used])],
                ["lang", "bin", "n"],
            )

    labelled = docs.where(F.col(lang).isNotNull() & F.col(text).isNotNull()).select(
        utf8(text).alias("data"), F.col(lang).cast("string").alias("lang")
    )
    counts = (
        labelled.mapInArrow(count, "lang string, bin int, n long").groupBy("lang", "bin").agg(F.sum("n").alias("n"))
    ).toPandas()
    if counts.empty:
        return None
    langs = sorted(counts["lang"].unique())
    table = np.full((BINS, len(langs)), 0.5)
    column = counts["lang"].map({name: i for i, name in enumerate(langs)}).to_numpy()
    table[counts["bin"].to_numpy(), column] += counts["n"].to_numpy()
    return LanguageModel(langs, np.log(table / table.sum(axis=0)).astype(np.float32))


def has_letters(text: Column | str) -> Column:
    """Whether a text has any letter of any script; false for null."""
    return F.coalesce(F.rlike(text, F.lit(r"\p{L}")), F.lit(False))


def identify_languages(docs: DataFrame, model: LanguageModel | None, text: str = "text") -> DataFrame:
    """``docs`` with a struct column ``language``: main language, its share, and all languages found.

    Texts that are null or have no letter, and all texts when there is no
    model, get ``und`` with share 0 and no languages.  An existing column
    ``language`` is replaced.
    """
    unknown = F.struct(
        F.lit(UNKNOWN).alias("lang"), F.lit(0.0).alias("share"), F.array().cast("array<string>").alias("langs")
    )
    if model is None:
        return docs.withColumn("language", unknown)
    shared = docs.sparkSession.sparkContext.broadcast(model)
    find = per_batch(lambda: lambda texts: shared.value.mixtures(texts), MIXTURE, chunk_bytes=1 << 20)
    return docs.withColumn("language", find(utf8(text))).withColumn(
        "language", F.when(has_letters(text), F.col("language")).otherwise(unknown)
    )
