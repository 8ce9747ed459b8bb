"""A small convolutional classifier for toxic texts, trained in numpy.

Words are hashed to embeddings.  Filters of one, two and three words slide
over the whole text, each keeps its strongest response, and a logistic layer
weighs the responses.  Thresholds are calibrated for every language, from the
scores of all labelled documents that the classifier has not learned from.
"""

from __future__ import annotations

import zlib
from collections.abc import Iterable
from dataclasses import dataclass, field, replace

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from pricepaths.llm.decontamination import words
from pricepaths.llm.language import LanguageModel
from pricepaths.llm.texts import per_batch, utf8

VOCABULARY = 1 << 18
#: The embedding of this extra word is zero; it pads the end of every text.
PAD = VOCABULARY
WIDTHS = (1, 2, 3)
FILTERS = 4
DIMENSIONS = 12
#: Words in fewer training texts than this stay without an embedding, so that no text is learned by heart.
LEAST_TEXTS = 4


def word_numbers(text: bytes | None) -> np.ndarray:
    """The hashed words of a whole text, with padding for filters that reach over its end."""
    found = words(text or b"") or [b""]
    crc = zlib.crc32
    numbers = [crc(w) for w in found]
    out = np.full(len(numbers) + max(WIDTHS) - 1, PAD, dtype=np.int64)
    out[: len(numbers)] = np.array(numbers, dtype=np.int64) & (VOCABULARY - 1)
    return out


@dataclass
class ToxicityModel:
    """Embeddings, filters and output layer, with the thresholds by language.

    ``learned`` says which labelled documents it has seen: those of each class
    whose key hashes to at most this number.
    """

    embeddings: np.ndarray
    filters: list[np.ndarray]
    offsets: np.ndarray
    weights: np.ndarray
    bias: float
    thresholds: dict[str, float] = field(default_factory=dict)
    languages: LanguageModel | None = None
    learned: dict[int, int] = field(default_factory=dict)

    def tables(self) -> np.ndarray:
        """Every word's response to every place of every filter, so that scoring only looks up and adds."""
        parts = [self.embeddings @ f[place] for f in self.filters for place in range(len(f))]
        return np.concatenate(parts, axis=1).astype(np.float32)

    def probabilities(self, texts: list[np.ndarray], tables: np.ndarray) -> np.ndarray:
        counts = np.array([len(t) - max(WIDTHS) + 1 for t in texts])
        numbers = np.concatenate(texts)
        first = np.concatenate(([0], np.cumsum([len(t) for t in texts])[:-1]))
        inside = np.ones(len(numbers), dtype=bool)
        for back in range(1, max(WIDTHS)):
            inside[first + counts + back - 1] = False
        starts = np.flatnonzero(inside)
        pooled, column = [], 0
        for width in WIDTHS:
            response = 0.0
            for place in range(width):
                response = response + tables[numbers[starts + place], column : column + FILTERS]
                column += FILTERS
            pooled.append(np.maximum.reduceat(response, np.cumsum(counts) - counts, axis=0))
        hidden = np.maximum(np.concatenate(pooled, axis=1) + self.offsets, 0.0)
        return 1 / (1 + np.exp(-np.clip(hidden @ self.weights + self.bias, -30, 30)))

    def judge(self, texts: list[bytes | None], tables: np.ndarray) -> Iterable[tuple[float, str | None]]:
        """Every text's chance of being toxic, before calibration, and its main language."""
        chance = self.probabilities([word_numbers(t) for t in texts], tables)
        langs = [None] * len(texts) if self.languages is None else [m[0] for m in self.languages.mixtures(texts)]
        return zip(chance.tolist(), langs)


def train(
    texts: list[np.ndarray],
    labels: np.ndarray,
    epochs: int = 8,
    seed: int = 0,
) -> ToxicityModel:
    """Fit the classifier; a fifth of the texts only chooses the epoch.

    The first embedding dimension starts as the smoothed log odds of the word
    among toxic texts, the others at random.
    """
    rng = np.random.default_rng(seed)
    order = rng.permutation(len(texts))
    check, learn = np.split(order, [len(order) // 5])
    seen = np.zeros((2, VOCABULARY + 1))
    for i in learn:
        seen[labels[i], np.unique(texts[i])] += 1
    rare = seen.sum(axis=0) < LEAST_TEXTS
    texts = [np.where(rare[t], PAD, t) for t in texts]
    share = (seen + 2) / (np.bincount(labels[learn], minlength=2)[:, None] + 4)
    embeddings = rng.normal(0, 0.05, (VOCABULARY + 1, DIMENSIONS))
    embeddings[:, 0] = np.log(share[1] / share[0]) - np.log(
        4 / (np.bincount(labels[learn], minlength=2) + 4) / 2
    ) @ np.array([-1.0, 1.0])
    embeddings[rare] = embeddings[PAD] = 0.0
    filters = [rng.normal(0, 0.2, (w, DIMENSIONS, FILTERS)) for w in WIDTHS]
    for f in filters:
        f[:, 0, : FILTERS // 2] = 0.5
    model = ToxicityModel(
        embeddings, filters, np.zeros(FILTERS * len(WIDTHS)), rng.normal(0.2, 0.1, FILTERS * len(WIDTHS)), 0.0
    )
    balance = np.where(labels == 1, 0.5 / max(labels[learn].mean(), 1e-3), 0.5 / max(1 - labels[learn].mean(), 1e-3))
    best, kept = np.inf, None
    for epoch in range(epochs):
        for i in rng.permutation(learn):
            _step(model, texts[i], labels[i], balance[i], 0.05 / (1 + epoch))
        chance = model.probabilities([texts[i] for i in check], model.tables()) if len(check) else np.zeros(0)
        loss = -np.mean(balance[check] * np.log(np.where(labels[check] == 1, chance, 1 - chance) + 1e-9)) if len(check) else 0.0
        if loss < best or kept is None:
            best = loss
            kept = ToxicityModel(
                model.embeddings.copy(), [f.copy() for f in model.filters], model.offsets.copy(), model.weights.copy(), model.bias
            )
    kept.embeddings = kept.embeddings.astype(np.float32)
    return kept


def _step(model: ToxicityModel, text: np.ndarray, label: int, weight: float, rate: float) -> None:
    """One step of gradient descent on one text; only the strongest places of each filter learn."""
    count = len(text) - max(WIDTHS) + 1
    vectors = model.embeddings[text]
    responses, places = [], []
    for f in model.filters:
        response = sum(vectors[p : p + count] @ f[p] for p in range(len(f)))
        places.append(response.argmax(axis=0))
        responses.append(response.max(axis=0))
    hidden = np.concatenate(responses) + model.offsets
    active = np.maximum(hidden, 0.0)
    chance = 1 / (1 + np.exp(-np.clip(active @ model.weights + model.bias, -30, 30)))
    error = np.clip(weight * (chance - label), -2, 2)
    back = error * model.weights * (hidden > 0)
    model.weights -= rate * (error * active + 1e-4 * model.weights)
    model.bias -= rate * error
    model.offsets -= rate * back
    for k, f in enumerate(model.filters):
        part = back[k * FILTERS : (k + 1) * FILTERS]
        for p in range(len(f)):
            at = text[places[k] + p]
            change = rate * part[:, None] * f[p].T
            f[p] -= rate * vectors[places[k] + p].T * part
            np.subtract.at(model.embeddings, at, change)
    model.embeddings[PAD] = 0.0


def _place(key: Column | str, seed: int) -> Column:
    """Where a document stands in line to be learned from; a fifth of all, with null, never is."""
    return F.when(F.pmod(F.xxhash64(key, F.lit(seed + 1)), F.lit(5)) != 0, F.xxhash64(key, F.lit(seed)))


def fit_toxicity(
    docs: DataFrame,
    labels: DataFrame,
    languages: LanguageModel | None = None,
    key: str = "doc_id",
    text: str = "text",
    toxic: str = "toxic",
    sample: int = 3000,
    seed: int = 0,
) -> ToxicityModel | None:
    """Train on at most ``sample`` labelled documents of each class, chosen by a hash of their key.

    At least a fifth of the labelled documents is left for :func:`calibrate`.
    Returns null when either class is missing.  Labels other than 0 and 1 are
    ignored, and so are documents without text.
    """
    known = labels.where(F.col(toxic).isin(0, 1)).select(F.col(key).alias("key"), F.col(toxic).alias("toxic"))
    texts = docs.where(F.col(text).isNotNull()).select(F.col(key).alias("key"), utf8(text).alias("text"))
    # Ids are chosen before any text is read.
    usable = known.join(docs.select(F.col(key).alias("key")), "key", "left_semi").withColumn("place", _place("key", seed))
    chosen = None
    for value in (0, 1):
        part = usable.where((F.col("toxic") == value) & F.col("place").isNotNull()).orderBy("place", "key").limit(sample)
        chosen = part if chosen is None else chosen.unionByName(part)
    numbers = per_batch(
        lambda: lambda found: [(word_numbers(t).astype(np.int32).tobytes(),) for t in found],
        T.StructType([T.StructField("words", T.BinaryType())]),
    )
    # At most twice ``sample`` keys: small enough to send to every task.
    rows = texts.join(F.broadcast(chosen), "key").select("key", "toxic", "place", numbers("text").alias("n"))
    rows = sorted(rows.select("key", "toxic", "place", "n.words").collect(), key=lambda r: (r.key, bytes(r.words)))
    kinds = np.array([r.toxic for r in rows], dtype=np.int64)
    if len(set(kinds.tolist())) < 2:
        return None
    model = train([np.frombuffer(r.words, dtype=np.int32).astype(np.int64) for r in rows], kinds, seed=seed)
    learned = {value: max(r.place for r in rows if r.toxic == value) for value in (0, 1)}
    return replace(model, languages=languages, learned=learned)


def judge_toxicity(docs: DataFrame, model: ToxicityModel | None, text: str = "text") -> DataFrame:
    """``docs`` with a struct column ``judged``: ``chance`` of being toxic, not calibrated, and main ``lang``.

    Null and wordless texts are judged as a text of one unknown word.  Without
    a model every chance is 0.  An existing column ``judged`` is replaced.
    """
    schema = T.StructType([T.StructField("chance", T.DoubleType()), T.StructField("lang", T.StringType())])
    if model is None:
        return docs.withColumn("judged", F.struct(F.lit(0.0).alias("chance"), F.lit(None).cast("string").alias("lang")))
    shared = docs.sparkSession.sparkContext.broadcast(model)

    def make():
        tables = shared.value.tables()
        return lambda texts: shared.value.judge(texts, tables)

    return docs.withColumn("judged", per_batch(make, schema, chunk_bytes=1 << 20)(utf8(text)))


def calibrate(
    model: ToxicityModel | None,
    judged: DataFrame,
    labels: DataFrame,
    key: str = "doc_id",
    toxic: str = "toxic",
    seed: int = 0,
    prior: float = 10.0,
) -> ToxicityModel | None:
    """``model`` with the threshold of every language that gives the best F1.

    All labelled documents in ``judged`` that the model has not learned from
    are counted by language, label and score.  To each language's counts
    those of all languages are added, scaled to ``prior`` toxic documents, so
    that a rare language starts from the common threshold and leaves it as
    its own documents add up.  Of equally good thresholds the middle one is
    taken.  ``seed`` must be that of the fit.
    """
    if model is None:
        return None
    known = labels.where(F.col(toxic).isin(0, 1)).select(F.col(key).alias("key"), F.col(toxic).alias("toxic"))
    limit = F.when(F.col("toxic") == 1, F.lit(model.learned[1])).otherwise(F.lit(model.learned[0]))
    step = F.least(F.floor(F.col("judged.chance") * 100), F.lit(99)).cast("int")
    counts = (
        judged.select(F.col(key).alias("key"), F.coalesce("judged.lang", F.lit("")).alias("lang"), step.alias("step"))
        .join(known, "key")
        .withColumn("seen", F.coalesce(_place("key", seed) <= limit, F.lit(False)))
        .groupBy("lang", "toxic", "step", "seen")
        .count()
        .collect()
    )
    fresh = {r.lang: np.zeros((2, 100)) for r in counts if not r.seen}
    for r in counts:
        if not r.seen:
            fresh[r.lang][r.toxic, r.step] += r["count"]
    if not fresh:
        return model
    # Fresh documents stand for all labelled ones of their class.
    every = np.array([sum(r["count"] for r in counts if r.toxic == value) for value in (0, 1)])
    stands_for = every / np.maximum(sum(f.sum(axis=1) for f in fresh.values()), 1)
    # From here on, how many documents have at least each score.
    above = {lang: (f * stands_for[:, None])[:, ::-1].cumsum(axis=1)[:, ::-1] for lang, f in fresh.items()}
    common = sum(above.values())
    if not common[1, 0]:
        return model
    thresholds = {}
    for lang, own in above.items():
        clean, hits = own + common * prior * stands_for[1] / common[1, 0]
        quality = (2 * hits / (hits + clean + hits[0]))[2:99]
        thresholds[lang] = float(np.median(np.flatnonzero(quality == quality.max())) + 2) / 100
    return replace(model, thresholds=thresholds)


def calibrated(model: ToxicityModel | None, judged: str = "judged") -> Column:
    """The chance moved so that its language's threshold lies at one half."""
    chance, limit = F.col(f"{judged}.chance"), F.lit(0.5)
    for lang, threshold in (model.thresholds if model else {}).items():
        limit = F.when(F.coalesce(f"{judged}.lang", F.lit("")) == lang, F.lit(threshold)).otherwise(limit)
    return F.when(chance < limit, chance / limit / 2).otherwise(0.5 + (chance - limit) / (1 - limit) / 2)


def score_toxicity(docs: DataFrame, model: ToxicityModel | None, text: str = "text") -> DataFrame:
    """``docs`` with a column ``toxicity`` from 0 to 1; from one half on a text counts as toxic.

    Null and wordless texts, and a missing model, as in :func:`judge_toxicity`.
    An existing column ``toxicity`` is replaced, and ``judged`` is dropped.
    """
    return judge_toxicity(docs, model, text).withColumn("toxicity", calibrated(model)).drop("judged")
