"""Secret scanning: candidates found by pattern, false positives removed by a random forest.

The forest judges a candidate by its length, how its characters follow each
other, how much of it is made of dictionary words, where it was found and
which words stand beside it.  It learns from findings that people labelled.

Everything runs as DataFrame expressions and Spark's own forest.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.classification import RandomForestClassifier
from pyspark.ml.feature import FeatureHasher, VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from pricepaths.plans.workspace import materialise, new_run_dir

CANDIDATE = r"[A-Za-z0-9+/_=\-]{20,}"
CLASSES = {"lower": "[a-z]", "upper": "[A-Z]", "digit": "[0-9]", "sign": "[^A-Za-z0-9]"}
NEIGHBOURS = ["before_2", "before_1", "after_1"]


@dataclass
class SecretModel:
    """A fitted forest and the dictionary its features refer to."""

    forest: PipelineModel
    dictionary: list[str]


def candidates(texts: DataFrame, text: str = "text") -> DataFrame:
    """One row per possible secret: the other columns, ``position``, ``run``, ``candidate`` and its neighbours.

    A candidate is a run of 20 or more letters, digits and ``+/_=-`` within a
    word; ``position`` counts the words before it and ``run`` the candidates
    before it in the same word.  Neighbouring words come without digits, so
    that no secret serves as context.  Null and short texts have no candidates.
    """
    others = [F.col(c) for c in texts.columns if c not in {text, "position", "run", "candidate", *NEIGHBOURS}]
    words = F.split(F.col(text), r"\s+")
    places = F.filter(F.sequence(F.lit(0), F.size("words") - 1), lambda i: F.rlike(F.get("words", i), F.lit(CANDIDATE)))

    runs = F.regexp_extract_all(F.get("words", "position"), F.lit(CANDIDATE), F.lit(0))

    def beside(step: int) -> Column:
        word = F.when(F.col("position") + step >= 0, F.get("words", F.col("position") + step))
        return F.lower(F.regexp_replace(F.coalesce(word, F.lit("")), "[0-9]", ""))

    return (
        texts.where(F.rlike(text, F.lit(CANDIDATE)))
        .select(*others, words.alias("words"))
        .select(*others, "words", F.explode(places).alias("position"))
        .select(*others, "words", "position", F.posexplode(runs).alias("run", "candidate"))
        .select(
            *others,
            "position",
            "run",
            "candidate",
            beside(-2).alias("before_2"),
            beside(-1).alias("before_1"),
            beside(1).alias("after_1"),
        )
    )


def _features(found: DataFrame, path: str, dictionary: list[str]) -> tuple[DataFrame, list[str]]:
    """Numeric feature columns of every candidate; the hashed words are added by the forest's pipeline."""
    length = F.length("candidate")
    numbers = {"f_length": length.cast("double")}
    for first, a in CLASSES.items():
        for second, b in CLASSES.items():
            count = F.regexp_count("candidate", F.lit(f"{a}(?={b})"))
            numbers[f"f_{first}_{second}"] = count / length
    numbers["f_distinct"] = F.size(F.array_distinct(F.split("candidate", ""))) / length
    if dictionary:
        rest = F.regexp_replace(F.lower("candidate"), "|".join(dictionary), "")
        numbers["f_dictionary"] = 1 - F.length(rest) / length
    else:
        numbers["f_dictionary"] = F.lit(0.0)
    place = F.lower(F.coalesce(F.col(path).cast("string"), F.lit("")))
    named = found.withColumns(
        {k: v.cast("double") for k, v in numbers.items()}
        | {"f_path": F.regexp_replace(place, "[0-9]+", "0"), "f_type": F.regexp_extract(place, r"\.([a-z0-9]+)$", 1)}
    )
    return named, list(numbers)


def fit_findings(
    labelled: DataFrame,
    text: str = "text",
    path: str = "path",
    label: str = "secret",
    sample: int = 5000,
    dictionary_size: int = 400,
    trees: int = 30,
    seed: int = 0,
) -> SecretModel | None:
    """Train the forest on texts whose candidates are labelled 1 (secret) or 0.

    At most ``sample`` texts are used, chosen by a hash.  The dictionary holds
    their most frequent words of four to fifteen letters.  Returns null if
    only one label, or none, has candidates.
    """
    usable = labelled.where(F.col(label).isin(0, 1) & F.col(text).isNotNull()).select(
        F.col(text).alias("text"), F.col(path).alias("path"), F.col(label).cast("double").alias("label")
    )
    chosen = usable.orderBy(F.xxhash64("text", "path", F.lit(seed)), "text", "path", "label").limit(sample)
    # Both the dictionary and every level of the trees read the sample again.
    run = new_run_dir(labelled.sparkSession, "findings")
    chosen = materialise(chosen, f"{run}/texts")
    words = chosen.select(F.explode(F.array_distinct(F.regexp_extract_all(F.lower("text"), F.lit(r"\b([a-z]{4,15})\b")))).alias("word"))
    common = words.groupBy("word").count().where("count > 2").orderBy(F.desc("count"), "word").limit(dictionary_size)
    dictionary = sorted((r.word for r in common.collect()), key=lambda w: (-len(w), w))
    rows, numbers = _features(candidates(chosen), "path", dictionary)
    rows = materialise(rows, f"{run}/candidates")
    if rows.select("label").distinct().count() < 2:
        return None
    stages = [
        FeatureHasher(inputCols=[*NEIGHBOURS, "f_path", "f_type"], outputCol="f_words", numFeatures=256),
        VectorAssembler(inputCols=[*numbers, "f_words"], outputCol="f_all"),
        RandomForestClassifier(
            featuresCol="f_all", labelCol="label", numTrees=trees, maxDepth=8, seed=seed, featureSubsetStrategy="0.2"
        ),
    ]
    return SecretModel(Pipeline(stages=stages).fit(rows), dictionary)


def review_findings(
    docs: DataFrame, model: SecretModel | None, key: str = "doc_id", path: str = "source", text: str = "text"
) -> DataFrame:
    """All candidates of ``docs`` with the forest's ``score`` and ``secret``, its decision.

    Returns ``id``, ``path``, ``position``, ``run``, ``candidate``, ``score``
    and ``secret``.  Without a model nothing can be ruled out: every score is 1.
    """
    found = candidates(docs.select(F.col(key).alias("id"), F.col(path).cast("string").alias("path"), F.col(text).alias("text")))
    if model is None:
        scored = found.withColumn("score", F.lit(1.0))
    else:
        rows, _ = _features(found, "path", model.dictionary)
        scored = model.forest.transform(rows).withColumn("score", vector_to_array("probability")[1])
    return scored.select("id", "path", "position", "run", "candidate", "score", (F.col("score") >= 0.5).alias("secret"))
