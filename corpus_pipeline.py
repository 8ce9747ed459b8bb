"""A training corpus from raw documents, in five stages.

Each stage takes the documents its predecessor kept and applies one operator
of ``pricepaths.llm``.  Stages hand over written tables, so a lost executor
never costs more than the stage that is running.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from pricepaths.llm import decontamination, language, mixing, shards, simhash
from pricepaths.plans.workspace import materialise, new_run_dir
from pricepaths.sources.tables import read_table


def packed(docs: DataFrame) -> DataFrame:
    """The texts, each with its whole row in one struct, so that no column can clash with an operator's results."""
    return docs.select(F.struct(*docs.columns).alias("document"), "text")


def known_language(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop texts without any language; name the language where the source gave none.

    Texts that are null or have no letter go.  If no document names a
    language, there is nothing to learn from and every text with letters stays.
    """
    model = language.fit_languages(docs)
    if model is None:
        return docs.where(language.has_letters("text"))
    found = language.identify_languages(packed(docs), model).where(F.col("language.lang") != language.UNKNOWN)
    named = F.col("document").withField("lang", F.coalesce("document.lang", "language.lang"))
    return found.select(named.alias("document")).select("document.*")


def without_near_duplicates(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep one document of every group of near-duplicates."""
    return simhash.keep_one_of_each(docs, shingle=3, distance=2)


def without_benchmark_passages(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that repeat a passage of the benchmark."""
    found = decontamination.benchmark_hits(packed(docs), read_table(spark, sf_dir, "benchmark"))
    return found.where(F.col("hits.n_hit") == 0).select("document.*")


def mixed_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Take documents of every source as often as its share of the mix asks for."""
    return mixing.mixed_documents(docs)


def training_shards(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Give every document the shard it is trained from, 0 to 7."""
    return docs.withColumn("shard", shards.jump_shard(F.col("doc_id"), 8))


STAGES = [
    ("language_id", known_language),
    ("near_duplicates", without_near_duplicates),
    ("benchmark_decontamination", without_benchmark_passages),
    ("source_mix", mixed_sources),
    ("sharding", training_shards),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """The training corpus made from the warehouse's documents."""
    docs = read_table(spark, sf_dir, "documents")
    folder = new_run_dir(spark, "corpus_pipeline")
    for name, stage in STAGES:
        docs = materialise(stage(spark, docs, sf_dir), f"{folder}/{name}")
    return docs
