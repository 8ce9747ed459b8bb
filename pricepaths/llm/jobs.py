"""The corpus operators as jobs over a warehouse folder, with production settings."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from pricepaths.llm import decontamination, language, mixing, pieces, repeats, search, shards, simhash, toxicity, variants, vectors, warc
from pricepaths.plans.workspace import materialise, new_run_dir
from pricepaths.sources.tables import read_table


def held_out(doc_id: Column | str) -> Column:
    """Whether a document is kept from training: a fifth of all, chosen by a checksum of the id."""
    return F.pmod(F.crc32(F.col(doc_id).cast("string").cast("binary")), F.lit(5)) == 0


def source_mix(spark: SparkSession, tables: str) -> DataFrame:
    """How many words of every document a mix of the sources by weight takes."""
    return mixing.mix_sources(read_table(spark, tables, "documents")).select(
        F.col("id").alias("doc_id"),
        "size",
        "source_size",
        "target",
        (F.col("copies") * F.col("size")).cast("long").alias("taken"),
        "copies",
        "chance",
    )


def page_archives(spark: SparkSession, tables: str) -> DataFrame:
    """Write all pages as WARC archives and list the records read back from them."""
    archives = warc.write_archives(read_table(spark, tables, "pages"))
    return warc.read_archives(archives, payloads=False).select(
        F.col("page").cast("long").alias("page_id"),
        "payload_bytes",
        "payload_digest",
        "record_type",
        F.col("refers_to").cast("long").alias("refers_to"),
    )


def benchmark_overlap(spark: SparkSession, tables: str) -> DataFrame:
    """How much of every document repeats ten-word passages of benchmark items."""
    found = decontamination.benchmark_hits(
        read_table(spark, tables, "documents").select("doc_id", "text"), read_table(spark, tables, "benchmark")
    )
    return found.select("doc_id", "hits.n_words", "hits.n_hit", "hits.items").select(
        "doc_id",
        "n_words",
        "n_hit",
        F.size("items").cast("long").alias("n_items"),
        F.sha2(F.array_join("items", ",").cast("binary"), 256).alias("items_sha256"),
        (F.col("n_hit") > 0).alias("contaminated"),
    )


def toxic_documents(spark: SparkSession, tables: str) -> DataFrame:
    """A toxicity score for every document, learned from four fifths of the labelled ones."""
    docs = read_table(spark, tables, "documents").select("doc_id", "text", "lang")
    labels = read_table(spark, tables, "labels")
    learn = docs.where(~held_out("doc_id"))
    model = toxicity.fit_toxicity(learn, labels, language.fit_languages(learn))
    judged = toxicity.judge_toxicity(docs.select("doc_id", "text"), model).select("doc_id", "judged")
    judged = materialise(judged, new_run_dir(spark, "toxicity"))
    model = toxicity.calibrate(model, judged.where(~held_out("doc_id")), labels)
    scored = judged.select("doc_id", held_out("doc_id").alias("held_out"), toxicity.calibrated(model).alias("score"))
    return scored.withColumn("predicted", (F.col("score") >= 0.5).cast("int"))


def near_duplicate_groups(spark: SparkSession, tables: str) -> DataFrame:
    """Every document's SimHash fingerprint and group of near-duplicates."""
    groups = simhash.simhash_groups(read_table(spark, tables, "documents"))
    return groups.select(
        F.col("id").alias("doc_id"),
        F.lower(F.lpad(F.hex("fingerprint"), 16, "0")).alias("fingerprint"),
        F.col("component").alias("component_id"),
    )


def repeated_passages(spark: SparkSession, tables: str) -> DataFrame:
    """What is left of every document without the 400-byte passages found elsewhere."""
    cleaned = repeats.remove_repeats(read_table(spark, tables, "documents"), length=400, kept=False)
    return cleaned.select(F.col("id").alias("doc_id"), "n_bytes", "n_removed", "n_spans", "kept_sha256")


def duplicate_embeddings(spark: SparkSession, tables: str) -> DataFrame:
    """Every embedding's links to near-duplicates of its label, and which one of each group to keep."""
    found = vectors.duplicate_vectors(read_table(spark, tables, "embeddings"), least=0.93)
    return found.select(
        F.col("id").alias("vec_id"),
        "n_links",
        F.col("component").alias("component_id"),
        F.col("id").eqNullSafe(F.col("component")).alias("kept"),
    )


def document_shards(spark: SparkSession, tables: str) -> DataFrame:
    """Every document's training shard, its place there, and its shard after growth by one."""
    placed = shards.assign_shards(read_table(spark, tables, "documents"), shards=8)
    return placed.select(
        "doc_id", "size", "text_crc32", F.lit("key").alias("law"), "shard", "slot", "grown_shard"
    )


def document_languages(spark: SparkSession, tables: str) -> DataFrame:
    """Every document's main language, learned from four fifths of the labelled ones."""
    docs = read_table(spark, tables, "documents").select("doc_id", "text", "lang")
    model = language.fit_languages(docs.where(~held_out("doc_id")))
    found = language.identify_languages(docs.select("doc_id", "text"), model)
    return found.select(
        "doc_id",
        held_out("doc_id").alias("held_out"),
        F.col("language.lang").alias("lang_pred"),
        F.col("language.share").alias("score"),
        F.col("language.langs").alias("langs"),
    )


def benchmark_sources(spark: SparkSession, tables: str) -> DataFrame:
    """The fifty documents that match every benchmark item best."""
    found = search.search_items(read_table(spark, tables, "documents"), read_table(spark, tables, "benchmark"), most=50)
    return found.select(F.col("item").alias("item_id"), "rank", F.col("id").alias("doc_id"), "score")


def document_pieces(spark: SparkSession, tables: str) -> DataFrame:
    """How many SentencePiece ids every document takes, with digests of the ids and of what they decode to."""
    docs = read_table(spark, tables, "documents")
    return pieces.encode_texts(docs, pieces.read_model(), keep=["doc_id"], decoded=True).select(
        "doc_id",
        F.size("pieces.ids").cast("long").alias("n_tokens"),
        F.sha2(F.array_join(F.col("pieces.ids").cast("array<string>"), ",").cast("binary"), 256).alias("ids_sha256"),
        F.sha2(F.col("pieces.decoded").cast("binary"), 256).alias("decoded_sha256"),
    )


def spelling_variants(spark: SparkSession, tables: str) -> DataFrame:
    """Rare spellings of the documents' longer words, each with the common word it stands for.

    About one word in 31 of every document loses a letter first, so that
    there are misspellings whose right form is known.
    """
    words = variants.count_words(read_table(spark, tables, "documents"), least_letters=7, dropped=31).where("n >= 2")
    counted = materialise(words, new_run_dir(spark, "variants"))
    return variants.group_variants(counted, ratio=10)
