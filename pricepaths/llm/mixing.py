"""Mixing text sources to target weights by Pareto order sampling.

Every source gets a target number of words.  Its documents first receive the
whole copies that the target makes certain; the rest of the target is filled
by an order sample: documents are ranked by random odds divided by the odds
of their inclusion probability, and the first ones are taken.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from pricepaths.llm.texts import unit_interval
from pricepaths.plans.workspace import materialise, new_run_dir

WORDS = r"[^\x20\x09-\x0D]+"


def word_count(text: Column | str) -> Column:
    """Words between ASCII white space; a null text has none."""
    return F.coalesce(F.regexp_count(text, F.lit(WORDS)), F.lit(0)).cast("long")


def source_targets(
    sizes: DataFrame,
    weights: Sequence[float] = (5, 2, 1),
    epochs: float = 1.5,
    max_repeats: float = 2.0,
) -> DataFrame:
    """The number of words each source contributes to the mix.

    ``sizes`` has one row per source: ``source`` and ``source_size``.  Sources
    in code-point order, null last, take the ``weights`` in turn and share
    ``epochs`` times all words.  No source gives more than ``max_repeats``
    times its size; what exceeds that is shared by weight among the others.

    The shared level follows from one pass over the sources, ordered by how
    soon they are exhausted.  Only this summary, a row per source, is
    ordered as a whole.
    """
    by_name = Window.orderBy(F.col("source").asc_nulls_last())
    turn = F.pmod(F.row_number().over(by_name) - 1, F.lit(len(weights))) + 1
    weighted = sizes.withColumn(
        "weight", F.element_at(F.array(*[F.lit(float(w)) for w in weights]), turn.cast("int"))
    ).withColumn("most", F.col("source_size") * float(max_repeats))
    soonest = Window.orderBy(F.col("most") / F.col("weight"), F.col("source").asc_nulls_last())
    earlier = soonest.rowsBetween(Window.unboundedPreceding, -1)
    later = soonest.rowsBetween(Window.currentRow, Window.unboundedFollowing)
    everything = soonest.rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)
    total = F.sum("source_size").over(everything) * float(epochs)
    levels = weighted.withColumn(
        "level", (total - F.coalesce(F.sum("most").over(earlier), F.lit(0.0))) / F.sum("weight").over(later)
    )
    # The level rises as exhausted sources drop out and falls once it has
    # passed the first source that can afford it, so the shared one is the highest.
    level = F.max("level").over(everything)
    return levels.withColumn("level", level).withColumn(
        "target", F.least(F.col("most"), F.col("level") * F.col("weight"))
    ).select("source", "source_size", "target")


def _chances(docs: DataFrame, targets: DataFrame) -> DataFrame:
    """``targets`` with ``certain`` copies, ``wanted`` further words, and the ``scale`` that gives the chances.

    A document's chance of a further copy is ``scale * importance``, at most
    1, and the chances times the sizes add up to ``wanted``.  Each split into
    documents that are sure to be taken and others gives a scale; the highest
    one is right.  Documents are split by classes of importance, less than 5 %
    wide.
    """
    ratio = F.when(F.col("source_size") > 0, F.col("target") / F.col("source_size")).otherwise(F.lit(0.0))
    targets = targets.withColumn("certain", F.floor(ratio)).withColumn(
        "wanted", F.col("target") - F.col("certain") * F.col("source_size")
    )
    classes = docs.where("size > 0").groupBy("source", F.floor(F.log2("importance") * 16).alias("class")).agg(
        F.sum("size").alias("words"), F.sum(F.col("size") * F.col("importance")).alias("weighted")
    )
    falling = Window.partitionBy("source").orderBy(F.desc("class"))
    classes = classes.withColumn("sure", F.sum("words").over(falling) - F.col("words")).withColumn(
        "open", F.sum("weighted").over(falling.rowsBetween(Window.currentRow, Window.unboundedFollowing))
    )
    joined = classes.join(targets.select(F.col("source").alias("s"), "wanted"), F.col("source").eqNullSafe(F.col("s")))
    scales = joined.groupBy("s").agg(F.max((F.col("wanted") - F.col("sure")) / F.col("open")).alias("scale"))
    return targets.join(scales, F.col("source").eqNullSafe(F.col("s")), "left").drop("s")


def _plan(docs: DataFrame, targets: DataFrame, run: str, seed: int, bins: int) -> DataFrame:
    """Where each source's order sample ends: one row per source.

    No source is sorted: the ranks are counted in ``bins``, and only the bin
    in which the target is reached is put in order.  The last place then goes
    to the document left over whose length fits the missing words best.
    """
    targets = materialise(_chances(docs, targets), f"{run}/chances")
    ranked = _ranked(docs, targets, seed, bins).where("rank is not null")
    running = Window.partitionBy("source").orderBy("bin")
    per_bin = ranked.groupBy("source", "bin").agg(F.sum("size").alias("words"), F.first("wanted").alias("wanted"))
    last_bin = (
        per_bin.withColumn("reached", F.sum("words").over(running))
        .where(F.col("reached") >= F.col("wanted"))
        .groupBy("source")
        .agg(F.min_by(F.struct("bin", (F.col("reached") - F.col("words")).alias("before")), "bin").alias("last"))
        .select("source", F.col("last.bin").alias("last_bin"), F.col("last.before").alias("before"))
    )
    last_bin = materialise(last_bin, f"{run}/last_bin")
    edge = ranked.join(last_bin, ranked["source"].eqNullSafe(last_bin["source"])).drop(last_bin["source"])
    in_order = Window.partitionBy("source").orderBy("rank", "row").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    cut = (
        edge.where("bin = last_bin")
        .withColumn("reached", F.col("before") + F.sum("size").over(in_order))
        .where(F.col("reached") <= F.col("wanted"))
        .groupBy("source")
        .agg(F.max(F.struct("rank", "row")).alias("cut"), F.max("reached").alias("filled"))
    )
    cuts = last_bin.join(cut, last_bin["source"].eqNullSafe(cut["source"]), "left").select(
        last_bin["source"], "last_bin", "cut", F.coalesce("filled", "before").alias("filled")
    )
    cuts = materialise(cuts, f"{run}/cuts")
    rest = ranked.join(cuts, ranked["source"].eqNullSafe(cuts["source"])).drop(cuts["source"]).where(~_before_cut())
    missing = F.col("wanted") - F.col("filled")
    closing = (
        rest.where(F.abs(missing - F.col("size")) < missing)
        .groupBy("source")
        .agg(F.min(F.struct(F.abs(missing - F.col("size")).alias("off"), "rank", "row")).alias("closing"))
        .select("source", F.struct("closing.rank", "closing.row").alias("closing"))
    )
    closing = materialise(closing, f"{run}/closing")
    plan = (
        targets.join(cuts.drop("filled"), targets["source"].eqNullSafe(cuts["source"]), "left")
        .drop(cuts["source"])
        .join(closing, targets["source"].eqNullSafe(closing["source"]), "left")
        .drop(closing["source"])
    )
    return materialise(plan, f"{run}/plan")


def _before_cut() -> Column:
    inside = (F.col("bin") == F.col("last_bin")) & (F.struct("rank", "row") <= F.col("cut"))
    # A source whose documents never reach the target has no last bin: all are taken.
    return F.col("last_bin").isNull() | (F.col("bin") < F.col("last_bin")) | F.coalesce(inside, F.lit(False))


def _ranked(docs: DataFrame, targets: DataFrame, seed: int, bins: int) -> DataFrame:
    """The chance of a further copy and the Pareto rank of every row; rows without a chance have no rank."""
    joined = docs.join(targets, docs["source"].eqNullSafe(targets["source"]), "left").drop(targets["source"])
    u = unit_interval(seed, F.col("id"), F.col("content"))
    chance = F.least(F.lit(1.0), F.greatest(F.lit(0.0), F.coalesce("scale", F.lit(0.0)) * F.col("importance")))
    rank = F.when(F.col("chance") >= 1, F.lit(0.0)).when(
        F.col("chance") > 0, u / (1 - u) * (1 - F.col("chance")) / F.col("chance")
    )
    return (
        joined.withColumn("chance", F.when(F.col("size") > 0, chance).otherwise(F.lit(0.0)))
        .withColumn("rank", rank)
        .withColumn("bin", F.floor(F.col("rank") / (1 + F.col("rank")) * bins).cast("int"))
    )


def mix_sources(
    docs: DataFrame,
    weights: Sequence[float] = (5, 2, 1),
    epochs: float = 1.5,
    max_repeats: float = 2.0,
    seed: int = 0,
    id_column: str = "doc_id",
    source: str = "source",
    text: str = "text",
    importance: Column | str | None = None,
    keep: bool = False,
    bins: int = 4096,
) -> DataFrame:
    """How often the mix takes every row of ``docs``.

    ``importance`` is a positive number for every document; the chances of
    the documents of one source are in proportion to it.  By default it is
    the square root of the document's number of words, which favours longer
    texts.  The result has ``id``, ``source``, ``size``, ``source_size``,
    ``target``, ``chance`` (of a copy beyond the certain ones) and
    ``copies``; with ``keep`` also the whole row as a struct ``document``.

    A null text has no words, a null source is a source of its own, and an
    empty table gives an empty mix.  A missing importance, or one that is not
    above 0, counts as 1.  Rows that repeat an id, or have none, are drawn
    one by one.  Equal inputs and seeds give equal mixes.
    """
    run = new_run_dir(docs.sparkSession, "mix")
    size = word_count(text)
    given = F.sqrt(size.cast("double")) if importance is None else (F.col(importance) if isinstance(importance, str) else importance)
    given = given.cast("double")
    sized = docs.select(
        F.col(id_column).alias("id"),
        F.col(source).alias("source"),
        size.alias("size"),
        F.when((given > 0) & (given < float("inf")), given).otherwise(F.lit(1.0)).alias("importance"),
        # Rows with equal ids and texts have equal ranks; the row number only decides how many of them are taken.
        F.xxhash64(text).alias("content"),
        F.monotonically_increasing_id().alias("row"),
        *([F.struct(*[docs[c] for c in docs.columns]).alias("document")] if keep else []),
    )
    sized = materialise(sized, f"{run}/sizes")
    totals = sized.groupBy("source").agg(F.sum("size").alias("source_size"))
    targets = materialise(source_targets(totals, weights, epochs, max_repeats), f"{run}/targets")
    plan = _plan(sized.drop("document"), targets, run, seed, bins)
    sampled = _before_cut() | F.coalesce(F.struct("rank", "row") == F.col("closing"), F.lit(False))
    extra = F.coalesce(F.col("rank").isNotNull() & sampled, F.lit(False)).cast("int")
    return _ranked(sized, plan, seed, bins).select(
        "id", "source", "size", "source_size", "target", "chance", (F.col("certain") + extra).cast("int").alias("copies"),
        *(["document"] if keep else []),
    )


def mixed_documents(docs: DataFrame, **settings) -> DataFrame:
    """The mixed corpus itself: every row of ``docs`` as often as the mix takes it, see :func:`mix_sources`."""
    taken = mix_sources(docs, keep=True, **settings).where("copies > 0")
    return taken.select("document", F.explode(F.sequence(F.lit(1), F.col("copies")))).select("document.*")
