"""Connected components of a table of links, by alternating star contraction."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pricepaths.plans.workspace import materialise, new_run_dir


def connected_components(links: DataFrame) -> DataFrame:
    """``node`` and ``component``, the smallest node reachable, for every linked node.

    ``links`` has two columns of node numbers.  Each round links every node's
    larger neighbours, then its smaller ones, to the smallest neighbour, until
    all nodes hang on the smallest of their component; the number of rounds
    grows with the logarithm of the nodes.  A node's neighbours are only ever
    aggregated, never collected.  Rounds are written out, so a lost executor
    costs one round at most.  Nodes without a link to another are left out.
    """
    run = new_run_dir(links.sparkSession, "components")
    a, b = links.columns
    edges = materialise(
        links.where(F.col(a) != F.col(b))
        .select(F.greatest(a, b).alias("node"), F.least(a, b).alias("to"))
        .distinct(),
        f"{run}/links",
    )
    state, turn = _fingerprint(edges), 0
    while True:
        turn += 1
        large = materialise(_star(edges.unionByName(edges.select(F.col("to").alias("node"), F.col("node").alias("to"))), True), f"{run}/large-{turn}")
        edges = materialise(_star(large, False), f"{run}/small-{turn}")
        new = _fingerprint(edges)
        if new == state:
            return edges.select("node", F.col("to").alias("component"))
        state = new


def _star(edges: DataFrame, large: bool) -> DataFrame:
    """Link the larger (or the smaller) neighbours of every node to its smallest one."""
    least = edges.groupBy("node").agg(F.least(F.min("to"), F.first("node")).alias("least"))
    run = new_run_dir(edges.sparkSession, "components")
    least = materialise(least, run)
    moved = edges.join(least, "node")
    if large:
        out = moved.where(F.col("to") > F.col("node")).select(F.col("to").alias("node"), F.col("least").alias("to"))
    else:
        out = moved.select(F.col("to").alias("node"), F.col("least").alias("to")).unionByName(
            least.select("node", F.col("least").alias("to"))
        )
    return out.where(F.col("node") != F.col("to")).distinct()


def _fingerprint(edges: DataFrame) -> tuple:
    """Equal for equal sets of links."""
    row = edges.agg(
        F.count("*"), F.sum(F.xxhash64("node", "to").cast("decimal(20,0)"))
    ).first()
    return tuple(row)
