"""Where jobs write the tables they deliver and their intermediate results.

Output goes below a shared folder that every executor can reach.  The
folder comes from the session: ``spark.pricepaths.work.dir`` when set, else
the cluster's ``spark.checkpoint.dir`` (or a checkpoint folder already set
on the context).  Only a local session without either setting gets a fresh
temporary folder of its own; a cluster session without one is an error,
because a machine-local folder would not survive a lost executor.
"""

from __future__ import annotations

import tempfile
import uuid

from pyspark.sql import DataFrame, SparkSession

_LOCAL_ROOTS: dict[str, str] = {}


def work_root(spark: SparkSession) -> str:
    """The shared folder below which jobs write."""
    for key in ("spark.pricepaths.work.dir", "spark.checkpoint.dir"):
        value = spark.conf.get(key, None)
        if value:
            return value.rstrip("/")
    sc = spark.sparkContext
    if sc.applicationId in _LOCAL_ROOTS:
        return _LOCAL_ROOTS[sc.applicationId]
    current = sc.getCheckpointDir()
    if current:
        return current.rstrip("/")
    if not sc.master.startswith("local"):
        raise RuntimeError(
            "Set spark.checkpoint.dir (or spark.pricepaths.work.dir) to a folder "
            "shared by all executors."
        )
    root = tempfile.mkdtemp(prefix="pricepaths-")
    _LOCAL_ROOTS[sc.applicationId] = root
    sc.setCheckpointDir(root + "/checkpoints")
    return root


def new_run_dir(spark: SparkSession, name: str) -> str:
    """A fresh folder for one run of the job ``name``."""
    return f"{work_root(spark)}/{name}/run-{uuid.uuid4().hex[:12]}"


def materialise(df: DataFrame, path: str) -> DataFrame:
    """Write ``df`` as Parquet and read it back, cutting its lineage.

    Used between stages of long jobs: a lost executor then recomputes from
    the written table instead of from the raw landing files.
    """
    df.write.parquet(path)
    return df.sparkSession.read.parquet(path)
