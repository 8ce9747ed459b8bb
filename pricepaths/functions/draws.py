"""Repeatable uniform draws computed from a row's key.

``F.rand(seed)`` depends on how rows are partitioned, so a re-run on a
different cluster, or after a lost executor, would give other numbers.
Hashing the row key instead makes every draw a pure function of
``(seed, key)``: re-runs, retries and any partitioning give the same value.

The hash is MD5 so that the same number can be computed in other SQL
engines: the first 13 hex digits are 52 bits, and ``(h + 0.5) / 2**52``
lies strictly inside ``(0, 1)`` and is exact in a double.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

_TWO_POW_52 = float(2**52)


def hash_uniform(*parts: Column | str) -> Column:
    """Uniform draw in (0, 1) from the ``'|'``-joined text of ``parts``."""
    cols = [F.col(p) if isinstance(p, str) else p for p in parts]
    key = F.concat_ws("|", *[c.cast("string") for c in cols])
    h = F.conv(F.substring(F.md5(key), 1, 13), 16, 10).cast("bigint")
    return (h.cast("double") + F.lit(0.5)) / F.lit(_TWO_POW_52)


def seed_tag(seed: Column | str, job_id: Column | str, *arguments: Column | str) -> Column:
    """Text that seeds a job's draws.

    A job with a seed draws from its seed and ``arguments``: jobs that agree
    in all of them draw the same numbers, and any others draw independently.
    A job without one draws from its own id, so it is still repeatable.
    """
    seed = F.col(seed) if isinstance(seed, str) else seed
    job_id = F.col(job_id) if isinstance(job_id, str) else job_id
    given = [c.cast("string") for c in (seed, *(F.col(a) if isinstance(a, str) else a for a in arguments))]
    return F.when(seed.isNotNull(), F.concat_ws("|", *given)).otherwise(
        F.concat(F.lit("job"), job_id.cast("string"))
    )
