"""The simulation grid: blocks of paths, partitions by size, and fans ranked in a sort."""

import math
import statistics

import pytest
from pyspark.sql import functions as F

from pricepaths.operators import scenarios as sc

LEGS = "job_id long, position int, symbol string, days int, paths int, seed_tag string, drift double, stddev double, last_close double"


@pytest.fixture()
def legs(spark):
    rows = [(1, 1, "A", 3, 257, "s", 0.0, 0.1, 10.0), (1, 2, "B", 3, 1, "s", 0.01, 0.2, 5.0), (2, 1, "A", 5, 40, "t", 0.0, 0.0, 7.0)]
    return spark.createDataFrame([*rows, (3, 1, "A", 4, 0, "u", 0.0, 0.1, 9.0)], LEGS)


def test_blocks_do_not_change_the_draws(legs, monkeypatch):
    whole = {tuple(r) for r in sc.scenario_draws(legs).select("job_id", "position", "path_id", "day", "u").collect()}
    assert len(whole) == 3 * 257 + 3 + 5 * 40
    for size in (1, 16, 257):
        monkeypatch.setattr(sc, "BLOCK_PATHS", size)
        assert {tuple(r) for r in sc.scenario_draws(legs).select("job_id", "position", "path_id", "day", "u").collect()} == whole


def test_partitions_follow_the_size_of_the_grid(legs, monkeypatch):
    assert sc.grid_partitions(legs) == 8
    monkeypatch.setattr(sc, "PARTITION_ROWS", 10)
    assert sc.grid_partitions(legs) == math.ceil((3 * 257 + 3 + 5 * 40) / 10)
    assert sc.grid_partitions(legs.limit(0)) == 8
    draws = sc.scenario_draws(legs)
    sizes = draws.groupBy(F.spark_partition_id()).count().collect()
    assert draws.rdd.getNumPartitions() == 98 and max(r["count"] for r in sizes) < 60
