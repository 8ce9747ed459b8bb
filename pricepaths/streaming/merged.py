"""Tables that grow by appending and whose current rows are the winners per key.

Every row carries its ``symbol``, which chooses one of a few buckets, and the
batch that brought it.  Both are folders of plain Parquet, so a reader of some
symbols opens only their buckets.  A batch that is written again after a
failure leaves equal rows, of which one wins, so nothing has to be undone.

Compaction appends the current rows of a bucket to its newest batch, and only
then notes that readers may start there.  One that stops halfway has added
rows that were there already.
"""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass

from pyspark.errors import AnalysisException
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T


def stored(spark: SparkSession, path: str, schema: str) -> DataFrame:
    """The Parquet table at ``path``, without rows if nothing was written yet."""
    try:
        return spark.read.schema(schema).parquet(path)
    except AnalysisException as error:
        if error.getCondition() != "PATH_NOT_FOUND":
            raise
        return spark.createDataFrame([], schema)


@dataclass(frozen=True)
class MergedTable:
    """A table below ``path`` with the columns of ``schema``.

    ``winners`` picks one row per key; it may use ``batch``.  The number of
    ``buckets`` must stay the same for the life of the table.
    """

    path: str
    schema: str
    winners: Callable[[DataFrame], DataFrame]
    buckets: int = 16

    def bucket(self) -> Column:
        """The bucket that holds all rows of a symbol."""
        return F.pmod(F.xxhash64("symbol"), F.lit(self.buckets)).cast("int").alias("bucket")

    def add(self, rows: DataFrame, batch: int) -> None:
        """Append ``rows`` as batch ``batch``."""
        rows = rows.to(T.StructType.fromDDL(self.schema)).select("*", self.bucket(), F.lit(batch).alias("batch"))
        # Rebalancing gives a bucket few files, and several writers if it is large.
        rows.hint("rebalance", "bucket").write.mode("append").partitionBy("bucket", "batch").parquet(f"{self.path}/rows")

    def _rows(self, spark: SparkSession) -> DataFrame:
        """All rows that readers need: of each bucket, those since its last compaction."""
        rows = stored(spark, f"{self.path}/rows", f"{self.schema}, bucket int, batch long")
        starts = stored(spark, f"{self.path}/starts", "bucket int, batch long")
        for start in starts.groupBy("bucket").agg(F.max("batch").alias("batch")).collect():
            rows = rows.where((F.col("bucket") != start.bucket) | (F.col("batch") >= start.batch))
        return rows

    def current(self, spark: SparkSession, symbols: DataFrame | None = None) -> DataFrame:
        """The winning rows, with their ``bucket``; of some ``symbols`` only if given."""
        rows = self._rows(spark)
        if symbols is not None:
            wanted = [row.bucket for row in symbols.select(self.bucket()).distinct().collect()]
            rows = rows.where(F.col("bucket").isin(wanted)).join(symbols.select("symbol").distinct(), "symbol", "left_semi")
        return self.winners(rows).drop("batch")

    def compact(self, spark: SparkSession) -> list[int]:
        """Fold every bucket that has several batches into one; returns those buckets."""
        rows = self._rows(spark)
        spans = rows.groupBy("bucket").agg(F.min("batch").alias("first"), F.max("batch").alias("last"))
        grown = spans.where("first < last").collect()
        if not grown:
            return []
        buckets, newest = sorted(row.bucket for row in grown), max(row.last for row in grown)
        self.add(self.winners(rows.where(F.col("bucket").isin(buckets))).drop("bucket", "batch"), newest)
        starts = spark.createDataFrame([(bucket, newest) for bucket in buckets], "bucket int, batch long")
        starts.coalesce(1).write.mode("append").parquet(f"{self.path}/starts")
        return buckets
