"""A table written micro-batch by micro-batch that stays quick to read.

Each batch writes its own folder, and writing it again replaces only that folder, so a retried or
replayed batch changes nothing. Every ``every`` batches the rows so far are merged into one
folder. A batch then reads the latest merged folder and the few batches after it, named by
their paths: neither files nor folders of older batches are opened or listed.
"""

from __future__ import annotations

import re
from collections.abc import Callable

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType


def overwrite_partitions(df: DataFrame, path: str, column: str = "batch_id") -> None:
    """Write ``df`` as the partitions of ``column`` it holds, replacing only those."""
    (df.write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
     .partitionBy(column).parquet(path))


def read_stored(spark: SparkSession, path: str, schema: str | StructType) -> DataFrame:
    """Rows written under ``path``; none if nothing was written there yet.

    Only a missing path counts as empty. Any other failure is raised, so that a job never
    takes a store it could not read for an empty one.
    """
    try:
        return spark.read.schema(schema).parquet(path)
    except AnalysisException as error:
        if error.getCondition() != "PATH_NOT_FOUND":
            raise
        return spark.createDataFrame([], schema)


class BatchedTable:
    """Rows of ``schema`` below ``path``; ``merge`` reduces the rows of many batches to fewer.

    Merging merged rows with later ones must give the same as merging all rows at once, as sums
    and minima do. Batches are numbered from 0 without gaps, and ``begin`` comes first in each.
    """

    def __init__(self, spark: SparkSession, path: str, schema: str,
                 merge: Callable[[DataFrame], DataFrame], every: int = 50):
        self.spark = spark
        self.path = path.rstrip("/")
        self.schema = schema
        self.merge = merge
        self.every = max(1, int(every))

    def _period_path(self, period: int) -> str:
        return f"{self.path}/batches/period={period}"

    def begin(self, batch_id: int) -> None:
        """Merge the rows of all earlier batches if a new period starts with this batch."""
        period, within = divmod(int(batch_id), self.every)
        if period and not within:
            self.before(batch_id, period - 1).write.mode("overwrite").parquet(f"{self.path}/merged/upto={period}")

    def write(self, rows: DataFrame, batch_id: int) -> None:
        """Store ``rows`` as those of batch ``batch_id``."""
        overwrite_partitions(rows.withColumn("batch_id", F.lit(int(batch_id)).cast("bigint")),
                             self._period_path(int(batch_id) // self.every))

    def before(self, batch_id: int, period: int | None = None) -> DataFrame:
        """Merged rows of the batches before ``batch_id``, read from ``period`` (default: its own) on."""
        period = int(batch_id) // self.every if period is None else period
        rows = (read_stored(self.spark, self._period_path(period), f"{self.schema}, batch_id bigint")
                .where(F.col("batch_id") < int(batch_id)).drop("batch_id"))
        if period:
            rows = rows.unionByName(self.spark.read.schema(self.schema).parquet(f"{self.path}/merged/upto={period}"))
        return self.merge(rows)

    def last_batch(self) -> int:
        """The highest batch written so far, -1 if there is none."""
        files = read_stored(self.spark, f"{self.path}/batches", self.schema).inputFiles()
        return max((int(re.search(r"/batch_id=(\d+)/", f)[1]) for f in files), default=-1)

    def rows(self) -> DataFrame:
        """Merged rows of all batches so far."""
        last = max(self.last_batch(), 0)
        return self.before(last + 1, last // self.every)
