"""Append-only result tables, in a folder of Parquet tables or a JDBC database."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType


class ParquetResults:
    """Result tables as Parquet folders under ``root``, partitioned by task_id.

    Each run appends its own partition, so reading one run back prunes to its files.
    """

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = root.rstrip("/")

    def append(self, df: DataFrame, table: str) -> None:
        df.write.mode("append").partitionBy("task_id").parquet(f"{self.root}/{table}")

    def read_run(self, table: str, task_id: str, schema: StructType) -> DataFrame:
        """Rows of one run. ``schema`` is that of the stored rows, so a run may have none."""
        df = self.spark.read.schema(schema).parquet(f"{self.root}/{table}")
        return df.where(F.col("task_id") == task_id).drop("task_id")


class JdbcResults:
    """Result tables in a database reached over JDBC.

    Rows go through Spark's JDBC writer in batches of ``batch_size`` statements, one
    connection per task. ``column_types`` maps columns to database types on table creation
    (for example ``{"category_id": "VARCHAR(64)"}``).
    """

    def __init__(self, spark: SparkSession, url: str, properties: dict | None = None,
                 batch_size: int = 1000, column_types: dict[str, str] | None = None):
        self.spark = spark
        self.url = url
        self.properties = dict(properties or {})
        self.batch_size = batch_size
        self.column_types = column_types or {}

    def append(self, df: DataFrame, table: str) -> None:
        append_jdbc(df, self.url, table, self.properties, self.batch_size,
                    {c: t for c, t in self.column_types.items() if c in df.columns})

    def read_run(self, table: str, task_id: str, schema: StructType | None = None) -> DataFrame:
        """Rows of one run; the database gives their types."""
        df = self.spark.read.jdbc(self.url, table, properties=self.properties)
        return df.where(F.col("task_id") == task_id).drop("task_id")


def append_jdbc(df: DataFrame, url: str, table: str, properties: dict | None = None,
                batch_size: int = 1000, column_types: dict[str, str] | None = None) -> None:
    """Append rows to a JDBC table; columns are matched by name."""
    writer = df.write.mode("append").option("batchsize", str(batch_size))
    if column_types:
        writer = writer.option("createTableColumnTypes",
                               ", ".join(f"{c} {t}" for c, t in column_types.items()))
    writer.jdbc(url, table, properties=dict(properties or {}))
