"""Warehouse loads: full table replacement, date-partitioned loads and row validation."""

from __future__ import annotations

import logging
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StringType, StructField, StructType

from shopsight.functions.keys import with_task_id as stamp_task_id
from shopsight.operators.actions import with_validation_reason
from shopsight.schemas import ACTION_COLUMNS, USER_VISIT_ACTION
from shopsight.session import fresh_dir, work_root
from shopsight.sources.batches import read_stored
from shopsight.sources.tables import read_actions, read_table

log = logging.getLogger(__name__)

MALL_TABLES = ("user_visit_action", "user_info", "product_info", "city_info")
DEFAULT_DATABASE = "shop_warehouse"


def _quote(name: str) -> str:
    return "`" + name.replace("`", "``") + "`"


def replace_tables(spark: SparkSession, tables: dict[str, DataFrame], database: str,
                   location: str, preview_rows: int = 100) -> DataFrame:
    """Drop and rewrite each catalog table ``database.name`` with all rows of its frame.

    Every run first writes the new data to its own folder, then drops the old table and
    registers the new one over that folder: the table is missing only for the moment of
    the swap, never while data is being written, and dropping the old table deletes no
    files another reader may still use. Up to ``preview_rows`` rows of each new table are
    read back as a check. Returns (table_name, row_count) as counted from the new tables.
    """
    spark.sql(f"CREATE DATABASE IF NOT EXISTS {_quote(database)} "
              f"LOCATION '{location.rstrip('/')}/{database}.db'")
    counts = []
    for name, df in tables.items():
        full = f"{_quote(database)}.{_quote(name)}"
        path = fresh_dir(spark, f"warehouse/{database}/{name}")
        df.write.parquet(path)
        spark.sql(f"DROP TABLE IF EXISTS {full}")
        spark.catalog.createTable(f"{database}.{name}", path=path, source="parquet",
                                  schema=df.schema)
        preview = spark.table(full).take(preview_rows)
        log.info("replaced %s; read back %d preview rows", full, len(preview))
        counts.append(spark.table(full).agg(F.count(F.lit(1)).alias("row_count"))
                      .select(F.lit(name).alias("table_name"), "row_count"))
    return reduce(DataFrame.unionByName, counts)


def replace_mall_tables(spark: SparkSession, tables_dir: str,
                        database: str = DEFAULT_DATABASE) -> DataFrame:
    """Replace the action, user, product and city tables of the catalog with full loads."""
    tables = {name: read_table(spark, tables_dir, name) for name in MALL_TABLES}
    return replace_tables(spark, tables, database, f"{work_root(spark)}/warehouse")


def load_by_date(actions: DataFrame, target: str) -> DataFrame:
    """Write actions partitioned by date, replacing only the dates present in the input.

    A rerun of the same input, or a late-arriving day, rewrites just its own partitions.
    A date's rows are brought together first, so it gets few files however many tasks read it.
    Rows with a null date share one partition, those with an empty one another: as Spark stores
    both alike, an empty date is stored as "=", and a date that starts with "=" gets one more.
    Returns (date, row_count) of each partition the input touched, counted from the table after
    the write.
    """
    stored_date = F.when((F.col("date") == "") | F.startswith("date", F.lit("=")), F.concat(F.lit("="), "date")).otherwise(F.col("date"))
    (actions.select(*ACTION_COLUMNS).withColumn("date", stored_date).hint("rebalance", "date").write.mode("overwrite")
     .option("partitionOverwriteMode", "dynamic").partitionBy("date").parquet(target))
    stored = read_by_date(actions.sparkSession, target)
    touched = actions.select(F.col("date").alias("__d")).distinct()
    mine = stored.join(touched, stored["date"].eqNullSafe(touched["__d"]), "left_semi")
    return mine.groupBy("date").agg(F.count(F.lit(1)).alias("row_count"))


def read_by_date(spark: SparkSession, target: str) -> DataFrame:
    """The date-partitioned action table, with date kept as text (not inferred as a date)."""
    date = F.when(F.startswith("date", F.lit("=")), F.substring("date", 2, 2**31 - 1)).otherwise(F.col("date"))
    return spark.read.schema(USER_VISIT_ACTION).parquet(target).withColumn("date", date)


def load_actions_by_date(spark: SparkSession, tables_dir: str, target: str | None = None) -> DataFrame:
    """Load the action table into the date-partitioned table of the work folder."""
    return load_by_date(read_actions(spark, tables_dir),
                        target or f"{work_root(spark)}/tables/user_visit_action_by_date")


def validate(actions: DataFrame, target: str) -> DataFrame:
    """Split actions into a clean table and a quarantine table with reasons.

    ``target``/status=clean holds the clean rows and ``target``/status=quarantine the others
    with their reason. Each is written by itself, as one write partitioned by status would
    sort all rows first. Returns (reason, row_count), null for clean rows, counted from the
    written tables.
    """
    annotated = with_validation_reason(actions.select(*ACTION_COLUMNS))
    for status, rows in (("clean", annotated.where("reason IS NULL")), ("quarantine", annotated.where("reason IS NOT NULL"))):
        rows.write.parquet(f"{target}/status={status}")
    spark = actions.sparkSession
    clean = read_clean(spark, target).agg(F.count(F.lit(1)).alias("row_count")) \
        .where(F.col("row_count") > 0).select(F.lit(None).cast("string").alias("reason"), "row_count")
    bad = read_quarantine(spark, target).groupBy("reason").agg(F.count(F.lit(1)).alias("row_count"))
    return clean.unionByName(bad)


def read_clean(spark: SparkSession, target: str) -> DataFrame:
    """The clean rows written by ``validate``."""
    return read_stored(spark, f"{target}/status=clean", USER_VISIT_ACTION)


def read_quarantine(spark: SparkSession, target: str) -> DataFrame:
    """The quarantined rows written by ``validate``, with their reason."""
    schema = StructType(USER_VISIT_ACTION.fields + [StructField("reason", StringType(), True)])
    return read_stored(spark, f"{target}/status=quarantine", schema)


def validate_actions(spark: SparkSession, tables_dir: str, target: str | None = None) -> DataFrame:
    """Validate the action table into clean and quarantine tables; count rows per reason."""
    return validate(read_actions(spark, tables_dir), target or fresh_dir(spark, "validated_actions"))


def with_task_id(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The city table as the rows of one run, each stamped with the run's task id."""
    return stamp_task_id(read_table(spark, tables_dir, "city_info"))
