"""The nightly load: raw action rows become a clean table by day, with a report on each day.

Below the target folder, ``loaded`` holds the good rows with details of their user, product and city,
by date, and ``rejected`` the others with the first rule they break, by day. A run replaces the days that
its input holds and leaves all others as they are, so running it again changes nothing.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shopsight.functions.actions import calendar_day
from shopsight.operators.actions import with_validation_reason
from shopsight.schemas import ACTION_COLUMNS
from shopsight.session import fresh_dir, work_root
from shopsight.sources.batches import overwrite_partitions, read_stored
from shopsight.sources.tables import read_actions, read_table

DETAILS = ["professional", "gender", "product_name", "city_name", "area"]
#: Rows that one task compares and writes at a time, about.
TASK_ROWS = 200_000
OUTCOME = ["rows_read", "repeats", "rejected", "loaded", "unknown_users", "unknown_products", "unknown_cities"]


def with_details(rows: DataFrame, users: DataFrame, products: DataFrame, cities: DataFrame) -> DataFrame:
    """Add ``DETAILS``, null where unknown.

    The key of each dimension table is unique. A row without a product (-1) is given a null key for the
    join, as null keys are not gathered in one task.
    """
    product = F.when(F.col("click_product_id") != -1, F.col("click_product_id"))
    users = users.select(F.col("user_id").alias("__u"), "professional", "gender")
    products = products.select(F.col("product_id").alias("__p"), "product_name")
    cities = cities.select(F.col("city_id").alias("__c"), "city_name", "area")
    return (rows.withColumn("__product", product)
            .join(users, F.col("user_id") == F.col("__u"), "left")
            .join(products, F.col("__product") == F.col("__p"), "left")
            .join(cities, F.col("city_id") == F.col("__c"), "left")
            .select(*rows.columns, *DETAILS))


def _once(rows: DataFrame, total: int, largest: int) -> DataFrame:
    """Each different row once, with the rows of a day in few tasks.

    Equal rows meet in the same move that brings a day's rows together for the write. Tasks and the slices
    of a day follow the number of rows, ``total`` and on the ``largest`` day, so a task's share doesn't grow.
    """
    part = F.pmod(F.xxhash64("user_id", "session_id", "action_time"), F.lit(1 + 2 * largest // TASK_ROWS))
    return rows.withColumn("__slice", part).repartition(1 + total // TASK_ROWS, "date", "__slice").distinct().drop("__slice")


def _replace_days(rows: DataFrame, days: list[str], column: str, target: str) -> None:
    """Write ``rows`` by ``column``, in place of what ``target`` holds of ``days``.

    Spark replaces the days that have rows. Days of an earlier run that have none any more, which are
    few, still have their old files; they are overwritten with no rows.
    """
    spark = rows.sparkSession
    old = set(read_stored(spark, target, rows.schema).inputFiles())
    overwrite_partitions(rows, target, column)
    kept = old.intersection(read_stored(spark, target, rows.schema).inputFiles())
    for day in {file.split(f"/{column}=")[-1].split("/")[0] for file in kept}.intersection(days):
        spark.createDataFrame([], rows.drop(column).schema).write.mode("overwrite").parquet(f"{target}/{column}={day}")


def _unknown(loaded: DataFrame, column: str, known: DataFrame) -> DataFrame:
    """Rows per date whose id in ``column`` is null or not in the first column of ``known``."""
    ids = loaded.groupBy("date", column).agg(F.count("*").alias("n"))
    return ids.join(known.select(F.col(known.columns[0]).alias(column)), column, "left_anti").select("date", "n")


def load_days(actions: DataFrame, users: DataFrame, products: DataFrame, cities: DataFrame, target: str) -> DataFrame:
    """Load ``actions`` below ``target`` and return each date's outcome.

    Rows equal in every column (nulls are equal) are loaded once. The outcome has a row per text in ``date``:
    ``rows_read`` = ``repeats`` + ``rejected`` + ``loaded``, and how many loaded rows name an unknown user,
    product or city. An empty table changes nothing and has no outcome.
    """
    spark = actions.sparkSession
    day = calendar_day(F.col("date")).cast("string")
    read = actions.groupBy("date").agg(F.count("*").alias("n"))
    sizes = {d: n for d, n in read.groupBy(day.alias("day")).agg(F.sum("n")).collect()}
    days = [d for d in sizes if d is not None]
    size = sum(sizes.values()), max(sizes.values(), default=0)
    checked = with_validation_reason(actions.select(*ACTION_COLUMNS))
    good = with_details(checked.where("reason IS NULL").drop("reason"), users, products, cities)
    bad = checked.where("reason IS NOT NULL").withColumn("day", day)
    _replace_days(_once(good, *size), days, "date", f"{target}/loaded")
    _replace_days(_once(bad, *size), days, "day", f"{target}/rejected")

    loaded = read_stored(spark, f"{target}/loaded", good.schema).where(F.col("date").isin(days))
    rejected = read_stored(spark, f"{target}/rejected", bad.schema).where(F.col("day").isNull() | F.col("day").isin(days))
    one = F.lit(1).cast("bigint").alias("n")
    counts = {"rows_read": read, "rejected": rejected.select("date", one), "loaded": loaded.select("date", one),
              "unknown_users": _unknown(loaded, "user_id", users),
              "unknown_products": _unknown(loaded.where("NOT click_product_id <=> -1"), "click_product_id", products),
              "unknown_cities": _unknown(loaded, "city_id", cities)}
    told = reduce(DataFrame.union, (rows.select("date", F.lit(what).alias("what"), "n") for what, rows in counts.items()))
    outcome = (told.groupBy("date").agg(*[F.sum(F.when(F.col("what") == what, F.col("n")).otherwise(0)).alias(what) for what in counts])
               .where("rows_read > 0").withColumn("repeats", F.expr("rows_read - rejected - loaded")).select("date", *OUTCOME))
    # Stored, as a later run replaces the tables that it is counted from.
    report = fresh_dir(spark, "nightly_load")
    outcome.write.parquet(report)
    return spark.read.schema(outcome.schema).parquet(report)


def nightly_load(spark: SparkSession, tables_dir: str, target: str | None = None) -> DataFrame:
    """Load the action table into the warehouse of the work folder; each date's outcome."""
    return load_days(read_actions(spark, tables_dir), read_table(spark, tables_dir, "user_info"),
                     read_table(spark, tables_dir, "product_info"), read_table(spark, tables_dir, "city_info"),
                     target or f"{work_root(spark)}/tables/nightly")
