"""The warehouse folder: one Parquet table per name, read by its fixed schema."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from shopsight import schemas


def table_path(tables_dir: str, name: str) -> str:
    """Location of table ``name`` in a warehouse folder."""
    return f"{tables_dir.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    """Read a table of the warehouse folder by its fixed schema.

    Binding the declared schema (instead of inferring it) keeps types stable and lets the
    Parquet scan prune columns and push filters down.
    """
    return spark.read.schema(schemas.TABLE_SCHEMAS[name]).parquet(table_path(tables_dir, name))


def read_actions(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The user action fact table."""
    return read_table(spark, tables_dir, "user_visit_action")


def read_ad_log(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The stored ad-click message log."""
    return read_table(spark, tables_dir, "ad_click_log")


def read_blacklist_seed(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The stored set of blocked users, as text members."""
    return read_table(spark, tables_dir, "blacklist_seed")


def read_catalog_table(spark: SparkSession, name: str, database: str | None = None) -> DataFrame:
    """Read table ``name`` of a catalog database and bind it to the table's fixed schema.

    Columns are selected by name and cast to the declared types, so a table written with
    extra columns or wider types still reads as the record the jobs expect.
    """
    full = f"`{database}`.`{name}`" if database else f"`{name}`"
    df = spark.read.table(full)
    schema = schemas.TABLE_SCHEMAS[name]
    return df.select(*[df[f.name].cast(f.dataType).alias(f.name) for f in schema.fields])
