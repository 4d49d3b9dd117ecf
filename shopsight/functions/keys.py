"""Run identifiers and the text labels written to outputs."""

from __future__ import annotations

import uuid

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def new_task_id() -> str:
    """A random version-4 UUID in lower-case canonical form."""
    return str(uuid.uuid4())


def with_task_id(df: DataFrame, task_id: str | None = None) -> DataFrame:
    """Every row unchanged, preceded by one ``task_id`` shared by the whole run.

    The id is drawn once on the driver and added as a literal; SQL ``uuid()`` would give
    each row its own.
    """
    tid = task_id or new_task_id()
    return df.select(F.lit(tid).alias("task_id"), *df.columns)


def key_label(cols: list[Column], sep: str = "_") -> Column:
    """Columns joined with ``sep`` as text, for keys of a key-value store."""
    return F.concat_ws(sep, *[c.cast("string") for c in cols])
