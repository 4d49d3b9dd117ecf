"""Page paths of any length that many sessions walk without detour.

Every stretch of a frequent path is frequent itself, so paths grow page by page: a path one page longer is a
frequent path followed, one row later, by another that overlaps it in all but one page. Only the places where
frequent paths begin are carried on, and they shrink with every page. Places are joined by session, time and
row, so even the rows without a session, which count as one, spread over all tasks.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shopsight.operators.page_flow import page_moves
from shopsight.session import fresh_dir


def _stored(df: DataFrame) -> DataFrame:
    """``df`` written to the shared work folder: each length reads the one before, not all of them."""
    path = fresh_dir(df.sparkSession, "page_paths")
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def frequent_page_paths(actions: DataFrame, min_percent: float = 1) -> DataFrame:
    """Paths of two or more pages walked by at least ``min_percent`` of all sessions.

    Rows of a session are ordered by action_time, then page_id; a row without a page is on no path. Returns
    ``page_path`` (ids joined by '-'), ``pages``, ``sessions`` (each counted once) and ``share``. All sessions
    include those of one row. An empty table has no paths.
    """
    everyone = actions.select("session_id").distinct().count()
    page = F.col("to_page").cast("string")
    places = page_moves(actions).where("from_page IS NOT NULL AND to_page IS NOT NULL").select(
        "session_id", F.struct(F.col("from_time").alias("time"), F.col("from_row").alias("row")).alias("at"),
        F.struct(F.col("to_time").alias("time"), F.col("to_row").alias("row")).alias("next"),
        F.concat_ws("-", F.col("from_page").cast("string"), page).alias("page_path"), page.alias("last"))
    found, pages = None, 2
    while True:
        places = _stored(places)
        frequent = _stored(places.select("page_path", "session_id").distinct().groupBy("page_path")
                           .agg(F.count("*").alias("sessions")).where(F.col("sessions") * 100 >= min_percent * everyone)
                           .select("page_path", F.lit(pages).alias("pages"), "sessions",
                                   (F.col("sessions") / F.lit(everyone)).alias("share")))
        found = frequent if found is None else found.unionByName(frequent)
        if frequent.isEmpty():
            return found
        kept = places.join(frequent.select("page_path"), "page_path", "left_semi")
        after = kept.select(F.col("session_id").alias("session"), F.col("at").alias("then"), F.col("last").alias("page"))
        places = kept.join(after, F.col("session_id").eqNullSafe(F.col("session")) & (F.col("next") == F.col("then"))).select(
            "session_id", "at", "next", F.concat_ws("-", "page_path", "page").alias("page_path"), F.col("page").alias("last"))
        pages += 1
