"""Quarantine of ad-click messages that cannot be parsed."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.streaming import StreamingQuery

from shopsight.operators.ads import ad_click_rejects


def start_reject_quarantine(log_stream: DataFrame, quarantine_path: str, checkpoint: str,
                            trigger: dict) -> StreamingQuery:
    """Append rejected messages (log_offset, value, reason) to a Parquet quarantine table.

    The file sink commits each micro-batch once, so a restart writes no duplicates.
    """
    return (ad_click_rejects(log_stream).writeStream.format("parquet")
            .option("path", quarantine_path).option("checkpointLocation", checkpoint)
            .outputMode("append").trigger(**trigger).start())
