"""Running a micro-batch function over a stream with a checkpoint."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame
from pyspark.sql.streaming import StreamingQuery

from shopsight.streaming.source import trigger_options


def run_micro_batches(stream: DataFrame, process_batch: Callable[[DataFrame, int], None],
                      checkpoint: str, interval: str | None = "5 seconds",
                      available_now: bool = False, output_mode: str = "append") -> StreamingQuery:
    """Call ``process_batch(batch, batch_id)`` for every micro-batch of ``stream``.

    Offsets (and the state of a stateful ``stream``) are kept in ``checkpoint``, so a
    restarted query continues after the last committed batch and may repeat only the batch
    that was running when it stopped; ``process_batch`` must therefore write idempotently
    per ``batch_id``. ``available_now`` drains the input present at start and stops.
    """
    return (stream.writeStream.outputMode(output_mode).foreachBatch(process_batch)
            .option("checkpointLocation", checkpoint)
            .trigger(**trigger_options(interval, available_now)).start())
