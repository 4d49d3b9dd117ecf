"""Click blacklist with the running counts held in Spark's state store.

State is kept per user: the hour the user was blocked (or none) and the user's clicks per arrival
hour, day and ad. Each micro-batch adds its clicks, and the hours are then replayed in order: the
user is blocked in the first hour in which a running (day, ad) count reaches ``min_clicks``. Clicks of
later hours are dropped, those of earlier ones are kept: when clicks of an earlier hour arrive
late and move the block there, the user is emitted once more with that hour, so the earliest one holds
whatever the order of arrival. Clicks are counted where they are read, Arrow batch by Arrow batch, so a
heavy user sends few rows to the one task that holds the user's state, and that task needs memory for
the distinct keys only.

Calling Python for one state entry takes milliseconds, however few clicks it holds. So the entry in the
state store is that of a group of users, dealt by hash, whose hours are replayed together on arrays. The number of
calls is then bounded by ``USER_GROUPS`` and doesn't grow with the number of users.

The stored blacklist is edited by others while the job runs. Its additions are a second stream into the same
state: from the batch in which a user's entry arrives, that user's clicks are dropped.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming.state import GroupState, GroupStateTimeout

from shopsight.operators import blacklist as bl
from shopsight.operators.ads import parse_ad_clicks

#: Groups that users are dealt to. A running job's checkpoint holds for one number of groups only.
USER_GROUPS = 8192
#: The hour in which users who are not blocked would be.
NEVER = np.iinfo(np.int64).max

# Hours are numbered from the epoch. ``clicks`` are all of the user's so far, ``admitted`` those not dropped.
OUTPUT_SCHEMA = "user_id long, hour long, moved boolean, clicks long, admitted long"
# Both are tables of 64-bit integers: USER_COLUMNS, one row per user, and COUNT_COLUMNS.
STATE_SCHEMA = "users binary, counts binary"
USER_COLUMNS = ["user_id", "clicks", "listed", "blocked"]
COUNT_COLUMNS = ["user_id", "day", "ad_id", "batch_hour", "n"]
COUNT_KEY = ["user_id", "batch_hour", "day", "ad_id"]


def _count_clicks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Clicks per key and Arrow batch, as column ``n``."""
    for batch in batches:
        counts = pa.Table.from_batches([batch]).group_by(COUNT_KEY).aggregate([([], "count_all")])
        yield from counts.select([*COUNT_KEY, "count_all"]).rename_columns([*COUNT_KEY, "n"]).to_batches()


def _merged(counts: np.ndarray) -> np.ndarray:
    """One row per user, day, ad and hour, in this order. Several tasks and batches may have counted the same key."""
    counts = counts[np.lexsort(counts[:, 3::-1].T)]
    first = np.flatnonzero(_starts(counts[:, :4]))
    merged = counts[first]
    if len(first):
        merged[:, 4] = np.add.reduceat(counts[:, 4], first)
    return merged


def _starts(keys: np.ndarray) -> np.ndarray:
    """Whether each row of the ordered ``keys`` differs from the one before."""
    new = np.ones(len(keys), bool)
    new[1:] = (keys[1:] != keys[:-1]).any(axis=1)
    return new


def _running(counts: np.ndarray) -> np.ndarray:
    """Clicks per user, day and ad up to each row's hour, for merged ``counts``."""
    total = np.cumsum(counts[:, 4])
    new = _starts(counts[:, :3])
    return total - (total - counts[:, 4])[new][np.cumsum(new) - 1]


def _advance(users: np.ndarray, counts: np.ndarray, new: np.ndarray, min_clicks: int) -> tuple[np.ndarray, np.ndarray, pd.DataFrame]:
    """Add the ``new`` counts, in which a count of 0 is an entry of the stored blacklist.

    Returns both tables of the state, and the output row of every user with ``clicked`` (in ``new``).
    """
    ids = np.union1d(users[:, 0], new[:, 0])
    known, users = users, np.zeros((len(ids), len(USER_COLUMNS)), np.int64)
    users[:, 0], users[:, 3] = ids, NEVER
    users[np.searchsorted(ids, known[:, 0])] = known
    clicks, listed, blocked = users[:, 1], users[:, 2], users[:, 3]
    before = blocked.copy()

    row = np.searchsorted(ids, new[:, 0])
    np.add.at(clicks, row, new[:, 4])
    listed[row[new[:, 4] == 0]] = 1
    clicked = np.zeros(len(ids), bool)
    clicked[row[new[:, 4] > 0]] = True
    counts = _merged(np.concatenate([counts, new[(new[:, 4] > 0) & (listed[row] == 0) & (new[:, 3] <= blocked[row])]]))

    row = np.searchsorted(ids, counts[:, 0])
    reached = _running(counts) >= min_clicks
    np.minimum.at(blocked, row[reached], counts[reached, 3])
    kept = counts[:, 3] <= blocked[row]
    counts, row = counts[kept], row[kept]
    admitted = np.zeros(len(ids), np.int64)
    np.add.at(admitted, row, counts[:, 4])
    moved = blocked != before
    return users, counts, pd.DataFrame({"user_id": ids, "hour": np.where(moved, blocked, 0), "moved": moved,
                                        "clicks": clicks, "admitted": admitted, "clicked": clicked})


def _advance_group(min_clicks: int, every_user: bool):
    def step(key: tuple, batches: Iterator[pd.DataFrame], state: GroupState) -> Iterator[pd.DataFrame]:
        users, counts = state.get if state.exists else (b"", b"")
        new = np.concatenate([pdf[COUNT_COLUMNS].to_numpy(np.int64) for pdf in batches])
        users, counts, rows = _advance(np.frombuffer(users, np.int64).reshape(-1, len(USER_COLUMNS)),
                                       np.frombuffer(counts, np.int64).reshape(-1, len(COUNT_COLUMNS)), new, min_clicks)
        state.update((users.tobytes(), counts.tobytes()))
        yield rows[rows["moved"] | (rows["clicked"] & every_user)].drop(columns="clicked")

    return step


def _listed(additions: DataFrame) -> DataFrame:
    """Blacklist entries as counts of no clicks. Only the exact decimal text of an id names a user."""
    user = F.col("member").try_cast("bigint")
    return additions.where(user.cast("string") == F.col("member")).select(
        user.alias("user_id"), F.lit(0).cast("bigint").alias("batch_hour"), F.date_from_unix_date(F.lit(0)).alias("day"),
        F.lit(0).cast("bigint").alias("ad_id"), F.lit(0).cast("bigint").alias("n"))


def user_blocks(log_stream: DataFrame, seed: DataFrame | None = None, min_clicks: int = 51,
                additions: DataFrame | None = None, every_user: bool = False) -> DataFrame:
    """Stream of (user_id, blocked_hour, moved, clicks, admitted).

    A row with ``moved`` comes when a user is blocked, and whenever clicks that arrive late move the block
    to an earlier hour. With ``every_user``, each batch gives a row for every user who clicked in it, whose
    ``blocked_hour`` is null unless it moved. ``clicks`` and ``admitted`` are the user's clicks so far and those not dropped.

    ``seed`` (user_id, text) lists users whose clicks are left out altogether; it is read when the stream
    starts. ``additions`` is a stream of entries (member, text) that others add to the stored blacklist.
    """
    clicks = bl.with_batch_hour(parse_ad_clicks(log_stream, extra=("arrival_ts",)))
    if seed is not None:
        members = seed.select(F.col("user_id").alias("__m"))
        clicks = clicks.join(members, clicks["user_id"].cast("string") == members["__m"], "left_anti")
    hour = F.floor(F.unix_seconds("batch_hour") / 3600).alias("batch_hour")
    counts = clicks.select("user_id", hour, "day", "ad_id").mapInArrow(
        _count_clicks, "user_id long, batch_hour long, day date, ad_id long, n long")
    if additions is not None:
        counts = counts.unionByName(_listed(additions))
    return (counts.withColumn("day", F.unix_date("day").cast("bigint"))
            .withColumn("user_group", F.pmod(F.xxhash64("user_id"), F.lit(USER_GROUPS))).groupBy("user_group")
            .applyInPandasWithState(_advance_group(min_clicks, every_user), OUTPUT_SCHEMA, STATE_SCHEMA,
                                    "append", GroupStateTimeout.NoTimeout)
            .select("user_id", F.when(F.col("moved"), F.timestamp_seconds(F.col("hour") * 3600)).alias("blocked_hour"),
                    "moved", "clicks", "admitted"))
