"""Key-value hashes and sets, kept as Parquet tables with an optional Redis mirror.

A hash is a map from text fields to counts under one hash key; a set is a collection of
text members. Each batch overwrites only its own rows, so a retried or replayed batch leaves
the store as it was. Old batches are merged, so a read opens few folders however many there were.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shopsight.sources.batches import BatchedTable, read_stored


class TableHashStore:
    """Hashes of counts below ``path``, a ``BatchedTable`` of hash keys, fields and values.

    ``hset`` sets fields to absolute values, never adding to them; a field's value is the
    one written by the highest batch id. Batches are numbered from 0 without gaps.
    """

    def __init__(self, spark: SparkSession, path: str):
        self.table = BatchedTable(
            spark, path, "hash_key string, field string, value bigint, version bigint",
            lambda rows: rows.groupBy("hash_key", "field").agg(F.max_by("value", "version").alias("value"),
                                                               F.max("version").alias("version")))

    def hset(self, rows: DataFrame, batch_id: int, value_col: str = "value") -> None:
        """Set the fields of ``rows`` (hash_key, field, ``value_col``) as batch ``batch_id``."""
        self.table.begin(batch_id)
        self.table.write(rows.select("hash_key", "field", F.col(value_col).cast("bigint").alias("value"),
                                     F.lit(int(batch_id)).cast("bigint").alias("version")), batch_id)

    def next_batch_id(self) -> int:
        """One more than the highest batch id written so far (0 for an empty store)."""
        return self.table.last_batch() + 1

    def read(self, hash_key: str | None = None, value_col: str = "value") -> DataFrame:
        """Current fields: hash_key, field and the latest value."""
        rows = self.table.rows()
        if hash_key is not None:
            rows = rows.where(F.col("hash_key") == hash_key)
        return rows.select("hash_key", "field", F.col("value").alias(value_col))


class TableSetStore:
    """A set of text members below ``path``, a ``BatchedTable`` in which each counts once.

    Adding a member again changes nothing. Batches are numbered from 0 without gaps.
    """

    def __init__(self, spark: SparkSession, path: str):
        self.table = BatchedTable(spark, path, "member string", DataFrame.distinct)

    def sadd(self, members: DataFrame, batch_id: int) -> None:
        """Add the texts in ``member`` as batch ``batch_id``."""
        self.table.begin(batch_id)
        self.table.write(members.select("member"), batch_id)

    def members(self) -> DataFrame:
        """Each member once."""
        return self.table.rows()


class SharedBlacklist:
    """The stored blacklist of a running job, which others may edit meanwhile.

    Entries of the job and of others lie in separate folders below ``path``: the job rewrites its own
    when a batch is repeated, while those of others are only ever appended and can be followed as a stream.
    """

    def __init__(self, spark: SparkSession, path: str):
        self.spark = spark
        self.blocked = TableSetStore(spark, f"{path.rstrip('/')}/blocked")
        self.additions_path = f"{path.rstrip('/')}/additions"

    def add(self, members: DataFrame) -> None:
        """List the users in ``member`` (text); a running job drops their clicks from its next batch on."""
        members.select(F.col("member").cast("string")).write.mode("append").parquet(self.additions_path)

    def additions(self) -> DataFrame:
        """A stream of the entries that others add, from the first one on."""
        self.spark.createDataFrame([], "member string").write.mode("ignore").parquet(self.additions_path)
        return self.spark.readStream.schema("member string").parquet(self.additions_path)

    def members(self) -> DataFrame:
        """Every listed user once, as ``member``."""
        added = read_stored(self.spark, self.additions_path, "member string")
        return added.union(self.blocked.members().select("member")).distinct()


class RedisMirror:
    """Mirrors hash fields and set members into Redis from the executors.

    ``client_factory`` builds a Redis client inside each task (for example
    ``lambda: redis.Redis(host, port)``); rows are sent with pipelined ``HSET`` or ``SADD``
    calls of ``chunk`` commands, one connection per partition. Both commands set absolute
    state, so a retried task sends the same state again.
    """

    def __init__(self, client_factory: Callable[[], object], chunk: int = 500):
        self.client_factory = client_factory
        self.chunk = chunk

    def hset(self, rows: DataFrame, value_col: str = "value") -> None:
        factory, chunk = self.client_factory, self.chunk

        def send(partition):
            client = factory()
            pipe = client.pipeline()
            pending = 0
            for row in partition:
                pipe.hset(row["hash_key"], row["field"], int(row[value_col]))
                pending += 1
                if pending >= chunk:
                    pipe.execute()
                    pending = 0
            if pending:
                pipe.execute()

        rows.select("hash_key", "field", value_col).foreachPartition(send)

    def sadd(self, members: DataFrame, set_key: str, member_col: str = "member") -> None:
        factory, chunk = self.client_factory, self.chunk

        def send(partition):
            client = factory()
            pipe = client.pipeline()
            pending = 0
            for row in partition:
                pipe.sadd(set_key, row[member_col])
                pending += 1
                if pending >= chunk:
                    pipe.execute()
                    pending = 0
            if pending:
                pipe.execute()

        members.select(member_col).foreachPartition(send)
