"""Key-value sinks: a hash of fields and a row-key store, where the last write of a key wins.

Writes are first reduced to the last one per key (``max_by`` on a version, a partial aggregate). ``upsert`` keeps a
store as a table in shared storage. ``send`` delivers the same rows to a running store through a client, one per
partition; each key receives its final value, so repeating a batch changes nothing.
"""

from __future__ import annotations

import os
from collections.abc import Callable, Iterable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidepool.sinks.buckets import BucketTable


def last_writes(df: DataFrame, key: str, value_cols: list[str], version: str) -> DataFrame:
    """One row per key: ``key``, ``version`` and the values written with the highest version."""
    last = df.groupBy(F.col(key).alias("key")).agg(
        F.max_by(F.struct(*value_cols), version).alias("_v"), F.max(version).alias("version"))
    return last.select("key", "version", *[F.col(f"_v.{c}").alias(c) for c in value_cols])


def store(root: str, namespace: str, value_cols: list[str]) -> BucketTable:
    """The table of one namespace under ``root``; keys, versions and values are text."""
    columns = ", ".join(f"`{c}` string" for c in ["key", "version", *value_cols])
    return BucketTable(os.path.join(root, f"namespace={namespace.replace(':', '-')}"), columns, ["key"])


def upsert(df: DataFrame, root: str, namespace: str, key: str, value_cols: list[str], version: str, batch_id: int = 0) -> None:
    """Write the last value of every key into the table of ``namespace``; older versions never replace newer ones."""
    writes = last_writes(df, key, value_cols, version)
    store(root, namespace, value_cols).merge(
        writes.select(*[F.col(c).cast("string") for c in writes.columns]),
        lambda rows: last_writes(rows, "key", value_cols, "version"), batch_id)


def read_store(spark: SparkSession, root: str, namespace: str, value_cols: list[str]) -> DataFrame:
    """Content of a namespace: ``key`` and its values."""
    return store(root, namespace, value_cols).latest(spark).select("key", *value_cols)


class StoreClient:
    """Writes ``(key, values, version)`` puts into one namespace (a hash or a table) of a running store."""

    def put_many(self, namespace: str, rows: list[tuple[str, dict, int]]) -> None:
        raise NotImplementedError

    def close(self) -> None:
        pass


def redis_hash_client(host: str, port: int = 6379, **kw) -> Callable[[], StoreClient]:
    """A client factory for Redis hashes: ``HSET namespace key value`` per row, pipelined."""
    def make():
        import redis  # imported on the executor; only needed when a live store is used

        class _Redis(StoreClient):
            def __init__(self):
                self.conn = redis.Redis(host=host, port=port, **kw)

            def put_many(self, namespace, rows):
                pipe = self.conn.pipeline(transaction=False)
                for key, values, _ in rows:
                    pipe.hset(namespace, key, values["value"])
                pipe.execute()

            def close(self):
                self.conn.close()
        return _Redis()
    return make


def send(df: DataFrame, namespace: str, key: str, value_cols: list[str], version: str,
         factory: Callable[[], StoreClient], batch_size: int = 500) -> None:
    """Deliver the last value of every key to a running store, one client per partition."""
    def run(rows: Iterable):
        client = factory()
        try:
            chunk = []
            for r in rows:
                chunk.append((r["key"], {c: r[c] for c in value_cols}, r["version"]))
                if len(chunk) >= batch_size:
                    client.put_many(namespace, chunk)
                    chunk = []
            if chunk:
                client.put_many(namespace, chunk)
        finally:
            client.close()

    last_writes(df, key, value_cols, version).foreachPartition(run)
