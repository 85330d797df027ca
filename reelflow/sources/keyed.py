"""Keyed tables on shared storage: upsert by key, publish the merged table as a whole.

A keyed table lives in one folder.  Each publish writes the whole merged table
as ordinary Parquet into a new folder beside the old ones and then notes that
folder as the current one.  So a table is never overwritten while it is being
read, a publish that fails leaves the last good table in place, and publishing
the same batch again gives the same rows.

Upsert semantics: rows whose key is absent from the batch are kept, the
others are replaced whole, new keys are added.  A batch that holds a key
twice is rejected, because there would be no way to tell which row wins.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from reelflow.session import dealt
from reelflow.sources.outputs import read_if_written

_CURRENT = "version int, data string"


class DuplicateKeyError(ValueError):
    """A publish batch holds the same key more than once."""


class KeyedTable:
    def __init__(self, spark: SparkSession, folder: str, key: str):
        self.spark = spark
        self.folder = folder.rstrip("/")
        self.key = key

    def _current(self) -> tuple[int, str | None]:
        """Number and folder of the last finished publish; (0, None) before the first."""
        notes = read_if_written(self.spark, f"{self.folder}/_current", _CURRENT)
        last = None if notes is None else notes.orderBy(F.desc("version"), F.desc("data")).first()
        return tuple(last) if last else (0, None)

    def version(self) -> int:
        return self._current()[0]

    def read(self, schema: str | None = None) -> DataFrame | None:
        """The published table, or an empty one of ``schema`` (None without one)."""
        data = self._current()[1]
        if data is None:
            return self.spark.createDataFrame([], schema) if schema else None
        return self.spark.read.parquet(f"{self.folder}/{data}")

    def check_unique(self, batch: DataFrame) -> None:
        dup = dealt(batch.select(self.key), self.key).groupBy(self.key).count().where(F.col("count") > 1).limit(1).collect()
        if dup:
            raise DuplicateKeyError(f"batch holds {self.key}={dup[0][0]} more than once")

    def _write(self, rows: DataFrame, name: str) -> str:
        """Writes rows, each file sorted by key so that lookups can skip row groups."""
        data = f"{name}-{uuid.uuid4().hex[:12]}"
        rows.sortWithinPartitions(self.key).write.parquet(f"{self.folder}/{data}")
        return data

    def upsert(self, batch: DataFrame) -> DataFrame:
        """Merge ``batch`` by key into the table and publish the result.

        The batch is computed once, for its written copy.  That copy is checked for repeated keys
        and is itself the table if nothing was published before.
        """
        version, old = self._current()
        data = self._write(batch, f"v{version + 1}")
        copy = self.spark.read.parquet(f"{self.folder}/{data}")
        self.check_unique(copy)
        if old is not None:
            kept = self.spark.read.parquet(f"{self.folder}/{old}").join(copy.select(self.key), self.key, "left_anti")
            data = self._write(kept.unionByName(copy), f"v{version + 1}-merged")
        (self.spark.createDataFrame([(version + 1, data)], _CURRENT)
         .write.mode("append").parquet(f"{self.folder}/_current"))
        return self.read()

    def lookup(self, keys: list) -> DataFrame:
        """Rows for the given keys (the key filter reaches the Parquet scan)."""
        table = self.read()
        if table is None:
            raise ValueError("nothing published yet")
        return table.where(F.col(self.key).isin(list(keys)))

    def preview(self, k: int, columns: list[str] | None = None) -> DataFrame:
        """The k rows with the smallest keys (a bounded ordered take)."""
        table = self.read()
        if table is None:
            raise ValueError("nothing published yet")
        cols = columns or table.columns
        return table.orderBy(self.key).limit(k).select(*cols)

    def is_empty(self) -> bool:
        table = self.read()
        return table is None or table.isEmpty()
