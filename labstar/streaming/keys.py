"""Key columns of a stream's committed output, readable in a few folders.

An ingest must know which keys earlier micro-batches stored. Reading the output of
every earlier batch would cost more with each batch, so keys are merged as they
age: whenever `FANOUT` runs of one size are complete, their keys are written once
more as a single run. The keys before batch n then lie in at most `FANOUT` - 1 runs per
power of `FANOUT` in n, and each key is rewritten once per power.

Runs cover fixed ranges of batch ids and derive from committed batches alone, so a
replayed micro-batch finds or rebuilds exactly the same ones.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from labstar.sources import store
from labstar.streaming import sink

FANOUT = 8


def covering_runs(before: int) -> list[tuple[int, int]]:
    """(first batch, length) of the longest aligned runs that together cover all batches before one."""
    runs, start = [], 0
    length = 1
    while length * FANOUT <= before:
        length *= FANOUT
    while length:
        while start + length <= before:
            runs.append((start, length))
            start += length
        length //= FANOUT
    return runs


class StoredKeys:
    """Some columns of one output table of a stream that writes through the batch-keyed sink."""

    def __init__(self, spark: SparkSession, out: str, table: str, columns: list[str]):
        self.spark, self.out, self.table, self.columns = spark, out, table, columns

    def folder(self, start: int, length: int) -> str | None:
        """The folder of one run, built from its shorter runs if it is not there yet; None without rows."""
        if length == 1:
            return sink.batch_dir(f"{self.out}/{self.table}", start) if sink.is_committed(self.spark, self.out, start) else None
        path = f"{self.out}/_keys/{self.table}/{length}-{start:012d}"
        if not store.exists(self.spark, f"{path}/_SUCCESS"):
            part = length // FANOUT
            folders = [f for i in range(FANOUT) if (f := self.folder(start + i * part, part))]
            if not folders:
                return None
            # Merging also replaces many small files by few.
            self._read(folders).hint("rebalance").write.mode("overwrite").parquet(path)
        return path

    def folders(self, before: int) -> list[str]:
        """The folders that hold the keys of all committed batches before the given one."""
        return [f for start, length in covering_runs(before) if (f := self.folder(start, length))]

    def read(self, before: int) -> DataFrame | None:
        folders = self.folders(before)
        return self._read(folders) if folders else None

    def _read(self, folders: list[str]) -> DataFrame:
        return self.spark.read.parquet(*folders).select(*self.columns)
