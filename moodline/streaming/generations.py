"""State kept beside a stream: one folder for each micro-batch, merged into larger ones over time.

A retried batch replaces its own folder, so nothing counts twice. Every ``fan_out`` neighbouring
folders of equal span are merged into one, so their number grows with the logarithm of the
number of batches. Merged folders are told by their names; those they replace are left in
place and no longer read.
"""

from __future__ import annotations

from collections.abc import Callable
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

FAN_OUT = 16


class Generations:
    """Rows that earlier batches stored, partitioned by one column so that a batch reads only what it touches."""

    def __init__(
        self,
        spark: SparkSession,
        root: str,
        schema: StructType,
        partition_by: str,
        merge: Callable[[DataFrame], DataFrame] = lambda rows: rows,
        fan_out: int = FAN_OUT,
    ) -> None:
        self.spark = spark
        self.root = root
        self.schema = schema
        self.partition_by = partition_by
        self.merge = merge
        self.fan_out = fan_out

    def _folder(self, first: int, last: int) -> str:
        return f"{self.root}/{first:09d}-{last:09d}"

    def live(self, before: int) -> list[tuple[int, int]]:
        """First and last batch of each folder that holds batches earlier than ``before`` and is not part of a larger one."""
        jvm = self.spark.sparkContext._jvm
        root = jvm.org.apache.hadoop.fs.Path(self.root)
        files = root.getFileSystem(self.spark.sparkContext._jsc.hadoopConfiguration())
        if not files.exists(root):
            return []
        found = []
        for name in (status.getPath().getName() for status in files.listStatus(root)):
            first, last = map(int, name.split("-"))
            # A batch before this one is complete; a merge may have been cut short.
            whole = first == last or files.exists(jvm.org.apache.hadoop.fs.Path(f"{self.root}/{name}/_SUCCESS"))
            if last < before and whole:
                found.append((first, last))
        found.sort(key=lambda span: (span[0], -span[1]))
        live: list[tuple[int, int]] = []
        for span in found:
            if not live or span[1] > live[-1][1]:
                live.append(span)
        return live

    def _read(self, spans: list[tuple[int, int]]) -> DataFrame:
        if not spans:
            return self.spark.createDataFrame([], self.schema)
        return reduce(DataFrame.unionByName, (self.spark.read.schema(self.schema).parquet(self._folder(*span)) for span in spans))

    def _write(self, rows: DataFrame, first: int, last: int) -> None:
        rows = rows.select(*self.schema.names).repartition(self.partition_by)
        rows.write.mode("overwrite").partitionBy(self.partition_by).parquet(self._folder(first, last))

    def put(self, rows: DataFrame, batch_id: int) -> None:
        """Store the rows of one batch in place of what an earlier attempt at it stored."""
        self._write(rows, batch_id, batch_id)

    def batch(self, batch_id: int) -> DataFrame:
        """Rows stored by one batch that has not been merged yet."""
        return self._read([(batch_id, batch_id)])

    def read(self, before: int) -> DataFrame:
        """Rows stored by the batches earlier than ``before``, not yet merged across folders."""
        return self._read(self.live(before))

    def compact(self, before: int) -> None:
        """Merge the latest folders of earlier batches wherever ``fan_out`` of equal span lie side by side."""
        while True:
            latest = self.live(before)[-self.fan_out :]
            if len(latest) < self.fan_out or len({last - first for first, last in latest}) > 1:
                return
            self._write(self.merge(self._read(latest)), latest[0][0], latest[-1][1])
