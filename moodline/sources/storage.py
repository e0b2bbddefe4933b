"""Stored tables: replace a batch result, append a stream, read either back."""

from __future__ import annotations

from collections.abc import Iterator, Sequence
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import DataStreamWriter
from pyspark.sql.types import StructType

SHUFFLE_CLEANUP = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"


@contextmanager
def shuffles_removed(spark: SparkSession) -> Iterator[None]:
    """Have Spark remove a query's shuffle files as soon as it ends, not when its plan is garbage-collected."""
    before = spark.conf.get(SHUFFLE_CLEANUP, None)
    spark.conf.set(SHUFFLE_CLEANUP, "true")
    try:
        yield
    finally:
        if before is None:
            spark.conf.unset(SHUFFLE_CLEANUP)
        else:
            spark.conf.set(SHUFFLE_CLEANUP, before)


def materialize(
    df: DataFrame,
    path: str,
    partition_by: Sequence[str] = (),
    comment: str | None = None,
) -> DataFrame:
    """Store or replace a batch result at ``path`` and return it scanned back.

    The write cuts the lineage: downstream jobs read the stored files instead
    of recomputing the plan. Its shuffle files go at once, so that jobs of many
    stored steps need disk for one step's shuffles only.
    """
    writer = df.write.mode("overwrite")
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    if comment:
        writer = writer.option("comment", comment)
    with shuffles_removed(df.sparkSession):
        writer.parquet(path)
    return df.sparkSession.read.parquet(path)


def read_stored(spark: SparkSession, path: str, schema: StructType | None = None) -> DataFrame:
    """Read a stored table; with ``schema``, columns missing in older files read NULL."""
    reader = spark.read
    if schema is not None:
        reader = reader.schema(schema)
    return reader.parquet(path)


def stream_table(spark: SparkSession, path: str, schema: StructType, max_files: int | None = None) -> DataFrame:
    """Read the appends of a stored table as a stream."""
    reader = spark.readStream.schema(schema)
    if max_files:
        reader = reader.option("maxFilesPerTrigger", max_files)
    return reader.parquet(path)


def append_table(stream: DataFrame, path: str, checkpoint: str, name: str | None = None) -> DataStreamWriter:
    """Writer that appends a stream to a Parquet table, exactly once via the checkpoint.

    Runs everything available and stops (``availableNow``); call ``.start()``.
    """
    writer = (
        stream.writeStream.format("parquet")
        .option("path", path)
        .option("checkpointLocation", checkpoint)
        .outputMode("append")
        .trigger(availableNow=True)
    )
    return writer.queryName(name) if name else writer
