"""Arrow record batches inside tasks: bounded slices of text, and files shipped to the tasks."""

from __future__ import annotations

import ctypes
from collections.abc import Callable, Iterator
from functools import wraps
from typing import TypeVar

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession

SLICE_BYTES = 4 << 20

Result = TypeVar("Result")
Work = TypeVar("Work", bound=Callable[[Iterator], Iterator])


def release_after(work: Work) -> Work:
    """Hand freed memory back to the system when a task ends: its worker lives on and would keep it from other jobs."""

    @wraps(work)
    def run(batches: Iterator) -> Iterator:
        yield from work(batches)
        pa.default_memory_pool().release_unused()
        trim = getattr(ctypes.CDLL(None), "malloc_trim", None)  # only some C libraries have it
        if trim:
            trim(0)

    return run


def _slices(batch: pa.RecordBatch, sizes: pa.Array, limit: int) -> Iterator[pa.RecordBatch]:
    part = np.cumsum(pc.fill_null(sizes, 0).to_numpy(zero_copy_only=False), dtype=np.int64) // limit
    cuts = [0, *(np.flatnonzero(np.diff(part)) + 1), batch.num_rows] if len(part) else []
    for start, end in zip(cuts, cuts[1:]):
        if end > start:
            yield batch.slice(start, end - start)


def text_slices(batches: Iterator[pa.RecordBatch], column: str, limit: int = SLICE_BYTES) -> Iterator[pa.RecordBatch]:
    """Cut batches so that each holds about ``limit`` bytes of ``column`` (one row at least)."""
    for batch in batches:
        yield from _slices(batch, pc.binary_length(batch.column(column)), limit)


def list_slices(batches: Iterator[pa.RecordBatch], column: str, limit: int) -> Iterator[pa.RecordBatch]:
    """Cut batches so that each holds about ``limit`` elements of the lists in ``column`` (one row at least)."""
    for batch in batches:
        yield from _slices(batch, pc.list_value_length(batch.column(column)), limit)


def map_text_arrays(
    df: DataFrame, column: str, work: Callable[[pa.Array], list[pa.Array]], fields: str, keep: tuple[str, ...], limit: int = SLICE_BYTES
) -> DataFrame:
    """Add columns computed from whole texts in bounded batches.

    ``work`` gets an array of texts (NULL as empty) and returns one Arrow array per
    field of the DDL string ``fields``. The result has the columns ``keep`` of ``df``,
    then the new ones; any other column of ``df`` is left behind, so its name cannot clash.
    """
    kept = df.select(*keep).schema
    schema = ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in kept) + ", " + fields
    names = [f.split()[0] for f in fields.split(", ")]

    @release_after
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in text_slices(batches, "_text", limit):
            texts = pc.fill_null(batch.column("_text"), "")
            columns = [batch.column(c) for c in keep]
            yield pa.RecordBatch.from_arrays([*columns, *work(texts)], names=[*keep, *names])

    return df.select(*keep, df[column].alias("_text")).mapInArrow(run, schema)


def map_text(
    df: DataFrame, column: str, work: Callable[[list[str]], list[pa.Array]], fields: str, keep: tuple[str, ...], limit: int = SLICE_BYTES
) -> DataFrame:
    """As ``map_text_arrays``, for ``work`` that takes a list of texts."""
    return map_text_arrays(df, column, lambda texts: work(texts.to_pylist()), fields, keep, limit)


def solve_in_task(spark: SparkSession, work: Callable[[], Result]) -> Result:
    """Run a small numerical program in a task and return its result.

    Factoring a large matrix with several threads can wait forever in a process that has
    forked since it loaded numpy, as Spark's Python driver does to start its JVM. Tasks get
    one such thread each.
    """
    return spark.sparkContext.parallelize([0], 1).map(lambda _: work()).first()


def ship_file(spark: SparkSession, path: str):
    """Broadcast the bytes of a small local file, such as a vocabulary, to the tasks."""
    with open(path, "rb") as f:
        return spark.sparkContext.broadcast(f.read())
