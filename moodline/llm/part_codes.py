"""Vector compression: every part of a vector is replaced by its nearest codebook entry.

Distances from each part to a few fixed pivots are computed once and stored. In every
round the pivots' distances to the current entries give, by the triangle inequality, a lower
bound of each part's distance from each entry. Entries are tried in the order of that
bound, in whole numbers, until it exceeds the best distance found.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from moodline.llm.pivot_search import choose_pivots, distances, matrix
from moodline.session import run_folder
from moodline.sources.storage import materialize

PARTS = 16
ENTRIES = 64
ROUNDS = 2
PIVOTS = 4
CHUNK = 4_096


def nearest_entries(parts: np.ndarray, table: np.ndarray, entries: np.ndarray, entry_table: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Index of each part's nearest entry, the lower on ties, and their squared distance.

    ``table`` and ``entry_table`` hold the distances of parts and entries from the pivots.
    """
    slack = 1e-6 * (1 + float(table.max(initial=0)) + float(entry_table.max(initial=0)))  # stored distances are rounded
    bounds = np.zeros((len(parts), len(entries)))
    for own, theirs in zip(table.T, entry_table.T):
        np.maximum(bounds, np.abs(own[:, None] - theirs), out=bounds)
    bounds = np.maximum(bounds - slack, 0) ** 2
    best = np.full(len(parts), np.iinfo(np.int64).max)
    found = np.full(len(parts), len(entries))
    active = np.arange(len(parts))
    while True:
        entry = bounds.argmin(axis=1)
        open_ = bounds[np.arange(len(active)), entry] <= best[active]
        active, bounds, entry = active[open_], bounds[open_], entry[open_]
        if not len(active):
            return found, best
        apart = ((parts[active] - entries[entry]) ** 2).sum(axis=1)
        better = (apart < best[active]) | ((apart == best[active]) & (entry < found[active]))
        best[active[better]], found[active[better]] = apart[better], entry[better]
        bounds[np.arange(len(active)), entry] = np.inf


class Codebooks:
    """Entries of each part position with their pivot distances."""

    def __init__(self, entries: np.ndarray, pivots: np.ndarray):
        self.entries, self.pivots = entries, pivots
        self.tables = np.stack([distances(e, p) for e, p in zip(entries, pivots)])

    def assign(self, vectors: np.ndarray, tables: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Entry of every part of every vector, and its squared distance."""
        parts = vectors.reshape(len(vectors), len(self.entries), -1)
        tables = tables.reshape(len(vectors), len(self.entries), -1)
        codes, errors = np.empty(parts.shape[:2], np.int64), np.empty(parts.shape[:2], np.int64)
        for at in range(0, len(vectors), CHUNK):
            rows = slice(at, at + CHUNK)
            for j, entries in enumerate(self.entries):
                codes[rows, j], errors[rows, j] = nearest_entries(parts[rows, j], tables[rows, j], entries, self.tables[j])
        return codes, errors

    def update(self, stored: DataFrame) -> Codebooks:
        """Replace every entry by the componentwise mean, rounded down, of the parts that it is nearest to."""
        shape = self.entries.shape
        width = shape[0] * shape[2]

        def add_up(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            counts, sums = np.zeros(shape[:2], np.int64), np.zeros(shape, np.int64)
            for batch in batches:
                vectors = matrix(batch.column("_vector"), width).astype(np.int64)
                codes, _ = self.assign(vectors, matrix(batch.column("_pivots"), self.pivots.shape[0] * self.pivots.shape[1]))
                parts = vectors.reshape(len(vectors), shape[0], -1)
                for j in range(shape[0]):
                    counts[j] += np.bincount(codes[:, j], minlength=shape[1])
                    np.add.at(sums[j], codes[:, j], parts[:, j])
            used = np.flatnonzero(counts)
            columns = [pa.array(used), pa.array(counts.ravel()[used]), pa.array(list(sums.reshape(-1, shape[2])[used]), pa.list_(pa.int64()))]
            yield pa.RecordBatch.from_arrays(columns, names=["entry", "n", "total"])

        found = stored.select("_vector", "_pivots").mapInArrow(add_up, "entry bigint, n bigint, total array<bigint>")
        totals = [F.sum(F.col("total")[i]) for i in range(shape[2])]
        entries = self.entries.copy().reshape(-1, shape[2])
        for row in found.groupBy("entry").agg(F.sum("n"), *totals).collect():  # one row for each entry in use
            entries[row[0]] = [total // row[1] for total in row[2:]]
        return Codebooks(entries.reshape(shape), self.pivots)


def compress(
    df: DataFrame, key: str = "vec_id", vector: str = "vector", keep: tuple[str, ...] = (), parts: int = PARTS, entries: int = ENTRIES, rounds: int = ROUNDS
) -> tuple[DataFrame, np.ndarray]:
    """``key``, ``keep``, the entry of each part (``codes array<int>``) and the squared ``error`` of every vector; and the codebooks.

    ``vector`` holds whole numbers; rows where it is NULL take no part, and shorter vectors
    count as filled up with zeros. Codebooks (part, entry, component) start as the parts of
    the vectors with the smallest keys, all of them if they are few, and are refined ``rounds`` times.
    Squared distances must fit 64 bits. Without vectors there are no rows and no entries.
    """
    spark = df.sparkSession
    rows = df.select(df[key], *(df[c] for c in keep), df[vector].alias("_vector")).filter("_vector IS NOT NULL")
    longest = rows.agg(F.max(F.size("_vector"))).first()[0] or parts
    width = -(-longest // parts) * parts
    first = rows.orderBy(F.col(key).asc_nulls_last(), "_vector").limit(entries).select("_vector").toArrow()["_vector"].combine_chunks()
    start = matrix(first, width).astype(np.int64).reshape(len(first), parts, width // parts).swapaxes(0, 1)
    schema = ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in rows.select(key, *keep).schema)
    if not len(first):
        return spark.createDataFrame([], f"{schema}, codes array<int>, error bigint"), start
    # All part positions get as many pivots, however few different entries one of them has.
    books = Codebooks(start, np.stack([choose_pivots(entries_, PIVOTS) for entries_ in start]))
    pivots = books.pivots

    def measure(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            cut = matrix(batch.column("_vector"), width).reshape(batch.num_rows, parts, -1)
            table = np.concatenate([distances(cut[:, j], pivots[j]) for j in range(parts)], axis=1).astype(np.float32)
            offsets = pa.array(np.arange(len(table) + 1, dtype=np.int32) * table.shape[1])
            yield pa.RecordBatch.from_arrays([*batch.columns, pa.ListArray.from_arrays(offsets, table.ravel())], names=[*batch.schema.names, "_pivots"])

    measured = rows.mapInArrow(measure, f"{schema}, _vector array<bigint>, _pivots array<float>")
    stored = materialize(measured, run_folder(spark, "vector_parts"))
    for _ in range(rounds):
        books = books.update(stored)

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            vectors = matrix(batch.column("_vector"), width).astype(np.int64)
            codes, errors = books.assign(vectors, matrix(batch.column("_pivots"), parts * pivots.shape[1]))
            lists = pa.ListArray.from_arrays(np.arange(len(codes) + 1, dtype=np.int32) * parts, codes.ravel().astype(np.int32))
            yield pa.RecordBatch.from_arrays([*batch.columns[:-2], lists, pa.array(errors.sum(axis=1))], names=[*batch.schema.names[:-2], "codes", "error"])

    return stored.mapInArrow(encode, f"{schema}, codes array<int>, error bigint"), books.entries
