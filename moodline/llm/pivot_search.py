"""Exact search for the largest inner products by pivot-table elimination.

The distances of every vector to a set of pivots are computed once. By the triangle
inequality they bound the distance of a query from each candidate from below, and so
their inner product from above. Candidates are evaluated in the order of that bound until
it falls below the k-th best score found, so what is left out cannot matter.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

PIVOTS = 32
PIVOT_SAMPLE = 1_024
BLOCK = 2_048
STEP = 64


def quantize(vector: Column, scale: int = 256) -> Column:
    """Components as whole numbers ``floor(scale * x)``; NULL if the vector or a component is NULL or not finite."""
    usable = F.forall(vector, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    return F.when(usable, F.transform(vector, lambda x: F.floor(x.cast("double") * scale)))


def choose_pivots(sample: np.ndarray, count: int = PIVOTS) -> np.ndarray:
    """Vectors far from one another: each next pivot is the farthest from those before it."""
    chosen = [0]
    nearest = ((sample - sample[0]) ** 2).sum(axis=1)
    while len(chosen) < min(count, len(sample)):
        chosen.append(int(nearest.argmax()))
        nearest = np.minimum(nearest, ((sample - sample[chosen[-1]]) ** 2).sum(axis=1))
    return sample[chosen]


def matrix(column: pa.Array, width: int) -> np.ndarray:
    """Rows of a list column, shorter ones filled up with zeros."""
    lengths = np.diff(column.offsets.to_numpy())
    out = np.zeros((len(column), width))
    out[np.arange(width) < lengths[:, None]] = column.flatten().to_numpy(zero_copy_only=False)
    return out


def distances(vectors: np.ndarray, pivots: np.ndarray) -> np.ndarray:
    squares = (vectors**2).sum(axis=1)[:, None] + (pivots**2).sum(axis=1) - 2 * vectors @ pivots.T
    return np.sqrt(np.maximum(squares, 0))


class Block:
    """Candidates with their precomputed pivot distances."""

    def __init__(self, ids: np.ndarray, vectors: np.ndarray, table: np.ndarray):
        order = np.argsort(ids, kind="stable")
        self.ids, self.vectors, self.table = ids[order], vectors[order], table[order]
        self.squares = (self.vectors**2).sum(axis=1)

    def search(self, ids: np.ndarray, vectors: np.ndarray, table: np.ndarray, k: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Query number, candidate number and score of each query's ``k`` best, its own id left out."""
        apart = np.zeros((len(ids), len(self.ids)))
        for own, theirs in zip(table.T, self.table.T):
            np.maximum(apart, np.abs(own[:, None] - theirs), out=apart)
        sums = (vectors**2).sum(axis=1)[:, None] + self.squares
        bounds = (sums - np.maximum(apart - 1e-6, 0) ** 2) / 2 + 1e-9 * sums + 1e-3
        order = np.argsort(-bounds, axis=1, kind="stable")
        bounds = np.take_along_axis(bounds, order, axis=1)
        best = np.full((len(ids), k), -np.inf)
        found = np.zeros((len(ids), k), np.int64)
        active = np.arange(len(ids))
        for start in range(0, len(self.ids), STEP):
            active = active[bounds[active, start] >= best[active, -1]]
            if not len(active):
                break
            these = order[active, start : start + STEP]
            scores = np.einsum("qd,qcd->qc", vectors[active], self.vectors[these])
            scores[self.ids[these] == ids[active, None]] = -np.inf
            scores = np.concatenate([best[active], scores], axis=1)
            these = np.concatenate([found[active], these], axis=1)
            top = np.lexsort((these, -scores), axis=1)[:, :k]
            best[active], found[active] = np.take_along_axis(scores, top, axis=1), np.take_along_axis(these, top, axis=1)
        query, place = np.nonzero(np.isfinite(best))
        return query, found[query, place], best[query, place]


def top_inner_products(df: DataFrame, is_query: Column, k: int = 5, key: str = "vec_id", vector: str = "vector") -> DataFrame:
    """Per query its ``k`` rows with the largest inner product: ``query_id``, ``rank`` from 1, ``vec_id``, ``score``.

    ``vector`` holds whole numbers; rows with a NULL key or vector take no part, shorter
    vectors count as filled up with zeros, and rows with the query's own key are left out.
    Ties go to the smaller key. Candidates lie in blocks of about ``BLOCK`` rows, and the
    queries pass each block in batches, so that no task holds all of either.
    """
    rows = df.select(df[key].cast("bigint").alias("id"), df[vector].alias("v"), F.coalesce(is_query, F.lit(False)).alias("q"))
    rows = rows.filter("id IS NOT NULL AND v IS NOT NULL")
    count, width = rows.agg(F.count("*"), F.max(F.size("v"))).first()
    sample = rows.orderBy(F.xxhash64("id"), "id").limit(PIVOT_SAMPLE).select("v").toArrow()["v"].combine_chunks()
    width = max(width or 1, 1)
    pivots = choose_pivots(matrix(sample, width)) if count else np.zeros((1, width))
    blocks = max(1, -(-count // BLOCK))

    def measure(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            table = distances(matrix(batch.column("v"), width), pivots)
            column = pa.ListArray.from_arrays(pa.array(np.arange(len(table) + 1, dtype=np.int32) * len(pivots)), table.ravel())
            yield pa.RecordBatch.from_arrays([*batch.columns, column], names=["id", "v", "q", "table"])

    measured = rows.mapInArrow(measure, "id bigint, v array<bigint>, q boolean, table array<double>")
    own = measured.select(F.pmod(F.xxhash64("id"), F.lit(blocks)).alias("block"), F.lit(0).alias("asks"), "id", "v", "table")
    every_block = F.explode(F.sequence(F.lit(0).cast("bigint"), F.lit(blocks - 1).cast("bigint"))).alias("block")
    asked = measured.filter("q").select(every_block, F.lit(1).alias("asks"), "id", "v", "table")

    def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held: list[tuple[np.ndarray, ...]] = []
        block, current = None, None
        for batch in batches:
            number, asks = batch.column("block").to_numpy(), batch.column("asks").to_numpy()
            cuts = np.flatnonzero((np.diff(number, prepend=-1) != 0) | (np.diff(asks, prepend=-1) != 0))
            for start, end in zip(cuts, [*cuts[1:], len(number)]):
                if number[start] != current:
                    held, block, current = [], None, number[start]
                part = batch.slice(start, end - start)
                arrays = part.column("id").to_numpy(), matrix(part.column("v"), width), matrix(part.column("table"), len(pivots))
                if not asks[start]:
                    held.append(arrays)
                    continue
                if not held:
                    continue
                block = block or Block(*map(np.concatenate, zip(*held)))
                for i in range(0, end - start, 256):
                    ids, vectors, table = (a[i : i + 256] for a in arrays)
                    query, candidate, score = block.search(ids, vectors, table, k)
                    yield pa.RecordBatch.from_arrays(
                        [pa.array(ids[query]), pa.array(block.ids[candidate]), pa.array(score.astype(np.int64))], names=["query_id", "vec_id", "score"]
                    )

    dealt = own.unionByName(asked).repartition("block").sortWithinPartitions("block", "asks")
    found = dealt.mapInArrow(search, "query_id bigint, vec_id bigint, score bigint")
    rank = F.row_number().over(Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id"))
    return found.withColumn("rank", rank).filter(F.col("rank") <= k).select("query_id", "rank", "vec_id", "score")
