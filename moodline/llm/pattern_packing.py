"""Packing whole documents by patterns of a few lengths, fitted to the length histogram.

All patterns of up to three length classes that fill a sequence exactly are enumerated, and
how often to use each is fitted to the number of pieces of each class by non-negative least
squares. Rounded down, that leaves few pieces, which go where they fit best. Only the
histogram comes to the driver; pieces find their place by their rank within their class.
"""

from __future__ import annotations

import zlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import TaskContext
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from moodline.llm.batches import ship_file, solve_in_task, text_slices
from moodline.llm.byte_pairs import SLICE_BYTES, WordCache, _vocabulary
from moodline.llm.packing import place_table
from moodline.session import run_folder
from moodline.sources.storage import materialize

CAPACITY = 1024
UNIT = 4


def whole_pieces(df: DataFrame, vocabulary: str, end_id: int, capacity: int, unit: int, key: str = "doc_id", text: str = "text") -> DataFrame:
    """Token ids of every whole text, closed by ``end_id``, cut only if they exceed ``capacity``: then all pieces but the first are full.

    Per piece: ``key``, ``piece``, ``start``, ``length``, ``ids_crc32``, its length class of
    ``unit`` tokens, the ``task`` that made it and its ``place`` among that task's pieces of the class.
    """
    shipped = ship_file(df.sparkSession, vocabulary)
    names = [key, "piece", "start", "length", "ids_crc32", "class", "task", "place"]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        pairs = _vocabulary(shipped.value)
        cache = WordCache(pairs.encode_parts)
        seen = np.zeros(capacity // unit + 1, np.int64)
        task = TaskContext.get().partitionId()
        for batch in text_slices(batches, "_text", SLICE_BYTES):
            ids, lengths = cache.ids(*pairs.parts(pc.fill_null(batch.column("_text"), "")))
            ends = np.cumsum(lengths)
            rows = []
            for i, (begin, end) in enumerate(zip(ends - lengths, ends)):
                doc = np.append(ids[begin:end], end_id).astype("<u4")
                cuts = [0, *range((len(doc) - 1) % capacity + 1, len(doc), capacity), len(doc)]
                rows += [(i, n, a, b - a, zlib.crc32(doc[a:b].tobytes())) for n, (a, b) in enumerate(zip(cuts, cuts[1:]))]
            doc, piece, start, length, crc = np.array(rows, np.int64).T
            kind = -(-length // unit)
            order = np.argsort(kind, kind="stable")
            first = np.searchsorted(kind[order], kind[order])
            place = np.empty(len(kind), np.int64)
            place[order] = np.arange(len(kind)) - first + seen[kind[order]]
            seen += np.bincount(kind, minlength=len(seen))
            columns = [piece, start, length, crc, kind, np.full(len(kind), task), place]
            yield pa.RecordBatch.from_arrays([batch.column(key).take(pa.array(doc)), *map(pa.array, columns)], names=names)

    schema = f"`{key}` {df.schema[key].dataType.simpleString()}, " + ", ".join(f"{n} bigint" for n in names[1:])
    return df.select(key, df[text].alias("_text")).mapInArrow(run, schema)


def full_patterns(demand: np.ndarray) -> np.ndarray:
    """Every choice of up to three classes in demand that fills a sequence exactly, ascending, filled up with zeros in front.

    ``demand`` has the number of pieces of each class from 0 (none) to the capacity.
    """
    capacity = len(demand) - 1
    usable = demand > 0
    usable[0] = True
    first, second = np.meshgrid(np.arange(capacity + 1), np.arange(capacity + 1), indexing="ij")
    third = capacity - first - second
    fits = (first <= second) & (second <= third) & usable[first] & usable[second] & usable[third]
    return np.column_stack([first[fits], second[fits], third[fits]])


def fit_uses(patterns: np.ndarray, demand: np.ndarray) -> np.ndarray:
    """How often to use each pattern: non-negative least squares against ``demand``, by an active set.

    The pattern that mends most of what is left comes in next, and those whose use would turn
    negative go out, so no more patterns are in use than there are classes.
    """
    scale = float(demand.max(initial=1)) or 1.0
    wanted = demand / scale
    uses = np.zeros(len(patterns))
    chosen: list[int] = []
    holds = np.zeros((0, len(demand)))
    for _ in range(3 * len(demand)):
        left = wanted - uses[chosen] @ holds
        left[0] = 0.0
        gains = left[patterns].sum(axis=1)
        gains[chosen] = 0
        if not len(gains) or gains.max() < 1e-7:
            break
        chosen.append(int(gains.argmax()))
        while True:
            holds = np.zeros((len(chosen), len(demand)))
            np.add.at(holds, (np.arange(len(chosen))[:, None], patterns[chosen]), 1.0)
            holds[:, 0] = 0
            solved = np.linalg.solve(holds @ holds.T + 1e-10 * np.eye(len(chosen)), holds @ wanted)
            if (solved > 0).all():
                uses[chosen] = solved
                break
            now, falls = uses[chosen], solved <= 0
            step = (now[falls] / np.maximum(now[falls] - solved[falls], 1e-300)).min()
            now = now + step * (solved - now)
            now[falls & (now < 1e-12)] = 0
            uses[chosen] = now
            chosen = [c for c, n in zip(chosen, now) if n > 0]
            if not chosen:
                return uses * scale
    return uses * scale


def best_fit(left: np.ndarray) -> list[tuple[np.ndarray, int]]:
    """Place pieces by falling class, each where the least room remains: patterns (pieces of each class) and how often each occurs."""
    capacity = len(left) - 1
    open_: dict[int, list[tuple[np.ndarray, int]]] = {}
    for kind in np.flatnonzero(left)[::-1]:
        n = int(left[kind])
        while n:
            room = min((r for r, held in open_.items() if held and r >= kind), default=capacity)
            pattern, times = open_[room].pop() if open_.get(room) else (np.zeros(len(left), np.int64), n)
            each = min(room // int(kind), n)
            used = min(times, n // each)
            if times > used and pattern.any():
                open_[room].append((pattern, times - used))
            pattern = pattern.copy()
            pattern[kind] += each
            open_.setdefault(room - each * int(kind), []).append((pattern, used))
            n -= each * used
    return [held for group in open_.values() for held in group]


def plan_sequences(demand: np.ndarray) -> list[tuple[np.ndarray, int]]:
    """Patterns and how often to use each, so that every piece has exactly one place."""
    patterns = full_patterns(demand)
    uses = fit_uses(patterns, demand)
    left = demand.copy()
    plan = []
    for at in np.argsort(-uses, kind="stable"):
        pattern = np.bincount(patterns[at], minlength=len(demand))
        pattern[0] = 0
        held = pattern > 0
        times = min(int(uses[at] + 1e-6), int((left[held] // pattern[held]).min()))
        if uses[at] < 1:
            break
        if times:
            plan.append((pattern, times))
            left -= times * pattern
    return plan + best_fit(left)


def pack_whole(df: DataFrame, vocabulary: str, end_id: int, capacity: int = CAPACITY, unit: int = UNIT, key: str = "doc_id", text: str = "text") -> DataFrame:
    """Tokenize all documents and lay them out in sequences of at most ``capacity`` tokens, a multiple of ``unit``.

    ``vocabulary`` is a byte-level tokenizers file. Per piece: ``key``, ``piece``, ``start``,
    ``length``, ``ids_crc32`` (of unsigned little-endian 32-bit ids), ``sequence_id`` and
    ``offset``, gapless from 0. Only documents longer than a sequence are cut. NULL and empty
    texts hold only ``end_id``. Repeated rows are packed as often as they come.
    """
    spark = df.sparkSession
    pieces = materialize(whole_pieces(df, vocabulary, end_id, capacity, unit, key, text), run_folder(spark, "whole_pieces"))
    held = pieces.groupBy("class", "task").agg(F.count("*").alias("n"))
    demand = np.zeros(capacity // unit + 1, np.int64)
    for row in held.groupBy("class").agg(F.sum("n").alias("n")).collect():
        demand[row["class"]] = row["n"]
    places = spark.createDataFrame(
        solve_in_task(spark, lambda: place_table(np.arange(len(demand)), plan_sequences(demand))),
        "class bigint, first_rank bigint, end_rank bigint, per_sequence bigint, first_sequence bigint",
    )
    earlier = Window.partitionBy("class").orderBy("task").rowsBetween(Window.unboundedPreceding, -1)
    before = held.select("class", "task", F.coalesce(F.sum("n").over(earlier), F.lit(0)).alias("before"))
    ranked = pieces.join(before, ["class", "task"]).withColumn("rank", F.col("before") + F.col("place"))
    # One row for each class in each pattern; classes and patterns in use are bounded by the capacity.
    placed = ranked.join(F.broadcast(places), "class").filter("rank >= first_rank AND rank < end_rank")
    placed = placed.withColumn("sequence_id", F.expr("first_sequence + (rank - first_rank) div per_sequence"))
    ahead = Window.partitionBy("sequence_id").orderBy(F.desc("length"), "class", "rank").rowsBetween(Window.unboundedPreceding, -1)
    offset = F.coalesce(F.sum("length").over(ahead), F.lit(0)).alias("offset")
    return placed.select(key, "piece", "start", "length", "ids_crc32", "sequence_id", offset)
