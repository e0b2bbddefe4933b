"""Exact Jaccard self-join of documents on word shingles, by partition of the universe.

Linked sets differ in few shingles. Shingles are dealt by hash into more segments than
linked sets of that size can differ in, so at least one segment is the same in both and
leads them to one another. Every comparison found that way is verified on the whole sets.

How many segments there are goes by size band. Keys are allotted by what they cost: a
filled segment gives its subset as a key; an empty one, whose key countless sets would
share, gives nothing. The first few segments, as many as are likely to be empty in that
band, make up for them with the keys of their one-deletion neighbourhoods.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from moodline.llm.batches import map_text, release_after
from moodline.llm.components import component_ids
from moodline.session import run_folder
from moodline.sources.storage import materialize

WORDS = 3
PERCENT = 90
BAND_RATIO = 1.25
CELLS = 256
CHUNK = 1_024
SLICE = 1 << 20

BYTES = np.arange(256, dtype=np.uint8)
LOWER = np.where((BYTES >= 65) & (BYTES <= 90), BYTES + 32, BYTES).astype(np.uint8)
SPACE = (BYTES == 32) | ((BYTES >= 9) & (BYTES <= 13))


def mix(x: np.ndarray) -> np.ndarray:
    """Spread 64-bit numbers evenly."""
    x = (x ^ (x >> np.uint64(31))) * np.uint64(0x7FB5D329728EA185)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x81DADEF4BC2DD44D)
    return x ^ (x >> np.uint64(33))


def shingle_sets(texts: list[str], words: int = WORDS) -> list[np.ndarray]:
    """Sorted 64-bit hashes of each text's distinct word shingles.

    Words are runs between ASCII white space, A-Z in lower case. A text of fewer words
    has one shingle, all of them; a text without words has none.
    """
    raw = [t.encode() for t in texts]
    ends = np.cumsum([len(r) + 1 for r in raw])
    data = np.frombuffer(b" ".join(raw) + b" ", np.uint8)
    solid = ~SPACE[data]
    edges = np.flatnonzero(np.diff(solid, prepend=False, append=False))
    starts, lengths = edges[::2], edges[1::2] - edges[::2]
    counts = np.bincount(np.searchsorted(ends, starts, side="right"), minlength=len(texts)) if len(starts) else np.zeros(len(texts), np.int64)
    if not len(starts):
        return [np.empty(0, np.uint64) for _ in texts]
    first = np.cumsum(lengths) - lengths
    place = np.arange(int(lengths.sum())) - np.repeat(first, lengths)
    powers = np.cumprod(np.full(max(int(lengths.max()), words) + 1, 0x9E3779B97F4A7C15, np.uint64))
    letters = mix(LOWER[data[solid]].astype(np.uint64) + np.uint64(1))
    hashes = mix(np.add.reduceat(letters * powers[place], first) + lengths.astype(np.uint64))
    after = np.cumsum(counts)
    sets = []
    spread = powers[1 : words + 1]
    joined = mix(sum(hashes[i : len(hashes) - words + 1 + i] * spread[i] for i in range(words))) if len(hashes) >= words else hashes[:0]
    for begin, end in zip(after - counts, after):
        if end - begin >= words:
            sets.append(np.unique(joined[begin : end - words + 1]))
        else:
            short = hashes[begin:end]
            sets.append(mix((short * powers[1 : len(short) + 1]).sum(keepdims=True) + np.uint64(len(short))) if len(short) else short)
    return sets


def most_apart(size: int, percent: int = PERCENT) -> int:
    """In how many shingles a set of this size can differ from a linked one at least as large."""
    larger = 100 * size // percent
    return (100 - percent) * (size + larger) // (100 + percent)


class Segments:
    """Keys that lead linked sets to one another."""

    def __init__(self, percent: int = PERCENT):
        self.percent = percent
        self.edges = [1]
        self.counts: list[int] = []
        self.widened: list[int] = []

    def _band(self, size: int) -> int:
        while self.edges[-1] <= size:
            self.edges.append(max(self.edges[-1] + 1, int(self.edges[-1] * BAND_RATIO)))
            smallest, count = self.edges[-2], most_apart(self.edges[-1] - 1, self.percent) + 1
            empty = count * math.exp(-smallest / count)
            self.counts.append(count)
            self.widened.append(min(math.ceil(empty + 3 * math.sqrt(empty)), most_apart(smallest, self.percent) + 1))
        return int(np.searchsorted(self.edges, size, side="right")) - 1

    def keys(self, shingles: np.ndarray) -> np.ndarray:
        """Keys of a set in its own band and, if a linked smaller set may lie in a band below, in that too."""
        size = len(shingles)
        smallest = -(-size * self.percent // 100)
        if not size or not most_apart(size, self.percent):
            return np.empty(0, np.uint64)  # only an equal set is linked
        return np.concatenate([self._band_keys(shingles, band) for band in range(self._band(smallest), self._band(size) + 1)])

    def _band_keys(self, shingles: np.ndarray, band: int) -> np.ndarray:
        count = self.counts[band]
        used = min(most_apart(len(shingles), self.percent) + 1, count)
        segment = ((shingles >> np.uint64(20)) % np.uint64(count)).astype(np.int64)
        order = np.argsort(segment, kind="stable")
        sizes = np.bincount(segment, minlength=count)
        filled = np.flatnonzero(sizes)
        values = mix(shingles[order] + np.uint64(band))
        sums = np.zeros(count, np.uint64)
        sums[filled] = np.add.reduceat(values, (np.cumsum(sizes) - sizes)[filled])
        emitted = filled[filled < used]
        wide = np.flatnonzero(sizes[: self.widened[band]] >= 2)
        if used - len(emitted) > len(wide):  # the widened segments cannot make up for so many
            emitted = np.arange(used)
        labels = mix(np.arange(used, dtype=np.uint64) + np.uint64(band << 32))
        within = np.repeat(wide, sizes[wide])
        dropped = values[np.isin(segment[order], wide)]
        return np.concatenate([mix(sums[emitted] ^ labels[emitted]), mix((sums[within] - dropped) ^ labels[within])])


# ------------------------------------------------------------------ verification


def _set_table(df: DataFrame, ids: DataFrame, key: str, text: str, words: int, folder: str) -> DataFrame:
    """Whole shingle sets and their counts by cell, of the documents ``ids`` only."""

    def work(texts: list[str]) -> list[pa.Array]:
        sets = shingle_sets(texts, words)
        cells = [np.minimum(np.bincount((s >> np.uint64(40)).astype(np.int64) % CELLS, minlength=CELLS), 255).astype(np.uint8).tobytes() for s in sets]
        return [pa.array([s.tobytes() for s in sets], pa.binary()), pa.array(cells, pa.binary())]

    wanted = df.join(ids.withColumnRenamed("id", key), key, "left_semi")
    return materialize(map_text(wanted, text, work, "shingles binary, cells binary", (key,)).withColumnRenamed(key, "id"), folder)


def _verify(pairs: DataFrame, sets: DataFrame, percent: int) -> DataFrame:
    """Of distinct pairs ``a``, ``b`` those whose whole sets are similar enough."""

    @release_after
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            keep = []
            for x, y in zip(batch.column("x"), batch.column("y")):
                x, y = np.frombuffer(x.as_buffer(), np.uint64), np.frombuffer(y.as_buffer(), np.uint64)
                both = np.concatenate([x, y])
                both.sort()
                shared = int((both[1:] == both[:-1]).sum())
                keep.append(100 * shared >= percent * (len(both) - shared))
            yield batch.select(["a", "b"]).filter(pa.array(keep, pa.bool_()))

    own = sets.select("id", "shingles")
    joined = pairs.join(own.toDF("a", "x"), "a").join(own.toDF("b", "y"), "b")
    return joined.select("a", "b", "x", "y").mapInArrow(run, "a bigint, b bigint")


# ------------------------------------------------------------------ candidates


def _shared_keys(keys: DataFrame) -> DataFrame:
    """Rows ``k``, ``id`` whose key another id has too, with the least such id as ``hub``."""

    @release_after
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        last_key, hub, written = None, None, True
        for batch in batches:
            k, ids = batch.column("k").to_numpy(), batch.column("id").to_numpy()
            if not len(k):
                continue
            new = np.diff(k, prepend=k[0] - 1 if last_key is None or k[0] != last_key else k[0]) != 0
            start = np.maximum.accumulate(np.where(new, np.arange(len(k)), -1))
            hubs = np.where(start >= 0, ids[start], hub if hub is not None else 0)
            member = ids != hubs
            out = [(k[member], ids[member], hubs[member])]
            # The hub itself follows its first member, once for each key.
            lead = np.flatnonzero(member)
            lead = lead[np.diff(k[lead], prepend=k[lead[0]] - 1) != 0] if len(lead) else lead
            if len(lead) and start[lead[0]] < 0 and written:
                lead = lead[1:]
            out.append((k[lead], hubs[lead], hubs[lead]))
            carried = bool((member & (k == k[-1])).any()) or (start[-1] < 0 and written)
            last_key, hub, written = k[-1], hubs[-1], carried
            yield pa.RecordBatch.from_arrays([pa.array(np.concatenate(c)) for c in zip(*out)], names=["k", "id", "hub"])

    # Rows of one key follow one another; only the hub is kept from batch to batch.
    return keys.repartition("k").sortWithinPartitions("k", "id").mapInArrow(run, "k bigint, id bigint, hub bigint")


def _apart_pairs(shared: DataFrame, components: DataFrame, sets: DataFrame, percent: int) -> DataFrame:
    """Pairs that share a key, lie in different components and may be similar by their counts per cell."""
    labelled = shared.join(components.withColumnRenamed("node", "id"), "id", "left").withColumn("c", F.coalesce("component_id", "id"))
    open_keys = labelled.groupBy("k").agg(F.count("*").alias("n"), F.min("c").alias("low"), F.max("c").alias("high")).filter("low <> high")
    # Keys with many members are compared chunk against chunk, each pair of chunks on its own.
    chunks = F.ceil(F.col("n") / CHUNK).cast("int")
    rows = labelled.join(open_keys.select("k", chunks.alias("chunks")), "k").withColumn("own", F.pmod(F.xxhash64("id"), F.col("chunks")).cast("int"))
    rows = rows.select("k", "id", "c", "own", F.explode(F.sequence(F.lit(0), F.col("chunks") - 1)).alias("other"))
    rows = rows.select("k", F.least("own", "other").alias("lo"), F.greatest("own", "other").alias("hi"), "own", "id", "c")
    rows = rows.join(sets.select("id", "cells", (F.octet_length("shingles") / 8).cast("bigint").alias("size")), "id")

    def compare(k: np.ndarray, columns: list[list]) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        own, ids, comp, size = (np.array(c, np.int64) for c in columns[:4])
        cells = np.frombuffer(b"".join(columns[4]), np.uint8).reshape(-1, CELLS).astype(np.int16)
        lo, hi = k[1], k[2]
        right = np.flatnonzero(own == hi)
        for i in np.flatnonzero(own == lo):
            js = right[(comp[right] != comp[i]) & ((ids[right] > ids[i]) | (lo != hi))]
            limit = (100 - percent) * (size[js] + size[i]) // (100 + percent)
            js, limit = js[np.abs(size[js] - size[i]) <= limit], limit[np.abs(size[js] - size[i]) <= limit]
            js = js[np.abs(cells[js] - cells[i]).sum(axis=1) <= limit]
            if len(js):
                yield np.minimum(ids[js], ids[i]), np.maximum(ids[js], ids[i])

    @release_after
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        current, held = None, [[] for _ in range(5)]

        def finish() -> Iterator[pa.RecordBatch]:
            if current is not None:
                for a, b in compare(current, held):
                    yield pa.RecordBatch.from_arrays([pa.array(a), pa.array(b)], names=["a", "b"])

        for batch in batches:
            for k, lo, hi, *values in zip(*(c.to_pylist() for c in batch.columns)):
                if (k, lo, hi) != current:
                    yield from finish()
                    current, held = (k, lo, hi), [[] for _ in range(5)]
                for column, value in zip(held, values):
                    column.append(value)
        yield from finish()

    dealt = rows.select("k", "lo", "hi", "own", "id", "c", "size", "cells").repartition("k", "lo", "hi").sortWithinPartitions("k", "lo", "hi", "id")
    return dealt.mapInArrow(run, "a bigint, b bigint").distinct()


def linked_groups(df: DataFrame, key: str = "doc_id", text: str = "text", words: int = WORDS, percent: int = PERCENT) -> DataFrame:
    """One row per document: ``key``, ``n_shingles`` and ``component_id``.

    Documents link when their shingle sets share at least ``percent`` of their union; the
    component is the least key reachable by links. Documents without words (NULL or empty
    text) have no shingles and no links. Keys are whole numbers, one row each.
    """
    folder = run_folder(df.sparkSession, "ngram-join")
    segments = Segments(percent)

    def describe(texts: list[str]) -> list[pa.Array]:
        sets = shingle_sets(texts, words)
        sums = np.array([[mix(s ^ np.uint64(seed)).sum() for seed in (1, 2)] for s in sets], np.uint64).view(np.int64).reshape(-1, 2)
        keys = [segments.keys(s).view(np.int64) for s in sets]
        return [pa.array([len(s) for s in sets], pa.int64()), pa.array(sums[:, 0]), pa.array(sums[:, 1]), pa.array(keys, pa.list_(pa.int64()))]

    described = map_text(df, text, describe, "n_shingles bigint, s1 bigint, s2 bigint, keys array<bigint>", (key,), SLICE)
    described = materialize(described.withColumnRenamed(key, "id"), f"{folder}/documents")
    # Equal sets stand behind the one with the least key from here on.
    equal = materialize(described.filter("n_shingles > 0").groupBy("s1", "s2", "n_shingles").agg(F.min("id").alias("first")), f"{folder}/equal")
    keys = described.join(equal.select(F.col("first").alias("id")), "id", "left_semi").select(F.explode("keys").alias("k"), "id")
    shared = materialize(_shared_keys(keys), f"{folder}/shared")
    sets = _set_table(df, shared.select("id").distinct(), key, text, words, f"{folder}/sets")
    # First each key's members against its least one; that settles most groups of copies.
    stars = shared.filter("id <> hub").select(F.col("hub").alias("a"), F.col("id").alias("b")).distinct()
    links = materialize(_verify(stars, sets, percent), f"{folder}/links")
    apart = _apart_pairs(shared, component_ids(links), sets, percent).join(stars, ["a", "b"], "left_anti")
    more = materialize(_verify(apart, sets, percent), f"{folder}/more")
    components = component_ids(links.union(more)).withColumnRenamed("node", "first")
    groups = materialize(equal.join(components, "first", "left").withColumn("component_id", F.coalesce("component_id", "first")), f"{folder}/groups")
    out = described.select("id", "n_shingles", "s1", "s2").join(groups.drop("first"), ["s1", "s2", "n_shingles"], "left")
    return out.select(F.col("id").alias(key), "n_shingles", F.coalesce("component_id", "id").alias("component_id"))
