"""Packing token sequences as a cutting-stock problem.

Documents are cut at whole sequences; what remains of each, rounded up to a length class,
is an item. A linear program chooses how often to use each pattern of items that fits a
sequence. Its columns are generated: a knapsack over the classes, valued at the current
prices, finds the pattern worth adding. Only the histogram of classes comes to the
driver; items are ranked within their class by Spark and look up their place by rank.
"""

from __future__ import annotations

import unicodedata
import zlib
from collections.abc import Callable
from functools import lru_cache

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import regex
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from moodline.llm.batches import release_after, ship_file, solve_in_task, text_slices
from moodline.llm.byte_pairs import BytePairs
from moodline.llm.word_cache import WordCache, gather
from moodline.session import run_folder
from moodline.sources.storage import materialize

CAPACITY = 2048
UNIT = 4
GAP = 0.001
GROUP_ROWS = 256
MAX_GROUPS = 100_000


# ------------------------------------------------------------------ pieces


#: How the vocabulary cuts a normalized text: contractions, letters, single digits, signs.
WORDS = regex.compile(r"'s|'t|'re|'ve|'m|'ll|'d|\p{L}+|\p{N}|[^\p{White_Space}\p{L}\p{N}]+")
CLOSING = frozenset(".,;:!?")


def normalized_words(text: str) -> list[str]:
    """Words of a text in composed form and lower case, letter by letter (a final sigma is like any other)."""
    if not text.isascii():
        text = unicodedata.normalize("NFC", text).replace("\u03a3", "\u03c3")
    text = text.lower()
    if text.isalpha():
        return [text]
    if text[-1:] in CLOSING and text[:-1].isalpha():
        return [text[:-1], text[-1]]
    return WORDS.findall(text)


@lru_cache(maxsize=2)
def _encoder(vocabulary: bytes) -> Callable[[pa.Array], tuple[np.ndarray, np.ndarray]]:
    """Ids as the tokenizers library gives them; the library itself encodes batches that name special tokens."""
    tokenizer = Tokenizer.from_buffer(vocabulary)
    tokenizer.no_truncation()
    tokenizer.no_padding()
    pairs = BytePairs(vocabulary, normalized=True)

    def encode(parts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        texts = parts.to_pylist()
        if any(s in t for t in texts if "<" in t for s in pairs.special):
            found = [np.array(e.ids, np.int64) for e in tokenizer.encode_batch_fast(texts, add_special_tokens=False)]
            return np.concatenate(found), np.array(list(map(len, found)), np.int64)
        words = list(map(normalized_words, texts))
        distinct: dict[str, int] = {}
        order = [distinct.setdefault(w, len(distinct)) for ws in words for w in ws]
        ids, lengths = pairs.merge(pa.array(distinct, pa.string()))
        starts, order = np.cumsum(lengths) - lengths, np.array(order, np.int64)
        total = np.concatenate([[0], np.cumsum(lengths[order])])
        ends = np.concatenate([[0], np.cumsum(list(map(len, words)))]).astype(np.int64)
        return gather(ids, starts[order], lengths[order]), np.diff(total[ends])

    return encode


def token_pieces(
    df: DataFrame, vocabulary: str, end_id: int, capacity: int = CAPACITY, key: str = "doc_id", text: str = "text", with_ids: bool = False
) -> DataFrame:
    """Cut the token ids of every whole text, closed by ``end_id``, at multiples of ``capacity``.

    ``vocabulary`` is a tokenizers file that drops white space, so that words between
    spaces encode on their own. Per piece: ``key``, ``start``, ``length``, ``ids_crc32``
    (of unsigned little-endian 32-bit ids), ``doc_tokens``, and ``token_ids`` on request.
    NULL and empty texts give one piece that holds only ``end_id``.
    """
    shipped = ship_file(df.sparkSession, vocabulary)
    kind = df.schema[key].dataType.simpleString()
    names = [key, "start", "length", "ids_crc32", "doc_tokens", *["token_ids"] * with_ids]

    @release_after
    def run(batches):
        cache = WordCache(_encoder(shipped.value))
        for batch in text_slices(batches, "_text"):
            words = pc.split_pattern(pc.fill_null(batch.column("_text"), ""), " ")
            starts = words.offsets.to_numpy()[:-1] - words.offsets[0].as_py()
            ids, lengths = cache.ids(words.flatten(), starts, words.value_lengths().to_numpy())
            ends = np.cumsum(lengths)
            rows: list[list] = [[] for _ in range(6)]
            for i, (begin, end) in enumerate(zip(ends - lengths, ends)):
                doc = np.append(ids[begin:end], end_id).astype("<u4")
                for start in range(0, len(doc), capacity):
                    piece = doc[start : start + capacity]
                    for column, value in zip(rows, (i, start, len(piece), zlib.crc32(piece.tobytes()), len(doc), piece)):
                        column.append(value)
            columns = [batch.column(key).take(pa.array(rows[0], pa.int64())), *(pa.array(c, pa.int64()) for c in rows[1:5])]
            if with_ids:
                columns.append(pa.array(rows[5], pa.list_(pa.int32())))
            yield pa.RecordBatch.from_arrays(columns, names=names)

    schema = f"`{key}` {kind}, start bigint, length bigint, ids_crc32 bigint, doc_tokens bigint" + ", token_ids array<int>" * with_ids
    return df.select(key, df[text].alias("_text")).mapInArrow(run, schema)


# ------------------------------------------------------------------ patterns


def best_patterns(prices: np.ndarray, widths: np.ndarray, capacity: int) -> list[np.ndarray]:
    """For each class, the most valuable pattern that fits and holds it, by falling value; ``widths`` ascend.

    An unbounded knapsack by dynamic programming: the best value of every room up to ``capacity``.
    """
    value = np.zeros(capacity + 1)
    chosen = np.full(capacity + 1, -1)
    fitting = np.searchsorted(widths, np.arange(capacity + 1), side="right")
    for room in range(1, capacity + 1):
        value[room] = value[room - 1]
        if n := fitting[room]:
            offers = prices[:n] + value[room - widths[:n]]
            item = int(offers.argmax())
            if offers[item] > value[room]:
                value[room], chosen[room] = offers[item], item
    patterns = []
    for first in np.argsort(-(prices + value[capacity - widths]), kind="stable"):
        pattern = np.zeros(len(widths), np.int64)
        pattern[first] = 1
        room = capacity - int(widths[first])
        while room > 0:
            if chosen[room] < 0:
                room -= 1
            else:
                pattern[chosen[room]] += 1
                room -= int(widths[chosen[room]])
        patterns.append(pattern)
    return patterns


def fill_by_width(left: np.ndarray, widths: np.ndarray, capacity: int) -> np.ndarray:
    """A pattern of the items ``left``, widest first, each as often as it fits."""
    pattern = np.zeros(len(widths), np.int64)
    for i in np.flatnonzero(left)[::-1]:
        pattern[i] = min(int(np.ceil(left[i])), capacity // widths[i])
        capacity -= int(pattern[i] * widths[i])
    return pattern


def first_basis(widths: np.ndarray, demand: np.ndarray, capacity: int) -> tuple[np.ndarray, np.ndarray]:
    """Patterns filled by width, each used until a class runs out: one pattern for each class, and its use."""
    basis = np.diag(capacity // widths).astype(np.int64)
    amounts = np.zeros(len(widths))
    left = demand.astype(float)
    while left.any():
        pattern = fill_by_width(left, widths, capacity)
        uses = np.where(pattern > 0, left / np.maximum(pattern, 1), np.inf)
        out = int(uses.argmin())
        basis[:, out], amounts[out] = pattern, uses[out]
        left = np.maximum(left - uses[out] * pattern, 0)
        left[uses <= uses[out] * (1 + 1e-12)] = 0
    return basis, amounts


def plan_patterns(widths: np.ndarray, demand: np.ndarray, capacity: int, gap: float = GAP) -> list[tuple[np.ndarray, int]]:
    """Patterns and how often to use each, so that every item has exactly one place.

    Revised simplex with column generation, until no pattern can save more than the
    fraction ``gap`` of all sequences or their number comes that close to the total width.
    Rounded down, that leaves a few items per class, which are filled in by width.
    """
    m = len(widths)
    if not m:
        return []
    basis, amounts = first_basis(widths, demand, capacity)
    inverse = np.linalg.inv(basis)
    enough = (1 + gap) * (widths @ demand) / capacity
    improving = True
    while improving and amounts.sum() > enough:
        improving = False
        for pattern in best_patterns(inverse.sum(axis=0), widths, capacity):
            rates = inverse @ pattern
            if rates.sum() <= 1 + gap:  # at the prices as they are after the patterns before it
                continue
            steps = np.where(rates > 1e-9, amounts / np.where(rates > 1e-9, rates, 1), np.inf)
            out = int(steps.argmin())
            amounts = np.maximum(amounts - steps[out] * rates, 0)
            amounts[out] = steps[out]
            row = inverse[out] / rates[out]
            inverse -= np.outer(rates, row)
            inverse[out] = row
            basis[:, out] = pattern
            improving = True
    times = np.floor(amounts + 1e-6).astype(np.int64)
    left = demand - basis @ times
    while (left < 0).any():  # rounding noise: take back a use of a pattern that holds too much
        over = int(np.flatnonzero(left < 0)[0])
        back = int(np.flatnonzero((basis[over] > 0) & (times > 0))[0])
        times[back] -= 1
        left += basis[:, back]
    plan = [(basis[:, p], int(times[p])) for p in np.flatnonzero(times)]
    while left.any():
        pattern = fill_by_width(left, widths, capacity)
        uses = int((left[pattern > 0] // pattern[pattern > 0]).min())
        plan.append((pattern, uses))
        left = left - uses * pattern
    return plan


def place_table(widths: np.ndarray, plan: list[tuple[np.ndarray, int]]) -> list[tuple[int, int, int, int, int]]:
    """Where the items of a class go by rank: ``(width, first_rank, end_rank, per_sequence, first_sequence)``."""
    rows, sequence, used = [], 0, np.zeros(len(widths), np.int64)
    for pattern, times in plan:
        for i in np.flatnonzero(pattern):
            n = int(pattern[i]) * times
            rows.append((int(widths[i]), int(used[i]), int(used[i]) + n, int(pattern[i]), sequence))
            used[i] += n
        sequence += times
    return rows


# ------------------------------------------------------------------ layout


def pack(pieces: DataFrame, capacity: int = CAPACITY, unit: int = UNIT, key: str = "doc_id") -> DataFrame:
    """Add ``sequence_id`` and ``offset`` to pieces of at most ``capacity`` tokens.

    Needs ``key``, ``start`` and ``length``. Lengths count in classes of ``unit`` tokens, so
    a sequence wastes less than that for each of its pieces. Places within a sequence
    are gapless from 0. An empty table stays empty. ``pieces`` is read several times:
    store it first if it is costly.
    """
    spark = pieces.sparkSession
    items = pieces.withColumn("_class", F.ceil(F.col("length") / unit).cast("int"))
    histogram = sorted((r["_class"], r["count"]) for r in items.groupBy("_class").count().collect())
    widths = np.array([c for c, _ in histogram], np.int64)
    demand = np.array([n for _, n in histogram], np.int64)
    places = spark.createDataFrame(
        solve_in_task(spark, lambda: place_table(widths, plan_patterns(widths, demand, capacity // unit))),
        "_class int, first_rank bigint, end_rank bigint, per_sequence bigint, first_sequence bigint",
    )
    # Ranks within a class that may hold most rows: ranks within small groups of it, after the rows of earlier groups.
    groups = int(min(max(1, -(-int(demand.sum()) // GROUP_ROWS)), MAX_GROUPS))
    items = items.withColumn("_group", F.pmod(F.xxhash64(key, "start"), F.lit(groups)).cast("int"))
    earlier = Window.partitionBy("_class").orderBy("_group").rowsBetween(Window.unboundedPreceding, -1)
    before = items.groupBy("_class", "_group").agg(F.count("*").alias("n"))
    before = before.select("_class", "_group", F.coalesce(F.sum("n").over(earlier), F.lit(0)).alias("_before"))
    inside = F.row_number().over(Window.partitionBy("_class", "_group").orderBy(key, "start"))
    ranked = items.withColumn("_inside", inside).join(before, ["_class", "_group"]).withColumn("_rank", F.col("_before") + F.col("_inside") - 1)
    # One row for each class in each pattern, and the number of patterns is bounded by that of classes.
    placed = ranked.join(F.broadcast(places), "_class").filter("_rank >= first_rank and _rank < end_rank")
    placed = placed.withColumn("sequence_id", F.expr("first_sequence + (_rank - first_rank) div per_sequence"))
    ahead = Window.partitionBy("sequence_id").orderBy(F.desc("length"), key, "start", "_rank").rowsBetween(Window.unboundedPreceding, -1)
    return placed.withColumn("offset", F.coalesce(F.sum("length").over(ahead), F.lit(0))).select(*pieces.columns, "sequence_id", "offset")


def pack_documents(
    df: DataFrame, vocabulary: str, end_id: int, capacity: int = CAPACITY, key: str = "doc_id", text: str = "text"
) -> DataFrame:
    """Tokenize all documents and lay them out in sequences: the columns of ``token_pieces``, then ``sequence_id`` and ``offset``."""
    pieces = token_pieces(df, vocabulary, end_id, capacity, key, text)
    return pack(materialize(pieces, run_folder(df.sparkSession, "pieces")), capacity, key=key)
