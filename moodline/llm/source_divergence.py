"""How far the sources of a language differ in their use of words, in exact whole numbers.

Sixty-four terms share a word of bits, with one bitset for each source and count: the terms
that occur so often there. For two sources, the bits in common of two such sets are the
terms that both counts apply to, so a term's contribution is computed once for all of them.
The set for count zero is the complement of a source's other sets.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from moodline.llm.batches import text_slices
from moodline.session import run_folder
from moodline.sources.storage import materialize

MIN_DOCUMENTS = 3
TOP_TERMS = 200
SLICE_BYTES = 8 << 20
BITS = 64

#: Bytes of terms are letters and all of other alphabets; A-Z read as a-z, anything else as a space.
LETTERS = bytes(b if b >= 128 or 97 <= b <= 122 else b + 32 if 65 <= b <= 90 else 32 for b in range(256))


def term_counts(texts: pa.Array, groups: np.ndarray) -> tuple[np.ndarray, list[str], np.ndarray, np.ndarray]:
    """Group, term, occurrences and documents of every term of every group among the texts."""
    texts = pa.concat_arrays([texts])  # own buffers that start at the first text
    offsets, data = texts.buffers()[1:]
    begin, end = texts.offset, texts.offset + len(texts)
    bounds = np.frombuffer(offsets, np.int32)[begin : end + 1]
    letters = bytes(data or b"")[bounds[0] : bounds[-1]].translate(LETTERS)
    plain = pa.StringArray.from_buffers(len(texts), pa.py_buffer((bounds - bounds[0]).astype(np.int32)), pa.py_buffer(letters))
    words = pc.split_pattern(plain, " ")
    coded = words.flatten().dictionary_encode()
    terms = coded.dictionary.to_pylist()
    codes = coded.indices.to_numpy().astype(np.int64)
    documents = np.repeat(np.arange(len(texts)), words.value_lengths().to_numpy())
    if "" in terms:
        real = codes != terms.index("")
        codes, documents = codes[real], documents[real]
    size = max(len(terms), 1)
    keys, n = np.unique(documents * size + codes, return_counts=True)
    keys = groups[keys // size] * size + keys % size
    order = np.argsort(keys, kind="stable")
    keys, n = keys[order], n[order]
    starts = np.flatnonzero(np.diff(keys, prepend=-1))
    docs = np.diff(starts, append=len(keys))
    total = np.add.reduceat(n, starts) if len(starts) else n
    found = keys[starts]
    return found // size, [terms[c] for c in found % size], total, docs


def count_terms(documents: DataFrame) -> DataFrame:
    """``lang``, ``source``, ``term``, ``n`` and ``docs``, counted for a few megabytes of text at a time."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in text_slices(batches, "text", SLICE_BYTES):
            pairs = pa.StructArray.from_arrays([batch.column("lang"), batch.column("source")], ["lang", "source"])
            names = list(dict.fromkeys((p["lang"], p["source"]) for p in pairs.to_pylist()))
            number = {name: i for i, name in enumerate(names)}
            groups = np.array([number[p["lang"], p["source"]] for p in pairs.to_pylist()], np.int64)
            group, terms, n, docs = term_counts(batch.column("text"), groups)
            langs, sources = pa.array([a for a, _ in names], pa.string()), pa.array([b for _, b in names], pa.string())
            at = pa.array(group)
            yield pa.RecordBatch.from_arrays(
                [langs.take(at), sources.take(at), pa.array(terms, pa.string()), pa.array(n), pa.array(docs)], names=["lang", "source", "term", "n", "docs"]
            )

    return documents.mapInArrow(run, "lang string, source string, term string, n bigint, docs bigint")


def share(count, total):
    """``1 + floor(10**9 * count / total)`` for ``count <= total``, three digits at a time so that no step exceeds 64 bits."""
    out = 0
    for _ in range(3):
        out, count = out * 1000 + count * 1000 // total, count * 1000 % total
    return out + 1


def share_sql(count: str, total: str) -> str:
    """``share`` as a Spark SQL expression."""
    out = "0"
    for _ in range(3):
        out, count = f"({out} * 1000 + ({count}) * 1000 div ({total}))", f"({count}) * 1000 % ({total})"
    return f"{out} + 1"


def divergence(p, q):
    return (p - q) * (p - q) // q


def count_bitsets(terms: DataFrame) -> DataFrame:
    """Bitsets of up to 64 terms at a time: ``sources``, ``counts`` and ``bits`` side by side, and how many ``terms`` they cover."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows: list[list] = [[] for _ in range(5)]
            langs, held = batch.column("lang").to_pylist(), batch.column("counts").to_pylist()
            start = 0
            while start < len(langs):
                end = next((i for i in range(start + 1, min(start + BITS, len(langs))) if langs[i] != langs[start]), min(start + BITS, len(langs)))
                sets: dict[tuple[str, int], int] = {}
                for bit, counts in enumerate(held[start:end]):
                    for c in counts:
                        level = c["source"], c["n"]
                        sets[level] = sets.get(level, 0) | 1 << bit
                bits = np.array(list(sets.values()), np.uint64).view(np.int64)
                for column, value in zip(rows, (langs[start], [s for s, _ in sets], [n for _, n in sets], bits, end - start)):
                    column.append(value)
                start = end
            kinds = pa.string(), pa.list_(pa.string()), pa.list_(pa.int64()), pa.list_(pa.int64()), pa.int64()
            yield pa.RecordBatch.from_arrays([pa.array(c, k) for c, k in zip(rows, kinds)], names=["lang", "sources", "counts", "bits", "terms"])

    return terms.select("lang", "counts").mapInArrow(run, "lang string, sources array<string>, counts array<bigint>, bits array<bigint>, terms bigint")


def add_pairs(values: np.ndarray, source: np.ndarray, counts: np.ndarray, bits: np.ndarray, terms: int, totals: np.ndarray) -> None:
    """Add to ``values[a, b]`` what the terms of some bitsets contribute to the divergence of source a from source b."""
    used = np.zeros(len(totals), np.uint64)
    np.bitwise_or.at(used, source, bits)
    absent = ~used & np.uint64((1 << terms) - 1)
    source = np.concatenate([source, np.arange(len(totals))])
    p = share(np.concatenate([counts, np.zeros(len(totals), np.int64)]) + 1, totals[source])
    bits = np.concatenate([bits, absent])
    source, p, bits = source[bits > 0], p[bits > 0], bits[bits > 0]
    step = max(1, (1 << 22) // max(len(bits), 1))
    for at in range(0, len(bits), step):
        cells = np.bitwise_count(bits[at : at + step, None] & bits)
        a, b = np.nonzero(cells)
        np.add.at(values, (source[a + at], source[b]), divergence(p[a + at], p[b]) * cells[a, b])


def pair_values(bitsets: DataFrame) -> DataFrame:
    """Sum the divergence of every ``source`` from every ``item`` over all bitsets, which carry their language's ``groups`` and ``kept`` terms."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        values: dict[str, np.ndarray] = {}
        names: dict[str, list[str]] = {}
        places: dict[str, dict[str, int]] = {}
        totals: dict[str, np.ndarray] = {}
        for batch in batches:
            for i in range(batch.num_rows):
                lang = batch.column("lang")[i].as_py()
                if lang not in values:
                    groups = batch.column("groups")[i].as_py()
                    names[lang] = [g["source"] for g in groups]
                    places[lang] = {name: at for at, name in enumerate(names[lang])}
                    totals[lang] = np.array([g["n"] for g in groups], np.int64) + batch.column("kept")[i].as_py()
                    values[lang] = np.zeros((len(groups), len(groups)), np.int64)
                if terms := batch.column("terms")[i].as_py():
                    source = np.array([places[lang][s] for s in batch.column("sources")[i].as_py()], np.int64)
                    counts = batch.column("counts")[i].values.to_numpy()
                    add_pairs(values[lang], source, counts, batch.column("bits")[i].values.to_numpy().view(np.uint64), terms, totals[lang])
        for lang, found in values.items():
            for name, row in zip(names[lang], found):
                columns = [[lang] * len(row), [name] * len(row), names[lang]]
                yield pa.RecordBatch.from_arrays([*(pa.array(c, pa.string()) for c in columns), pa.array(row)], names=["lang", "source", "item", "value"])

    found = bitsets.mapInArrow(run, "lang string, source string, item string, value bigint")
    return found.groupBy("lang", "source", "item").agg(F.sum("value").alias("value")).filter("source <> item")


def audit_sources(documents: DataFrame, min_documents: int = MIN_DOCUMENTS, top: int = TOP_TERMS) -> DataFrame:
    """How each source of a language differs from the others and which terms mark it.

    Reads ``text``, ``lang`` and ``source``; NULL counts as empty. A term is a run of letters,
    and each language keeps those in at least ``min_documents`` of its documents. A term's
    share ``p`` of a group is a whole number of billionths, smoothed by one occurrence, and differs
    from another share ``q`` by ``floor((p - q)**2 / q)``. Per ``lang`` and ``source``, part ``pair`` sums that over
    all terms for each other source (``item``) and part ``term`` lists the ``top`` terms that are
    more common there than in the language, each with ``value`` and ``rank`` from 1; ties go by ``item``.
    Sources without terms take part, and without kept terms values are 0. The work for
    pairs grows, as their number does, with the square of a language's sources.
    """
    folder = run_folder(documents.sparkSession, "divergence")
    texts = documents.select(*(F.coalesce(c, F.lit("")).alias(c) for c in ("lang", "source", "text")))
    # Counts of one term meet in one task, some for each source: the sources' sums and the term's own need no other shuffle.
    counted = count_terms(texts).repartition("lang", "term").groupBy("lang", "term", "source").agg(F.sum("n").alias("n"), F.sum("docs").alias("docs"))
    terms = counted.groupBy("lang", "term").agg(
        F.sum("n").alias("total"), F.sum("docs").alias("docs"), F.collect_list(F.struct("source", "n")).alias("counts")
    )
    # Terms of similar frequency lie together, so that they share counts and their bitsets are few.
    terms = materialize(terms.filter(F.col("docs") >= min_documents).sortWithinPartitions("lang", F.desc("total")), f"{folder}/terms")
    by_source = terms.select("lang", F.inline("counts")).groupBy("lang", "source").agg(F.sum("n").alias("n"))
    by_lang = terms.groupBy("lang").agg(F.count("*").alias("kept"), F.sum("total").alias("lang_n"))
    groups = texts.select("lang", "source").distinct().join(by_source, ["lang", "source"], "left").join(by_lang, "lang", "left").fillna(0, ["n", "kept", "lang_n"])
    groups = materialize(groups, f"{folder}/groups")

    langs = groups.groupBy("lang").agg(F.max("kept").alias("kept"), F.sort_array(F.collect_list(F.struct("source", "n"))).alias("groups"))
    none = F.array().cast("array<bigint>")
    empty = groups.select("lang").distinct().select("lang", F.array().cast("array<string>").alias("sources"), none.alias("counts"), none.alias("bits"), F.lit(0).cast("bigint").alias("terms"))
    pairs = pair_values(count_bitsets(terms).unionByName(empty).join(langs, "lang"))

    marks = terms.select("lang", F.col("term").alias("item"), "total", F.inline("counts")).withColumnRenamed("n", "count")
    marks = marks.join(groups, ["lang", "source"]).selectExpr(
        "lang", "source", "item", f"{share_sql('count + 1', 'n + kept')} AS p", f"{share_sql('total + 1', 'lang_n + kept')} AS q"
    )
    marks = marks.filter("p > q").selectExpr("lang", "source", "item", "(p - q) * (p - q) div q AS value")
    order = Window.partitionBy("lang", "source").orderBy(F.desc("value"), "item")
    ranked = marks.withColumn("rank", F.row_number().over(order)).filter(F.col("rank") <= top).withColumn("part", F.lit("term"))
    both = pairs.withColumn("rank", F.row_number().over(order)).withColumn("part", F.lit("pair")).unionByName(ranked)
    return both.select("lang", "source", "part", "item", "value", "rank")
