"""Exact duplicates of long texts by content-defined chunks.

Texts are cut where their content says so, so that shared passages give shared chunks.
Each distinct chunk crosses the network once, to verify that its identifier names no
other chunk. From then on a text is its recipe, the ordered list of chunk identifiers,
and texts are equal exactly when their recipes are: no whole text moves again.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from moodline.session import run_folder
from moodline.sources.storage import materialize

#: A chunk ends after 1,024 characters at the next white space that stands before one of
#: these letters, at the end of the text, or after 8,192 characters.
CHUNK = r"(?s).{1024,8192}?(?:\s(?=[a-dA-D0-4])|\z)|.{1,8192}"
ATTEMPTS = 5


def chunks(text: Column) -> Column:
    """The chunks of a text in order; together they are the text. None for an empty text."""
    return F.regexp_extract_all(text, F.lit(CHUNK), F.lit(0))


def chunk_id(chunk: Column, seed: int) -> Column:
    """A 128-bit identifier as two hashes; ``seed`` gives another set of identifiers."""
    return F.struct(F.xxhash64(F.lit(2 * seed), chunk).alias("a"), F.xxhash64(F.lit(2 * seed + 1), chunk).alias("b"))


def chunk_store(df: DataFrame, text: str = "text", seed: int = 0) -> DataFrame:
    """Every distinct chunk once: ``chunk_id``, ``chunk``."""
    chunk = df.select(F.explode(chunks(df[text])).alias("chunk"))
    return chunk.select(chunk_id(F.col("chunk"), seed).alias("chunk_id"), "chunk").distinct()


def verified_seed(df: DataFrame, text: str = "text") -> int:
    """The first seed whose identifiers name one chunk each in all texts of ``df``."""
    for seed in range(ATTEMPTS):
        shared = chunk_store(df, text, seed).groupBy("chunk_id").count().filter("count > 1")
        if not shared.count():
            return seed
    raise RuntimeError(f"chunk identifiers clashed under {ATTEMPTS} seeds")


def find_duplicates(df: DataFrame, key: str = "doc_id", text: str = "text") -> DataFrame:
    """One row per row of ``df``: ``key``, ``keep_id``, ``group_size``, ``kept``, ``text_sha256``.

    Of equal texts the row with the largest key stays; NULL counts as an empty text, and
    empty texts are equal. Rows repeated under one key all count in ``group_size`` and
    are all marked kept if their key is. Rows whose key is NULL stay only if all of their
    group's keys are NULL. Other columns are left behind.
    """
    texts = df.select(df[key].alias("key"), F.coalesce(df[text], F.lit("")).alias("text"))
    seed = verified_seed(texts)
    folder = run_folder(df.sparkSession, "recipes")
    recipe = F.transform(chunks(F.col("text")), lambda c: chunk_id(c, seed))
    rows = materialize(texts.select("key", recipe.alias("recipe"), F.sha2("text", 256).alias("text_sha256")), f"{folder}/rows")
    # Stored, so that the join below shuffles both sides and a text with very many copies is split among tasks.
    groups = materialize(
        rows.groupBy("recipe").agg(F.max("key").alias("keep_id"), F.count("*").alias("group_size")).filter("group_size > 1"),
        f"{folder}/groups",
    )
    keep_id = F.when(F.col("group_size").isNull(), F.col("key")).otherwise(F.col("keep_id"))
    return rows.join(groups, "recipe", "left").select(
        F.col("key").alias(key),
        keep_id.alias("keep_id"),
        F.coalesce("group_size", F.lit(1)).alias("group_size"),
        F.col("key").eqNullSafe(keep_id).alias("kept"),
        "text_sha256",
    )
