"""From raw documents to packed training sequences, stage by stage.

Every stage takes the documents that its predecessor kept and all but the last return
documents again. ``run`` stores each stage's result, so that a lost executor costs no
more than the stage at work.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from moodline.llm import chunk_recipes, ngram_join, packing, quality, toxicity
from moodline.llm.queries import END_OF_TEXT, GOOD_QUALITY, TOXIC, table, tokenizer_file
from moodline.session import run_folder
from moodline.sources.storage import materialize

SHINGLE_WORDS = 5
SIMILAR_PERCENT = 80


def distinct_rows(docs: DataFrame) -> DataFrame:
    """Documents with a ``row_key`` of their own each; of rows with equal doc_id and text one stays.

    The key is the doc_id where that names one row, else a hash of doc_id and text.
    """
    shared = docs.groupBy("doc_id").count().filter("count > 1 OR doc_id IS NULL").select(F.col("doc_id").alias("shared_id"))
    if shared.isEmpty():
        return docs.withColumn("row_key", F.col("doc_id"))
    same = docs["doc_id"].eqNullSafe(shared["shared_id"])
    text_key = F.xxhash64("doc_id", F.sha2(F.coalesce("text", F.lit("")), 256))
    repeated = docs.join(shared, same, "left_semi").withColumn("row_key", text_key).dropDuplicates(["row_key"])
    return docs.join(shared, same, "left_anti").withColumn("row_key", F.col("doc_id")).unionByName(repeated)


def without(rows: DataFrame, dropped: DataFrame) -> DataFrame:
    """Documents of ``distinct_rows`` less those whose key is in ``dropped``."""
    return rows.join(dropped.select("row_key"), "row_key", "left_anti").drop("row_key")


def keep_good(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents of poor quality."""
    model = quality.train(docs, table(spark, sf_dir, "labels"))
    return docs.filter(quality.quality_score(docs, model) >= GOOD_QUALITY)


def drop_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop toxic documents."""
    model = toxicity.train(docs, table(spark, sf_dir, "labels"))
    return docs.filter(toxicity.toxicity_score(docs, model) < TOXIC)


def drop_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep one document of each text."""
    rows = distinct_rows(docs)
    return without(rows, chunk_recipes.find_duplicates(rows, "row_key").filter("NOT kept"))


def drop_near_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep one document of each group linked by shared five-word shingles."""
    rows = distinct_rows(docs)
    groups = ngram_join.linked_groups(rows, "row_key", words=SHINGLE_WORDS, percent=SIMILAR_PERCENT)
    return without(rows, groups.filter("component_id <> row_key"))


def pack(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Lay the documents' tokens out in training sequences."""
    return packing.pack_documents(docs, tokenizer_file("word_bpe_49k.json"), END_OF_TEXT)


STAGES = [
    ("quality classifier", keep_good),
    ("toxicity", drop_toxic),
    ("exact dedup", drop_copies),
    ("n-gram Jaccard join", drop_near_copies),
    ("packing", pack),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to the documents of a folder of tables."""
    folder = run_folder(spark, "corpus")
    docs = table(spark, sf_dir, "documents")
    for i, (_, stage) in enumerate(STAGES):
        docs = materialize(stage(spark, docs, sf_dir), f"{folder}/{i}")
    return docs
