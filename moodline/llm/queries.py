"""One job per operation over a folder of tables, each taking ``(spark, tables_dir)``.

Tokenizer files are read from the folder that TOKENIZER_DIR names.
"""

from __future__ import annotations

import hashlib
import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from moodline.llm import (
    byte_pairs,
    chunk_recipes,
    ngram_join,
    packing,
    page_text,
    part_codes,
    pattern_packing,
    pivot_search,
    quality,
    source_divergence,
    token_counts,
    toxicity,
)
from moodline.llm.labelled import held_out
from moodline.session import run_folder
from moodline.sources.storage import materialize

CONTEXT_TOKENS = 4096
END_OF_TEXT = 1
END_OF_DOCUMENT = 2
GOOD_QUALITY = 0.7
TOXIC = 0.3


def table(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{tables_dir}/{name}.parquet")


def tokenizer_file(name: str) -> str:
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def exact_duplicates(spark: SparkSession, tables_dir: str) -> DataFrame:
    """For every document, which copy of its text stays."""
    return chunk_recipes.find_duplicates(table(spark, tables_dir, "documents"))


def packed_sequences(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Where each piece of every document lies in training sequences of 2,048 tokens."""
    documents = table(spark, tables_dir, "documents")
    return packing.pack_documents(documents, tokenizer_file("word_bpe_49k.json"), END_OF_TEXT)


def token_round_trip(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Digests of every document's token ids and of the text that they decode to."""
    documents = table(spark, tables_dir, "documents")
    decoded = byte_pairs.encode(documents, tokenizer_file("byte_bpe_50k.json"), with_decoded=True)
    return decoded.select(
        "doc_id",
        F.size("token_ids").cast("bigint").alias("n_tokens"),
        F.sha2(F.concat_ws(",", F.col("token_ids").cast("array<string>")), 256).alias("ids_sha256"),
        F.sha2("decoded", 256).alias("decoded_sha256"),
    )


def document_token_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Size of every document in bytes and tokens, and whether it exceeds the context length."""
    counts = token_counts.count_tokens(table(spark, tables_dir, "documents"), tokenizer_file("piece_bpe_32k.model"))
    return counts.withColumn("over_limit", F.col("n_tokens") > CONTEXT_TOKENS)


def predictions(documents: DataFrame, score, threshold: float) -> DataFrame:
    scored = documents.select("doc_id", held_out(documents["doc_id"]).alias("held_out"), score.alias("score"))
    return scored.withColumn("predicted", (F.col("score") >= threshold).cast("int"))


def toxic_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every document's probability of being toxic, learnt from labelled documents outside the held-out fold."""
    documents = table(spark, tables_dir, "documents")
    model = toxicity.train(documents, table(spark, tables_dir, "labels"))
    return predictions(documents, toxicity.toxicity_score(documents, model), TOXIC)


def document_quality(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every document's probability of being of good quality, learnt likewise."""
    documents = table(spark, tables_dir, "documents")
    model = quality.train(documents, table(spark, tables_dir, "labels"))
    return predictions(documents, quality.quality_score(documents, model), GOOD_QUALITY)


def page_texts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Main text of every page and its length in code points."""
    texts = page_text.extract(table(spark, tables_dir, "pages"))
    return texts.withColumn("n_chars", F.length("text").cast("bigint"))


def nearest_embeddings(spark: SparkSession, tables_dir: str) -> DataFrame:
    """For every fiftieth embedding, the five others with the largest inner product of whole-number components."""
    vectors = table(spark, tables_dir, "embeddings").select("vec_id", pivot_search.quantize(F.col("embedding")).alias("vector"))
    return pivot_search.top_inner_products(vectors, F.col("vec_id") % 50 == 0)


def near_duplicates(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every document's group of documents that share nine tenths of their three-word shingles."""
    return ngram_join.linked_groups(table(spark, tables_dir, "documents"))


def source_audit(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How the sources of each language differ in their words, and the words that mark each source."""
    return source_divergence.audit_sources(table(spark, tables_dir, "documents"))


def packed_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Where every document lies in training sequences of 1,024 tokens, cut only if it is longer."""
    documents = table(spark, tables_dir, "documents")
    return pattern_packing.pack_whole(documents, tokenizer_file("byte_bpe_50k.json"), END_OF_DOCUMENT)


def embedding_codes(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every embedding as sixteen codebook entries, what that loses for it and for its label, and a digest of the codebooks."""
    vectors = table(spark, tables_dir, "embeddings").withColumn("vector", pivot_search.quantize(F.col("embedding")))
    coded, codebooks = part_codes.compress(vectors, keep=("label",))
    coded = materialize(coded, run_folder(spark, "vector_codes"))
    by_label = coded.groupBy(F.col("label").alias("of_label")).agg(F.sum("error").alias("label_error"))
    digest = hashlib.sha256(",".join(map(str, codebooks.ravel().tolist())).encode()).hexdigest()
    return coded.join(by_label, F.col("label").eqNullSafe(F.col("of_label"))).select(
        "vec_id",
        F.array_join(F.transform("codes", lambda c: F.lpad(F.lower(F.hex(c)), 2, "0")), "").alias("code"),
        "error",
        "label_error",
        F.lit(digest).alias("codebooks_sha256"),
    )
