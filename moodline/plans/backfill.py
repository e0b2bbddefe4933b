"""Rebuild the whole history from saved forum fetches and price replies.

Every fetch and every reply is a run of its collector. All runs are collected in one plan and
landed by one write each, as JSON Lines in a folder for each run, whose names sort by
landing time. The refinement and the rollups then work as for any landing zone.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.types import StringType, StructField, StructType

from moodline import config, schemas
from moodline.functions import payload as pl
from moodline.operators import gold, ingest, quality, refine
from moodline.plans.batch import forum_posts, publish
from moodline.session import run_folder, use_utc
from moodline.sources.tables import read_table

#: Unlike the default of JSON files, it keeps microseconds.
TIME_FORMAT = "yyyy-MM-dd'T'HH:mm:ss.SSSSSSXXX"


def landing_name(prefix: str, landed_at: str, *parts: Column) -> Column:
    """Name of a run's landing folder; names sort by landing time, then by ``parts``."""
    stamp = F.date_format(landed_at, "yyyyMMdd_HHmmss_SSSSSS")
    return F.concat(F.concat_ws("_", F.lit(prefix), stamp, *parts), F.lit(".json"))


def collect_post_runs(
    fetched: DataFrame,
    communities: Sequence[str] = config.COMMUNITIES,
    limit: int = config.POST_LIMIT,
    keywords: Sequence[str] = config.KEYWORDS,
) -> DataFrame:
    """Landing records of all post runs, each with its ``landing_file``.

    A run is one ``fetched_at``; it keeps the newest ``limit`` posts of each listed community
    and of these the ones that name a coin, as ``ingest.collect_posts`` does for one run.
    """
    wanted = ingest.filter_communities(fetched, communities)
    posts = wanted.groupBy("fetched_at", "post_id").agg(*(F.first(c).alias(c) for c in ("subreddit", "title", "created_utc")))
    newest = Window.partitionBy("fetched_at", "subreddit").orderBy(F.desc("created_utc"), "post_id")
    chosen = posts.withColumn("_rank", F.row_number().over(newest)).filter(F.col("_rank") <= F.lit(limit))
    kept = ingest.tag_keyword(ingest.filter_keywords(chosen, keywords), keywords)
    return kept.select(
        F.col("post_id").cast("string"),
        F.col("title").alias("text"),
        F.timestamp_seconds("created_utc").alias("created_utc"),
        "subreddit",
        "keyword",
        landing_name(config.POSTS_LANDING_PREFIX, "fetched_at").alias("landing_file"),
    )


def collect_price_runs(replies: DataFrame, coins: DataFrame, coin_ids: Sequence[str] = config.TRACKED_COIN_IDS) -> DataFrame:
    """Candles of all price replies of tracked coins, each with its ``landing_file``; the first of equal times in a reply counts."""
    resolved = ingest.resolve_coins(replies, coins, coin_ids)
    name = landing_name(config.PRICES_LANDING_PREFIX, "requested_at", F.lpad(F.col("request_id").cast("string"), 20, "0"))
    candles = resolved.select("symbol", name.alias("landing_file"), F.posexplode(pl.parsed_candles(F.col("payload"))).alias("_place", "_c"))
    prices = [F.col("_c").getItem(i).cast("double").alias(c) for i, c in enumerate(("open", "high", "low", "close"), 1)]
    first = candles.select("symbol", "landing_file", pl.candle_time(F.col("_c")).alias("timestamp"), F.struct("_place", *prices).alias("_candle"))
    first = first.groupBy("symbol", "timestamp", "landing_file").agg(F.min("_candle").alias("_candle"))
    return first.select("symbol", "timestamp", "_candle.open", "_candle.high", "_candle.low", "_candle.close", "landing_file")


def land_runs(records: DataFrame, root: str, schema: StructType) -> DataFrame:
    """Land the records of all runs under ``root``, a folder for each ``landing_file``, and read them back."""
    # A run's records come from a bounded number of posts or candles, so one task writes them in one file.
    written = records.repartition("landing_file").write.mode("overwrite").partitionBy("landing_file")
    written.option("timestampFormat", TIME_FORMAT).json(root)
    landed = records.sparkSession.read.schema(StructType([*schema.fields, StructField("landing_file", StringType())])).option("timestampFormat", TIME_FORMAT)
    return landed.json(root)


def backfill(fetched: DataFrame, replies: DataFrame, coins: DataFrame, landing_root: str) -> DataFrame:
    """Land, refine and publish everything; returns the stored fact.

    Stores the raw, quarantine, bronze and silver tables of both feeds, the daily rollups and
    the fact. The same input gives the same tables again, in any order of rows.
    """
    spark = fetched.sparkSession
    keep = ("landing_file",)
    posts = land_runs(collect_post_runs(fetched), f"{landing_root}/posts", schemas.LANDED_POST)
    raw = publish(spark, "raw_posts", refine.raw_posts(posts, keep))
    publish(spark, "posts_quarantine", quality.quarantine_posts(raw))
    bronze = publish(spark, "bronze_posts", refine.earliest_landing(refine.shape_posts(raw, keep), ["post_id"]))
    silver_posts = publish(spark, "silver_posts", refine.silver_posts(bronze))

    candles = land_runs(collect_price_runs(replies, coins), f"{landing_root}/prices", schemas.LANDED_CANDLE)
    raw = publish(spark, "raw_prices", refine.raw_prices(candles, keep))
    publish(spark, "prices_quarantine", quality.quarantine_prices(raw))
    bronze = publish(spark, "bronze_prices", refine.earliest_landing(refine.shape_prices(raw, keep), ["symbol", "timestamp"]))
    silver_prices = publish(spark, "silver_prices", refine.silver_prices(bronze))

    sentiment = publish(spark, "daily_sentiment", gold.daily_sentiment(silver_posts))
    prices = publish(spark, "daily_prices", gold.daily_prices(silver_prices))
    return publish(spark, "sentiment_price_fact", gold.sentiment_price_fact(sentiment, prices))


def backfill_from_fetches(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The daily fact rebuilt from all saved forum fetches and price replies."""
    use_utc(spark)
    replies = read_table(spark, tables_dir, "price_responses", ("request_id", "coin_id", "requested_at", "payload"))
    coins = read_table(spark, tables_dir, "coins", ("coin_id", "symbol"))
    return backfill(forum_posts(spark, tables_dir), replies, coins, f"{run_folder(spark, 'backfill')}/landing")
