"""How much the forums talk about each coin of the registry, and how often mood and price agree."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from moodline import config
from moodline.functions import payload as pl
from moodline.functions import prices as pf
from moodline.functions import text as tf
from moodline.operators import gold
from moodline.session import run_folder
from moodline.sources.storage import materialize

HEAD = 4


def coin_keywords(coins: DataFrame) -> DataFrame:
    """Each coin's symbol and the first word of its name, in lower case."""
    first_word = F.regexp_extract(F.col("coin_name"), r"\S+", 0)
    words = coins.select("coin_id", F.explode(F.array(F.lower("symbol"), F.lower(first_word))).alias("keyword"))
    return words.filter("keyword <> ''").distinct()


def keyword_candidates(forum_posts: DataFrame, coins: DataFrame) -> DataFrame:
    """Posts beside each ``keyword`` whose first ``HEAD`` letters (all, if it has fewer) stand in their title.

    So the registry can grow without every title being tested for every keyword.
    """
    keywords = coin_keywords(coins).withColumn("_head", F.substring("keyword", 1, HEAD))
    lengths = [r[0] for r in keywords.select(F.length("_head")).distinct().collect()]  # HEAD at most
    found = [F.regexp_extract_all("_title", F.lit(f"(?s)(?=(.{{{n}}}))"), F.lit(1)) for n in sorted(lengths)]
    heads = F.array_distinct(F.concat(F.array().cast("array<string>"), *found))
    posts = forum_posts.select("post_id", "subreddit", "created_utc", "title", F.lower("title").alias("_title"))
    return posts.withColumn("_head", F.explode(heads)).join(keywords, "_head")


def posts_naming_coins(forum_posts: DataFrame, coins: DataFrame) -> DataFrame:
    """One row per post and coin whose title holds one of the coin's keywords, with the lexicon's label."""
    naming = keyword_candidates(forum_posts, coins).filter(F.contains("_title", "keyword"))
    # Labelled after the shuffle: the lexicon's many tests would slow down the loop over heads.
    once = naming.groupBy("post_id", "coin_id").agg(*(F.first(c).alias(c) for c in ("subreddit", "created_utc", "title")))
    scored = once.withColumn("_score", tf.lexicon_score("title"))
    return scored.select("post_id", "coin_id", "subreddit", "created_utc", tf.score_label("_score", "title").alias("sentiment_label"))


def reply_candles(responses: DataFrame) -> DataFrame:
    """One candle per coin and time from all price replies: that of the earliest request."""
    candles = responses.select("coin_id", "requested_at", "request_id", F.posexplode(pl.parsed_candles(F.col("payload"))).alias("_place", "_candle"))
    first = F.min_by("_candle", F.struct("requested_at", "request_id", "_place")).alias("_candle")
    found = candles.groupBy("coin_id", pl.candle_time(F.col("_candle")).alias("timestamp")).agg(first)
    return found.select("coin_id", "timestamp", F.col("_candle")[1].alias("open"), F.col("_candle")[4].alias("close"))


def coin_watchlist(forum_posts: DataFrame, responses: DataFrame, coins: DataFrame, cutoff: str = config.FACT_CUTOFF) -> DataFrame:
    """Per coin of the registry: posts and communities naming it, and how many days after ``cutoff`` its mood and price agreed."""
    naming = materialize(posts_naming_coins(forum_posts, coins), run_folder(forum_posts.sparkSession, "naming"))  # read twice
    day = pf.utc_day(F.timestamp_seconds("created_utc")).alias("event_date_reddit")
    mood = gold.daily_sentiment(naming.select(F.col("coin_id").alias("symbol"), day, "sentiment_label"))
    prices = gold.daily_prices(reply_candles(responses).withColumnRenamed("coin_id", "symbol"))
    agreed = gold.alignment_rate(gold.sentiment_price_fact(mood, prices, cutoff)).withColumnRenamed("symbol", "coin_id")
    talk = naming.groupBy("coin_id").agg(F.count("*").alias("posts"), F.count_distinct("subreddit").alias("communities"))
    rated = coins.select("coin_id", "symbol").join(talk, "coin_id", "left").join(agreed, "coin_id", "left")
    return rated.fillna(0, ["posts", "communities", "days", "aligned_days"])
