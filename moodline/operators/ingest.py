"""Collectors: turn fetched forum posts and candle-service replies into landing records.

The fetching itself (HTTP clients, polling) is outside the job; these operators
take what was fetched, as tables, and do the selection, tagging and typing.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from moodline import config
from moodline.functions import payload as pl
from moodline.functions import text as tf


def distinct_posts(fetched: DataFrame, columns: Sequence[str]) -> DataFrame:
    """One row per post_id from repeated fetches (a post's fields never change
    between fetches). Partial aggregation collapses repeats before the shuffle."""
    others = [c for c in columns if c != "post_id"]
    return fetched.groupBy("post_id").agg(*[F.first(c).alias(c) for c in others])


def filter_communities(df: DataFrame, names: Sequence[str] = config.COMMUNITIES) -> DataFrame:
    """Keep posts of the listed communities (exact, case-sensitive)."""
    return df.filter(F.col("subreddit").isin(list(names)))


def newest_per_community(df: DataFrame, limit: int = config.POST_LIMIT, rank_col: str | None = None) -> DataFrame:
    """The ``limit`` newest posts per community (ties by smaller post_id).

    ``row_number() <= literal`` lets Spark keep only the top rows of every
    community inside each task before the shuffle, so a community holding a
    large share of the posts sends at most ``limit`` rows per task.
    """
    w = Window.partitionBy("subreddit").orderBy(F.col("created_utc").desc(), F.col("post_id").asc())
    ranked = df.withColumn("_rank", F.row_number().over(w)).filter(F.col("_rank") <= F.lit(limit))
    if rank_col:
        return ranked.withColumnRenamed("_rank", rank_col)
    return ranked.drop("_rank")


def filter_keywords(df: DataFrame, keywords: Sequence[str] = config.KEYWORDS, text_col: str = "title") -> DataFrame:
    """Keep posts whose lower-cased title contains any keyword as a substring."""
    return df.filter(tf.mentions(F.col(text_col), keywords))


def tag_keyword(df: DataFrame, keywords: Sequence[str] = config.KEYWORDS, text_col: str = "title") -> DataFrame:
    """Tag the first keyword in list order that the lower-cased title contains (NULL if none)."""
    return df.withColumn("keyword", tf.first_keyword(F.col(text_col), keywords))


def collect_posts(
    fetched: DataFrame,
    communities: Sequence[str] = config.COMMUNITIES,
    limit: int = config.POST_LIMIT,
    keywords: Sequence[str] = config.KEYWORDS,
) -> DataFrame:
    """Landing records from fetched posts: newest ``limit`` per listed community, then
    the keyword filter and tag, typed to the landing schema."""
    posts = distinct_posts(filter_communities(fetched, communities), ["post_id", "subreddit", "title", "created_utc"])
    chosen = newest_per_community(posts, limit)
    kept = tag_keyword(filter_keywords(chosen, keywords), keywords)
    return kept.select(
        F.col("post_id").cast("string"),
        F.col("title").alias("text"),
        F.timestamp_seconds(F.col("created_utc")).alias("created_utc"),
        "subreddit",
        "keyword",
    )


def newest_posts_per_community(fetched: DataFrame, limit: int = config.POST_LIMIT) -> DataFrame:
    """Every community's ``limit`` newest distinct posts with their rank (1 = newest)."""
    posts = distinct_posts(fetched, ["post_id", "subreddit", "title", "created_utc"])
    ranked = newest_per_community(posts, limit, rank_col="rank")
    return ranked.select(
        "subreddit",
        "post_id",
        "title",
        F.timestamp_seconds(F.col("created_utc")).alias("created_utc"),
        F.col("rank").cast("int"),
    )


def validate_lookback(days: str) -> str:
    """Normalise a look-back value; anything outside the allowed set is a ValueError."""
    value = str(days).strip().lower()
    if value not in config.ALLOWED_LOOKBACK:
        raise ValueError(f"invalid days {days!r}; allowed: {', '.join(config.ALLOWED_LOOKBACK)}")
    return value


def filter_lookback(df: DataFrame, as_of: dt.datetime | str, days: str = config.DEFAULT_LOOKBACK, ts_col: str = "timestamp") -> DataFrame:
    """Keep candles with ``as_of - days < ts <= as_of`` (no lower bound for ``max``)."""
    value = validate_lookback(days)
    upper = F.lit(as_of).cast("timestamp")
    cond = F.col(ts_col) <= upper
    if value != "max":
        cond = cond & (F.col(ts_col) > upper - F.make_dt_interval(F.lit(int(value))))
    return df.filter(cond)


def decode_payloads(responses: DataFrame, keep: Sequence[str] = ("request_id", "coin_id")) -> DataFrame:
    """One row per candle of every reply whose payload is a JSON array of
    ``[epoch_ms, open, high, low, close]`` arrays; other payloads give no rows."""
    exploded = responses.select(*keep, F.explode(pl.parsed_candles(F.col("payload"))).alias("_c"))
    return exploded.select(
        *keep,
        pl.candle_time(F.col("_c")).alias("candle_ts"),
        F.col("_c").getItem(1).alias("open"),
        F.col("_c").getItem(2).alias("high"),
        F.col("_c").getItem(3).alias("low"),
        F.col("_c").getItem(4).alias("close"),
    )


def resolve_coins(responses: DataFrame, coins: DataFrame, coin_ids: Sequence[str] = config.TRACKED_COIN_IDS) -> DataFrame:
    """Replies of the tracked coin ids with the coin's ticker attached.

    The registry is filtered to the tracked ids first, so the joined side is
    bounded by the tracked list; the join itself is left to the planner.
    """
    tracked = coins.filter(F.col("coin_id").isin(list(coin_ids))).select("coin_id", "symbol")
    return responses.filter(F.col("coin_id").isin(list(coin_ids))).join(tracked, "coin_id")


def collect_prices(
    responses: DataFrame,
    coins: DataFrame,
    as_of: dt.datetime | str,
    days: str = config.DEFAULT_LOOKBACK,
    coin_ids: Sequence[str] = config.TRACKED_COIN_IDS,
) -> DataFrame:
    """Landing candles: tracked replies, decoded payloads, trailing look-back, typed."""
    validate_lookback(days)
    candles = decode_payloads(resolve_coins(responses, coins, coin_ids), keep=("symbol",))
    windowed = filter_lookback(candles, as_of, days, ts_col="candle_ts")
    return windowed.select(
        "symbol",
        F.col("candle_ts").alias("timestamp"),
        F.col("open").cast("double"),
        F.col("high").cast("double"),
        F.col("low").cast("double"),
        F.col("close").cast("double"),
    )
