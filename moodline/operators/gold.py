"""Gold layer: daily rollups of both feeds, the alignment fact and its KPI."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from moodline import config
from moodline.functions import prices as pf


def label_count(label_col: str, word: str) -> Column:
    return F.count_if(F.lower(F.col(label_col)) == F.lit(word))


def daily_sentiment(silver_posts: DataFrame) -> DataFrame:
    """Per symbol and UTC day: positive, negative and neutral labels (any case) and all rows.

    A NULL or unrecognised label counts only in ``total_mentions``.
    """
    return silver_posts.groupBy("symbol", F.col("event_date_reddit").alias("event_date")).agg(
        label_count("sentiment_label", "positive").alias("positive_mentions"),
        label_count("sentiment_label", "negative").alias("negative_mentions"),
        label_count("sentiment_label", "neutral").alias("neutral_mentions"),
        F.count(F.lit(1)).alias("total_mentions"),
    )


def _first_open(open_col: str = "open", ts_col: str = "timestamp") -> Column:
    # min_by skips rows whose ordering value is NULL, so masking the time of a NULL
    # open picks the earliest candle that has one; a plain hash aggregate, no sort.
    return F.min_by(F.col(open_col), F.when(F.col(open_col).isNotNull(), F.col(ts_col)))


def _last_close(close_col: str = "close", ts_col: str = "timestamp") -> Column:
    return F.max_by(F.col(close_col), F.when(F.col(close_col).isNotNull(), F.col(ts_col)))


def with_change(df: DataFrame) -> DataFrame:
    return df.withColumn("price_change_pct", pf.pct_change(F.col("open_price"), F.col("close_price")))


def daily_prices(silver_prices: DataFrame) -> DataFrame:
    """Per symbol and UTC day: first non-NULL open, last non-NULL close, % change."""
    daily = silver_prices.groupBy("symbol", pf.utc_day(F.col("timestamp")).alias("event_date")).agg(
        _first_open().alias("open_price"), _last_close().alias("close_price")
    )
    return with_change(daily)


def daily_prices_first_candle(silver_prices: DataFrame) -> DataFrame:
    """Per symbol and UTC day: open and close of the day's earliest candle, NULLs kept."""
    daily = silver_prices.groupBy("symbol", pf.utc_day(F.col("timestamp")).alias("event_date")).agg(
        F.min_by(F.col("open"), F.col("timestamp")).alias("open_price"),
        F.min_by(F.col("close"), F.col("timestamp")).alias("close_price"),
    )
    return with_change(daily)


def running_open_close(silver_prices: DataFrame) -> DataFrame:
    """For every candle, the first non-NULL open and last non-NULL close so far in its day.

    The window is per symbol and day, so a partition never exceeds one day of
    one ticker's candles.
    """
    day = pf.utc_day(F.col("timestamp"))
    w = (
        Window.partitionBy("symbol", "event_date")
        .orderBy("timestamp")
        .rowsBetween(Window.unboundedPreceding, Window.currentRow)
    )
    return silver_prices.select("symbol", "timestamp", day.alias("event_date"), "open", "close").select(
        "symbol",
        "timestamp",
        "event_date",
        F.first("open", ignorenulls=True).over(w).alias("running_open"),
        F.last("close", ignorenulls=True).over(w).alias("running_close"),
    )


def join_daily(prices: DataFrame, sentiment: DataFrame) -> DataFrame:
    """Left join keeping every price day; days with posts but no price vanish."""
    return prices.join(sentiment, ["symbol", "event_date"], "left")


def sentiment_price_fact(
    daily_sentiment_df: DataFrame,
    daily_prices_df: DataFrame,
    cutoff: str = config.FACT_CUTOFF,
) -> DataFrame:
    """Daily fact: counts (0 where no posts), prices, both directions and the aligned flag.

    Keeps days strictly after ``cutoff``. The cutoff filter sits above the join;
    Catalyst pushes it into both sides.
    """
    joined = join_daily(daily_prices_df, daily_sentiment_df).filter(F.col("event_date") > F.lit(cutoff).cast("date"))
    pos, neg = F.col("positive_mentions"), F.col("negative_mentions")
    sent_dir = pf.sentiment_direction(pos, neg)
    price_dir = pf.price_direction(F.col("price_change_pct"))
    return joined.select(
        "symbol",
        "event_date",
        F.coalesce(pos, F.lit(0)).cast("bigint").alias("positive_mentions"),
        F.coalesce(neg, F.lit(0)).cast("bigint").alias("negative_mentions"),
        F.coalesce(F.col("neutral_mentions"), F.lit(0)).cast("bigint").alias("neutral_mentions"),
        F.coalesce(F.col("total_mentions"), F.lit(0)).cast("bigint").alias("total_mentions"),
        "open_price",
        "close_price",
        "price_change_pct",
        sent_dir.alias("sentiment_direction"),
        price_dir.alias("price_direction"),
        pf.aligned(sent_dir, price_dir).alias("aligned_flag"),
    )


def alignment_rate(fact: DataFrame, by: Sequence[str | Column] = ("symbol",)) -> DataFrame:
    """Per group: days (fact rows), aligned_days and alignment_pct (2 decimals)."""
    return fact.groupBy(*by).agg(
        F.count(F.lit(1)).alias("days"),
        F.sum("aligned_flag").cast("bigint").alias("aligned_days"),
    ).withColumn("alignment_pct", pf.rounded_pct(F.col("aligned_days"), F.col("days")))


def compare_alignment(lexicon: DataFrame, learned: DataFrame) -> DataFrame:
    """Per symbol, the alignment of two facts with the same rows, and on how many days only one of them agrees."""
    other = learned.select("symbol", "event_date", F.col("aligned_flag").alias("_learned"))
    both = lexicon.select("symbol", "event_date", "aligned_flag").join(other, ["symbol", "event_date"])
    days = both.groupBy("symbol").agg(
        F.count("*").alias("days"),
        F.sum("aligned_flag").cast("bigint").alias("lexicon_aligned_days"),
        F.sum("_learned").cast("bigint").alias("learned_aligned_days"),
        F.count_if(F.col("_learned") > F.col("aligned_flag")).alias("gained_days"),
        F.count_if(F.col("_learned") < F.col("aligned_flag")).alias("lost_days"),
    )
    return days.select(
        "symbol",
        "days",
        "lexicon_aligned_days",
        pf.rounded_pct(F.col("lexicon_aligned_days"), F.col("days")).alias("lexicon_pct"),
        "learned_aligned_days",
        pf.rounded_pct(F.col("learned_aligned_days"), F.col("days")).alias("learned_pct"),
        "gained_days",
        "lost_days",
    )
