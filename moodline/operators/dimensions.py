"""Star-schema dimensions and the join that attaches them to the fact."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from moodline import config, schemas


def dim_symbol(spark: SparkSession, coins: Sequence[tuple] = config.TRACKED_COINS) -> DataFrame:
    """Tracked tickers with display name and category (one row per coin)."""
    rows = [(sym, name, cat) for sym, _, _, name, cat in coins]
    return spark.createDataFrame(rows, schemas.DIM_SYMBOL)


def dim_date(spark: SparkSession, start: str = config.CALENDAR_START, end: str = config.CALENDAR_END) -> DataFrame:
    """One row per calendar day from ``start`` to ``end``, both included."""
    days = spark.range(1).select(
        F.explode(F.sequence(F.to_date(F.lit(start)), F.to_date(F.lit(end)), F.expr("INTERVAL 1 DAY"))).alias(
            "event_date"
        )
    )
    dow = F.dayofweek("event_date")
    return days.select(
        "event_date",
        F.year("event_date").alias("year"),
        F.month("event_date").alias("month"),
        F.dayofmonth("event_date").alias("day"),
        F.date_format("event_date", "MMMM").alias("month_name"),
        F.date_format("event_date", "EEEE").alias("weekday_name"),
        dow.isin(1, 7).alias("is_weekend"),
    )


def dim_sentiment_direction(spark: SparkSession, directions: Sequence[tuple] = config.DIRECTIONS) -> DataFrame:
    """The three sentiment directions with display label and colour."""
    return spark.createDataFrame(list(directions), schemas.DIM_SENTIMENT_DIRECTION)


def star_join(fact: DataFrame, symbol_dim: DataFrame, date_dim: DataFrame, direction_dim: DataFrame) -> DataFrame:
    """Attach dimension attributes to every fact row (left joins: no fact row is lost).

    The dimensions are bounded by their parameters (a few coins, one calendar,
    three directions), so they are broadcast and the fact is never shuffled.
    """
    joined = (
        fact.join(F.broadcast(symbol_dim.select("symbol", "coin_name", "category")), "symbol", "left")
        .join(
            F.broadcast(date_dim.select("event_date", "year", "month", "month_name", "weekday_name", "is_weekend")),
            "event_date",
            "left",
        )
        .join(
            F.broadcast(direction_dim.select("sentiment_direction", "sentiment_label", "color_code")),
            "sentiment_direction",
            "left",
        )
    )
    added = ["coin_name", "category", "year", "month", "month_name", "weekday_name", "is_weekend", "sentiment_label", "color_code"]
    return joined.select(*fact.columns, *added)
