"""Schemas of the landing records and of the stored tables."""

from __future__ import annotations

from pyspark.sql.types import (
    BooleanType,
    DateType,
    DoubleType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampType,
)


def _schema(*fields: tuple[str, object]) -> StructType:
    return StructType([StructField(name, dtype, True) for name, dtype in fields])


# A post record as the collector lands it.
LANDED_POST = _schema(
    ("post_id", StringType()),
    ("text", StringType()),
    ("created_utc", TimestampType()),
    ("subreddit", StringType()),
    ("keyword", StringType()),
)

# A candle record as the collector lands it (prices kept as doubles).
LANDED_CANDLE = _schema(
    ("symbol", StringType()),
    ("timestamp", TimestampType()),
    ("open", DoubleType()),
    ("high", DoubleType()),
    ("low", DoubleType()),
    ("close", DoubleType()),
)

BRONZE_POSTS = _schema(
    ("post_id", StringType()),
    ("text", StringType()),
    ("created_ts", TimestampType()),
    ("subreddit", StringType()),
    ("keyword", StringType()),
    ("record_source", StringType()),
    ("event_date_reddit", DateType()),
)

SILVER_POSTS = StructType(
    BRONZE_POSTS.fields
    + [
        StructField("sentiment_score", IntegerType(), True),
        StructField("symbol", StringType(), True),
        StructField("sentiment_label", StringType(), True),
    ]
)

BRONZE_PRICES = _schema(
    ("symbol", StringType()),
    ("open", DoubleType()),
    ("high", DoubleType()),
    ("low", DoubleType()),
    ("close", DoubleType()),
    ("timestamp", TimestampType()),
    ("record_source", StringType()),
)

SILVER_PRICES = BRONZE_PRICES

DAILY_SENTIMENT = _schema(
    ("symbol", StringType()),
    ("event_date", DateType()),
    ("positive_mentions", LongType()),
    ("negative_mentions", LongType()),
    ("neutral_mentions", LongType()),
    ("total_mentions", LongType()),
)

DAILY_PRICES = _schema(
    ("symbol", StringType()),
    ("event_date", DateType()),
    ("open_price", DoubleType()),
    ("close_price", DoubleType()),
    ("price_change_pct", DoubleType()),
)

FACT = _schema(
    ("symbol", StringType()),
    ("event_date", DateType()),
    ("positive_mentions", LongType()),
    ("negative_mentions", LongType()),
    ("neutral_mentions", LongType()),
    ("total_mentions", LongType()),
    ("open_price", DoubleType()),
    ("close_price", DoubleType()),
    ("price_change_pct", DoubleType()),
    ("sentiment_direction", StringType()),
    ("price_direction", StringType()),
    ("aligned_flag", IntegerType()),
)

DIM_SYMBOL = _schema(
    ("symbol", StringType()),
    ("coin_name", StringType()),
    ("category", StringType()),
)

DIM_DATE = _schema(
    ("event_date", DateType()),
    ("year", IntegerType()),
    ("month", IntegerType()),
    ("day", IntegerType()),
    ("month_name", StringType()),
    ("weekday_name", StringType()),
    ("is_weekend", BooleanType()),
)

DIM_SENTIMENT_DIRECTION = _schema(
    ("sentiment_direction", StringType()),
    ("sentiment_label", StringType()),
    ("color_code", StringType()),
)
