"""Prices around a point in time: as-of lookups in the candles of a coin.

Candles are gathered by coin and day. Each day also knows the last candle before it and the
first one after it, so a lookup needs one row of that small table and no coin's history has
to pass through one task, however many posts name it.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from moodline.functions import prices as pf

REACTION_HOURS = 24


def candle_days(candles: DataFrame, days: DataFrame) -> DataFrame:
    """The candles of every (``symbol``, ``day``) of either input, with the nearest ones outside that day.

    ``candles`` has ``symbol``, ``timestamp`` and ``close``; those without a close or time take no part.
    Result: ``symbol``, ``day``, ``quotes`` (structs of ``ts`` and ``price`` in time order; NULL for
    a day without candles), ``before`` and ``after``.
    """
    quotes = candles.filter(F.col("close").isNotNull() & F.col("timestamp").isNotNull())
    quotes = quotes.groupBy("symbol", pf.utc_day(F.col("timestamp")).alias("day")).agg(
        F.sort_array(F.collect_list(F.struct(F.col("timestamp").alias("ts"), F.col("close").alias("price")))).alias("quotes")
    )
    # One row for each day of a coin: even decades are a few thousand rows.
    by_day = Window.partitionBy("symbol").orderBy("day")
    earlier = by_day.rowsBetween(Window.unboundedPreceding, -1)
    later = by_day.rowsBetween(1, Window.unboundedFollowing)
    return (
        days.select("symbol", "day")
        .distinct()
        .join(quotes, ["symbol", "day"], "full")
        .withColumn("before", F.last(F.element_at("quotes", -1), ignorenulls=True).over(earlier))
        .withColumn("after", F.first(F.element_at("quotes", 1), ignorenulls=True).over(later))
    )


def _nearest(quotes: Column, outside: Column, keep, place: int) -> Column:
    """First (``place`` 1) or last (-1) quote of the day that ``keep`` holds for, else the one outside the day."""
    return F.coalesce(F.try_element_at(F.filter(quotes, keep), F.lit(place)), outside)


def price_reaction(posts: DataFrame, candles: DataFrame, hours: float = REACTION_HOURS) -> DataFrame:
    """Each post's coin price when it was written and ``hours`` later.

    ``posts`` has ``post_id``, ``symbol``, ``created_ts`` and ``sentiment_label``; all its rows stay.
    The first price is that of the coin's latest candle at or before the post, the later one
    that of its earliest candle at or after the end of the reaction time, however far away.
    ``move_pct`` is NULL without both prices or if the first is 0.
    """
    posts = posts.select("post_id", "symbol", "created_ts", "sentiment_label").withColumn(
        "_due", F.timestamp_micros(F.unix_micros("created_ts") + F.lit(round(hours * 3_600_000_000)))
    )
    posts = posts.withColumn("_day", pf.utc_day(F.col("created_ts"))).withColumn("_due_day", pf.utc_day(F.col("_due")))
    asked = posts.select("symbol", F.explode(F.array("_day", "_due_day")).alias("day"))
    days = candle_days(candles, asked)
    now = days.select("symbol", F.col("day").alias("_day"), F.col("quotes").alias("_quotes"), F.col("before").alias("_before"))
    due = days.select("symbol", F.col("day").alias("_due_day"), F.col("quotes").alias("_due_quotes"), F.col("after").alias("_after"))
    found = posts.join(now, ["symbol", "_day"], "left").join(due, ["symbol", "_due_day"], "left")
    found = found.withColumn("_now", _nearest(F.col("_quotes"), F.col("_before"), lambda q: q["ts"] <= F.col("created_ts"), -1)).withColumn(
        "_later", _nearest(F.col("_due_quotes"), F.col("_after"), lambda q: q["ts"] >= F.col("_due"), 1)
    )
    price, later = F.col("_now.price"), F.col("_later.price")
    return found.select(
        "post_id",
        "symbol",
        "created_ts",
        "sentiment_label",
        F.col("_now.ts").alias("price_ts"),
        price.alias("price"),
        F.col("_later.ts").alias("later_ts"),
        later.alias("later_price"),
        F.when(price != 0, (later - price) / price * 100).alias("move_pct"),
    )
