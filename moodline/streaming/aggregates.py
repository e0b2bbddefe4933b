"""Continuously maintained results over the silver streams.

Each function takes a streaming DataFrame of silver rows (read with
:func:`silver_stream`) and returns a writer-ready result; :func:`keep_current`
runs a stateful aggregate so the stored table always holds the whole current
result, and :func:`append_rows` appends a stateless stream exactly once.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from moodline.functions import prices as pf
from moodline.operators import gold
from moodline.sources.storage import append_table, read_stored


def silver_stream(spark: SparkSession, path: str, schema: StructType) -> DataFrame:
    """The appends of a stored silver table as a stream."""
    return spark.readStream.schema(schema).option("recursiveFileLookup", "true").parquet(path)


def _await(query) -> None:
    query.awaitTermination()
    if query.exception() is not None:
        raise RuntimeError(str(query.exception()))


def keep_current(result: DataFrame, path: str, checkpoint: str) -> DataFrame:
    """Run a streaming aggregate over what is available; after every micro-batch the
    table at ``path`` is replaced by the full current result (complete mode).

    The aggregate state lives in the checkpoint, so a restart continues the
    counts without reading old input again or counting it twice.
    """

    def replace(batch: DataFrame, batch_id: int) -> None:
        batch.write.mode("overwrite").parquet(path)

    query = (
        result.writeStream.outputMode("complete")
        .foreachBatch(replace)
        .option("checkpointLocation", checkpoint)
        .trigger(availableNow=True)
        .start()
    )
    _await(query)
    return result.sparkSession.read.parquet(path)


def append_rows(stream: DataFrame, path: str, checkpoint: str, schema: StructType) -> DataFrame:
    """Append a stateless stream to a table exactly once and return the table."""
    _await(append_table(stream, path, checkpoint).start())
    return read_stored(stream.sparkSession, path, schema)


def daily_sentiment(silver_posts: DataFrame) -> DataFrame:
    """Label counts per ticker and day, kept current as posts arrive; a late post
    updates its own day."""
    return gold.daily_sentiment(silver_posts)


def _label_counts(label: str = "sentiment_label") -> list:
    return [
        gold.label_count(label, "positive").alias("positive"),
        gold.label_count(label, "negative").alias("negative"),
        gold.label_count(label, "neutral").alias("neutral"),
        F.count(F.lit(1)).alias("total"),
    ]


def mention_windows(silver_posts: DataFrame, length: str = "1 hour") -> DataFrame:
    """Label counts per ticker in tumbling event-time windows of ``length`` (no row
    is dropped as late, so no watermark)."""
    out = silver_posts.groupBy("symbol", F.window("created_ts", length).alias("w")).agg(*_label_counts())
    return out.select(
        "symbol",
        F.col("w.start").alias("window_start"),
        F.col("w.end").alias("window_end"),
        "positive",
        "negative",
        "neutral",
        "total",
    )


def sliding_mentions(silver_posts: DataFrame, length: str = "6 hours", slide: str = "1 hour") -> DataFrame:
    """Posts per ticker in windows of ``length`` starting every ``slide``."""
    out = silver_posts.groupBy("symbol", F.window("created_ts", length, slide).alias("w")).agg(
        F.count(F.lit(1)).alias("posts")
    )
    return out.select("symbol", F.col("w.start").alias("window_start"), "posts")


def latest_prices(silver_prices: DataFrame) -> DataFrame:
    """The candle with the greatest timestamp per ticker; older back-fills never replace it."""
    best = F.max_by(F.struct("timestamp", "close"), F.col("timestamp")).alias("c")
    return silver_prices.groupBy("symbol").agg(best).select("symbol", "c.timestamp", "c.close")


def price_move_alerts(silver_prices: DataFrame, threshold_pct: float = 5.0) -> DataFrame:
    """Candles whose close moved more than ``threshold_pct`` percent from the open.

    Silver holds each candle once (its earliest landing), so each alerts once.
    """
    o, c = F.col("open"), F.col("close")
    move = pf.pct_change(o, c, digits=None)
    size = F.try_divide(F.abs(c - o), o) * F.lit(100.0)
    return (
        silver_prices.filter(o.isNotNull() & c.isNotNull() & (o != 0))
        .filter(size > F.lit(threshold_pct))
        .select("symbol", "timestamp", "open", "close", move.alias("move_pct"))
    )


def watermarked_posts(landed_posts: DataFrame, horizon: str = "30 days") -> DataFrame:
    """Posts deduplicated by post_id within a bounded event-time horizon.

    State for a post expires once the watermark (latest creation time seen minus
    ``horizon``) passes it, and posts older than the watermark are dropped, so the
    state stays bounded. The horizon must exceed how late a repeat can land.
    """
    return landed_posts.withWatermark("created_utc", horizon).dropDuplicatesWithinWatermark(["post_id"])


def watermarked_candles(landed_candles: DataFrame, horizon: str = "100 days") -> DataFrame:
    """Candles deduplicated by (symbol, timestamp) within a bounded horizon (see above)."""
    return landed_candles.withWatermark("timestamp", horizon).dropDuplicatesWithinWatermark(["symbol", "timestamp"])
