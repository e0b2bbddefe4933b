"""Keep the stored fact current from new rows alone.

Each new silver post or candle is seen once, through a checkpoint of its own. A batch is
reduced to counts and first and last prices for each ticker and day. These partial results can be
merged, so the fact of a touched day follows from the stored partial results of that day and
neither feed's history is read again. The fact is stored by day and only touched days are
rewritten. A repeated run finds no new rows and changes nothing.
"""

from __future__ import annotations

import logging

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import DateType, DoubleType, IntegerType, LongType, StringType, StructField, StructType, TimestampType

from moodline import schemas
from moodline.functions import prices as pf
from moodline.operators import gold
from moodline.plans.refresh import Pipeline
from moodline.streaming.aggregates import silver_stream
from moodline.streaming.generations import Generations
from moodline.streaming.refine import _has_files

log = logging.getLogger(__name__)

KEYS = ["symbol", "event_date"]
COUNTS = ["positive_mentions", "negative_mentions", "neutral_mentions", "total_mentions", "candles"]
PARTIALS = StructType(
    [StructField("symbol", StringType()), StructField("event_date", DateType())]
    + [StructField(c, LongType()) for c in COUNTS]
    + [StructField(f"{side}_{part}", kind) for side in ("open", "close") for part, kind in (("price", DoubleType()), ("at", TimestampType()))]
    + [StructField("month", IntegerType())]
)


def with_month(rows: DataFrame) -> DataFrame:
    """Add the month that partial results are stored by: a file for each day of each batch would be tiny."""
    return rows.withColumn("month", (F.year("event_date") * 100 + F.month("event_date")).cast("int"))


def partial_results(rows: DataFrame) -> DataFrame:
    """Counts and the first open and last close, with their times, per ticker and day.

    ``rows`` are posts (``post`` true, ``sentiment_label``) and candles (``open``, ``close``, ``timestamp``).
    """
    opened = F.when(F.col("open").isNotNull(), F.col("timestamp"))
    closed = F.when(F.col("close").isNotNull(), F.col("timestamp"))
    return rows.groupBy(*KEYS).agg(
        *(gold.label_count("sentiment_label", word).alias(f"{word}_mentions") for word in ("positive", "negative", "neutral")),
        F.count_if("post").alias("total_mentions"),
        F.count_if(~F.col("post")).alias("candles"),
        F.min_by("open", opened).alias("open_price"),
        F.min(opened).alias("open_at"),
        F.max_by("close", closed).alias("close_price"),
        F.max(closed).alias("close_at"),
    )


def merge_partials(partials: DataFrame) -> DataFrame:
    """One row per ticker and day from any number of partial results."""
    return partials.groupBy(*KEYS).agg(
        *(F.sum(c).alias(c) for c in COUNTS),
        F.min_by("open_price", "open_at").alias("open_price"),
        F.min("open_at").alias("open_at"),
        F.max_by("close_price", "close_at").alias("close_price"),
        F.max("close_at").alias("close_at"),
    )


class FactUpsert:
    """Incremental maintenance of the fact table behind a :class:`Pipeline`'s refinement."""

    def __init__(self, pipeline: Pipeline) -> None:
        self.pipeline = pipeline
        self.spark: SparkSession = pipeline.spark
        lay = pipeline.layout
        self.fact_path = lay.table("fact_upserted")
        self.partials = Generations(self.spark, lay.table("fact_partials"), PARTIALS, "month", lambda rows: with_month(merge_partials(rows)))
        self.checkpoint = lay.checkpoint("fact_upsert")

    def _new_rows(self) -> DataFrame:
        lay = self.pipeline.layout
        posts = silver_stream(self.spark, lay.table("silver_posts"), schemas.SILVER_POSTS).select(
            "symbol", F.col("event_date_reddit").alias("event_date"), F.lit(True).alias("post"), "sentiment_label"
        )
        candles = silver_stream(self.spark, lay.table("silver_prices"), schemas.SILVER_PRICES).select(
            "symbol", pf.utc_day(F.col("timestamp")).alias("event_date"), F.lit(False).alias("post"), "open", "close", "timestamp"
        )
        return posts.unionByName(candles, allowMissingColumns=True)

    def _merge(self, batch: DataFrame, batch_id: int) -> None:
        self.partials.compact(batch_id)
        self.partials.put(with_month(partial_results(batch)), batch_id)
        cutoff = F.lit(self.pipeline.cutoff).cast("date")
        days = [r[0] for r in self.partials.batch(batch_id).filter(F.col("event_date") > cutoff).select("event_date").distinct().collect()]  # calendar days
        if not days:
            return
        stored = self.partials.read(batch_id + 1).filter(F.col("month").isin(sorted({d.year * 100 + d.month for d in days})))
        merged = merge_partials(stored.filter(F.col("event_date").isin(days)))
        prices = gold.with_change(merged.filter("candles > 0").select(*KEYS, "open_price", "close_price"))
        fact = gold.sentiment_price_fact(merged.filter("total_mentions > 0").select(*KEYS, *COUNTS[:-1]), prices, self.pipeline.cutoff)
        (
            fact.write.mode("overwrite")
            .option("partitionOverwriteMode", "dynamic")
            .partitionBy("event_date")
            .parquet(self.fact_path)
        )

    def run(self) -> DataFrame:
        """Refine what has landed, merge the new rows, return the stored fact."""
        self.pipeline.refine()
        query = (
            self._new_rows()
            .writeStream.foreachBatch(self._merge)
            .option("checkpointLocation", self.checkpoint)
            .trigger(availableNow=True)
            .start()
        )
        query.awaitTermination()
        if query.exception() is not None:
            raise RuntimeError(str(query.exception()))
        return self.read()

    def read(self) -> DataFrame:
        if not _has_files(self.spark, self.fact_path):
            return self.spark.createDataFrame([], schemas.FACT)
        return self.spark.read.parquet(self.fact_path).select(*schemas.FACT.names)
