"""The whole job from landing zones to the published star schema, as one entry point.

Stages run in order: the incremental post and candle refinements (resuming from
their checkpoints), the gold rollups and fact (overwritten on every refresh)
and the three dimensions (built once). A refresh with no new landing files
returns the same fact; new files change only the days they touch.
"""

from __future__ import annotations

import logging

from pyspark.sql import DataFrame, SparkSession

from moodline import config
from moodline.operators import dimensions, gold
from moodline.operators.refine import Classifier
from moodline.session import use_utc
from moodline.sources.storage import materialize
from moodline.streaming.refine import Layout, Refinery, _has_files, posts_feed, prices_feed

log = logging.getLogger(__name__)


class Pipeline:
    """Landing zones -> raw/bronze/quarantine/silver -> gold -> star schema."""

    def __init__(
        self,
        spark: SparkSession,
        posts_landing: str,
        prices_landing: str,
        root: str,
        classifier: Classifier | None = None,
        cutoff: str = config.FACT_CUTOFF,
    ) -> None:
        self.spark = spark
        self.layout = Layout(root)
        self.posts = Refinery(spark, posts_feed(classifier), posts_landing, self.layout)
        self.prices = Refinery(spark, prices_feed(), prices_landing, self.layout)
        self.cutoff = cutoff
        self.warn_counts: dict[str, dict[str, int]] = {}

    def refine(self) -> None:
        self.warn_counts = {"bronze_posts": self.posts.run(), "bronze_prices": self.prices.run()}

    def publish_gold(self) -> DataFrame:
        lay = self.layout
        sentiment = materialize(gold.daily_sentiment(self.posts.silver()), lay.table("daily_sentiment"))
        prices = materialize(gold.daily_prices(self.prices.silver()), lay.table("daily_prices"))
        return materialize(gold.sentiment_price_fact(sentiment, prices, self.cutoff), lay.table("sentiment_price_fact"))

    def build_dimensions(self) -> None:
        """Create the dimension tables if they do not exist yet."""
        builders = {
            "dim_symbol": dimensions.dim_symbol,
            "dim_date": dimensions.dim_date,
            "dim_sentiment_direction": dimensions.dim_sentiment_direction,
        }
        for name, build in builders.items():
            path = self.layout.table(name)
            if not _has_files(self.spark, path):
                materialize(build(self.spark), path)

    def run(self) -> DataFrame:
        use_utc(self.spark)
        self.refine()
        fact = self.publish_gold()
        self.build_dimensions()
        log.warning("warn-rule violations this refresh: %s", self.warn_counts)
        return fact

    def star(self) -> DataFrame:
        read = self.spark.read.parquet
        lay = self.layout
        return dimensions.star_join(
            read(lay.table("sentiment_price_fact")),
            read(lay.table("dim_symbol")),
            read(lay.table("dim_date")),
            read(lay.table("dim_sentiment_direction")),
        )
