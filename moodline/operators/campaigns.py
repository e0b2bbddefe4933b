"""The same message posted to several communities in quick succession."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from moodline.operators.ingest import distinct_posts

GAP_HOURS = 24.0
MIN_COMMUNITIES = 3


def title_message(title: str) -> Column:
    """Letters and digits of a title in lower case; whatever stands between them counts as one space."""
    return F.trim(F.regexp_replace(F.lower(F.col(title)), r"[^\p{L}\p{Nd}]+", " "))


def title_campaigns(forum_posts: DataFrame, gap_hours: float = GAP_HOURS, min_communities: int = MIN_COMMUNITIES) -> DataFrame:
    """Series of posts with one message, each at most ``gap_hours`` after the one before, in ``min_communities`` or more.

    Posts of one message that fall into the same stretch of ``gap_hours`` always belong together, so
    they are counted first. What is then put in time order is one row per message and
    stretch, however many posts a message has.
    """
    gap = gap_hours * 3600
    posts = distinct_posts(forum_posts, ["post_id", "subreddit", "title", "created_utc"]).withColumn("message", title_message("title"))
    stretch = F.floor(F.col("created_utc") / gap).alias("_stretch")
    counted = posts.filter("message <> ''").groupBy("message", stretch, "subreddit").agg(
        F.min("created_utc").alias("_first"), F.max("created_utc").alias("_last"), F.count("*").alias("_posts")
    )
    stretches = counted.groupBy("message", "_stretch").agg(
        F.min("_first").alias("_first"), F.max("_last").alias("_last"), F.sum("_posts").alias("_posts"), F.collect_set("subreddit").alias("_where")
    )
    in_order = Window.partitionBy("message").orderBy("_stretch")
    opens = F.coalesce(F.col("_first") - F.lag("_last").over(in_order) > gap, F.lit(True))
    series = stretches.withColumn("_opens", opens.cast("int")).withColumn("_series", F.sum("_opens").over(in_order))
    found = series.groupBy("message", "_series").agg(
        F.timestamp_seconds(F.min("_first")).alias("started_at"),
        F.timestamp_seconds(F.max("_last")).alias("ended_at"),
        F.sum("_posts").alias("posts"),
        F.size(F.array_distinct(F.flatten(F.collect_list("_where")))).cast("bigint").alias("communities"),
    )
    return found.filter(F.col("communities") >= min_communities).drop("_series")
