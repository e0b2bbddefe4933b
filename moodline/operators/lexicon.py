"""Which words and phrases human labels tie to positive or negative posts."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from moodline import config
from moodline.operators.analytics import majority_labels

LONGEST_PHRASE = 3


def phrases(text: str, longest: int = LONGEST_PHRASE) -> Column:
    """Distinct runs of one to ``longest`` successive words of a text in lower case."""
    words = F.regexp_extract_all(F.lower(F.col(text)), F.lit(r"[\p{L}\p{Nd}]+"), F.lit(0))

    def runs(n: int) -> Column:
        starts = F.when(F.size(words) >= n, F.sequence(F.lit(1), F.size(words) - n + 1)).otherwise(F.array().cast("array<int>"))
        return F.transform(starts, lambda i: F.array_join(F.slice(words, i, n), " "))

    return F.array_distinct(F.concat(*map(runs, range(1, longest + 1))))


def lexicon_from_annotations(
    silver_posts: DataFrame,
    post_labels: DataFrame,
    bullish: Sequence[str] = config.BULLISH_TERMS,
    bearish: Sequence[str] = config.BEARISH_TERMS,
) -> DataFrame:
    """Per word or phrase: positive and negative posts with it, the log ratio of its shares, and the lexicon's side, if listed."""
    majority = majority_labels(post_labels).filter(F.col("majority").isin("positive", "negative")).select("post_id", "majority")
    posts = silver_posts.filter(F.col("text").isNotNull()).select("post_id", "text").join(majority, "post_id")
    good = F.col("majority") == "positive"
    totals = posts.agg(F.count_if(good).alias("positive"), F.count_if(~good).alias("negative")).first()
    terms = posts.select("majority", F.explode(phrases("text")).alias("term")).groupBy("term")
    counts = terms.agg(F.count_if(good).alias("positive"), F.count_if(~good).alias("negative"))
    share = {side: F.log((F.col(side) + 1) / F.lit(totals[side] + 2)) for side in ("positive", "negative")}
    listed = F.when(F.col("term").isin([t.lower() for t in bullish]), "bullish").when(F.col("term").isin([t.lower() for t in bearish]), "bearish")
    return counts.select("term", "positive", "negative", (share["positive"] - share["negative"]).alias("weight"), listed.alias("listed"))
