"""Refinement of landed posts and candles into raw, bronze and silver tables.

Each function is a DataFrame -> DataFrame transform. The shaping and enrichment
steps work on batch and streaming frames alike; :func:`earliest_landing` is the
batch form of the bronze deduplication (the stream form keeps dedup state, see
``moodline.streaming.refine``).
"""

from __future__ import annotations

from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from moodline import config
from moodline.functions import prices as pf
from moodline.functions import text as tf
from moodline.operators import quality

Classifier = Callable[[DataFrame], DataFrame]

RAW_POST_COLUMNS = ("post_id", "text", "created_utc", "subreddit", "keyword")
RAW_PRICE_COLUMNS = ("symbol", "timestamp", "open", "high", "low", "close")


def tag_source(df: DataFrame, name: str) -> DataFrame:
    """Add the constant ``record_source`` column."""
    return df.withColumn("record_source", F.lit(name))


def raw_posts(landed: DataFrame, keep: Sequence[str] = ()) -> DataFrame:
    """Landed post records minus the two drop rules, tagged with their source.

    Landing columns beyond the fixed ones (e.g. ``link_flair``) are carried when
    present; ``keep`` names extra columns to carry (such as ``landing_file``).
    """
    extra = [c for c in landed.columns if c not in RAW_POST_COLUMNS and c != "landing_file"]
    cols = list(RAW_POST_COLUMNS) + extra + [c for c in keep if c not in extra]
    out = quality.expect_drop(landed.select(*cols), config.RAW_POSTS_RULES)
    return tag_source(out, config.POSTS_SOURCE)


def raw_prices(landed: DataFrame, keep: Sequence[str] = ()) -> DataFrame:
    """Landed candle records minus the two drop rules, tagged with their source."""
    extra = [c for c in landed.columns if c not in RAW_PRICE_COLUMNS and c != "landing_file"]
    cols = list(RAW_PRICE_COLUMNS) + extra + [c for c in keep if c not in extra]
    out = quality.expect_drop(landed.select(*cols), config.RAW_PRICES_RULES)
    return tag_source(out, config.PRICES_SOURCE)


def shape_posts(raw: DataFrame, keep: Sequence[str] = ()) -> DataFrame:
    """Bronze post columns: ``created_utc`` renamed ``created_ts`` plus its UTC day."""
    return raw.select(
        "post_id",
        "text",
        F.col("created_utc").alias("created_ts"),
        "subreddit",
        "keyword",
        "record_source",
        pf.utc_day(F.col("created_utc")).alias("event_date_reddit"),
        *keep,
    )


def shape_prices(raw: DataFrame, keep: Sequence[str] = ()) -> DataFrame:
    """Bronze candle columns; added landing columns such as ``volume`` are not carried."""
    return raw.select("symbol", "open", "high", "low", "close", "timestamp", "record_source", *keep)


def earliest_landing(df: DataFrame, keys: Sequence[str], order_col: str = "landing_file") -> DataFrame:
    """One row per key: the record from the smallest ``order_col`` holding the key.

    Among several records of that landing, the smallest by the remaining columns
    in order (NULL first) is kept, so the result is deterministic. A two-phase
    aggregate (partial aggregation before the shuffle): a key that holds a large
    share of the rows is collapsed map-side instead of landing in one task. The
    ``order_col`` column is dropped from the result.
    """
    others = [c for c in df.columns if c not in keys and c != order_col]
    best = F.min(F.struct(F.col(order_col), *[F.col(c) for c in others])).alias("_best")
    return df.groupBy(*keys).agg(best).select(*[F.col(c) if c in keys else F.col(f"_best.{c}") for c in df.columns if c != order_col])


def bronze_posts(landed: DataFrame) -> DataFrame:
    """One row per post_id from its earliest landing file (batch form)."""
    raw = raw_posts(landed, keep=("landing_file",))
    shaped = shape_posts(raw, keep=("landing_file",))
    return earliest_landing(shaped, ["post_id"])


def bronze_prices(landed: DataFrame) -> DataFrame:
    """One row per (symbol, timestamp) from its earliest landing file (batch form)."""
    raw = raw_prices(landed, keep=("landing_file",))
    shaped = shape_prices(raw, keep=("landing_file",))
    return earliest_landing(shaped, ["symbol", "timestamp"])


def lexicon_classifier(df: DataFrame) -> DataFrame:
    """Default classifier: label from the lexicon score (NULL text -> NULL label)."""
    return df.withColumn("sentiment_label", tf.score_label(F.col("sentiment_score"), F.col("text")))


def enrich_posts(
    bronze: DataFrame,
    classifier: Classifier | None = None,
    bullish: Sequence[str] = config.BULLISH_TERMS,
    bearish: Sequence[str] = config.BEARISH_TERMS,
) -> DataFrame:
    """Add sentiment_score, symbol and sentiment_label to bronze posts.

    ``classifier`` maps a frame with the bronze columns plus score and symbol to
    the same frame with a ``sentiment_label`` column; the default derives it from
    the lexicon score.
    """
    scored = bronze.withColumn("sentiment_score", tf.lexicon_score(F.col("text"), bullish, bearish)).withColumn(
        "symbol", tf.keyword_symbol(F.col("keyword"))
    )
    labelled = (classifier or lexicon_classifier)(scored)
    cols = [c for c in bronze.columns] + ["sentiment_score", "symbol", "sentiment_label"]
    return labelled.select(*cols)


def silver_posts(bronze: DataFrame, classifier: Classifier | None = None) -> DataFrame:
    """Enriched bronze posts behind the two fail rules."""
    return quality.expect_fail(enrich_posts(bronze, classifier), config.SILVER_POSTS_RULES)


def silver_prices(bronze: DataFrame) -> DataFrame:
    """Bronze candles behind the two fail rules (a second dedup would change nothing)."""
    return quality.expect_fail(bronze, config.SILVER_PRICES_RULES)
