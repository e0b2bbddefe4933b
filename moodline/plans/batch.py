"""Batch jobs over the input tables, one function per published query.

Each job takes ``(spark, tables_dir)``: it reads the input tables it needs from
``tables_dir`` (``<name>.parquet``), runs the whole refinement and rollup as one
Catalyst plan, stores the tables its job publishes under the session's
workspace and returns the result. Days are UTC days.
"""

from __future__ import annotations

import datetime as dt
import logging
import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from moodline import config
from moodline.operators import analytics, dimensions, forecast, gold, horizons, ingest, quality, reaction, refine
from moodline.operators.refine import Classifier
from moodline.session import run_folder, use_utc, workspace
from moodline.sources.storage import materialize
from moodline.sources.tables import read_table

log = logging.getLogger(__name__)

POST_COLUMNS = ("post_id", "text", "created_utc", "subreddit", "keyword", "landing_file")
CANDLE_COLUMNS = ("symbol", "timestamp", "open", "high", "low", "close", "landing_file")
FORUM_COLUMNS = ("post_id", "subreddit", "title", "created_utc", "fetched_at")


# ------------------------------------------------------------------ building blocks


def landed_posts(spark: SparkSession, tables_dir: str) -> DataFrame:
    use_utc(spark)
    return read_table(spark, tables_dir, "landed_posts", POST_COLUMNS)


def landed_candles(spark: SparkSession, tables_dir: str) -> DataFrame:
    use_utc(spark)
    return read_table(spark, tables_dir, "landed_candles", CANDLE_COLUMNS)


def forum_posts(spark: SparkSession, tables_dir: str) -> DataFrame:
    use_utc(spark)
    return read_table(spark, tables_dir, "forum_posts", FORUM_COLUMNS)


def silver_posts_frame(spark: SparkSession, tables_dir: str, classifier: Classifier | None = None) -> DataFrame:
    return refine.silver_posts(refine.bronze_posts(landed_posts(spark, tables_dir)), classifier)


def silver_prices_frame(spark: SparkSession, tables_dir: str) -> DataFrame:
    return refine.silver_prices(refine.bronze_prices(landed_candles(spark, tables_dir)))


def daily_sentiment_frame(spark: SparkSession, tables_dir: str, classifier: Classifier | None = None) -> DataFrame:
    return gold.daily_sentiment(silver_posts_frame(spark, tables_dir, classifier))


def daily_prices_frame(spark: SparkSession, tables_dir: str, close: str = "last") -> DataFrame:
    silver = silver_prices_frame(spark, tables_dir)
    if close == "last":
        return gold.daily_prices(silver)
    if close == "first_candle":
        return gold.daily_prices_first_candle(silver)
    raise ValueError(f"close must be 'last' or 'first_candle', not {close!r}")


def fact_frame(
    spark: SparkSession,
    tables_dir: str,
    close: str = "last",
    cutoff: str = config.FACT_CUTOFF,
    classifier: Classifier | None = None,
) -> DataFrame:
    return gold.sentiment_price_fact(
        daily_sentiment_frame(spark, tables_dir, classifier), daily_prices_frame(spark, tables_dir, close), cutoff
    )


def publish(spark: SparkSession, name: str, df: DataFrame, partition_by: tuple[str, ...] = ()) -> DataFrame:
    """Store ``df`` as the newest version of the table ``name`` and return it.

    All versions lie in one place, where ``stored_table`` finds the newest; earlier ones
    stay until whoever owns the workspace removes them.
    """
    version = f"{dt.datetime.now(dt.timezone.utc):%Y%m%dT%H%M%S%f}-{uuid.uuid4().hex[:8]}"
    return materialize(df, f"{workspace(spark)}/tables/{name}/version={version}", partition_by=partition_by)


def stored_table(spark: SparkSession, name: str) -> DataFrame:
    """The newest stored version of a published table that holds rows."""
    versions = spark.read.parquet(f"{workspace(spark)}/tables/{name}")
    newest = versions.agg(F.max("version")).first()[0]
    return versions.filter(F.col("version") == F.lit(newest)).drop("version")


# ------------------------------------------------------------------ refinement tables


def bronze_posts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """One row per post_id from its earliest landing file; warn-rule counts are logged."""
    bronze, obs = quality.expect_warn(refine.bronze_posts(landed_posts(spark, tables_dir)), config.BRONZE_POSTS_RULES, "bronze_posts")
    out = publish(spark, "bronze_posts", bronze)
    quality.log_observation(obs, "bronze_posts")
    return out


def bronze_prices(spark: SparkSession, tables_dir: str) -> DataFrame:
    """One row per (symbol, timestamp) from its earliest landing file; warn counts logged."""
    bronze, obs = quality.expect_warn(refine.bronze_prices(landed_candles(spark, tables_dir)), config.BRONZE_PRICES_RULES, "bronze_prices")
    out = publish(spark, "bronze_prices", bronze)
    quality.log_observation(obs, "bronze_prices")
    return out


def silver_posts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Scored, ticker-tagged and labelled posts behind the fail rules."""
    return publish(spark, "silver_posts", silver_posts_frame(spark, tables_dir))


def silver_prices(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Deduplicated candles behind the fail rules."""
    return publish(spark, "silver_prices", silver_prices_frame(spark, tables_dir))


def quality_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Violations of all 18 refinement rules over the whole input, per table and rule."""
    posts = landed_posts(spark, tables_dir)
    candles = landed_candles(spark, tables_dir)
    bronze_p = refine.bronze_posts(posts)
    bronze_c = refine.bronze_prices(candles)
    parts = [
        quality.rule_report(posts, "raw_posts", config.RAW_POSTS_RULES),
        quality.rule_report(bronze_p, "bronze_posts", config.BRONZE_POSTS_RULES),
        quality.rule_report(refine.enrich_posts(bronze_p), "silver_posts", config.SILVER_POSTS_RULES),
        quality.rule_report(candles, "raw_prices", config.RAW_PRICES_RULES),
        quality.rule_report(bronze_c, "bronze_prices", config.BRONZE_PRICES_RULES),
        quality.rule_report(bronze_c, "silver_prices", config.SILVER_PRICES_RULES),
    ]
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def silver_quality_trend(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Share of newly landed posts and candles that break each warn rule, per landing day."""
    keep = ("landing_file",)
    posts = refine.shape_posts(refine.raw_posts(landed_posts(spark, tables_dir), keep), keep)
    candles = refine.shape_prices(refine.raw_prices(landed_candles(spark, tables_dir), keep), keep)
    return analytics.quality_trend(posts, ["post_id"], "bronze_posts", config.BRONZE_POSTS_RULES).unionByName(
        analytics.quality_trend(candles, ["symbol", "timestamp"], "bronze_prices", config.BRONZE_PRICES_RULES)
    )


# ------------------------------------------------------------------ gold


def daily_sentiment(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Label counts per ticker and UTC day; overwrites the stored daily_sentiment."""
    return publish(spark, "daily_sentiment", daily_sentiment_frame(spark, tables_dir))


def daily_prices(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Daily first open, last close and % change; overwrites the stored daily_prices."""
    return publish(spark, "daily_prices", daily_prices_frame(spark, tables_dir, "last"))


def daily_prices_first_candle(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Daily open and close both from the day's earliest candle."""
    return daily_prices_frame(spark, tables_dir, "first_candle")


def running_open_close(spark: SparkSession, tables_dir: str) -> DataFrame:
    return gold.running_open_close(silver_prices_frame(spark, tables_dir))


def sentiment_price_fact(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The alignment fact after the default cutoff; overwrites the stored fact."""
    return publish(spark, "sentiment_price_fact", fact_frame(spark, tables_dir), partition_by=())


def alignment_kpi(spark: SparkSession, tables_dir: str) -> DataFrame:
    return gold.alignment_rate(fact_frame(spark, tables_dir), ["symbol"])


def fact_star_view(spark: SparkSession, tables_dir: str) -> DataFrame:
    fact = fact_frame(spark, tables_dir)
    return dimensions.star_join(
        fact, dimensions.dim_symbol(spark), dimensions.dim_date(spark), dimensions.dim_sentiment_direction(spark)
    )


# ------------------------------------------------------------------ fact reports


def alignment_by_month(spark: SparkSession, tables_dir: str) -> DataFrame:
    return analytics.alignment_by_month(fact_frame(spark, tables_dir))


def alignment_by_weekend(spark: SparkSession, tables_dir: str) -> DataFrame:
    return analytics.alignment_by_weekend(fact_frame(spark, tables_dir))


def alignment_by_category(spark: SparkSession, tables_dir: str) -> DataFrame:
    return analytics.alignment_by_category(fact_frame(spark, tables_dir), dimensions.dim_symbol(spark))


def daily_alignment_stats(spark: SparkSession, tables_dir: str) -> DataFrame:
    return analytics.daily_alignment_stats(fact_frame(spark, tables_dir))


def divergence_days(spark: SparkSession, tables_dir: str) -> DataFrame:
    return analytics.divergence_days(fact_frame(spark, tables_dir))


def next_day_alignment(spark: SparkSession, tables_dir: str) -> DataFrame:
    return analytics.next_day_alignment(fact_frame(spark, tables_dir))


def sentiment_price_correlation(spark: SparkSession, tables_dir: str) -> DataFrame:
    return analytics.sentiment_price_correlation(fact_frame(spark, tables_dir))


def alignment_significance(spark: SparkSession, tables_dir: str) -> DataFrame:
    return analytics.alignment_significance(fact_frame(spark, tables_dir))


def sentiment_backtest(spark: SparkSession, tables_dir: str) -> DataFrame:
    return analytics.sentiment_backtest(fact_frame(spark, tables_dir))


def alignment_streaks(spark: SparkSession, tables_dir: str) -> DataFrame:
    return analytics.alignment_streaks(fact_frame(spark, tables_dir))


# ------------------------------------------------------------------ daily rollup reports


def rolling_sentiment_7d(spark: SparkSession, tables_dir: str) -> DataFrame:
    return analytics.rolling_sentiment(daily_sentiment_frame(spark, tables_dir), 7)


def mention_spikes(spark: SparkSession, tables_dir: str) -> DataFrame:
    return analytics.mention_spikes(daily_sentiment_frame(spark, tables_dir))


def top_mention_days(spark: SparkSession, tables_dir: str) -> DataFrame:
    return analytics.top_mention_days(daily_sentiment_frame(spark, tables_dir))


def symbol_daily_share(spark: SparkSession, tables_dir: str) -> DataFrame:
    return analytics.symbol_daily_share(daily_sentiment_frame(spark, tables_dir))


def coverage_gaps(spark: SparkSession, tables_dir: str) -> DataFrame:
    return analytics.coverage_gaps(daily_sentiment_frame(spark, tables_dir), daily_prices_frame(spark, tables_dir))


def rolling_volatility_7d(spark: SparkSession, tables_dir: str) -> DataFrame:
    return analytics.rolling_volatility(daily_prices_frame(spark, tables_dir), 7)


def approx_change_quantiles(spark: SparkSession, tables_dir: str) -> DataFrame:
    return analytics.change_quantiles(daily_prices_frame(spark, tables_dir))


# ------------------------------------------------------------------ candle reports


def daily_ohlc(spark: SparkSession, tables_dir: str) -> DataFrame:
    return analytics.daily_ohlc(silver_prices_frame(spark, tables_dir))


def weekly_prices(spark: SparkSession, tables_dir: str) -> DataFrame:
    return analytics.weekly_prices(silver_prices_frame(spark, tables_dir))


def candle_coverage(spark: SparkSession, tables_dir: str) -> DataFrame:
    return analytics.candle_coverage(silver_prices_frame(spark, tables_dir))


def candle_sanity(spark: SparkSession, tables_dir: str) -> DataFrame:
    return analytics.candle_sanity(silver_prices_frame(spark, tables_dir))


def candle_revisions(spark: SparkSession, tables_dir: str) -> DataFrame:
    return analytics.candle_revisions(landed_candles(spark, tables_dir))


# ------------------------------------------------------------------ post reports


def sentiment_by_community(spark: SparkSession, tables_dir: str) -> DataFrame:
    return analytics.sentiment_by_community(silver_posts_frame(spark, tables_dir))


def keyword_symbol_coverage(spark: SparkSession, tables_dir: str) -> DataFrame:
    return analytics.keyword_symbol_coverage(silver_posts_frame(spark, tables_dir))


def annotator_agreement(spark: SparkSession, tables_dir: str) -> DataFrame:
    use_utc(spark)
    return analytics.majority_labels(read_table(spark, tables_dir, "post_labels", ["post_id", "label"]))


def lexicon_vs_annotations(spark: SparkSession, tables_dir: str) -> DataFrame:
    labels = read_table(spark, tables_dir, "post_labels", ["post_id", "label"])
    return analytics.lexicon_vs_annotations(silver_posts_frame(spark, tables_dir), labels)


def late_posts_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    return analytics.late_posts_report(landed_posts(spark, tables_dir))


def replay_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    use_utc(spark)
    posts = read_table(spark, tables_dir, "landed_posts")
    candles = read_table(spark, tables_dir, "landed_candles")
    return analytics.replay_report(posts, "posts", ["post_id"]).unionByName(
        analytics.replay_report(candles, "candles", ["symbol", "timestamp"])
    )


# ------------------------------------------------------------------ forum reports


def keyword_daily_mentions(spark: SparkSession, tables_dir: str) -> DataFrame:
    return analytics.keyword_daily_mentions(forum_posts(spark, tables_dir))


def lexicon_term_hits(spark: SparkSession, tables_dir: str) -> DataFrame:
    return analytics.lexicon_term_hits(forum_posts(spark, tables_dir))


def keyword_cooccurrence(spark: SparkSession, tables_dir: str) -> DataFrame:
    return analytics.keyword_cooccurrence(forum_posts(spark, tables_dir))


def community_daily_activity(spark: SparkSession, tables_dir: str) -> DataFrame:
    return analytics.community_daily_activity(forum_posts(spark, tables_dir))


def fetch_run_stats(spark: SparkSession, tables_dir: str) -> DataFrame:
    return analytics.fetch_run_stats(forum_posts(spark, tables_dir))


def approx_distinct_posts(spark: SparkSession, tables_dir: str) -> DataFrame:
    return analytics.approx_distinct_posts(forum_posts(spark, tables_dir))


def approx_top_title_words(spark: SparkSession, tables_dir: str) -> DataFrame:
    return analytics.top_title_words(forum_posts(spark, tables_dir))


def newest_posts_per_community(spark: SparkSession, tables_dir: str) -> DataFrame:
    return ingest.newest_posts_per_community(forum_posts(spark, tables_dir))


# ------------------------------------------------------------------ price replies


def decode_price_payloads(spark: SparkSession, tables_dir: str) -> DataFrame:
    use_utc(spark)
    responses = read_table(spark, tables_dir, "price_responses", ["request_id", "coin_id", "payload"])
    return ingest.decode_payloads(responses)


def reply_status_by_coin(spark: SparkSession, tables_dir: str) -> DataFrame:
    use_utc(spark)
    responses = read_table(spark, tables_dir, "price_responses", ["coin_id", "status_code", "payload"])
    coins = read_table(spark, tables_dir, "coins", ["coin_id"])
    return analytics.reply_status_by_coin(responses, coins)


# ------------------------------------------------------------------ learned labels


def _trained_model(spark: SparkSession, tables_dir: str, report: bool = False):
    from moodline.operators import classifier

    labels = read_table(spark, tables_dir, "post_labels", ["post_id", "label"])
    training = classifier.training_set(silver_posts_frame(spark, tables_dir), labels).cache()
    if report:
        log.warning("held-out agreement with majority labels: %s", classifier.held_out_agreement(training))
    model = classifier.train(training)
    training.unpersist()
    return model


def train_sentiment_classifier(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Train the title classifier on majority human labels, store it, and label every
    silver post with text; the held-out agreement is logged."""
    from moodline.operators import classifier

    model = _trained_model(spark, tables_dir, report=True)
    model_path = f"{run_folder(spark, 'models')}/sentiment"
    model.write().overwrite().save(model_path)
    publish(spark, "sentiment_models", spark.createDataFrame([(model_path,)], "path string"))
    silver = silver_posts_frame(spark, tables_dir).filter(F.col("text").isNotNull())
    return classifier.predict(model, silver).select("post_id", "sentiment_label")


def label_posts_with_model(spark: SparkSession, tables_dir: str, model_path: str | None = None) -> DataFrame:
    """Silver posts labelled by a stored model (``model_path``) in place of the lexicon
    classifier; without a path, a model is trained from the annotations first. The path
    of the last stored one is in ``stored_table(spark, "sentiment_models")``."""
    from pyspark.ml import PipelineModel

    from moodline.operators import classifier

    model = PipelineModel.load(model_path) if model_path else _trained_model(spark, tables_dir)
    return silver_posts_frame(spark, tables_dir, classifier.as_classifier(model))


def learned_sentiment_fact(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The alignment fact rebuilt from trained-classifier labels."""
    from moodline.operators import classifier

    model = _trained_model(spark, tables_dir)
    return fact_frame(spark, tables_dir, classifier=classifier.as_classifier(model))


def alignment_kpi_learned(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per ticker, how often mood and price agree by trained labels next to lexicon labels."""
    learned = learned_sentiment_fact(spark, tables_dir)
    return gold.compare_alignment(fact_frame(spark, tables_dir), learned)


def post_price_reaction(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each post about a tracked coin with the coin's price when it was written and a day later."""
    posts = silver_posts_frame(spark, tables_dir).filter(F.col("symbol") != config.UNKNOWN_SYMBOL)
    return reaction.price_reaction(posts, silver_prices_frame(spark, tables_dir))


def dedup_horizon_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """What deduplication within 1 to 90 days would miss and lose, per feed."""
    posts = horizons.horizon_report(landed_posts(spark, tables_dir), "posts", ["post_id"], "created_utc")
    return posts.unionByName(horizons.horizon_report(landed_candles(spark, tables_dir), "candles", ["symbol", "timestamp"], "timestamp"))


def next_day_direction_forecast(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Forecast and actual price direction of every ticker and day from July 2025 on."""
    return forecast.forecast_directions(publish(spark, "sentiment_price_fact", fact_frame(spark, tables_dir)))


def next_day_direction_forecast_quality(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per ticker, how often those forecasts are right, against always naming the commoner direction."""
    return forecast.forecast_quality(publish(spark, "sentiment_price_fact", fact_frame(spark, tables_dir)))


# ------------------------------------------------------------------ collectors


def collect_posts(spark: SparkSession, tables_dir: str, landing_root: str | None = None, run_ts=None) -> DataFrame:
    """Collect the newest listed-community posts that name a coin and land them as
    ``reddit_sentiment_<run time>.json`` (an empty batch is landed too)."""
    from moodline import schemas
    from moodline.sources.landing import land_json

    run_ts = run_ts or dt.datetime.now(dt.timezone.utc)
    root = landing_root or f"{run_folder(spark, 'landing')}/posts"
    batch = ingest.collect_posts(forum_posts(spark, tables_dir))
    path = land_json(batch, root, config.POSTS_LANDING_PREFIX, run_ts)
    return spark.read.schema(schemas.LANDED_POST).json(path)


def collect_prices(
    spark: SparkSession,
    tables_dir: str,
    as_of: str | None = None,
    days: str = config.DEFAULT_LOOKBACK,
    landing_root: str | None = None,
    run_ts=None,
) -> DataFrame:
    """Collect tracked-coin candles of the trailing ``days`` before ``as_of`` (default:
    the latest request time) and land them as ``coingecko_ohlc_<run time>.json``;
    an empty batch lands nothing."""
    from moodline import schemas
    from moodline.sources.landing import land_json

    ingest.validate_lookback(days)
    use_utc(spark)
    responses = read_table(spark, tables_dir, "price_responses", ["coin_id", "requested_at", "payload"])
    coins = read_table(spark, tables_dir, "coins", ["coin_id", "symbol"])
    if as_of is None:
        latest = responses.agg(F.date_format(F.max("requested_at"), "yyyy-MM-dd HH:mm:ss.SSSSSS")).first()[0]
        as_of = latest
    run_ts = run_ts or dt.datetime.now(dt.timezone.utc)
    root = landing_root or f"{run_folder(spark, 'landing')}/prices"
    batch = ingest.collect_prices(responses, coins, as_of, days)
    path = land_json(batch, root, config.PRICES_LANDING_PREFIX, run_ts, skip_empty=True)
    if path is None:
        return spark.createDataFrame([], schemas.LANDED_CANDLE)
    return spark.read.schema(schemas.LANDED_CANDLE).json(path)
