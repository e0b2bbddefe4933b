"""Reports over the fact, the daily rollups, the refined tables and the raw feeds.

Each report is a DataFrame -> DataFrame transform. Windows are only used where
their partitions are bounded by the calendar (one row per ticker and day) or by
the label vocabulary; everything keyed by posts or candles is a two-phase
aggregate.
"""

from __future__ import annotations

import math
from collections.abc import Sequence

import pandas as pd
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import DoubleType

from moodline import config
from moodline.config import Rule
from moodline.functions import prices as pf
from moodline.functions import text as tf
from moodline.operators import gold, quality
from moodline.operators.ingest import distinct_posts

# ---------------------------------------------------------------- fact reports


def alignment_by_month(fact: DataFrame) -> DataFrame:
    out = gold.alignment_rate(
        fact, [F.col("symbol"), F.year("event_date").alias("year"), F.month("event_date").alias("month")]
    )
    return out.select("symbol", "year", "month", "days", "aligned_days", "alignment_pct")


def alignment_by_weekend(fact: DataFrame) -> DataFrame:
    weekend = F.dayofweek("event_date").isin(1, 7).alias("is_weekend")
    return gold.alignment_rate(fact, [F.col("symbol"), weekend])


def alignment_by_category(fact: DataFrame, symbol_dim: DataFrame) -> DataFrame:
    """Alignment per category of the ticker dimension; unknown tickers form the NULL group."""
    cats = F.broadcast(symbol_dim.select("symbol", "category"))
    joined = fact.join(cats, "symbol", "left")
    return (
        joined.groupBy("category")
        .agg(
            F.count_distinct("symbol").alias("symbols"),
            F.count(F.lit(1)).alias("days"),
            F.sum("aligned_flag").cast("bigint").alias("aligned_days"),
        )
        .withColumn("alignment_pct", pf.rounded_pct(F.col("aligned_days"), F.col("days")))
    )


def daily_alignment_stats(fact: DataFrame) -> DataFrame:
    sd, pd_ = F.col("sentiment_direction"), F.col("price_direction")
    return (
        fact.groupBy("event_date")
        .agg(
            F.count(F.lit(1)).alias("symbols"),
            F.sum("aligned_flag").cast("bigint").alias("aligned"),
            F.count_if(sd == config.POSITIVE_DAY).alias("positive_sentiment"),
            F.count_if(sd == config.NEGATIVE_DAY).alias("negative_sentiment"),
            F.count_if(pd_ == config.POSITIVE_DAY).alias("rising"),
            F.count_if(pd_ == config.NEGATIVE_DAY).alias("falling"),
        )
        .withColumn("alignment_pct", pf.rounded_pct(F.col("aligned"), F.col("symbols")))
    )


def divergence_days(fact: DataFrame) -> DataFrame:
    sd, pd_ = F.col("sentiment_direction"), F.col("price_direction")
    opposite = ((sd == config.POSITIVE_DAY) & (pd_ == config.NEGATIVE_DAY)) | (
        (sd == config.NEGATIVE_DAY) & (pd_ == config.POSITIVE_DAY)
    )
    return fact.filter(opposite).select(
        "symbol",
        "event_date",
        "sentiment_direction",
        "price_direction",
        "positive_mentions",
        "negative_mentions",
        "total_mentions",
        "price_change_pct",
    )


def next_day_alignment(fact: DataFrame) -> DataFrame:
    """Does a day's mood agree with the next calendar day's price move?

    ``lead`` over the ticker's days; a pair exists only when the next row is
    exactly one calendar day later. Partitions hold one row per ticker-day.
    """
    w = Window.partitionBy("symbol").orderBy("event_date")
    paired = fact.select(
        "symbol",
        "event_date",
        "sentiment_direction",
        F.lead("event_date").over(w).alias("next_date"),
        F.lead("price_direction").over(w).alias("next_price_direction"),
    ).filter(F.col("next_date") == F.date_add(F.col("event_date"), 1))
    hit = (F.col("sentiment_direction") == F.col("next_price_direction")) & F.col("sentiment_direction").isin(
        config.POSITIVE_DAY, config.NEGATIVE_DAY
    )
    return (
        paired.groupBy("symbol")
        .agg(F.count(F.lit(1)).alias("pairs"), F.count_if(hit).alias("aligned_pairs"))
        .withColumn("alignment_pct", pf.rounded_pct(F.col("aligned_pairs"), F.col("pairs")))
    )


def sentiment_price_correlation(fact: DataFrame) -> DataFrame:
    """Pearson correlation of daily net sentiment with daily % change, per ticker."""
    used = fact.filter((F.col("total_mentions") > 0) & F.col("price_change_pct").isNotNull()).select(
        "symbol",
        ((F.col("positive_mentions") - F.col("negative_mentions")) / F.col("total_mentions")).alias("net"),
        "price_change_pct",
    )
    return used.groupBy("symbol").agg(
        F.count(F.lit(1)).alias("n"), pf.correlation(F.col("net"), F.col("price_change_pct")).alias("correlation")
    )


@F.pandas_udf(DoubleType())
def _chance(chi_square: pd.Series) -> pd.Series:
    """Probability that a chi-square variable with one degree of freedom is at least this large."""
    return chi_square.map(lambda x: math.erfc(math.sqrt(x / 2)), na_action="ignore").astype(float)


def alignment_significance(fact: DataFrame) -> DataFrame:
    """Whether mood and price agree more often than chance, per ticker.

    Pearson's chi-square test of independence on the days where both have a direction.
    The statistic and its probability are NULL when either never changes direction.
    """
    up, risen = (F.col(c) == config.POSITIVE_DAY for c in ("sentiment_direction", "price_direction"))
    directed = [F.col(c).isin(config.POSITIVE_DAY, config.NEGATIVE_DAY) for c in ("sentiment_direction", "price_direction")]
    counts = fact.filter(directed[0] & directed[1]).groupBy("symbol").agg(
        F.count(F.lit(1)).alias("n"),
        F.count_if(up == risen).alias("agreed"),
        F.count_if(up).cast("double").alias("_up"),
        F.count_if(risen).cast("double").alias("_risen"),
        F.count_if(up & risen).alias("_both"),
    )
    n, u, r = F.col("n"), F.col("_up"), F.col("_risen")
    margins = u * (n - u) * r * (n - r)
    # Of a 2-by-2 table with fixed margins one cell says all: n * (n * both - up * risen)^2 / margins.
    chi_square = F.when(margins > 0, n * F.pow(n * F.col("_both") - u * r, 2) / margins)
    tested = counts.withColumn("expected", (u * r + (n - u) * (n - r)) / n).withColumn("_chi", chi_square)
    return tested.select(
        "symbol", "n", "agreed", "expected", F.round("_chi", 6).alias("chi_square"), F.round(_chance("_chi"), 6).alias("p_value")
    )


def sentiment_backtest(fact: DataFrame) -> DataFrame:
    """Growth from holding a coin for a day after a positive mood and selling it short after a
    negative one, beside the growth from always holding it, per ticker.

    Only pairs of consecutive calendar days with closing prices above 0 count; there are no fees.
    """
    w = Window.partitionBy("symbol").orderBy("event_date")
    mood = F.col("sentiment_direction")
    pairs = fact.select(
        "symbol",
        F.when(mood == config.POSITIVE_DAY, 1).when(mood == config.NEGATIVE_DAY, -1).otherwise(0).alias("position"),
        F.col("close_price").alias("close"),
        F.lead("close_price").over(w).alias("next_close"),
        (F.lead("event_date").over(w) == F.date_add("event_date", 1)).alias("consecutive"),
    ).filter("consecutive AND close > 0 AND next_close > 0")
    ratio = F.col("next_close") / F.col("close")
    return pairs.groupBy("symbol").agg(
        F.count(F.lit(1)).alias("pairs"),
        F.count_if(F.col("position") != 0).alias("trades"),
        F.count_if(F.col("position") * (F.col("next_close") - F.col("close")) > 0).alias("wins"),
        F.product(1 + F.col("position") * (ratio - 1)).alias("strategy_growth"),
        F.product(ratio).alias("hold_growth"),
    )


def alignment_streaks(fact: DataFrame) -> DataFrame:
    """Longest run of consecutive aligned calendar days per ticker (gaps and islands)."""
    w = Window.partitionBy("symbol").orderBy("event_date")
    aligned = fact.filter(F.col("aligned_flag") == 1).select(
        "symbol",
        "event_date",
        (pf.day_number(F.col("event_date")) - F.row_number().over(w)).alias("_island"),
    )
    runs = aligned.groupBy("symbol", "_island").agg(
        F.count(F.lit(1)).alias("length"), F.min("event_date").alias("start")
    )
    per_symbol = runs.groupBy("symbol").agg(
        F.max(F.struct(F.col("length"), F.negative(pf.day_number(F.col("start"))).alias("neg_start"), F.col("start"))).alias(
            "_best"
        ),
        F.count(F.lit(1)).alias("streaks"),
    )
    symbols = fact.select("symbol").distinct()
    return symbols.join(per_symbol, "symbol", "left").select(
        "symbol",
        F.coalesce(F.col("_best.length"), F.lit(0)).cast("bigint").alias("longest"),
        F.col("_best.start").alias("longest_start"),
        F.coalesce(F.col("streaks"), F.lit(0)).cast("bigint").alias("streaks"),
    )


# ------------------------------------------------------ daily rollup reports


def _calendar_window(days_back: int, days_to: int = 0) -> Window:
    return (
        Window.partitionBy("symbol")
        .orderBy(pf.day_number(F.col("event_date")))
        .rangeBetween(-days_back, -days_to if days_to else 0)
    )


def rolling_sentiment(daily_sentiment: DataFrame, window_days: int = 7) -> DataFrame:
    """Trailing ``window_days`` calendar-day sums of the mention counts per ticker."""
    w = _calendar_window(window_days - 1)
    out = daily_sentiment.select(
        "symbol",
        "event_date",
        F.sum("positive_mentions").over(w).cast("bigint").alias("pos_w"),
        F.sum("negative_mentions").over(w).cast("bigint").alias("neg_w"),
        F.sum("neutral_mentions").over(w).cast("bigint").alias("neu_w"),
        F.sum("total_mentions").over(w).cast("bigint").alias("total_w"),
    )
    return out.withColumn(
        "net_w", F.try_divide((F.col("pos_w") - F.col("neg_w")).cast("double"), F.col("total_w").cast("double"))
    )


def mention_spikes(daily_sentiment: DataFrame, factor: float = 3.0, minimum: int = 10, window_days: int = 7) -> DataFrame:
    """Ticker-days whose mentions jump to ``factor`` times the mean of the previous week."""
    w = (
        Window.partitionBy("symbol")
        .orderBy(pf.day_number(F.col("event_date")))
        .rangeBetween(-window_days, -1)
    )
    base = daily_sentiment.select(
        "symbol",
        "event_date",
        "total_mentions",
        (F.coalesce(F.sum("total_mentions").over(w), F.lit(0)).cast("double") / F.lit(float(window_days))).alias(
            "baseline"
        ),
    )
    return base.filter(
        (F.col("baseline") > 0)
        & (F.col("total_mentions") >= minimum)
        & (F.col("total_mentions") >= F.lit(factor) * F.col("baseline"))
    ).withColumn("ratio", F.col("total_mentions") / F.col("baseline"))


def top_mention_days(daily_sentiment: DataFrame, k: int = 5) -> DataFrame:
    """Each ticker's ``k`` busiest days (ties to the earlier day)."""
    w = Window.partitionBy("symbol").orderBy(F.col("total_mentions").desc(), F.col("event_date").asc())
    ranked = daily_sentiment.withColumn("rank", F.row_number().over(w)).filter(F.col("rank") <= F.lit(k))
    return ranked.select(
        "symbol",
        F.col("rank").cast("int"),
        "event_date",
        "total_mentions",
        "positive_mentions",
        "negative_mentions",
    )


def symbol_daily_share(daily_sentiment: DataFrame) -> DataFrame:
    """Each tracked ticker's share of the day's tracked mentions."""
    tracked = daily_sentiment.filter(F.col("symbol") != F.lit(config.UNKNOWN_SYMBOL))
    totals = tracked.groupBy("event_date").agg(F.sum("total_mentions").cast("bigint").alias("day_total"))
    return tracked.join(totals, "event_date").select(
        "symbol",
        "event_date",
        "total_mentions",
        "day_total",
        (F.col("total_mentions") / F.col("day_total")).alias("share"),
    )


def coverage_gaps(daily_sentiment: DataFrame, daily_prices: DataFrame) -> DataFrame:
    """Ticker-days present in only one of the two daily rollups."""
    s = daily_sentiment.select("symbol", "event_date", "total_mentions", F.lit(True).alias("_s"))
    p = daily_prices.select("symbol", "event_date", F.lit(True).alias("_p"))
    both = s.join(p, ["symbol", "event_date"], "full_outer")
    return both.filter(F.col("_s").isNull() | F.col("_p").isNull()).select(
        "symbol",
        "event_date",
        F.when(F.col("_p").isNull(), F.lit("posts_only")).otherwise(F.lit("prices_only")).alias("side"),
        "total_mentions",
    )


def rolling_volatility(daily_prices: DataFrame, window_days: int = 7) -> DataFrame:
    """Sample standard deviation of daily % changes over the trailing week."""
    w = _calendar_window(window_days - 1)
    n = F.count("price_change_pct").over(w)
    sd = F.stddev_samp("price_change_pct").over(w)
    return daily_prices.select(
        "symbol", "event_date", n.alias("n"), F.when(n >= 2, sd).alias("volatility")
    )


def change_quantiles(daily_prices: DataFrame, accuracy: int = 10_000) -> DataFrame:
    """Approximate median and 90th percentile of |daily % change| per ticker.

    ``percentile_approx`` keeps a bounded sketch per ticker (rank error about
    1/accuracy), merged across tasks, instead of sorting all values.
    """
    used = daily_prices.filter(F.col("price_change_pct").isNotNull())
    q = F.percentile_approx(F.abs(F.col("price_change_pct")), [0.5, 0.9], accuracy)
    return used.groupBy("symbol").agg(F.count(F.lit(1)).alias("n"), q.alias("_q")).select(
        "symbol", "n", F.col("_q")[0].alias("p50"), F.col("_q")[1].alias("p90")
    )


# ------------------------------------------------------ candle reports


def daily_ohlc(silver_prices: DataFrame) -> DataFrame:
    day = pf.utc_day(F.col("timestamp")).alias("day")
    return silver_prices.groupBy("symbol", day).agg(
        F.min_by(F.col("open"), F.when(F.col("open").isNotNull(), F.col("timestamp"))).alias("open"),
        F.max("high").alias("high"),
        F.min("low").alias("low"),
        F.max_by(F.col("close"), F.when(F.col("close").isNotNull(), F.col("timestamp"))).alias("close"),
        F.count(F.lit(1)).alias("candles"),
    )


def weekly_prices(silver_prices: DataFrame) -> DataFrame:
    week = F.trunc(pf.utc_day(F.col("timestamp")), "week").alias("week_start")
    weekly = silver_prices.groupBy("symbol", week).agg(
        F.min_by(F.col("open"), F.when(F.col("open").isNotNull(), F.col("timestamp"))).alias("open_price"),
        F.max_by(F.col("close"), F.when(F.col("close").isNotNull(), F.col("timestamp"))).alias("close_price"),
    )
    return weekly.withColumn("change_pct", pf.pct_change(F.col("open_price"), F.col("close_price")))


def candle_coverage(silver_prices: DataFrame) -> DataFrame:
    any_null = (
        F.col("open").isNull() | F.col("high").isNull() | F.col("low").isNull() | F.col("close").isNull()
    )
    return silver_prices.groupBy("symbol", pf.utc_day(F.col("timestamp")).alias("day")).agg(
        F.count(F.lit(1)).alias("candles"),
        F.min("timestamp").alias("first_ts"),
        F.max("timestamp").alias("last_ts"),
        F.count_if(any_null).alias("incomplete"),
        F.count_if(~pf.on_four_hour_grid(F.col("timestamp"))).alias("off_grid"),
    )


def candle_sanity(silver_prices: DataFrame) -> DataFrame:
    o, h, l, c = (F.col(x) for x in ("open", "high", "low", "close"))
    complete = silver_prices.filter(o.isNotNull() & h.isNotNull() & l.isNotNull() & c.isNotNull())
    issue = (
        F.when((o <= 0) | (h <= 0) | (l <= 0) | (c <= 0), F.lit("non_positive"))
        .when(h < F.greatest(o, c), F.lit("high_below_body"))
        .when(l > F.least(o, c), F.lit("low_above_body"))
        .when(h < l, F.lit("high_below_low"))
    )
    return complete.select("symbol", "timestamp", "open", "high", "low", "close", issue.alias("issue")).filter(
        F.col("issue").isNotNull()
    )


def candle_revisions(landed_candles: DataFrame) -> DataFrame:
    """Candles that landed with more than one (open, high, low, close) version."""
    keyed = landed_candles.filter(F.col("symbol").isNotNull() & F.col("timestamp").isNotNull())
    # Collapse to distinct (key, file, version) first: repeats vanish map-side.
    versions = keyed.select("symbol", "timestamp", "landing_file", "open", "high", "low", "close").distinct()
    per_key = versions.groupBy("symbol", "timestamp").agg(
        F.count_distinct(F.struct("open", "high", "low", "close")).alias("versions"),
        F.count_distinct("landing_file").alias("files"),
        F.min("landing_file").alias("first_file"),
        F.max("landing_file").alias("last_file"),
    )
    return per_key.filter(F.col("versions") > 1)


# ------------------------------------------------------ post reports


def sentiment_by_community(silver_posts: DataFrame) -> DataFrame:
    return silver_posts.groupBy("subreddit", "symbol", F.col("event_date_reddit").alias("event_date")).agg(
        gold.label_count("sentiment_label", "positive").alias("positive"),
        gold.label_count("sentiment_label", "negative").alias("negative"),
        gold.label_count("sentiment_label", "neutral").alias("neutral"),
        F.count(F.lit(1)).alias("total"),
    )


def keyword_symbol_coverage(silver_posts: DataFrame) -> DataFrame:
    return silver_posts.groupBy("keyword").agg(
        F.first("symbol").alias("symbol"), F.count(F.lit(1)).alias("posts")
    )


def keyword_daily_mentions(forum_posts: DataFrame, coins: Sequence[tuple] = config.TRACKED_COINS) -> DataFrame:
    """Distinct posts (and communities) per tracked ticker and creation day whose
    titles name one of its keywords; a post may count for several tickers.

    Titles are read where the posts are; only tickers of naming posts are shuffled."""
    naming = forum_posts.withColumn("symbols", tf.mentioned_symbols(F.col("title"), coins)).filter(F.size("symbols") > 0)
    posts = distinct_posts(naming, ["post_id", "subreddit", "symbols", "created_utc"])
    tagged = posts.select(
        "subreddit", F.to_date(F.timestamp_seconds("created_utc")).alias("day"), F.explode("symbols").alias("symbol")
    )
    return tagged.groupBy("symbol", "day").agg(
        F.count(F.lit(1)).alias("posts"), F.count_distinct("subreddit").alias("communities")
    )


def lexicon_term_hits(
    forum_posts: DataFrame,
    bullish: Sequence[str] = config.BULLISH_TERMS,
    bearish: Sequence[str] = config.BEARISH_TERMS,
) -> DataFrame:
    """Distinct posts whose lower-cased title contains each lexicon term.

    One pass: a count per term in a single aggregate, then unpivoted to rows.
    """
    posts = distinct_posts(forum_posts, ["post_id", "title"])
    lowered = F.lower(F.col("title"))
    terms = [(t, "bullish") for t in bullish] + [(t, "bearish") for t in bearish]
    counts = posts.agg(*[F.count_if(lowered.contains(F.lit(t))).alias(f"t{i}") for i, (t, _) in enumerate(terms)])
    rows = F.array(
        *[
            F.struct(F.lit(t).alias("term"), F.lit(p).alias("polarity"), F.col(f"t{i}").alias("posts"))
            for i, (t, p) in enumerate(terms)
        ]
    )
    return counts.select(F.inline(rows))


def keyword_cooccurrence(forum_posts: DataFrame, coins: Sequence[tuple] = config.TRACKED_COINS) -> DataFrame:
    """Distinct posts naming two tracked tickers together, per unordered ticker pair.

    The pairs come from the fixed ticker list (at most 28), counted in one
    aggregate; no per-post pair lists are built.
    """
    naming = forum_posts.withColumn("symbols", tf.mentioned_symbols(F.col("title"), coins)).filter(F.size("symbols") > 1)
    posts = distinct_posts(naming, ["post_id", "symbols"])
    syms = sorted(sym for sym, *_ in coins)
    flags = {sym: F.array_contains("symbols", sym) for sym in syms}
    pairs = [(a, b) for i, a in enumerate(syms) for b in syms[i + 1 :]]
    counts = posts.agg(*[F.count_if(flags[a] & flags[b]).alias(f"{a}__{b}") for a, b in pairs])
    rows = F.array(
        *[
            F.struct(F.lit(a).alias("symbol_a"), F.lit(b).alias("symbol_b"), F.col(f"`{a}__{b}`").alias("posts"))
            for a, b in pairs
        ]
    )
    return counts.select(F.inline(rows)).filter(F.col("posts") > 0)


def community_daily_activity(forum_posts: DataFrame, keywords: Sequence[str] = config.KEYWORDS) -> DataFrame:
    """Per community and creation day: distinct posts, fetch rows and keyword posts."""
    day = F.to_date(F.timestamp_seconds("created_utc")).alias("day")
    per_post = forum_posts.groupBy("subreddit", day, "post_id").agg(
        F.count(F.lit(1)).alias("fetches"),
        F.max(tf.mentions(F.col("title"), keywords).cast("int")).alias("has_kw"),
    )
    return per_post.groupBy("subreddit", "day").agg(
        F.count(F.lit(1)).alias("posts"),
        F.sum("fetches").cast("bigint").alias("fetch_rows"),
        F.sum("has_kw").cast("bigint").alias("keyword_posts"),
    )


def fetch_run_stats(forum_posts: DataFrame) -> DataFrame:
    """Per fetch run: rows, distinct posts, first-time posts, refetched posts, oldest age."""
    age = pf.hours_between(F.col("fetched_at"), F.timestamp_seconds("created_utc"))
    per_post_run = forum_posts.groupBy("post_id", "fetched_at").agg(
        F.count(F.lit(1)).alias("rows"), F.max(age).alias("age")
    )
    # One row per post and run: a partition holds one post's runs.
    first = F.min("fetched_at").over(Window.partitionBy("post_id"))
    marked = per_post_run.withColumn("is_new", F.col("fetched_at") == first)
    return (
        marked.groupBy("fetched_at")
        .agg(
            F.sum("rows").cast("bigint").alias("rows"),
            F.count(F.lit(1)).alias("posts"),
            F.count_if("is_new").alias("new_posts"),
            F.max("age").alias("max_age_hours"),
        )
        .withColumn("refetched", F.col("posts") - F.col("new_posts"))
        .select("fetched_at", "rows", "posts", "new_posts", "refetched", "max_age_hours")
    )


def approx_distinct_posts(forum_posts: DataFrame, precision: int = 14) -> DataFrame:
    """Sketched number of distinct posts per community and creation day.

    Small days are counted exactly by the sketch, which only grows with its content.
    """
    day = F.to_date(F.timestamp_seconds("created_utc")).alias("day")
    sketch = F.hll_sketch_agg("post_id", F.lit(precision))
    return forum_posts.groupBy("subreddit", day).agg(F.hll_sketch_estimate(sketch).cast("double").alias("posts_approx"))


def top_title_words(forum_posts: DataFrame, k: int = 10, tracked: int = 10_000) -> DataFrame:
    """Most frequent title words per creation day, by a heavy-hitter sketch.

    Words are lower-cased letter runs, counted once per distinct post. A day's sketch
    tracks at most ``tracked`` words at a time, so its size is bounded whatever the day holds.
    """
    posts = distinct_posts(forum_posts, ["post_id", "title", "created_utc"])
    words = posts.select(
        F.to_date(F.timestamp_seconds("created_utc")).alias("day"),
        F.explode(F.array_distinct(F.split(F.lower(F.col("title")), r"[^\p{L}]+"))).alias("word"),
    ).filter("word <> ''")
    top = words.groupBy("day").agg(F.expr(f"approx_top_k(word, {k}, {tracked})").alias("top"))
    ranked = F.array_sort("top", lambda x, y: F.when(x["count"] != y["count"], F.signum(y["count"] - x["count"]).cast("int")).when(x["item"] < y["item"], -1).when(x["item"] > y["item"], 1).otherwise(0))
    return top.select("day", F.posexplode(ranked).alias("at", "word")).select(
        "day", (F.col("at") + 1).alias("rank"), F.col("word.item").alias("word"), F.col("word.count").alias("posts")
    )


# ------------------------------------------------------ landing reports


def landed_at(landing_file: Column) -> Column:
    """Landing time encoded in a landing file name (``..._yyyyMMdd_HHmmss.json``)."""
    stamp = F.regexp_extract(landing_file, r"(\d{8}_\d{6})", 1)
    return F.to_timestamp(F.nullif(stamp, F.lit("")), "yyyyMMdd_HHmmss")


def quality_trend(shaped: DataFrame, keys: Sequence[str], table_name: str, rules: Sequence[Rule]) -> DataFrame:
    """Violations of warn rules per landing day, each key counted where it landed first.

    ``shaped`` holds bronze columns and ``landing_file``. A key breaks a rule if any of its
    records in its first landing file does.
    """
    broken = [F.max((~quality.holds(r)).cast("int")).alias(r.name) for r in rules]
    per_file = shaped.groupBy(*keys, "landing_file").agg(*broken)
    first = per_file.groupBy(*keys).agg(F.min(F.struct("landing_file", *[r.name for r in rules])).alias("first"))
    counts = first.groupBy(F.to_date(landed_at(F.col("first.landing_file"))).alias("landing_day")).agg(
        F.count(F.lit(1)).alias("checked"), *[F.sum(f"first.{r.name}").alias(r.name) for r in rules]
    )
    per_rule = F.array(*[F.struct(F.lit(r.name).alias("rule"), F.col(r.name).alias("violations")) for r in rules])
    return counts.select("landing_day", "checked", F.inline(per_rule)).select(
        "landing_day",
        F.lit(table_name).alias("table_name"),
        "rule",
        "violations",
        "checked",
        (F.col("violations") / F.col("checked")).alias("violation_share"),
    )


def late_posts_report(landed_posts: DataFrame, threshold_hours: float = 24.0) -> DataFrame:
    at = landed_at(F.col("landing_file"))
    lag = pf.hours_between(at, F.col("created_utc"))
    per_file = landed_posts.groupBy("landing_file").agg(
        F.count(F.lit(1)).alias("records"),
        F.count_if(F.col("created_utc").isNull()).alias("null_created"),
        F.count_if(lag > F.lit(threshold_hours)).alias("late_records"),
        F.max(lag).alias("max_late_hours"),
    )
    return per_file.select(
        "landing_file",
        landed_at(F.col("landing_file")).alias("landed_at"),
        "records",
        "null_created",
        "late_records",
        "max_late_hours",
    )


def replay_report(landed: DataFrame, feed: str, keys: Sequence[str]) -> DataFrame:
    """Per landing file: records, exact repeats within the file, and records whose key
    already landed in an earlier file of the feed (keys with a NULL part never count)."""
    data_cols = [c for c in landed.columns]
    distinct_rows = landed.groupBy(*data_cols).agg(F.count(F.lit(1)).alias("_n"))
    repeats = distinct_rows.groupBy("landing_file").agg(
        F.sum("_n").cast("bigint").alias("records"),
        (F.sum("_n") - F.count(F.lit(1))).cast("bigint").alias("exact_repeats"),
    )
    has_key = F.lit(True)
    for k in keys:
        has_key = has_key & F.col(k).isNotNull()
    # Records per (key, file): a key's rows collapse to one row per file before the
    # window, so its partition is bounded by the number of landing files.
    per_key_file = landed.filter(has_key).groupBy(*keys, "landing_file").agg(F.count(F.lit(1)).alias("_n"))
    first_file = F.min("landing_file").over(Window.partitionBy(*keys))
    replayed = (
        per_key_file.withColumn("_first", first_file)
        .groupBy("landing_file")
        .agg(F.sum(F.when(F.col("landing_file") > F.col("_first"), F.col("_n")).otherwise(0)).cast("bigint").alias("replayed"))
    )
    return repeats.join(replayed, "landing_file", "left").select(
        F.lit(feed).alias("feed"),
        "landing_file",
        "records",
        "exact_repeats",
        F.coalesce(F.col("replayed"), F.lit(0)).cast("bigint").alias("replayed"),
    )


def reply_status_by_coin(responses: DataFrame, coins: DataFrame) -> DataFrame:
    """Per requested coin id: how its candle requests fared, and whether the registry knows it."""
    from moodline.functions import payload as pl

    parsed = pl.parsed_candles(F.col("payload"))
    usable = parsed.isNotNull()
    per_coin = responses.groupBy("coin_id").agg(
        F.count(F.lit(1)).alias("replies"),
        F.count_if(usable).alias("usable"),
        F.count_if(F.col("status_code") == 429).alias("rate_limited"),
        F.count_if(~F.col("status_code").isin(200, 429)).alias("failed"),
        F.count_if((F.col("status_code") == 200) & ~usable).alias("unusable"),
        F.coalesce(F.sum(F.when(usable, F.size(parsed))), F.lit(0)).cast("bigint").alias("candles"),
    )
    known = coins.select("coin_id").distinct().withColumn("known", F.lit(True))
    return per_coin.join(known, "coin_id", "left").select(
        "coin_id",
        "replies",
        "usable",
        "rate_limited",
        "failed",
        "unusable",
        "candles",
        F.coalesce(F.col("known"), F.lit(False)).alias("known"),
    )


# ------------------------------------------------------ annotations


def majority_labels(post_labels: DataFrame) -> DataFrame:
    """Per annotated post: annotations, labeled, distinct_labels, majority and agreement.

    Labels are lower-cased and trimmed; ``majority`` is the most frequent
    non-NULL label, 'tie' when two share the top count; posts without any
    non-NULL label get no row.
    """
    labelled = post_labels.select("post_id", tf.normalized_label(F.col("label")).alias("label"))
    per_label = labelled.groupBy("post_id", "label").agg(F.count(F.lit(1)).alias("_n"))
    # One row per post and distinct label: partitions are bounded by the label set.
    top = F.max(F.when(F.col("label").isNotNull(), F.col("_n"))).over(Window.partitionBy("post_id"))
    ranked = per_label.withColumn("_top", top)
    is_top = F.col("label").isNotNull() & (F.col("_n") == F.col("_top"))
    per_post = ranked.groupBy("post_id").agg(
        F.sum("_n").cast("bigint").alias("annotations"),
        F.coalesce(F.sum(F.when(F.col("label").isNotNull(), F.col("_n"))), F.lit(0)).cast("bigint").alias("labeled"),
        F.count("label").alias("distinct_labels"),
        F.count_if(is_top).alias("_tops"),
        F.max(F.when(is_top, F.col("label"))).alias("_label"),
        F.max("_top").alias("_top"),
    )
    majority = F.when(F.col("_tops") > 1, F.lit("tie")).otherwise(F.col("_label"))
    return per_post.filter(F.col("labeled") > 0).select(
        "post_id",
        "annotations",
        "labeled",
        "distinct_labels",
        majority.alias("majority"),
        F.when(F.col("_tops") > 1, F.lit(None).cast("double"))
        .otherwise(F.col("_top") / F.col("labeled"))
        .alias("agreement"),
    )


def lexicon_vs_annotations(silver_posts: DataFrame, post_labels: DataFrame) -> DataFrame:
    """Posts per (lexicon score, majority human label)."""
    majority = majority_labels(post_labels).select("post_id", "majority")
    joined = silver_posts.select("post_id", "sentiment_score").join(majority, "post_id")
    return joined.groupBy("sentiment_score", "majority").agg(F.count(F.lit(1)).alias("posts"))
