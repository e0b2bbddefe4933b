"""Hand-written rows for the semantics that are easy to get wrong."""

import datetime as dt

import pytest
from pyspark.sql import functions as F

from moodline import schemas
from moodline.functions import payload as pl
from moodline.functions import text as tf
from moodline.operators import dimensions, gold, ingest, quality, refine

POSTS_SCHEMA = (
    "post_id string, text string, created_utc timestamp, subreddit string, keyword string, landing_file string"
)
CANDLE_SCHEMA = (
    "symbol string, timestamp timestamp, open double, high double, low double, close double, landing_file string"
)


def ts(month, day, hour=0, minute=0):
    return dt.datetime(2025, month, day, hour, minute)


# Made-up post titles and candles; f1 lands before f2.
POSTS = [
    ("a1", "Bitcoin breakout", ts(6, 2, 1), "s", "bitcoin", "f1"),
    ("a1", "Bitcoin breakout", ts(6, 2, 1), "s", "bitcoin", "f2"),
    ("a2", "BTC fake pump", ts(6, 2, 2), "s", "btc", "f1"),
    ("a3", "btc crash", ts(6, 2, 3), "s", "btc", "f1"),
    ("a4", "ETH new ATH, HODL", ts(6, 2, 4), "s", "eth", "f1"),
    ("a5", "Ethereum credit markets", ts(6, 2, 5), "s", "ethereum", "f1"),
    ("a6", "Solana FUD", ts(6, 3, 1), "s", "solana", "f1"),
    ("a7", None, ts(6, 3, 2), "s", "btc", "f1"),
    ("a8", "  ", ts(6, 3, 3), "s", "btc", "f1"),
    ("a9", "doge rally", ts(6, 3, 4), None, "DOGE", "f1"),
    ("a10", "litecoin dump", ts(6, 3, 5), "s", None, "f1"),
    (None, "btc moon", ts(6, 3, 6), "s", "btc", "f1"),
    ("a11", "btc moon", None, "s", "btc", "f1"),
]

CANDLES = [
    ("BTC", ts(6, 1), 90.0, 2000.0, 0.0, 95.0, "f1"),
    ("BTC", ts(6, 2), 100.0, 2000.0, 0.0, 99.0, "f1"),
    ("BTC", ts(6, 2), 100.0, 2000.0, 0.0, 99.0, "f2"),
    ("BTC", ts(6, 2, 12), 99.0, 2000.0, 0.0, 110.0, "f1"),
    ("ETH", ts(6, 2), None, 2000.0, 0.0, 52.0, "f1"),
    ("ETH", ts(6, 2, 4), 50.0, 2000.0, 0.0, 45.0, "f1"),
    ("ETH", ts(6, 2, 8), 45.0, 2000.0, 0.0, None, "f1"),
    ("SOL", ts(6, 3), 20.0, 2000.0, 0.0, 20.0, "f1"),
    ("XRP", ts(6, 3), 0.0, 2000.0, 0.0, 1.0, "f1"),
    ("ADA", ts(6, 3), 1000.0, 2000.0, 0.0, 1000.04, "f1"),
    ("DOT", ts(6, 3), 4.0, 2000.0, 0.0, 5.0, "f1"),
    (None, ts(6, 3), 1.0, 2000.0, 0.0, 1.0, "f1"),
    ("BTC", None, 1.0, 2000.0, 0.0, 1.0, "f1"),
]


@pytest.fixture()
def posts(spark):
    return spark.createDataFrame(POSTS, POSTS_SCHEMA)


@pytest.fixture()
def candles(spark):
    return spark.createDataFrame(CANDLES, CANDLE_SCHEMA)


def test_post_refinement_counts(posts):
    raw = refine.raw_posts(posts)
    assert raw.count() == 11
    assert quality.quarantine_posts(raw).count() == 4
    silver = refine.silver_posts(refine.bronze_posts(posts))
    rows = {r.post_id: r for r in silver.collect()}
    assert len(rows) == 10
    assert (rows["a1"].sentiment_score, rows["a1"].symbol) == (1, "BTC")
    assert rows["a2"].sentiment_score == 1  # bullish wins over "fake pump"
    assert rows["a3"].sentiment_score == -1
    assert rows["a4"].sentiment_score == 0  # ATH and HODL never match
    assert rows["a5"].sentiment_score == -1  # "red" inside "credit"
    assert rows["a6"].sentiment_score == 0  # FUD never matches
    assert rows["a7"].sentiment_label is None
    assert rows["a8"].sentiment_label == "neutral"
    assert rows["a9"].symbol == "DOGE"
    assert rows["a10"].symbol == "UNKNOWN"


def test_daily_sentiment_counts_null_labels_in_total(posts):
    daily = gold.daily_sentiment(refine.silver_posts(refine.bronze_posts(posts)))
    rows = {(r.symbol, r.event_date): r for r in daily.collect()}
    assert len(rows) == 6
    btc = rows[("BTC", dt.date(2025, 6, 3))]
    assert (btc.positive_mentions, btc.negative_mentions, btc.neutral_mentions, btc.total_mentions) == (0, 0, 1, 2)


def test_fact_on_edge_rows(posts, candles):
    silver_p = refine.silver_posts(refine.bronze_posts(posts))
    silver_c = refine.silver_prices(refine.bronze_prices(candles))
    fact = gold.sentiment_price_fact(gold.daily_sentiment(silver_p), gold.daily_prices(silver_c))
    got = {
        r.symbol: (
            r.positive_mentions,
            r.negative_mentions,
            r.neutral_mentions,
            r.total_mentions,
            r.open_price,
            r.close_price,
            r.price_change_pct,
            r.sentiment_direction,
            r.price_direction,
            r.aligned_flag,
        )
        for r in fact.collect()
    }
    assert got == {
        "BTC": (2, 1, 0, 3, 100.0, 110.0, 10.0, "positive_day", "positive_day", 1),
        "ETH": (0, 1, 1, 2, 50.0, 45.0, -10.0, "negative_day", "negative_day", 1),
        "ADA": (0, 0, 0, 0, 1000.0, 1000.04, 0.0, "neutral_day", "price_flat", 0),
        "DOT": (0, 0, 0, 0, 4.0, 5.0, 25.0, "neutral_day", "positive_day", 0),
        "SOL": (0, 0, 1, 1, 20.0, 20.0, 0.0, "neutral_day", "price_flat", 0),
        "XRP": (0, 0, 0, 0, 0.0, 1.0, None, "neutral_day", "price_flat", 0),
    }


def test_first_candle_reading(candles):
    silver_c = refine.silver_prices(refine.bronze_prices(candles))
    rows = {(r.symbol, r.event_date): r for r in gold.daily_prices_first_candle(silver_c).collect()}
    btc = rows[("BTC", dt.date(2025, 6, 2))]
    eth = rows[("ETH", dt.date(2025, 6, 2))]
    assert (btc.open_price, btc.close_price, btc.price_change_pct) == (100.0, 99.0, -1.0)
    assert (eth.open_price, eth.close_price, eth.price_change_pct) == (None, 52.0, None)


def test_running_open_close(candles):
    silver_c = refine.silver_prices(refine.bronze_prices(candles))
    eth = sorted(
        (r.timestamp, r.running_open, r.running_close)
        for r in gold.running_open_close(silver_c).filter("symbol = 'ETH'").collect()
    )
    assert [(o, c) for _, o, c in eth] == [(None, 52.0), (50.0, 45.0), (50.0, 45.0)]


def test_half_up_rounding(spark):
    from moodline.functions import prices as pf

    df = spark.createDataFrame([(201, 20000), (1, 0)], "a long, b long")
    got = [r[0] for r in df.select(pf.rounded_pct(F.col("a"), F.col("b"))).collect()]
    assert got == [1.01, None]


@pytest.mark.parametrize(
    "title, keyword",
    [
        ("ETH flips Bitcoin", "bitcoin"),
        ("Something new", "eth"),
        ("Canada bans mining", "ada"),
        ("Sold my DOGE", "sol"),
        ("Dogecoin day", "dogecoin"),
        ("Stocks only", None),
    ],
)
def test_first_keyword(spark, title, keyword):
    df = spark.createDataFrame([(title,)], "t string")
    assert df.select(tf.first_keyword(F.col("t"))).first()[0] == keyword


def test_payload_decoding(spark):
    df = spark.createDataFrame(
        [(1, "c", "[[1748736000123,1.5,2,1,2]]"), (2, "c", "[]"), (3, "c", '{"error":"x"}'), (4, "c", None),
         (5, "c", "[[1748736000123,1.5,2,1,2],[17487"), (6, "c", "[[1748736000123,1.5,2,1]]")],
        "request_id long, coin_id string, payload string",
    )
    out = ingest.decode_payloads(df).collect()
    assert len(out) == 1
    assert out[0].candle_ts == dt.datetime(2025, 6, 1, 0, 0, 0, 123000)
    usable = [r[0] for r in df.orderBy("request_id").select(pl.parsed_candles(F.col("payload")).isNotNull()).collect()]
    assert usable == [True, True, False, False, False, False]


def test_lookback_validation(spark):
    assert ingest.validate_lookback("MAX") == "max"
    with pytest.raises(ValueError):
        ingest.validate_lookback("60")


def test_calendar(spark):
    cal = dimensions.dim_date(spark)
    assert cal.count() == 365
    assert cal.filter("is_weekend").count() == 104
    days = {r.event_date: r.weekday_name for r in cal.filter("month = 1 AND day IN (1, 4)").collect()}
    assert days == {dt.date(2025, 1, 1): "Wednesday", dt.date(2025, 1, 4): "Saturday"}


def test_star_join_keeps_every_fact_row(spark, posts, candles):
    silver_p = refine.silver_posts(refine.bronze_posts(posts))
    silver_c = refine.silver_prices(refine.bronze_prices(candles))
    fact = gold.sentiment_price_fact(gold.daily_sentiment(silver_p), gold.daily_prices(silver_c))
    star = dimensions.star_join(
        fact, dimensions.dim_symbol(spark), dimensions.dim_date(spark), dimensions.dim_sentiment_direction(spark)
    )
    assert star.count() == fact.count()
    assert star.filter("sentiment_label IS NULL").count() == 0
    plan = star._jdf.queryExecution().executedPlan().toString()
    assert "BroadcastHashJoin" in plan or "BroadcastExchange" in plan


def test_fail_rule_aborts(spark):
    bad = spark.createDataFrame(
        [(None, "x", ts(6, 2), "s", "btc", "reddit", dt.date(2025, 6, 2))], schemas.BRONZE_POSTS
    )
    with pytest.raises(Exception, match="non_null_post_id"):
        refine.silver_posts(bad).collect()


def test_dedup_ignores_partitioning(posts):
    a = sorted(refine.bronze_posts(posts).collect())
    b = sorted(refine.bronze_posts(posts.repartition(5, "landing_file")).collect())
    c = sorted(refine.bronze_posts(posts.coalesce(1)).collect())
    assert a == b == c


def test_no_python_in_default_plans(posts, candles):
    silver_p = refine.silver_posts(refine.bronze_posts(posts))
    silver_c = refine.silver_prices(refine.bronze_prices(candles))
    fact = gold.sentiment_price_fact(gold.daily_sentiment(silver_p), gold.daily_prices(silver_c))
    plan = fact._jdf.queryExecution().executedPlan().toString()
    assert "BatchEvalPython" not in plan and "ArrowEvalPython" not in plan
    prices_plan = gold.daily_prices(silver_c)._jdf.queryExecution().executedPlan().toString()
    assert "Window" not in prices_plan
