"""Incremental refinement over a small landing zone built in the test, across restarts."""

import datetime as dt
import tempfile
import time

from pyspark.sql import functions as F

from moodline.plans.refresh import Pipeline
from moodline.sources.landing import land_json
from moodline.streaming.refine import Layout, Refinery, posts_feed


def land_posts(spark, root, rows, schema, run_ts):
    land_json(spark.createDataFrame(rows, schema), root, "reddit_sentiment", run_ts)
    time.sleep(1.1)  # the next landing gets a later modification time


def test_restarts_replays_and_added_columns(spark):
    base = tempfile.mkdtemp(prefix="moodline-stream-")
    landing = f"{base}/landing"
    schema = "post_id string, text string, created_utc timestamp, subreddit string, keyword string"
    # Made-up posts; the second landing repeats "a" with changed text and adds a column.
    land_posts(spark, landing, [("a", "btc moon", dt.datetime(2025, 6, 2, 1), "s", "btc")], schema, dt.datetime(2025, 6, 2, 6))
    spark.createDataFrame([("{not json",)], "value string").write.text(f"{landing}/reddit_sentiment_20250602_070000.json")
    time.sleep(1.1)
    refinery = Refinery(spark, posts_feed(), landing, Layout(f"{base}/store"))
    refinery.run()
    assert refinery.raw().count() == 1  # the malformed line reads as an all-NULL row and is dropped

    flair = schema + ", link_flair string"
    land_posts(
        spark,
        landing,
        [("a", "btc crash", dt.datetime(2025, 6, 2, 1), "s", "btc", "News"), ("b", "eth dump", dt.datetime(2025, 6, 3, 1), "s", "eth", "News")],
        flair,
        dt.datetime(2025, 6, 3, 6),
    )
    refinery.run()
    raw = {(r.post_id, r.text): r.link_flair for r in refinery.raw().collect()}
    assert raw == {("a", "btc moon"): None, ("a", "btc crash"): "News", ("b", "eth dump"): "News"}
    bronze = {r.post_id: r.text for r in refinery.bronze().collect()}
    assert bronze == {"a": "btc moon", "b": "eth dump"}
    assert "link_flair" not in refinery.bronze().columns
    silver = {r.post_id: r.sentiment_label for r in refinery.silver().collect()}
    assert silver == {"a": "positive", "b": "negative"}

    before = sorted(refinery.silver().collect())
    refinery.run()  # nothing new landed
    assert sorted(refinery.silver().collect()) == before
    assert refinery.raw().count() == 3


def test_pipeline_matches_batch_and_is_idempotent(spark):
    base = tempfile.mkdtemp(prefix="moodline-pipe-")
    post_schema = "post_id string, text string, created_utc timestamp, subreddit string, keyword string"
    candle_schema = "symbol string, timestamp timestamp, open double, high double, low double, close double"
    posts = [
        ("p1", "Bitcoin breakout", dt.datetime(2025, 6, 2, 1), "s", "bitcoin"),
        ("p2", "btc crash", dt.datetime(2025, 6, 2, 2), "s", "btc"),
        ("p3", "eth rally", dt.datetime(2025, 6, 2, 3), "s", "eth"),
    ]
    candles = [
        ("BTC", dt.datetime(2025, 6, 2, 0), 100.0, 120.0, 90.0, 101.0),
        ("BTC", dt.datetime(2025, 6, 2, 4), 101.0, 120.0, 90.0, 110.0),
        ("ETH", dt.datetime(2025, 6, 2, 0), 10.0, 12.0, 9.0, 9.0),
    ]
    land_json(spark.createDataFrame(posts, post_schema), f"{base}/posts", "reddit_sentiment", dt.datetime(2025, 6, 2, 6))
    land_json(spark.createDataFrame(candles, candle_schema), f"{base}/prices", "coingecko_ohlc", dt.datetime(2025, 6, 2, 6))
    pipe = Pipeline(spark, f"{base}/posts", f"{base}/prices", f"{base}/store")
    first = sorted(pipe.run().collect())
    got = {r.symbol: (r.positive_mentions, r.negative_mentions, r.price_change_pct, r.aligned_flag) for r in first}
    assert got == {"BTC": (1, 1, 10.0, 0), "ETH": (1, 0, -10.0, 0)}
    assert sorted(pipe.run().collect()) == first
    assert pipe.star().filter(F.col("coin_name").isNull()).count() == 0
