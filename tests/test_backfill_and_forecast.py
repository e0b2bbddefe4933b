"""Backfill against a loop over runs, and forecasts on coins made up to follow their mood."""

import datetime as dt
import json
import random
import tempfile
from functools import reduce

from pyspark.sql import Observation
from pyspark.sql import functions as F

from moodline.operators import classifier, gold, ingest, refine
from moodline.operators.forecast import forecast_directions, forecast_quality
from moodline.plans.backfill import backfill

START = dt.datetime(2025, 6, 10)
FACT = (
    "symbol string, event_date date, positive_mentions bigint, negative_mentions bigint, neutral_mentions bigint, total_mentions bigint, "
    "open_price double, close_price double, price_change_pct double, sentiment_direction string, price_direction string, aligned_flag int"
)


def test_backfill_equals_a_loop_over_runs(spark):
    random.seed(1)
    titles = ["btc moon", "eth crash", "sol fine", "bitcoin dump", "nothing here"]
    posts = [(f"p{i:03}", random.choice(["Bitcoin", "NFT", "other"]), random.choice(titles), START.timestamp() + 7200 * i + 0.5) for i in range(90)]
    runs = [START + dt.timedelta(days=d, microseconds=d) for d in (3, 5, 8)]
    fetched = [(*p, at) for at in runs for p in posts if p[3] < at.timestamp()]
    fetched = spark.createDataFrame(fetched + fetched[:30], "post_id string, subreddit string, title string, created_utc double, fetched_at timestamp")
    replies = []
    for n in range(6):
        candles = [[int((START.timestamp() + 14400 * i) * 1000), 10.0 + i + n, 99.0, 1.0, 12.0 + n] for i in range(40)]
        payload = json.dumps([*candles, [candles[0][0], 0.5, 1.0, 1.0, 0.5]]) if n != 4 else '{"error": 429}'
        replies.append((100 - n, ["bitcoin", "ethereum", "unlisted"][n % 3], START + dt.timedelta(days=9 + n // 4), payload))
    replies = spark.createDataFrame(replies, "request_id bigint, coin_id string, requested_at timestamp, payload string")
    coins = spark.createDataFrame([("bitcoin", "BTC"), ("ethereum", "ETH")], "coin_id string, symbol string")

    landed = reduce(
        lambda a, b: a.unionByName(b),
        [ingest.collect_posts(fetched.filter(F.col("fetched_at") == F.lit(at))).withColumn("landing_file", F.lit(f"{i}")) for i, at in enumerate(runs)],
    )
    candles = [
        (symbol, START + dt.timedelta(hours=4 * i), 10.0 + i + n, 99.0, 1.0, 12.0 + n, f"{n // 4}{100 - n:03}")
        for n, symbol in ((0, "BTC"), (1, "ETH"), (3, "BTC"))
        for i in range(40)
    ]
    landed_candles = spark.createDataFrame(candles, "symbol string, timestamp timestamp, open double, high double, low double, close double, landing_file string")
    expected = gold.sentiment_price_fact(
        gold.daily_sentiment(refine.silver_posts(refine.bronze_posts(landed))), gold.daily_prices(refine.silver_prices(refine.bronze_prices(landed_candles)))
    )
    root = tempfile.mkdtemp(prefix="moodline-backfill-")
    found = sorted(backfill(fetched, replies, coins, f"{root}/a").collect())
    assert found == sorted(expected.collect()) and len(found) == 14 and sum(r.total_mentions for r in found) > 0
    assert sorted(backfill(fetched.repartition(5), replies.orderBy("payload"), coins, f"{root}/b").collect()) == found


def mood_fact(spark, flip_last=False):
    """Coins whose price follows the mood of the day before."""
    random.seed(6)
    rows = []
    for coin in range(8):
        mood = [random.choice([1, -1]) for _ in range(59)]
        for i in range(59):
            up = mood[i - 1] > 0 if i else True
            if flip_last and coin == 0 and i == 58:
                up = not up
            names = ("positive_day", "negative_day")
            change = 1.0 if up else -1.0
            counts = (3, 1) if mood[i] > 0 else (1, 3)
            rows.append((f"C{coin}", dt.date(2025, 6, 3) + dt.timedelta(days=i), *counts, 0, 4, 100.0, 100.0 + change, change, "positive" if mood[i] > 0 else "negative", names[not up], 0))
    return spark.createDataFrame(rows, FACT)


def test_forecasts_find_that_price_follows_mood(spark):
    quality = {r.symbol: r for r in forecast_quality(mood_fact(spark)).collect()}
    assert len(quality) == 8 and all(r.tested == 31 for r in quality.values())
    assert sum(r.model_right for r in quality.values()) >= 0.8 * 31 * 8
    assert all(r.baseline_accuracy == r.baseline_right / r.tested for r in quality.values())
    other = {r.symbol: r for r in forecast_quality(mood_fact(spark, flip_last=True)).collect()}
    assert abs(other["C0"].model_right - quality["C0"].model_right) == 1
    assert all(other[s] == quality[s] for s in quality if s != "C0")


def test_forecasts_do_not_see_their_own_or_later_days(spark):
    fact = mood_fact(spark)
    changed = fact.withColumn("positive_mentions", F.when(F.col("event_date") >= "2025-07-20", 0).otherwise(F.col("positive_mentions")))
    first, second = ({(r.symbol, r.event_date): r.forecast for r in forecast_directions(f, refit_days=10).collect()} for f in (fact, changed))
    early = [k for k in first if k[1] <= dt.date(2025, 7, 20)]
    assert len(first) == 248 and {k: first[k] for k in early} == {k: second[k] for k in early}


def test_models_work_in_a_session_that_has_observed_metrics(spark):
    seen = Observation("rows")
    spark.range(3).observe(seen, F.count("*").alias("n")).collect()
    assert seen.get == {"n": 3} and forecast_directions(mood_fact(spark)).count() == 248
    titles = spark.createDataFrame([("1", "moon soon", "positive"), ("2", "crash now", "negative")] * 5, "post_id string, text string, majority string")
    labelled = classifier.predict(classifier.train(titles), titles).select("majority", "sentiment_label").collect()
    assert all(r.majority == r.sentiment_label for r in labelled)


def test_forecasts_without_days(spark):
    assert forecast_quality(spark.createDataFrame([], FACT)).count() == 0
