"""Jobs on drivers, campaigns, words and coins: against SQL over the tables, and on rows made up for the test."""

import datetime as dt

import numpy as np
import pytest

from moodline.operators import campaigns, lexicon, topics, watchlist

START = dt.date(2025, 6, 2)
FACT = (
    "symbol string, event_date date, positive_mentions bigint, negative_mentions bigint, total_mentions bigint, price_change_pct double, aligned_flag int"
)


def test_campaigns_end_after_a_longer_gap(spark):
    hours = {"a": 0, "b": 24, "c": 48, "d": 72.001, "e": 73, "f": 74}
    rows = [(f"p{c}{n}", c, title, 1.75e9 + 3600 * h) for c, h in hours.items() for n, title in enumerate(("Buy  NOW!!", "🚀"))]
    rows += [("pa0", "a", "Buy  NOW!!", 1.75e9), ("x", "g", "buy later", 1.75e9)]
    posts = spark.createDataFrame(rows, "post_id string, subreddit string, title string, created_utc double")
    found = sorted((r.message, r.posts, r.communities, round((r.ended_at - r.started_at).total_seconds())) for r in campaigns.title_campaigns(posts).collect())
    assert found == [("buy now", 3, 3, 7196), ("buy now", 3, 3, 172800)]
    assert campaigns.title_campaigns(posts.limit(0)).count() == 0


def test_exchanged_labels_turn_the_weights(spark):
    posts = spark.createDataFrame([("1", "To the MOON, now"), ("2", "moon? scam!"), ("3", ""), ("4", None)], "post_id string, text string")
    labels = [("1", "positive"), ("2", "negative"), ("3", "negative"), ("4", "positive")]
    other = {"positive": "negative", "negative": "positive"}
    a, b = (
        {r.term: r for r in lexicon.lexicon_from_annotations(posts, spark.createDataFrame(rows, "post_id string, label string")).collect()}
        for rows in (labels, [(p, other[v]) for p, v in labels])
    )
    assert set(a) == {"to", "the", "moon", "now", "to the", "the moon", "moon now", "to the moon", "the moon now", "scam", "moon scam"}
    assert a["scam"].listed == "bearish" and a["moon"].listed == "bullish" and a["to"].listed is None
    assert all((r.positive, r.negative) == (b[t].negative, b[t].positive) and np.isclose(r.weight, -b[t].weight) for t, r in a.items())


def test_short_keywords_and_repeated_candles(spark):
    coins = spark.createDataFrame([("x", "X", "  Xeno coin"), ("y", "YY", ""), ("z", "ZZZ", "Zed")], "coin_id string, symbol string, coin_name string")
    posts = spark.createDataFrame(
        [("1", "s", "fox", 1.75e9), ("1", "s", "fox", 1.75e9), ("2", "t", "yyx moon", 1.75e9), ("3", "t", "", 1.75e9)],
        "post_id string, subreddit string, title string, created_utc double",
    )
    payload = "[[1750000000000, 1.0, 2.0, 1.0, 2.0], [1750000000000, 9.0, 9.0, 9.0, 1.0]]"
    replies = spark.createDataFrame([("x", 2, 5, payload), ("x", 1, 9, payload.replace("2.0]", "0.5]")), ("q", 1, 1, None)], "coin_id string, requested_at int, request_id int, payload string")
    rows = {r.coin_id: tuple(r)[2:] for r in watchlist.coin_watchlist(posts, replies, coins).collect()}
    assert rows == {"x": (2, 2, 1, 0, 0.0), "y": (1, 1, 0, 0, None), "z": (0, 0, 0, 0, None)}


def test_keywords_of_many_coins_are_told_apart_before_titles_are_searched(spark):
    names = [f"ve{a}{b}coin" for a in "abcdefghij" for b in "abcdefghij"]
    coins = spark.createDataFrame([(n, f"{n[2:4]}\n🚀x", n) for n in names] + [("one", "🚀", "ab")], "coin_id string, symbol string, coin_name string")
    posts = spark.createDataFrame([("1", "s", "buy VEACCOIN", 1.75e9), ("2", "s", "to 🚀🚀", 1.75e9), ("3", "s", "AC\n🚀X", 1.75e9)], "post_id string, subreddit string, title string, created_utc double")
    assert watchlist.keyword_candidates(posts, coins).count() == 4
    found = sorted((r.post_id, r.coin_id) for r in watchlist.posts_naming_coins(posts, coins).collect())
    assert found == [("1", "veaccoin"), ("2", "one"), ("3", "one"), ("3", "veaccoin")]


def test_planted_topics_are_found(spark):
    random = np.random.default_rng(6)
    themes = [["mining", "energy", "hardware", "difficulty"], ["wallet", "password", "stolen", "recovery"]]
    rows = [(" ".join(random.choice(themes[i % 2], 6)), START, [("BTC", "ETH")[i % 2]]) for i in range(300)] + [("", START, ["BTC"])]
    posts = spark.createDataFrame(rows, "title string, day date, symbols array<string>")
    first, again = (sorted(topics.title_topics(posts, topics=2).collect()) for _ in range(2))
    assert [(r.symbol, r.topic, round(r.weight, 6), r.words) for r in first] == [(r.symbol, r.topic, round(r.weight, 6), r.words) for r in again]
    main = {r.symbol: r for r in first if r.weight > 0.8}
    assert set(main["BTC"].words[:4]) == set(themes[0]) and set(main["ETH"].words[:4]) == set(themes[1])
    assert topics.title_topics(posts.limit(0)).count() == 0
