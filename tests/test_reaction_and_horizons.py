"""Price reaction and deduplication horizons against brute-force versions, on rows made up for the test."""

import datetime as dt
import random

from moodline.operators.horizons import horizon_report
from moodline.operators.reaction import candle_days, price_reaction

START = dt.datetime(2025, 6, 1)


def test_price_reaction_equals_brute_force(spark):
    random.seed(2)

    def moment(hours):
        return START + dt.timedelta(microseconds=random.randrange(hours * 3_600_000_000))

    candles = [(s, moment(24 * 40), random.choice([None, 0.0, 1.5, 2.0, 8.0])) for s in ("BTC", "ETH") for _ in range(60)]
    candles += [("BTC", START + dt.timedelta(days=7), 3.0), ("SOL", START, None), (None, START, 1.0)]
    posts = [(f"p{i}", random.choice(["BTC", "BTC", "ETH", "SOL", "XRP"]), moment(24 * 45), "neutral") for i in range(400)]
    posts += [("on", "BTC", START + dt.timedelta(days=7), "positive"), ("due", "BTC", START + dt.timedelta(days=6), None), ("never", "BTC", None, None)]
    found = price_reaction(
        spark.createDataFrame(posts, "post_id string, symbol string, created_ts timestamp, sentiment_label string"),
        spark.createDataFrame(candles, "symbol string, timestamp timestamp, close double"),
    )
    expected = set()
    for post_id, symbol, at, label in posts:
        quotes = [(t, c) for s, t, c in candles if s == symbol and c is not None and at]
        before = max((q for q in quotes if q[0] <= at), default=(None, None))
        after = min((q for q in quotes if q[0] >= at + dt.timedelta(days=1)), default=(None, None))
        move = (after[1] - before[1]) / before[1] * 100 if before[1] and after[1] is not None else None
        expected.add((post_id, symbol, at, label, *before, *after, move))
    rows = [tuple(r) for r in found.collect()]
    assert len(rows) == len(posts) and set(rows) == expected


def test_candle_days_hold_one_day_each(spark):
    candles = [("BTC", START + dt.timedelta(hours=4 * i), float(i)) for i in range(60)]
    days = spark.createDataFrame([("BTC", START.date() + dt.timedelta(days=30))], "symbol string, day date")
    rows = candle_days(spark.createDataFrame(candles, "symbol string, timestamp timestamp, close double"), days).collect()
    assert len(rows) == 11 and max(len(r.quotes or []) for r in rows) == 6
    assert next(r for r in rows if r.quotes is None).before.price == 59.0


def test_horizon_report_equals_a_loop_over_records(spark):
    random.seed(3)
    rows = []
    for key in range(150):
        event = START + dt.timedelta(hours=random.randrange(400))
        for _ in range(random.randrange(1, 9)):
            landed = event + dt.timedelta(hours=random.choice([1, 24, 48, 200, 900, 2400]) + random.randrange(3))
            rows.append((f"k{key}" if key else None, event, f"posts_{landed:%Y%m%d_%H%M%S}.json"))
    rows += rows[:50] + [("late", None, rows[0][2]), ("nameless", START, "x.json")]
    exact = START + dt.timedelta(days=7)
    rows += [("edge", START, f"posts_{exact:%Y%m%d_%H%M%S}.json"), ("edge", START, f"posts_{exact + dt.timedelta(days=7):%Y%m%d_%H%M%S}.json")]
    table = spark.createDataFrame(rows, "post_id string, at timestamp, landing_file string").repartition(7)
    found = {r.horizon_days: tuple(r)[2:] for r in horizon_report(table, "posts", ["post_id"], "at", (1, 7, 60)).collect()}
    keys: dict[str, list] = {}
    for key, event, name in rows:
        if key and event and name != "x.json":
            keys.setdefault(key, []).append((dt.datetime.strptime(name[6:21], "%Y%m%d_%H%M%S"), event))
    for days in (1, 7, 60):
        horizon, kept, lost = dt.timedelta(days=days), 0, 0
        for records in keys.values():
            last = None
            for landed, _ in sorted(records):
                if last is None or landed - last > horizon:
                    last, kept = landed, kept + 1
            lost += all(landed - event > horizon for landed, event in records)
        total = sum(map(len, keys.values()))
        assert found[days] == (total, total - len(keys), kept - len(keys), lost)


def test_horizon_report_without_records(spark):
    table = spark.createDataFrame([], "symbol string, timestamp timestamp, landing_file string")
    rows = horizon_report(table, "candles", ["symbol", "timestamp"], "timestamp").collect()
    assert [tuple(r) for r in rows] == [("candles", d, 0, 0, 0, 0) for d in (1, 7, 14, 30, 90)]
