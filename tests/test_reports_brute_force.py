"""Reports without a SQL statement, checked against brute-force pandas versions (sf0.01)."""

import math

import numpy as np
import pandas as pd
import pytest

from moodline.plans import batch


@pytest.fixture(scope="module")
def fact(spark, sf001):
    return batch.fact_frame(spark, sf001).toPandas()


def test_alignment_streaks(spark, sf001, fact):
    got = {r.symbol: (r.longest, r.longest_start, r.streaks) for r in batch.alignment_streaks(spark, sf001).collect()}
    want = {}
    for sym, g in fact.sort_values("event_date").groupby("symbol"):
        runs, cur, start, prev = [], 0, None, None
        for d, a in zip(g.event_date, g.aligned_flag):
            if a == 1 and cur and prev is not None and (d - prev).days == 1:
                cur += 1
            elif a == 1:
                if cur:
                    runs.append((cur, start))
                cur, start = 1, d
            else:
                if cur:
                    runs.append((cur, start))
                cur = 0
            prev = d
        if cur:
            runs.append((cur, start))
        best = max(runs, key=lambda r: (r[0], -r[1].toordinal())) if runs else (0, None)
        want[sym] = (best[0], best[1], len(runs))
    assert got == want


def test_sentiment_price_correlation(spark, sf001, fact):
    got = {r.symbol: (r.n, r.correlation) for r in batch.sentiment_price_correlation(spark, sf001).collect()}
    used = fact[(fact.total_mentions > 0) & fact.price_change_pct.notna()].copy()
    used["net"] = (used.positive_mentions - used.negative_mentions) / used.total_mentions
    assert set(got) == set(used.symbol)
    for sym, g in used.groupby("symbol"):
        n, r = got[sym]
        assert n == len(g)
        x, y = g.net.to_numpy(float), g.price_change_pct.to_numpy(float)
        if len(g) < 2 or x.std() == 0 or y.std() == 0:
            assert r is None
        else:
            assert math.isclose(r, float(np.corrcoef(x, y)[0, 1]), rel_tol=1e-9, abs_tol=1e-12)


def test_approx_distinct_posts_within_five_percent(spark, sf001):
    posts = pd.read_parquet(f"{sf001}/forum_posts.parquet", columns=["post_id", "subreddit", "created_utc"])
    posts["day"] = pd.to_datetime(posts.created_utc, unit="s").dt.date
    exact = posts.groupby(["subreddit", "day"]).post_id.nunique().to_dict()
    got = {(r.subreddit, r.day): r.posts_approx for r in batch.approx_distinct_posts(spark, sf001).collect()}
    assert set(got) == set(exact)
    assert all(abs(got[k] - v) <= 0.05 * v for k, v in exact.items())


def test_approx_change_quantiles_rank_error(spark, sf001):
    daily = batch.daily_prices_frame(spark, sf001).toPandas()
    got = {r.symbol: r for r in batch.approx_change_quantiles(spark, sf001).collect()}
    for sym, g in daily.dropna(subset=["price_change_pct"]).groupby("symbol"):
        vals = np.sort(np.abs(g.price_change_pct.to_numpy(float)))
        n = len(vals)
        assert got[sym].n == n
        tol = max(1, math.ceil(0.01 * n))
        for q, v in ((0.5, got[sym].p50), (0.9, got[sym].p90)):
            target = math.ceil(q * n)
            ranks = np.nonzero(vals == v)[0] + 1
            assert len(ranks) and min(abs(ranks - target)) <= tol


def test_candle_revisions(spark, sf001):
    c = pd.read_parquet(f"{sf001}/landed_candles.parquet").dropna(subset=["symbol", "timestamp"])
    c["version"] = list(zip(*(c[k].astype(object).where(c[k].notna(), None) for k in ("open", "high", "low", "close"))))
    want = {}
    for (sym, ts), g in c.groupby(["symbol", "timestamp"]):
        versions = len(set(g.version))
        if versions > 1:
            files = sorted(set(g.landing_file))
            want[(sym, ts.tz_convert(None).to_pydatetime())] = (versions, len(files), files[0], files[-1])
    got = {
        (r.symbol, r.timestamp): (r.versions, r.files, r.first_file, r.last_file)
        for r in batch.candle_revisions(spark, sf001).collect()
    }
    assert got == want


def test_replay_report(spark, sf001):
    posts = pd.read_parquet(f"{sf001}/landed_posts.parquet")
    got = {r.landing_file: (r.records, r.exact_repeats, r.replayed) for r in batch.replay_report(spark, sf001).collect() if r.feed == "posts"}
    first = posts.dropna(subset=["post_id"]).groupby("post_id").landing_file.min()
    for f, g in posts.groupby("landing_file"):
        repeats = len(g) - len(g.astype(str).drop_duplicates())
        keyed = g.dropna(subset=["post_id"])
        replayed = int((keyed.landing_file > keyed.post_id.map(first)).sum())
        assert got[f] == (len(g), repeats, replayed)
