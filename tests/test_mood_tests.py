"""Significance, backtest and quality trend on hand-written rows and against brute force."""

import datetime as dt
import math

import pytest

from moodline.operators import analytics
from moodline.plans import batch

UP, DOWN, FLAT = "positive_day", "negative_day", "neutral_day"
FACT = "symbol string, event_date date, sentiment_direction string, price_direction string, close_price double"


def fact(spark, *days):
    """Made-up fact rows of one ticker: day of June, mood, price direction, close."""
    return spark.createDataFrame([("BTC", dt.date(2025, 6, d), m, p, c) for d, m, p, c in days], FACT)


def test_significance_of_a_known_table(spark):
    cells = [(UP, UP)] * 8 + [(UP, DOWN)] * 2 + [(DOWN, UP)] * 3 + [(DOWN, DOWN)] * 7 + [(FLAT, UP), (UP, FLAT)]
    row = analytics.alignment_significance(fact(spark, *((i + 1, m, p, 1.0) for i, (m, p) in enumerate(cells)))).first()
    # Expected counts of the table: 5.5, 4.5, 5.5 and 4.5, each missed by 2.5.
    chi_square = 2.5**2 * (2 / 5.5 + 2 / 4.5)
    assert (row.n, row.agreed, row.expected) == (20, 15, 10.0)
    assert row.chi_square == pytest.approx(chi_square, abs=1e-6)
    assert row.p_value == pytest.approx(math.erfc(math.sqrt(chi_square / 2)), abs=1e-6)


def test_significance_without_variation(spark):
    row = analytics.alignment_significance(fact(spark, (1, UP, UP, 1.0), (2, UP, DOWN, 1.0))).first()
    assert (row.n, row.agreed, row.expected, row.chi_square, row.p_value) == (2, 1, 1.0, None, None)


def test_backtest_skips_gaps_and_missing_prices(spark):
    days = [(1, UP, UP, 100.0), (2, DOWN, UP, 110.0), (3, FLAT, UP, 99.0), (4, UP, UP, 198.0), (6, UP, UP, 50.0), (7, UP, UP, None), (8, UP, UP, 60.0)]
    row = analytics.sentiment_backtest(fact(spark, *days)).first()
    assert (row.pairs, row.trades, row.wins) == (3, 2, 2)
    assert row.strategy_growth == pytest.approx(1.1 * 1.1)
    assert row.hold_growth == pytest.approx(1.98)


def test_quality_trend_adds_up_to_the_quality_report(spark, sf001):
    totals = {}
    for r in batch.silver_quality_trend(spark, sf001).collect():
        assert r.violation_share == r.violations / r.checked
        v, c = totals.get((r.table_name, r.rule), (0, 0))
        totals[r.table_name, r.rule] = (v + r.violations, c + r.checked)
    report = batch.quality_report(spark, sf001).filter("table_name LIKE 'bronze%'").collect()
    assert totals == {(r.table_name, r.rule): (r.violations, r.checked) for r in report}
