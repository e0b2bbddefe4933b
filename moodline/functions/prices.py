"""Column expressions over prices, dates and day directions."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from moodline import config

FOUR_HOURS_MICROS = 4 * 3600 * 1_000_000


def pct_change(open_price: Column, close_price: Column, digits: int | None = 2) -> Column:
    """``(close - open) / open * 100``, NULL for a NULL price or a zero open.

    Rounded half away from zero on the decimal value (1.005 -> 1.01) unless
    ``digits`` is None.
    """
    raw = F.try_divide(close_price - open_price, open_price) * F.lit(100.0)
    return raw if digits is None else F.round(raw, digits)


def rounded_pct(numerator: Column, denominator: Column, digits: int = 2) -> Column:
    """``100 * numerator / denominator`` rounded half away from zero, NULL on zero."""
    return F.round(F.try_divide(numerator.cast("double") * F.lit(100.0), denominator.cast("double")), digits)


def sentiment_direction(positive: Column, negative: Column) -> Column:
    """positive_day / negative_day by the larger count; a tie or missing counts is neutral_day."""
    return (
        F.when(positive > negative, F.lit(config.POSITIVE_DAY))
        .when(negative > positive, F.lit(config.NEGATIVE_DAY))
        .otherwise(F.lit(config.NEUTRAL_DAY))
    )


def price_direction(change_pct: Column) -> Column:
    """positive_day / negative_day by the sign of the rounded change; zero or NULL is price_flat."""
    return (
        F.when(change_pct > 0, F.lit(config.POSITIVE_DAY))
        .when(change_pct < 0, F.lit(config.NEGATIVE_DAY))
        .otherwise(F.lit(config.PRICE_FLAT))
    )


def aligned(sent_dir: Column, price_dir: Column) -> Column:
    """1 when both directions are positive_day or both negative_day, else 0."""
    both = (sent_dir == price_dir) & sent_dir.isin(config.POSITIVE_DAY, config.NEGATIVE_DAY)
    return F.when(F.coalesce(both, F.lit(False)), F.lit(1)).otherwise(F.lit(0)).cast("int")


def utc_day(ts: Column) -> Column:
    """Calendar day of a timestamp in the session zone (pinned to UTC by the jobs)."""
    return F.to_date(ts)


def day_number(d: Column) -> Column:
    """Days since 1970-01-01, for calendar-range windows."""
    return F.unix_date(d)


def on_four_hour_grid(ts: Column) -> Column:
    """True when the timestamp is a whole multiple of four hours since midnight UTC."""
    return (F.unix_micros(ts) % F.lit(FOUR_HOURS_MICROS)) == 0


def hours_between(later: Column, earlier: Column) -> Column:
    """``later - earlier`` in hours as a double (both timestamps)."""
    return (F.unix_micros(later) - F.unix_micros(earlier)).cast("double") / F.lit(3600.0 * 1_000_000)


def correlation(x: Column, y: Column) -> Column:
    """Aggregate: Pearson correlation over rows with both values; NULL below two rows or if either never varies."""
    both = x.isNotNull() & y.isNotNull()
    spread = F.sqrt(F.var_samp(F.when(both, x)) * F.var_samp(F.when(both, y)))
    return F.covar_samp(x, y) / F.nullif(spread, F.lit(0.0))
