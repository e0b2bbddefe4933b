"""Data-quality rules: drop, warn (count) and fail, plus quarantine copies.

A rule holds only when its predicate is TRUE; FALSE and NULL are violations.
"""

from __future__ import annotations

import logging
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Observation
from pyspark.sql import functions as F

from moodline import config
from moodline.config import Rule

log = logging.getLogger(__name__)


def holds(rule: Rule) -> Column:
    """TRUE where the rule holds; a NULL predicate counts as broken."""
    return F.coalesce(F.expr(rule.predicate), F.lit(False))


def all_hold(rules: Sequence[Rule]) -> Column:
    out = F.lit(True)
    for r in rules:
        out = out & holds(r)
    return out


def expect_drop(df: DataFrame, rules: Sequence[Rule]) -> DataFrame:
    """Remove rows that break any rule."""
    return df.filter(all_hold(rules))


def violation_counts(df: DataFrame, rules: Sequence[Rule]) -> list[Column]:
    """Aggregate columns ``<rule name>`` counting rows that break each rule."""
    return [F.count_if(~holds(r)).alias(r.name) for r in rules]


def expect_warn(df: DataFrame, rules: Sequence[Rule], name: str = "warn") -> tuple[DataFrame, Observation]:
    """Keep every row and count violations per rule as the rows flow past.

    Returns the frame to keep using and an ``Observation`` whose ``get`` holds
    ``{rule name: violations}`` once an action over the frame has run. The counts
    are gathered in the same pass as that action (no second scan).
    """
    obs = Observation(name)
    observed = df.observe(obs, F.count(F.lit(1)).alias("_rows"), *violation_counts(df, rules))
    return observed, obs


def expect_fail(df: DataFrame, rules: Sequence[Rule]) -> DataFrame:
    """Abort the running job when any row breaks a rule.

    Implemented as a filter that always keeps the row but raises on a broken
    rule, so the check runs before the sink and cannot be pruned away.
    """
    out = df
    for r in rules:
        msg = f"quality rule {r.name} failed: {r.predicate}"
        out = out.filter(F.assert_true(holds(r), msg).isNull())
    return out


def quarantine(df: DataFrame, rules: Sequence[Rule]) -> DataFrame:
    """Copy of the rows that break any rule (the rows are not removed elsewhere)."""
    return df.filter(~all_hold(rules))


def quarantine_posts(raw_posts: DataFrame) -> DataFrame:
    """Raw posts with NULL or blank text, NULL community or NULL keyword."""
    return quarantine(raw_posts, config.POSTS_QUARANTINE_RULES)


def quarantine_prices(raw_prices: DataFrame) -> DataFrame:
    """Raw candles with a NULL symbol, timestamp or price."""
    return quarantine(raw_prices, config.PRICES_QUARANTINE_RULES)


def rule_report(df: DataFrame, table_name: str, rules: Sequence[Rule]) -> DataFrame:
    """One row per rule: table_name, rule, action, violations, checked."""
    agg = df.agg(F.count(F.lit(1)).alias("_checked"), *violation_counts(df, rules))
    stack = ", ".join(
        f"'{r.name}', '{r.action}', `{r.name}`" for r in rules
    )
    return agg.select(
        F.lit(table_name).alias("table_name"),
        F.expr(f"stack({len(rules)}, {stack}) AS (rule, action, violations)"),
        F.col("_checked").alias("checked"),
    ).select(
        "table_name",
        "rule",
        "action",
        F.col("violations").cast("bigint").alias("violations"),
        F.col("checked").cast("bigint").alias("checked"),
    )


def log_observation(obs: Observation, table_name: str) -> dict:
    """Log the warn-rule counts gathered by :func:`expect_warn` and return them."""
    counts = dict(obs.get)
    log.warning("warn-rule violations on %s: %s", table_name, counts)
    return counts
