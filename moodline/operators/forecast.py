"""Forecasts of a coin's price direction from the days before, and how good they are.

One logistic regression serves all coins. What it sees of a day are the mood, attention and
price moves of earlier days; it is fitted on days before the tested ones and, for long test
periods, again every ``REFIT_DAYS``, always on earlier days only.
"""

from __future__ import annotations

import datetime as dt
from functools import reduce

from pyspark.ml import Pipeline
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import StandardScaler, VectorAssembler
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

TEST_FROM = "2025-07-01"
REFIT_DAYS = 31
UP, DOWN = "positive_day", "negative_day"
FEATURES = ["mood", "mood_share", "mood_week", "attention", "move", "move_week", "market"]


def earlier_days(fact: DataFrame) -> DataFrame:
    """Fact rows with what was known of their coin before that day; 0 where nothing was."""
    net = F.col("positive_mentions") - F.col("negative_mentions")
    change = F.greatest(F.lit(-50.0), F.least(F.lit(50.0), F.coalesce("price_change_pct", F.lit(0.0))))
    market = fact.groupBy("event_date").agg(F.avg(change).alias("_market"))
    days = fact.join(market, "event_date").select(
        "symbol",
        "event_date",
        "price_direction",
        F.signum(net).cast("double").alias("_mood"),
        (net / F.greatest("total_mentions", F.lit(1))).alias("_share"),
        F.log1p(F.col("total_mentions").cast("double")).alias("_attention"),
        change.alias("_change"),
        "_market",
    )
    # A coin has one row a day, and calendar days without one count as such.
    day = F.unix_date("event_date")
    yesterday = Window.partitionBy("symbol").orderBy(day).rangeBetween(-1, -1)
    week = Window.partitionBy("symbol").orderBy(day).rangeBetween(-7, -1)
    known = {
        "mood": F.max("_mood").over(yesterday),
        "mood_share": F.max("_share").over(yesterday),
        "mood_week": F.avg("_mood").over(week),
        "attention": F.max("_attention").over(yesterday),
        "move": F.max("_change").over(yesterday),
        "move_week": F.avg("_change").over(week),
        "market": F.max("_market").over(yesterday),
    }
    return days.select("symbol", "event_date", "price_direction", *(F.coalesce(c, F.lit(0.0)).alias(n) for n, c in known.items()))


def forecast_directions(fact: DataFrame, test_from: str = TEST_FROM, refit_days: int = REFIT_DAYS) -> DataFrame:
    """``symbol``, ``event_date``, ``forecast``, ``up_probability`` and the actual ``price_direction`` of every day from ``test_from`` on.

    Only days on which the price moved are learnt from and forecast. Where the earlier days know one
    direction only, that is the forecast, and without any it is a rise.
    """
    days = earlier_days(fact).filter(F.col("price_direction").isin(UP, DOWN)).withColumn("label", (F.col("price_direction") == UP).cast("double"))
    last = days.agg(F.max("event_date")).first()[0]
    start = dt.date.fromisoformat(test_from)
    forecasts = []
    while last and start <= last:  # a step for each refit_days of the calendar
        end = start + dt.timedelta(days=refit_days)
        known, tested = days.filter(F.col("event_date") < F.lit(start)), days.filter(F.col("event_date").between(F.lit(start), F.lit(end - dt.timedelta(days=1))))
        seen = {r[0] for r in known.select("label").distinct().collect()}
        if len(seen) == 2:
            stages = [
                VectorAssembler(inputCols=FEATURES, outputCol="_raw"),
                StandardScaler(inputCol="_raw", outputCol="_features"),
                LogisticRegression(featuresCol="_features", regParam=0.01, maxIter=50),
            ]
            # Sorted, so that sums of floats and with them the model do not depend on how rows are dealt.
            _, scaler, model = Pipeline(stages=stages).fit(known.coalesce(1).sortWithinPartitions("event_date", "symbol")).stages
            # Written out, as a fitted model of two classes holds its session, which cannot go to tasks once it has observed metrics.
            terms = [F.col(f) * float(w / s) for f, w, s in zip(FEATURES, model.coefficients, scaler.std) if s]
            tested = tested.withColumn("up_probability", 1 / (1 + F.exp(-sum(terms, F.lit(float(model.intercept))))))
        else:
            tested = tested.withColumn("up_probability", F.lit(max(seen, default=1.0)))
        forecasts.append(tested)
        start = end
    none = days.limit(0).withColumn("up_probability", F.lit(0.0))
    found = reduce(lambda a, b: a.unionByName(b, allowMissingColumns=True), forecasts, none)
    return found.select("symbol", "event_date", F.when(F.col("up_probability") >= 0.5, UP).otherwise(DOWN).alias("forecast"), "up_probability", "price_direction")


def forecast_quality(fact: DataFrame, test_from: str = TEST_FROM) -> DataFrame:
    """Per coin: tested days, how many forecasts were right, and how many always naming the direction commoner before would get right."""
    before = fact.filter(F.col("event_date") < F.lit(test_from).cast("date")).groupBy("symbol").agg(
        (F.count_if(F.col("price_direction") == UP) >= F.count_if(F.col("price_direction") == DOWN)).alias("_rises")
    )
    commoner = F.when(F.coalesce("_rises", F.lit(True)), UP).otherwise(DOWN)
    tested = forecast_directions(fact, test_from).join(before, "symbol", "left").groupBy("symbol").agg(
        F.count("*").alias("tested"),
        F.count_if(F.col("forecast") == F.col("price_direction")).alias("model_right"),
        F.count_if(commoner == F.col("price_direction")).alias("baseline_right"),
    )
    return tested.select(
        "symbol",
        "tested",
        "model_right",
        (F.col("model_right") / F.col("tested")).alias("model_accuracy"),
        "baseline_right",
        (F.col("baseline_right") / F.col("tested")).alias("baseline_accuracy"),
    )
