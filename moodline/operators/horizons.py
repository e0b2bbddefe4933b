"""What a bounded deduplication horizon would cost: repeats that slip through and keys that are lost."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

HORIZON_DAYS = (1, 7, 14, 30, 90)
DAY_MICROS = 86_400_000_000


def landing_micros(landing_file: Column) -> Column:
    """Landing time in a file name ``..._yyyyMMdd_HHmmss.json``, in microseconds since 1970; NULL without one."""
    stamp = F.regexp_extract(landing_file, r"(\d{8}_\d{6})\.json$", 1)
    return F.unix_micros(F.try_to_timestamp(F.nullif(stamp, F.lit("")), F.lit("yyyyMMdd_HHmmss")))


def kept_landings(landings: Column, horizon: int) -> Column:
    """How many of a key's landing times, ascending, are kept: those more than ``horizon`` after the last one kept."""
    start = F.struct(F.lit(None).cast("bigint").alias("last"), F.lit(0).cast("bigint").alias("kept"))

    def step(state: Column, at: Column) -> Column:
        caught = F.coalesce(at - state["last"] <= horizon, F.lit(False))
        return F.struct(F.when(caught, state["last"]).otherwise(at).alias("last"), (state["kept"] + F.when(caught, 0).otherwise(1)).alias("kept"))

    return F.aggregate(landings, start, step, lambda state: state["kept"])


def horizon_report(landed: DataFrame, feed: str, keys: Sequence[str], event_time: str, days: Sequence[int] = HORIZON_DAYS) -> DataFrame:
    """Per horizon: ``records``, ``repeats`` among them, repeats ``missed`` by the horizon and ``lost_keys``.

    A record is caught if one of its key was kept at most the horizon before it, else it is
    kept. A key is lost if all its records landed later than the horizon after their event.
    Records without a key, event or landing time are left out. There is a row for each
    horizon even without records. Each key is reduced to its landing times before the
    shuffle, so that a key with many records costs no more than the number of landings.
    """
    wanted = landed.select(*keys, F.unix_micros(event_time).alias("_event"), landing_micros(F.col("landing_file")).alias("_landed"))
    by_key = (
        wanted.dropna()
        .groupBy(*keys)
        .agg(
            F.count("*").alias("records"),
            F.min(F.col("_landed") - F.col("_event")).alias("delay"),
            F.sort_array(F.collect_set("_landed")).alias("landings"),
        )
    )
    totals = [F.sum("records").alias("records"), F.count("*").alias("keys")]
    for d in days:
        totals.append(F.sum(kept_landings(F.col("landings"), d * DAY_MICROS) - 1).alias(f"missed_{d}"))
        totals.append(F.count_if(F.col("delay") > d * DAY_MICROS).alias(f"lost_{d}"))
    one_row = by_key.agg(*totals).na.fill(0)
    rows = [
        F.struct(
            F.lit(feed).alias("feed"),
            F.lit(d).cast("int").alias("horizon_days"),
            F.col("records"),
            (F.col("records") - F.col("keys")).alias("repeats"),
            F.col(f"missed_{d}").alias("missed"),
            F.col(f"lost_{d}").alias("lost_keys"),
        )
        for d in days
    ]
    return one_row.select(F.inline(F.array(*rows)))

