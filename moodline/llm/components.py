"""Connected components of a graph given as a table of links."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from moodline.session import run_folder
from moodline.sources.storage import materialize

MAX_ROUNDS = 60


def _towards_least(links: DataFrame, larger_only: bool) -> DataFrame:
    """Link the neighbours of every node to the least of them and itself: the larger ones, or the node and the smaller ones."""
    if larger_only:
        near = links.union(links.select("b", "a")).toDF("node", "near")
        least = near.groupBy("node").agg(F.least("node", F.min("near")).alias("least"))
        moved = near.join(least, "node").filter("near > node").select("near", "least")
    else:
        least = links.groupBy("a").agg(F.min("b").alias("least"))
        moved = links.join(least, "a").select(F.col("b").alias("near"), "least").union(least.select("a", "least"))
    return moved.filter("near <> least").distinct().toDF("a", "b")


def component_ids(links: DataFrame) -> DataFrame:
    """``node`` and ``component_id``, the least node it is linked with over any number of steps.

    ``links`` has two columns of whole numbers, in any order and repeated at will; nodes
    without a link do not appear. Stars around larger and smaller neighbours alternate until
    nothing changes, which takes few rounds even for long chains. Each round is stored.
    """
    folder = run_folder(links.sparkSession, "components")
    a, b = links.columns
    ordered = links.select(F.greatest(a, b).alias("a"), F.least(a, b).alias("b")).filter("a <> b").distinct()
    current = materialize(ordered, f"{folder}/0")
    state = None
    for i in range(1, MAX_ROUNDS):
        seen = current.agg(F.count("*"), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first()
        if seen == state or not seen[0]:
            break
        state = seen
        current = materialize(_towards_least(_towards_least(current, True), False), f"{folder}/{i}")
    else:
        raise RuntimeError(f"components did not settle in {MAX_ROUNDS} rounds")
    return current.select(F.col("a").alias("node"), F.col("b").alias("component_id")).union(current.select("b", "b").distinct())
