"""Stored tables leave nothing behind but their own files."""

import time
from pathlib import Path

from pyspark import SparkFiles
from pyspark.sql import functions as F

from moodline.sources.storage import SHUFFLE_CLEANUP, materialize


def test_shuffle_files_go_once_a_result_is_stored(spark, tmp_path):
    def shuffles():
        return {p.name for p in Path(SparkFiles.getRootDirectory()).parents[1].glob("blockmgr-*/*/shuffle_*")}

    rows = spark.range(20_000).groupBy((F.col("id") % 7_000).alias("k")).count()
    before, setting = shuffles(), spark.conf.get(SHUFFLE_CLEANUP)
    rows.write.parquet(str(tmp_path / "plain"))
    plain = shuffles() - before
    assert plain  # a plain write keeps them
    stored = materialize(rows, str(tmp_path / "stored"))
    for _ in range(50):
        left = shuffles() - before - plain
        if not left:
            break
        time.sleep(0.1)
    assert not left and spark.conf.get(SHUFFLE_CLEANUP) == setting
    assert sorted(stored.collect()) == sorted(rows.collect())
