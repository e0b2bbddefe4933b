"""State of earlier micro-batches: merged over time, and read only where a batch needs it."""

import tempfile

from pyspark.sql import functions as F
from pyspark.sql.types import IntegerType, StringType, StructField, StructType

from moodline.streaming.generations import Generations
from moodline.streaming.refine import KEY_BUCKETS, key_bucket

SCHEMA = StructType([StructField("post_id", StringType()), StructField("bucket", IntegerType())])


def keys(spark, first, last):
    return spark.range(first, last).select(F.concat(F.lit("p"), "id").alias("post_id")).withColumn("bucket", key_bucket(["post_id"]))


def test_a_small_batch_reads_few_buckets(spark):
    stored = Generations(spark, tempfile.mkdtemp(prefix="moodline-keys-") + "/keys", SCHEMA, "bucket")
    stored.put(keys(spark, 0, 5000), 0)
    touched = [r.bucket for r in keys(spark, 10, 13).collect()]
    read = stored.read(1).filter(F.col("bucket").isin(touched))
    scan = read._jdf.queryExecution().executedPlan().collectLeaves().head()
    assert len(set(touched)) <= 3 and read.count() >= 3
    assert "PartitionFilters: [bucket" in scan.verboseString(1000) and read.count() < 5000 * 6 / KEY_BUCKETS


def test_folders_merge_and_retries_replace(spark):
    stored = Generations(spark, tempfile.mkdtemp(prefix="moodline-keys-") + "/keys", SCHEMA, "bucket", fan_out=3)
    for batch in range(11):
        stored.compact(batch)
        assert stored.read(batch).count() == batch * 10
        stored.put(keys(spark, 0, 500), batch)  # an attempt that failed later
        stored.put(keys(spark, batch * 10, batch * 10 + 10), batch)
    stored.compact(11)
    assert stored.live(11) == [(0, 8), (9, 9), (10, 10)]
    assert stored.read(9).count() == 90 and stored.read(11).distinct().count() == 110
