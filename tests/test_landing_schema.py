"""Inference of landing schemas and validation of candle replies, on rows made up for the test."""

import pytest
from pyspark.sql import functions as F

from moodline.functions.payload import parsed_candles
from moodline.operators import analytics
from moodline.plans import batch
from moodline.sources import landing


def test_whole_numbers_leave_room_for_decimals(spark, tmp_path):
    root, schema_path = str(tmp_path / "landing"), str(tmp_path / "schema")
    spark.sql("SELECT 'a' AS id, 12 AS extra").write.json(f"{root}/posts_20250601_000000.json")
    landing.evolve_landing_schema(spark, root, schema_path, {})
    spark.sql("SELECT 'b' AS id, 12.5D AS extra").write.json(f"{root}/posts_20250602_000000.json")
    schema = landing.evolve_landing_schema(spark, root, schema_path, {})
    rows = spark.read.schema(schema).option("recursiveFileLookup", "true").json(root).collect()
    assert {r.id: r.extra for r in rows} == {"a": 12.0, "b": 12.5}
    assert landing.load_schema(spark, schema_path)[2] == 2


def test_a_failed_read_is_not_a_missing_schema(spark, tmp_path):
    assert landing.load_schema(spark, str(tmp_path / "none")) == (None, None, 0)
    with pytest.raises(Exception, match="(?i)scheme|filesystem"):
        landing.load_schema(spark, "nosuchstore://bucket/schema")


CANDLE = "[1719792000000, 1.5, 2, 1e0, 1.25]"


@pytest.mark.parametrize(
    ("payload", "candles"),
    [
        (f"[{CANDLE}]", 1),
        (f"\n[ {CANDLE} ,\t{CANDLE}]\n", 2),
        (f"[{CANDLE}] xyz", None),
        (f"[{CANDLE}]]", None),
        (f"[{CANDLE}", None),
        ('[[1719792000000, "NaN", 2, 1, 1]]', None),
        ("[[1719792000000, 1 5, 2, 1, 1]]", None),
        ("[[1719792000000, 1, 2, 1]]", None),
        ('{"error": "limit"}', None),
        ("[]", 0),
        ("", None),
        (None, None),
    ],
)
def test_only_valid_replies_give_candles(spark, payload, candles):
    row = spark.createDataFrame([(payload,)], "payload string").select(F.size(parsed_candles(F.col("payload"))).alias("n")).first()
    assert (None if row.n in (None, -1) else row.n) == candles


def test_title_words_of_any_length(spark):
    rows = [("p1", "c", "Up up to 5", 0.0), ("p1", "c", "Up up to 5", 0.0), ("p2", "c", "I go up", 60.0)]
    posts = spark.createDataFrame(rows, "post_id string, subreddit string, title string, created_utc double")
    found = [(r.rank, r.word, r.posts) for r in analytics.top_title_words(posts, k=2).orderBy("rank").collect()]
    assert found[0] == (1, "up", 2) and found[1][2] == 1


def test_distinct_posts_within_five_percent(spark, data_root):
    posts = batch.forum_posts(spark, f"{data_root}/sf0.1")
    exact = posts.groupBy("subreddit", F.to_date(F.timestamp_seconds("created_utc")).alias("day")).agg(F.countDistinct("post_id").alias("n"))
    off = analytics.approx_distinct_posts(posts).join(exact, ["subreddit", "day"]).filter(F.abs(F.col("posts_approx") - F.col("n")) > 0.05 * F.col("n"))
    assert off.count() == 0


def test_a_second_refresh_is_the_stored_table(spark):
    for value in (1, 2):
        batch.publish(spark, "made_up", spark.sql(f"SELECT {value} AS x"))
    assert [r.x for r in batch.stored_table(spark, "made_up").collect()] == [2]
