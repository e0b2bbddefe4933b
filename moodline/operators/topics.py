"""Topics of post titles and their weight per coin and day."""

from __future__ import annotations

from pyspark.ml.clustering import LDA
from pyspark.ml.feature import CountVectorizerModel, StopWordsRemover
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

TOPICS = 8
VOCABULARY = 20_000
SHOWN_WORDS = 6


def title_topics(posts: DataFrame, topics: int = TOPICS, passes: int = 20, seed: int = 7) -> DataFrame:
    """Per symbol, day and topic: its mean weight in the day's titles, and its commonest words.

    ``posts`` holds ``title``, ``day`` and the tickers ``symbols`` of each post. Words are three or more letters
    long, less common English ones. A title without any known word takes no part. ``posts`` is
    read several times: store it first if it is costly.
    """
    words = F.regexp_extract_all(F.lower("title"), F.lit(r"\p{L}{3,}"), F.lit(0))
    told = StopWordsRemover(inputCol="_all", outputCol="_words").transform(posts.withColumn("_all", words)).filter(F.size("_words") > 0)
    schema = "symbol string, day date, topic int, weight double, words array<string>"
    if told.isEmpty():
        return posts.sparkSession.createDataFrame([], schema)
    commonest = told.select(F.explode("_words").alias("word")).groupBy("word").count().orderBy(F.desc("count"), "word").limit(VOCABULARY)
    vocabulary = [r.word for r in commonest.collect()]  # in an order of its own, so that a seed gives the same topics again
    counted = CountVectorizerModel.from_vocabulary(vocabulary, "_words", "features").transform(told)
    model = LDA(k=topics, maxIter=passes, seed=seed, optimizer="online", subsamplingRate=0.2).fit(counted)
    described = model.describeTopics(SHOWN_WORDS).select("topic", "termIndices").collect()
    shown = posts.sparkSession.createDataFrame([(r.topic, [vocabulary[i] for i in r.termIndices]) for r in described], "topic int, words array<string>")
    weights = model.transform(counted).select("day", F.explode("symbols").alias("symbol"), F.posexplode(vector_to_array("topicDistribution")).alias("topic", "weight"))
    daily = weights.groupBy("symbol", "day", "topic").agg(F.avg("weight").alias("weight"))
    return daily.join(F.broadcast(shown), "topic").select("symbol", "day", "topic", "weight", "words")  # one row per topic
