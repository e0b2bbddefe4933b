"""A learned sentiment classifier for post titles (Spark ML), trained on human labels.

Titles are lower-cased, split into words, extended with word pairs, hashed
into a fixed-width term-frequency vector, weighted by inverse document
frequency and fed to a multinomial logistic regression. Training and scoring
run as Spark ML stages on the executors; the model is a few hashed weights, so
it is saved next to the tables and reused by later refinements.
"""

from __future__ import annotations

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import (
    IDF,
    HashingTF,
    IndexToString,
    NGram,
    RegexTokenizer,
    SQLTransformer,
    StringIndexer,
    StringIndexerModel,
)
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from moodline.functions import text as tf

from moodline.operators.analytics import majority_labels
from moodline.session import run_folder

LABELS = ("positive", "negative", "neutral")


def training_set(silver_posts: DataFrame, post_labels: DataFrame) -> DataFrame:
    """Silver posts with text and a clear majority human label (ties and NULL-only left out)."""
    majority = majority_labels(post_labels).filter(F.col("majority").isin(*LABELS)).select("post_id", "majority")
    return silver_posts.filter(F.col("text").isNotNull()).select("post_id", "text").join(majority, "post_id")


def sentiment_pipeline(num_features: int = 1 << 16, reg: float = 0.01, max_iter: int = 50) -> Pipeline:
    words = RegexTokenizer(inputCol="text", outputCol="_words", pattern=r"[^\p{L}\p{N}']+", toLowercase=True)
    pairs = NGram(n=2, inputCol="_words", outputCol="_pairs")
    terms = SQLTransformer(statement="SELECT *, concat(_words, _pairs) AS _terms FROM __THIS__")
    tf = HashingTF(inputCol="_terms", outputCol="_tf", numFeatures=num_features)
    idf = IDF(inputCol="_tf", outputCol="_features", minDocFreq=0)
    target = StringIndexer(inputCol="majority", outputCol="_label", stringOrderType="alphabetAsc", handleInvalid="skip")
    model = LogisticRegression(
        featuresCol="_features", labelCol="_label", predictionCol="_prediction", probabilityCol="_probability",
        rawPredictionCol="_raw", family="multinomial", regParam=reg, maxIter=max_iter,
    )
    return Pipeline(stages=[words, pairs, terms, tf, idf, target, model])


def train(training: DataFrame, **params) -> PipelineModel:
    """Fit the classifier; the model is stored and read back.

    Fresh from its fit, a model of two labels holds its session, which cannot go to tasks once it has observed metrics.
    """
    path = run_folder(training.sparkSession, "fitted")
    sentiment_pipeline(**params).fit(training).write().save(path)
    return PipelineModel.load(path)


def predict(model: PipelineModel, posts: DataFrame) -> DataFrame:
    """Posts with ``sentiment_label`` from the model (NULL for NULL text); other columns kept."""
    indexer = next(s for s in model.stages if isinstance(s, StringIndexerModel))
    scoring = PipelineModel(stages=[s for s in model.stages if s is not indexer])
    marked = posts.withColumn("_no_text", F.col("text").isNull()).withColumn("text", F.coalesce("text", F.lit("")))
    scored = scoring.transform(marked)
    labels = indexer.labels
    to_label = IndexToString(inputCol="_prediction", outputCol="_predicted", labels=labels)
    out = to_label.transform(scored).withColumn("sentiment_label", F.when(~F.col("_no_text"), F.col("_predicted")))
    out = out.withColumn("text", F.when(~F.col("_no_text"), F.col("text")))
    return out.select(*(c for c in posts.columns if c != "sentiment_label"), "sentiment_label")


def as_classifier(model: PipelineModel):
    """Wrap a trained model as the ``classifier`` hook of the post refinement."""
    return lambda df: predict(model, df)


def held_out_agreement(training: DataFrame, seed: int = 7, **params) -> dict[str, float]:
    """Train on a random half, label the other half: share agreeing with the majority
    label, next to the share for the lexicon labels of the same posts."""
    train_half, test_half = training.randomSplit([0.5, 0.5], seed=seed)
    model = train(train_half, **params)
    labelled = predict(model, test_half.select("post_id", "text", "majority"))
    lexicon = tf.score_label(tf.lexicon_score(F.col("text")), F.col("text"))
    return labelled.agg(
        F.count(F.lit(1)).alias("posts"),
        F.avg((F.col("sentiment_label") == F.col("majority")).cast("double")).alias("model_agreement"),
        F.avg((lexicon == F.col("majority")).cast("double")).alias("lexicon_agreement"),
    ).first().asDict()
