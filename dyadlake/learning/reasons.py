"""Persona classification and topic clustering on the personas' stated reasons."""

from pyspark.ml import Pipeline
from pyspark.ml.classification import NaiveBayes
from pyspark.ml.feature import IDF, HashingTF, Normalizer, StringIndexer
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from dyadlake.functions.literals import string_array
from dyadlake.functions.measures import sums
from dyadlake.functions.text import extract_terms
from dyadlake.learning.holdout import is_held_out
from dyadlake.learning.kmeans import fit_clusters
from dyadlake.operators.calls import deduplicate_calls
from dyadlake.schemas import conform_to_schema, empty_dataframe
from dyadlake.sources.scratch import materialize

# Terms are hashed into this many features. Allow several times the size of the vocabulary.
PERSONA_FEATURES = 2**18
TOPIC_FEATURES = 2**15

TOPICS_SCHEMA = """
    persona STRING, model STRING, action STRING, topic INT, top_terms STRING, n_reasons BIGINT,
    share DOUBLE"""


def _select_stated_reasons(calls: DataFrame, *columns: str) -> DataFrame:
    return deduplicate_calls(
        calls.where("NOT fallback AND reasoning != ''"), "reasoning", *columns
    )


def predict_persona_from_reason(
    calls: DataFrame, n_features: int = PERSONA_FEATURES
) -> DataFrame:
    """Predict the persona for each held-out reason using naive Bayes on its terms.

    The prediction is null if the training set is empty.
    """
    examples = materialize(
        _select_stated_reasons(calls, "match_id", "model", "persona")
    )
    hashing_tf = HashingTF(
        inputCol="terms", outputCol="features", numFeatures=n_features, binary=True
    )
    features = hashing_tf.transform(
        examples.withColumn("terms", extract_terms("reasoning"))
    )
    training = features.where(~is_held_out())
    held_out = features.where(is_held_out())

    indexer = StringIndexer(
        inputCol="persona", outputCol="label", stringOrderType="alphabetAsc"
    )
    indexer_model = indexer.fit(training)
    if len(indexer_model.labels) < 2:
        predicted = F.lit(next(iter(indexer_model.labels), None)).cast("string")
        confidence = F.when(predicted.isNotNull(), 1.0)
    else:
        held_out = (
            NaiveBayes(smoothing=0.1)
            .fit(indexer_model.transform(training))
            .transform(held_out)
        )
        predicted = string_array(indexer_model.labels)[F.col("prediction").cast("int")]
        confidence = F.array_max(vector_to_array(F.col("probability")))
    return held_out.select(
        "call_seq",
        "model",
        "persona",
        predicted.alias("predicted"),
        confidence.alias("confidence"),
    )


def reason_topics(
    calls: DataFrame,
    n_topics: int = 8,
    n_top_terms: int = 6,
    n_features: int = TOPIC_FEATURES,
) -> DataFrame:
    """Cluster reasons by TF-IDF and return the topic distribution per persona, model and action.

    Reasons with no terms are counted under a null topic, so each distribution sums to 1.
    """
    group_keys = ["persona", "model", "action"]
    reason_counts = (
        _select_stated_reasons(calls, *group_keys)
        .groupBy(*group_keys, "reasoning")
        .count()
    )
    terms = F.array_sort(F.array_distinct(extract_terms("reasoning"))).alias("terms")
    reasons = materialize(
        reason_counts.groupBy(*group_keys, terms).agg(F.sum("count").alias("n_reasons"))
    )
    if reasons.isEmpty():
        return empty_dataframe(calls.sparkSession, TOPICS_SCHEMA)

    clustered = materialize(_with_topic(reasons, n_topics, n_features))
    topic_counts = clustered.groupBy(*group_keys, "topic").agg(*sums("n_reasons"))
    share = F.col("n_reasons") / F.sum("n_reasons").over(
        Window.partitionBy(*group_keys)
    )
    with_top_terms = topic_counts.join(
        _top_terms(clustered, n_top_terms), "topic", "left"
    )
    return conform_to_schema(with_top_terms.withColumn("share", share), TOPICS_SCHEMA)


def _with_topic(reasons: DataFrame, n_topics: int, n_features: int) -> DataFrame:
    """Add a `topic` column by clustering the reasons' TF-IDF vectors.

    Terms are hashed, so the vocabulary is never truncated or collected to the driver.
    """
    stages = [
        HashingTF(
            inputCol="terms", outputCol="counts", numFeatures=n_features, binary=True
        ),
        IDF(inputCol="counts", outputCol="weighted"),
        Normalizer(inputCol="weighted", outputCol="features"),
    ]
    features = Pipeline(stages=stages).fit(reasons).transform(reasons)
    has_terms = F.size("terms") > 0
    assign_clusters = fit_clusters(
        features.where(has_terms), F.col("n_reasons"), n_topics, tolerance=0.01
    )
    topic = F.when(has_terms, F.col("cluster")).alias("topic")
    return assign_clusters(features).select(*reasons.columns, topic)


def _top_terms(clustered: DataFrame, n_terms: int) -> DataFrame:
    """Return each topic's most salient terms: those frequent in it and rare in other topics."""
    topic_terms = clustered.withColumn("term", F.explode("terms")).groupBy(
        "topic", "term"
    )
    topic_share = F.col("n_reasons") / F.sum("n_reasons").over(
        Window.partitionBy("term")
    )
    rank_window = Window.partitionBy("topic").orderBy(F.desc("salience"), "term")
    sorted_terms = F.sort_array(F.collect_list(F.struct("position", "term")))["term"]
    return (
        topic_terms.agg(*sums("n_reasons"))
        .withColumn("salience", F.col("n_reasons") * topic_share**2)
        .withColumn("position", F.row_number().over(rank_window))
        .where(F.col("position") <= n_terms)
        .groupBy("topic")
        .agg(F.array_join(sorted_terms, " ").alias("top_terms"))
    )
