"""Detect comments whose text is inconsistent with their rating."""

from pyspark.ml.classification import NaiveBayes
from pyspark.ml.feature import HashingTF
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillhouse.functions.text import all_matches
from tillhouse.functions.values import is_blank
from tillhouse.storage import stage

_NUM_FEATURES = 1 << 16


def comment_rating_model(comments: DataFrame, cutoff_ms: int) -> DataFrame:
    """Train a rating classifier on the text of comments before `cutoff_ms`, and predict ratings for the rest.

    Chinese text has no spaces between words, so the features are binary indicators of character bigrams.
    Naive Bayes trains on them in a single aggregation. The prediction is null if there are no training rows.
    """
    non_blank = stage(
        comments.filter(~is_blank("comment_txt")).select(
            "id", "appraise", "ts_ms", "comment_txt"
        )
    )
    bigrams = non_blank.withColumn(
        "pairs", all_matches(F.lower("comment_txt"), "(?s)(?=(..?)).", 1)
    )
    features = HashingTF(
        inputCol="pairs", outputCol="features", numFeatures=_NUM_FEATURES, binary=True
    ).transform(bigrams)
    training_set = features.filter(F.col("ts_ms") < cutoff_ms)
    scoring_set = features.filter(F.col("ts_ms") >= cutoff_ms)

    # Ratings are low-cardinality codes from the shop's dictionary table, so they are safe to collect.
    ratings = sorted(
        row.appraise for row in training_set.select("appraise").distinct().collect()
    )
    if len(ratings) > 1:
        labelled = training_set.withColumn(
            "label", F.array_position(F.lit(ratings), F.col("appraise")) - 1
        )
        scoring_set = NaiveBayes(smoothing=0.1).fit(labelled).transform(scoring_set)
        predicted_rating = F.get(F.lit(ratings), F.col("prediction").cast("int"))
    else:
        predicted_rating = F.lit(ratings[0] if ratings else None).cast("string")

    predictions = scoring_set.select(
        "id", "appraise", predicted_rating.alias("predicted_appraise")
    )
    is_mismatch = F.coalesce(
        F.col("predicted_appraise") != F.col("appraise"), F.lit(False)
    )
    return predictions.withColumn("disagrees", is_mismatch)
