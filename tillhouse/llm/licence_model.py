"""Train the paragraph classifier used by licence scans: logistic regression over sparse word n-grams."""

from collections import Counter
from collections.abc import Mapping, Sequence
from dataclasses import dataclass

import numpy as np
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import CountVectorizerModel
from pyspark.ml.functions import vector_to_array
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tillhouse.functions.measures import alias_columns
from tillhouse.llm.frames import Workspace, literal_table, or_empty
from tillhouse.llm.licence_notices import HARD_NEGATIVES, NOTICES

# Class label for paragraphs that state no licence, or a licence outside the known families.
UNKNOWN = "unknown"

# English stop words. N-grams made up only of these carry no licence signal and would match every paragraph.
_STOP_WORDS = "a an and any are as at be by for from has in is it of on or that the this to was with you".split()
_HOLDOUT_MODULUS = 4


@dataclass(frozen=True)
class LicenceModel:
    """Linear classifier with calibrated `weights` indexed by `ngrams` and `families`. The first family is `UNKNOWN`.

    `templates` holds each family's notices as lists of n-gram indices.
    """

    families: list[str]
    ngrams: list[str]
    weights: list[list[float]]
    intercepts: list[float]
    templates: list[list[list[int]]]
    held_out_accuracy: float

    def specificities(self) -> list[float]:
        """Return each n-gram's word count divided by the number of families whose templates contain it."""
        family_counts = Counter(
            idx
            for family_templates in self.templates
            for idx in set().union(*family_templates)
        )
        return [
            len(ngram.split()) / max(family_counts[idx], 1)
            for idx, ngram in enumerate(self.ngrams)
        ]


def words(text: str | Column) -> Column:
    """Tokenize text into lowercase alphanumeric words, normalizing "licence" to the American spelling."""
    normalized = F.replace(F.lower(or_empty(text)), F.lit("licence"), F.lit("license"))
    return F.regexp_extract_all(normalized, F.lit(r"[\p{L}\p{N}]+"), 0)


def word_ngrams(column: str) -> Column:
    """Return the unigrams and bigrams of an array column of words."""
    bigrams = F.transform(
        F.slice(column, 2, F.size(column)),
        lambda word, i: F.concat_ws(" ", F.get(column, i), word),
    )
    return F.concat(column, bigrams)


def generate_notice_examples(
    spark: SparkSession,
    notices: Mapping[str, Sequence[str]] = NOTICES,
    num_variants: int = 40,
) -> DataFrame:
    """Generate labelled paragraphs (`text`, `family`) from the notices and hard negatives, with 1/8 word dropout."""
    sentences = [
        (text, family)
        for family, texts in {**notices, UNKNOWN: HARD_NEGATIVES}.items()
        for text in texts
    ]
    sentences_df = literal_table(spark, sentences, text="string", family="string")
    variants_df = sentences_df.withColumn(
        "variant", F.explode(F.sequence(F.lit(1), F.lit(num_variants)))
    )
    sampled_words = F.filter(
        F.split("text", " "),
        lambda _, i: F.pmod(F.xxhash64("text", "variant", i), F.lit(8)) != 0,
    )
    return variants_df.select(F.array_join(sampled_words, " ").alias("text"), "family")


def train_licence_model(
    examples: DataFrame,
    notices: Mapping[str, Sequence[str]] = NOTICES,
    max_examples: int = 20_000,
    max_ngrams: int = 20_000,
) -> LicenceModel:
    """Fit a model to the `notices` and to labelled paragraphs (`text`, `family`).

    At most `max_examples` examples are sampled, by hash. A family that is null or missing from `notices` is
    labelled `UNKNOWN`. To bound the model size, the vocabulary is limited to the notices' n-grams plus the
    `max_ngrams` most frequent in the examples. A quarter of the distinct texts is held out to calibrate the
    temperature and the unknown class's offset.
    """
    spark = examples.sparkSession
    families = [UNKNOWN, *notices]
    sample_df = (
        examples.select("text", "family")
        .orderBy(F.xxhash64("text"), "family")
        .limit(max_examples)
    )
    split = F.when(
        F.pmod(F.hash("text"), F.lit(_HOLDOUT_MODULUS)) == 0, "held out"
    ).otherwise("fitted")
    notice_rows = [
        (text, family, "template")
        for family, texts in notices.items()
        for text in texts
    ]
    labelled_df = sample_df.withColumn("role", split).union(
        literal_table(
            spark,
            [*notice_rows, ("", UNKNOWN, "fitted")],
            text="string",
            family="string",
            role="string",
        )
    )
    label = F.greatest(F.array_position(F.lit(families), F.col("family")) - 1, F.lit(0))
    df = labelled_df.select("role", *alias_columns(label=label, words=words("text")))
    with Workspace(spark) as workspace:
        df = workspace.stage(
            df.select(
                "role",
                "label",
                _filter_informative_ngrams(word_ngrams("words")).alias("ngrams"),
            ).coalesce(1)
        )
        templates = df.filter(F.col("role") == "template").collect()
        vocabulary = sorted(
            {
                *_most_frequent_ngrams(df, max_ngrams),
                *(ngram for row in templates for ngram in row.ngrams),
            }
        )
        weights, intercepts, accuracy = _fit(df, vocabulary)
    ngram_to_idx = {ngram: idx for idx, ngram in enumerate(vocabulary)}
    templates_by_family = [
        [
            sorted(ngram_to_idx[ngram] for ngram in row.ngrams)
            for row in templates
            if row.label == idx and row.ngrams
        ]
        for idx in range(len(families))
    ]
    return LicenceModel(
        families,
        vocabulary,
        weights.tolist(),
        intercepts.tolist(),
        templates_by_family,
        accuracy,
    )


def _filter_informative_ngrams(ngrams: Column) -> Column:
    def has_non_stop_word(ngram: Column) -> Column:
        return F.exists(F.split(ngram, " "), lambda word: ~word.isin(_STOP_WORDS))

    return F.filter(F.array_distinct(ngrams), has_non_stop_word)


def _most_frequent_ngrams(df: DataFrame, limit: int) -> list[str]:
    train_ngrams = df.filter(F.col("role") == "fitted").select(
        F.explode("ngrams").alias("ngram")
    )
    ngram_counts = (
        train_ngrams.groupBy("ngram")
        .count()
        .filter(F.col("count") > 1)
        .orderBy(F.desc("count"), "ngram")
    )
    return [row.ngram for row in ngram_counts.limit(limit).collect()]


def _fit(df: DataFrame, vocabulary: list[str]) -> tuple[np.ndarray, np.ndarray, float]:
    """Fit and calibrate the classifier, returning its weights, intercepts and held-out accuracy."""
    features_df = CountVectorizerModel.from_vocabulary(
        vocabulary, "ngrams", "features", binary=True
    ).transform(df)
    is_held_out = F.col("role") == "held out"
    estimator = LogisticRegression(
        family="multinomial", regParam=0.01, maxIter=30, tol=1e-4
    )
    model = estimator.fit(features_df.filter(~is_held_out))
    held_out = (
        model.transform(features_df.filter(is_held_out))
        .select(vector_to_array("rawPrediction"), "label")
        .collect()
    )
    weights = model.coefficientMatrix.toArray().T
    intercepts = model.interceptVector.toArray()
    if not held_out:
        return weights, intercepts, float("nan")
    logits, labels = (np.array(column) for column in zip(*held_out))
    inv_temperature, offsets = _calibrate(logits, labels)
    accuracy = float(
        np.mean((logits * inv_temperature + offsets).argmax(axis=1) == labels)
    )
    return weights * inv_temperature, intercepts * inv_temperature + offsets, accuracy


def _calibrate(logits: np.ndarray, labels: np.ndarray) -> tuple[float, np.ndarray]:
    """Grid-search for the inverse temperature and unknown-class offset that minimize log loss."""
    unknown_mask = np.eye(logits.shape[1])[0]

    def log_loss(params: tuple[float, np.ndarray]) -> float:
        scores = logits * params[0] + params[1]
        return float(
            np.mean(
                np.logaddexp.reduce(scores, axis=1)
                - scores[np.arange(len(labels)), labels]
            )
        )

    inv_temperatures = np.geomspace(0.25, 4, 17)
    offsets = np.linspace(-4, 4, 17)
    return min(
        (
            (scale, offset * unknown_mask)
            for scale in inv_temperatures
            for offset in offsets
        ),
        key=log_loss,
    )
