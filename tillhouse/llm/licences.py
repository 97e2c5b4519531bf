"""Licence scans: a trained classifier names each paragraph's licence family, and a template confirms it.

Only SQL functions are used. Every paragraph's n-grams are looked up in the broadcast model, and only the
numbers of those that it knows are shuffled. A paragraph with none is of the unknown class.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillhouse.functions.measures import alias_columns
from tillhouse.llm.frames import (
    content_key,
    typed_literal,
    literal_table,
    or_empty,
    to_utf8_bytes,
)
from tillhouse.llm.licence_model import UNKNOWN, LicenceModel, word_ngrams, words

_NOTICES_TYPE = "array<struct<paragraph: int, family: string, probability: double, template_share: double>>"


def scan_licences(
    docs: DataFrame,
    model: LicenceModel,
    min_probability: float = 0.5,
    min_template_share: float = 0.6,
    paragraph_break: str = "\n",
) -> DataFrame:
    """For each of `docs` (`doc_id`, `text`): `doc_id`, `license`, `licenses` and `notices`.

    A paragraph is a notice if its likeliest class is a family with at least `min_probability`, and it has
    `min_template_share` of one of that family's templates, in which wording that many families use weighs little.
    `licenses` are the notices' families. `license` is that of the likeliest notice, the earliest of equals, and
    `unknown` for a text without any, as a null one is. Repeated rows get equal results. `paragraph_break` is a
    pattern; use `\\n\\s*\\n` for texts whose lines are wrapped.
    """
    key = content_key(to_utf8_bytes("text"), "doc_id").alias("key")
    texts = docs.select(key, or_empty("text").alias("text"))
    paragraphs = texts.select(
        "key",
        F.posexplode(F.split("text", paragraph_break)).alias("paragraph", "content"),
    )
    classified = classify_paragraphs(paragraphs, ["key", "paragraph"], "content", model)
    confirmed = classified.filter(
        (F.col("family") != UNKNOWN)
        & (F.col("probability") >= min_probability)
        & (F.col("template_share") >= min_template_share)
    )
    notice = F.struct("paragraph", "family", "probability", "template_share")
    found = confirmed.groupBy("key").agg(
        F.max_by("family", F.struct("probability", -F.col("paragraph"))).alias(
            "license"
        ),
        F.sort_array(F.collect_list(notice)).alias("notices"),
    )
    notices = F.coalesce("notices", F.array().cast(_NOTICES_TYPE))
    licenses = F.sort_array(F.array_distinct(notices.family))
    verdict = alias_columns(
        license=F.coalesce("license", F.lit(UNKNOWN)),
        licenses=licenses,
        notices=notices,
    )
    return (
        docs.select("doc_id", key).join(found, "key", "left").select("doc_id", *verdict)
    )


def classify_paragraphs(
    paragraphs: DataFrame, keys: list[str], text: str, model: LicenceModel
) -> DataFrame:
    """For each paragraph with a known n-gram: its `keys`, likeliest `family`, `probability` and `template_share`."""
    known = literal_table(
        paragraphs.sparkSession, enumerate(model.ngrams), feature="int", ngram="string"
    )
    # An outer explode keeps the optimizer from computing every array once more, to see whether it is empty.
    ngrams = paragraphs.select(*keys, words(text).alias("words"))
    ngrams = ngrams.select(*keys, F.explode_outer(word_ngrams("words")).alias("ngram"))
    present = F.sort_array(F.collect_set("feature")).alias("features")
    vectors = ngrams.join(F.broadcast(known), "ngram").groupBy(*keys).agg(present)
    scored = vectors.withColumn("logits", F.explode_outer(F.array(_logits(model))))
    scored = scored.withColumn("top", F.array_max("logits"))
    scored = scored.withColumn(
        "choice", (F.array_position("logits", F.col("top")) - 1).cast("int")
    )
    probability = 1 / F.aggregate(
        "logits", F.lit(0.0), lambda total, logit: total + F.exp(logit - F.col("top"))
    )
    templates = F.get(
        typed_literal(model.templates, "array<array<array<int>>>"), "choice"
    )
    specificities = typed_literal(model.specificities(), "array<double>")

    def weight(features: Column) -> Column:
        return F.aggregate(
            features,
            F.lit(0.0),
            lambda total, feature: total + F.get(specificities, feature),
        )

    shares = F.transform(
        templates,
        lambda template: weight(F.array_intersect(template, "features"))
        / weight(template),
    )
    return scored.select(
        *keys,
        F.get(F.lit(model.families), "choice").alias("family"),
        F.round(probability, 6).alias("probability"),
        F.coalesce(F.array_max(shares), F.lit(0.0)).alias("template_share"),
    )


def _logits(model: LicenceModel) -> Column:
    weights = typed_literal(model.weights, "array<array<double>>")

    def add(totals: Column, feature: Column) -> Column:
        return F.zip_with(
            totals, F.get(weights, feature), lambda total, weight: total + weight
        )

    return F.aggregate(
        "features", typed_literal(model.intercepts, "array<double>"), add
    )
