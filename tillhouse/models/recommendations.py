"""Recommend SKUs that each user has not viewed yet.

ALS matrix factorisation learns user embeddings, and k-means clusters them. Each SKU is scored by its
viewer count within the cluster, with global popularity as a prior. Because all users in a cluster share
one ranking, each user's exact top N comes from equi-joins whose size is linear in the number of views;
no user is ever scored against the whole catalogue.
"""

import math

from pyspark.ml.clustering import KMeans
from pyspark.ml.feature import Normalizer
from pyspark.ml.functions import array_to_vector
from pyspark.ml.recommendation import ALS
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillhouse.operators.joins import lookup, union_by_name
from tillhouse.operators.ranking import top_per_group, with_rank
from tillhouse.plans.logs import filter_page_events
from tillhouse.storage import stage

MIN_USERS_PER_GROUP = 10

# Weight of the global popularity prior in a cluster's ranking, as an equivalent number of users.
PRIOR_USERS = 30

_GLOBAL_GROUP_ID = -1
_VIEWS_PER_BLOCK = 2_000_000
_RANKS_PER_ROW = 1000


def sku_recommendations(
    views: DataFrame,
    cutoff_ms: int,
    count: int = 10,
    requested_cluster_ct: int | None = None,
    viewers_per_factor: int = 100_000,
    seed: int = 1,
) -> DataFrame:
    """For each user with a product view before `cutoff_ms`, return the top `count` SKUs viewed only by others.

    `requested_cluster_ct` sets the number of user clusters, with a minimum of two. It defaults to four times the
    square root of the SKU count, capped so that clusters average at least `MIN_USERS_PER_GROUP` users. ALS solves each
    factor vector in a single task, so popular SKUs are split into shards of at most about `viewers_per_factor` viewers.
    """
    product_views = filter_page_events(views, "product_view").filter(
        F.col("ts") < cutoff_ms
    )
    interactions = stage(
        product_views.select("uid", F.col("item").alias("sku_id")).dropna().distinct()
    )
    skus = stage(interactions.groupBy("sku_id").agg(F.count("*").alias("viewer_ct")))
    sku_ct, view_ct = skus.agg(F.count("*"), F.sum("viewer_ct")).first()
    if not sku_ct:
        return interactions.select("uid", F.lit(1).alias("position"), "sku_id")
    users = _with_dense_index(
        interactions.groupBy("uid").agg(F.count("*").alias("seen_ct")), ["uid"], "user"
    )
    cluster_ct = max(
        requested_cluster_ct
        or min(4 * math.isqrt(sku_ct), users.count() // MIN_USERS_PER_GROUP),
        2,
    )
    ratings = _build_implicit_ratings(interactions, users, skus, viewers_per_factor)
    return recommend(
        interactions,
        _with_taste_cluster(users, ratings, view_ct, cluster_ct, seed),
        skus,
        count,
    )


def _hint_shuffle_join(df: DataFrame) -> DataFrame:
    """Hint a sort-merge join so that neither side is collected to the driver for a broadcast.

    Spark estimates size from the compressed source files, ignoring any rows added by an explode.
    """
    return df.hint("merge")


def _with_dense_index(df: DataFrame, order: list[str], output_col: str) -> DataFrame:
    """Add a contiguous integer index to use as an ALS user or item ID."""
    return stage(with_rank(df, [], order).withColumnRenamed("rank", output_col))


def _build_implicit_ratings(
    interactions: DataFrame, users: DataFrame, skus: DataFrame, viewers_per_factor: int
) -> DataFrame:
    shard_ct = F.ceil(F.col("viewer_ct") / viewers_per_factor)
    shards = skus.select(
        "sku_id", F.explode(F.sequence(F.lit(0), shard_ct - 1)).alias("share")
    )
    views = lookup(
        lookup(interactions, _hint_shuffle_join(users), ["uid"]),
        _hint_shuffle_join(skus),
        ["sku_id"],
    )
    views = views.withColumn("share", F.col("user") % shard_ct)
    items = _with_dense_index(shards, shards.columns, "item")
    return lookup(views, _hint_shuffle_join(items), shards.columns).select(
        "user", "item", F.lit(1.0).alias("rating")
    )


def _with_taste_cluster(
    users: DataFrame, ratings: DataFrame, view_ct: int, cluster_ct: int, seed: int
) -> DataFrame:
    als = ALS(
        rank=32, maxIter=6, regParam=0.5, alpha=20.0, implicitPrefs=True, seed=seed
    )
    user_factors = stage(
        als.setNumBlocks(max(4, view_ct // _VIEWS_PER_BLOCK)).fit(ratings).userFactors
    )

    vectors = user_factors.select(
        F.col("id").alias("user"), array_to_vector("features").alias("factors")
    )
    unit_vectors = Normalizer(inputCol="factors", outputCol="features").transform(
        vectors
    )
    model = KMeans(
        k=cluster_ct, maxIter=8, initMode="random", predictionCol="taste", seed=seed
    ).fit(unit_vectors)
    return stage(
        _hint_shuffle_join(users).join(
            model.transform(unit_vectors).select("user", "taste"), "user"
        )
    )


def recommend(
    interactions: DataFrame, users: DataFrame, skus: DataFrame, count: int
) -> DataFrame:
    """Return each user's top `count` unseen SKUs, given their cluster (`taste`) and `seen_ct`.

    For a user who has viewed n SKUs, the top `count` unseen SKUs of any ranking are within its first
    n + `count` entries. Candidates are therefore limited to that depth in the cluster's ranking and in
    the global ranking, which covers SKUs that nobody in the cluster viewed.
    """
    priors = skus.select(
        "sku_id",
        (PRIOR_USERS * F.col("viewer_ct") / max(users.count(), 1)).alias("score"),
    )
    cluster_views = (
        lookup(interactions, _hint_shuffle_join(users), ["uid"])
        .groupBy("taste", "sku_id")
        .count()
    )
    views_with_priors = lookup(cluster_views, _hint_shuffle_join(priors), ["sku_id"])
    cluster_scores = views_with_priors.withColumn(
        "score", F.col("count") + F.col("score")
    )
    scores = union_by_name(
        cluster_scores.drop("count"),
        priors.withColumn("taste", F.lit(_GLOBAL_GROUP_ID)),
    )
    score_order = [F.desc("score"), F.asc("sku_id")]
    rankings = with_rank(scores, ["taste"], score_order)

    user_ranks = _explode_ranks(users.withColumn("last_rank", F.col("seen_ct") + count))
    user_ranks = user_ranks.select(
        "uid",
        "rank",
        F.explode(F.array("taste", F.lit(_GLOBAL_GROUP_ID))).alias("taste"),
    )
    candidates = (
        lookup(user_ranks, _hint_shuffle_join(rankings), ["taste", "rank"], "inner")
        .groupBy("uid", "sku_id")
        .agg(F.max("score").alias("score"))
        .join(_hint_shuffle_join(interactions), ["uid", "sku_id"], "left_anti")
    )
    return top_per_group(candidates, ["uid"], score_order, count).select(
        "uid", "position", "sku_id"
    )


def _explode_ranks(users: DataFrame) -> DataFrame:
    """Return one row per user and `rank` from 1 to `last_rank`, chunked across tasks to avoid skew from crawlers."""
    first_rank = F.col("first_rank")
    last_rank = F.col("last_rank")
    chunks = users.withColumn(
        "first_rank", F.explode(F.sequence(F.lit(1), last_rank, F.lit(_RANKS_PER_ROW)))
    )
    ranks = F.sequence(
        first_rank, F.least(first_rank + (_RANKS_PER_ROW - 1), last_rank)
    )
    return chunks.repartition("uid", "first_rank").withColumn("rank", F.explode(ranks))
