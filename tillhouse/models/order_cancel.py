"""Predict the probability that a new order is cancelled before payment."""

from pyspark.ml.classification import LogisticRegression
from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillhouse.functions.times import HOUR_MS
from tillhouse.operators.joins import lookup
from tillhouse.operators.keyed import EVENT_ORDER, earliest
from tillhouse.plans.orders import (
    ORDER_TABLES,
    filter_cancellations,
    is_header,
    normalize_order_changes,
)
from tillhouse.storage import stage


def get_placed_orders(changes: DataFrame) -> DataFrame:
    """Return one row per order, using only the insert events for its header, lines, activities and coupons."""
    inserts = normalize_order_changes(
        changes.filter((F.col("op") == "c") & F.col("source_table").isin(*ORDER_TABLES))
    )
    first_inserts = earliest(inserts, ["order_id", "source_table", "id"], EVENT_ORDER)
    is_line = F.col("source_table") == "order_detail"
    amount = F.col("amount")
    orders = first_inserts.groupBy("order_id").agg(
        F.min(F.when(is_header(), F.col("ts_ms"))).alias("created_ms"),
        F.coalesce(
            F.max(F.when(is_header(), amount)), F.sum(F.when(is_line, amount))
        ).alias("amount"),
        F.count_if(is_line).alias("line_ct"),
        F.bool_or(F.col("source_table") == "order_detail_activity").alias(
            "has_activity"
        ),
        F.bool_or(F.col("source_table") == "order_detail_coupon").alias("has_coupon"),
    )
    return orders.dropna(subset=["created_ms"])


def order_cancel_model(
    changes: DataFrame, cutoff_ms: int, label_delay_ms: int = HOUR_MS
) -> DataFrame:
    """Fit a logistic regression on changes before `cutoff_ms`, and score orders placed at or after it.

    Orders placed within `label_delay_ms` before the cutoff are excluded from training, because a
    cancellation that has not happened yet would leave them mislabelled. If the training set lacks
    either class, every order is scored with the Laplace-smoothed cancellation rate.
    """
    historical_orders = _with_cancel_label(changes.filter(F.col("ts_ms") < cutoff_ms))
    training_df = stage(
        historical_orders.filter(F.col("created_ms") < cutoff_ms - label_delay_ms)
    )
    new_orders = _with_cancel_label(changes).filter(F.col("created_ms") >= cutoff_ms)

    order_ct, cancel_ct = training_df.agg(
        F.count("*"), F.count_if("was_cancelled")
    ).first()
    if 0 < cancel_ct < order_ct:
        labelled_df = _with_features(training_df).withColumn(
            "label", F.col("was_cancelled").cast("int")
        )
        model = LogisticRegression(regParam=0.001, tol=1e-4).fit(labelled_df)
        new_orders = model.transform(_with_features(new_orders))
        score = vector_to_array(F.col("probability"))[1]
    else:
        score = F.lit((cancel_ct + 1) / (order_ct + 2))
    return new_orders.select(
        "order_id", "created_ms", "was_cancelled", score.alias("cancel_score")
    )


def _with_cancel_label(changes: DataFrame) -> DataFrame:
    cancellations = (
        filter_cancellations(changes)
        .select("order_id", F.lit(True).alias("was_cancelled"))
        .distinct()
    )
    return lookup(
        get_placed_orders(changes),
        cancellations,
        ["order_id"],
        default={"was_cancelled": False},
    )


def _with_features(orders: DataFrame) -> DataFrame:
    amount = F.col("amount").cast("double")
    features = (
        F.log1p(F.greatest(amount, F.lit(0.0))),
        amount.isNull(),
        F.log1p("line_ct"),
        F.col("has_activity"),
        F.col("has_coupon"),
    )
    return orders.withColumn(
        "features",
        array_to_vector(F.array(*(feature.cast("double") for feature in features))),
    )
