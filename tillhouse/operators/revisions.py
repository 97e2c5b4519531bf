"""Changelogs with retractions, so that superseded versions cancel out in sums."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillhouse.operators.joins import lookup
from tillhouse.operators.keyed import EVENT_ORDER


def retract_revisions(
    versions: DataFrame,
    keys: Sequence[str],
    measures: Sequence[str],
    order: Sequence[str] = EVENT_ORDER,
) -> DataFrame:
    """Emit every version with `sign` 1, plus a retraction (`sign` -1, negated `measures`) for each superseded one.

    A retraction keeps the original version's event time, so it falls in the same window as the row it cancels.
    """
    latest_versions = versions.groupBy(*keys).agg(
        F.max(F.struct(*order)).alias("newest")
    )
    signs = F.when(F.struct(*order) < F.col("newest"), F.lit([1, -1])).otherwise(
        F.lit([1])
    )
    changelog = (
        lookup(versions, latest_versions, keys)
        .withColumn("sign", F.explode(signs))
        .drop("newest")
    )
    is_retraction = F.col("sign") < 0
    return changelog.withColumns(
        {
            name: F.when(is_retraction, -F.col(name)).otherwise(F.col(name))
            for name in measures
        }
    )
