"""Find all pairs of 64-bit fingerprints within a given Hamming distance using multi-index hashing.

If two fingerprints are within distance r, their low halves are within r // 2 or their high halves are within
(r - 1) // 2 (Norouzi, Punjani and Fleet, "Fast Search in Hamming Space with Multi-Index Hashing", 2012).
Each fingerprint is therefore indexed by both halves and probes a small Hamming ball around each.

Large numbers of near-duplicates skew some buckets. These are not compared pairwise: their members share one
half, so the search is repeated on the other half with each probe's remaining distance budget.
"""

from functools import reduce
from itertools import combinations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillhouse.functions.measures import alias_columns
from tillhouse.llm.frames import Workspace, typed_literal

# Beyond this distance, the Hamming ball around a 32-bit segment is too large to enumerate.
MAX_DISTANCE = 7


def hamming_ball(width: int, radius: int) -> list[int]:
    """Return all `width`-bit masks with at most `radius` bits set."""
    return [
        sum(1 << bit for bit in bits)
        for size in range(radius + 1)
        for bits in combinations(range(width), size)
    ]


def find_hamming_pairs(
    fingerprints: DataFrame,
    max_distance: int,
    workspace: Workspace,
    bucket_size: int = 256,
) -> DataFrame:
    """Return all pairs (`a`, `b`) of distinct `fingerprint` values within `max_distance` bits. Pairs may repeat.

    Each probe is compared with at most `bucket_size` fingerprints. This affects performance, not the result.
    """
    if not 0 <= max_distance <= MAX_DISTANCE or bucket_size < 2:
        raise ValueError(
            f"max_distance must be from 0 to {MAX_DISTANCE}, and bucket_size at least 2"
        )
    index = fingerprints.select(
        "fingerprint",
        *alias_columns(bucket=F.lit(0).cast("long"), rest=F.col("fingerprint")),
    )
    probes = index.withColumn("allowance", F.lit(max_distance))
    pair_dfs = []
    for width in (32, 16, 8, 4, 2, 1):
        index, probes = _file(index, width), _expand_probes(probes, width, max_distance)
        if 2**width <= bucket_size:
            break
        skewed = workspace.stage(
            index.groupBy("bucket")
            .count()
            .filter(F.col("count") > bucket_size)
            .select("bucket")
        )
        if skewed.isEmpty():
            break
        non_skewed_dfs = (
            df.join(skewed, "bucket", "left_anti") for df in (probes, index)
        )
        pair_dfs.append(_verify_candidates(*non_skewed_dfs, max_distance))
        probes, index = (
            workspace.stage(df.join(skewed, "bucket", "left_semi"))
            for df in (probes, index)
        )
    return reduce(
        DataFrame.union, pair_dfs, _verify_candidates(probes, index, max_distance)
    )


def _split_halves(width: int) -> tuple[Column, Column]:
    """Split the `rest` column into the half selected by `is_high` and the remaining half."""
    low = F.col("rest").bitwiseAND((1 << width) - 1)
    high = F.shiftrightunsigned("rest", width)
    return F.when(F.col("is_high"), high).otherwise(low), F.when(
        F.col("is_high"), low
    ).otherwise(high)


def _file(index: DataFrame, width: int) -> DataFrame:
    segment, remainder = _split_halves(width)
    halves = index.withColumn("is_high", F.explode(F.lit([False, True])))
    return halves.select(
        "fingerprint",
        *alias_columns(bucket=F.xxhash64("bucket", "is_high", segment), rest=remainder),
    )


def _expand_probes(probes: DataFrame, width: int, max_distance: int) -> DataFrame:
    masks = [
        {"is_high": is_high, "flip": mask, "needs": 2 * mask.bit_count() + is_high}
        for is_high in (False, True)
        for mask in hamming_ball(width, (max_distance - is_high) // 2)
    ]
    expanded_df = probes.select(
        "*",
        F.inline(
            typed_literal(
                masks, "array<struct<is_high: boolean, flip: long, needs: int>>"
            )
        ),
    )
    segment, remainder = _split_halves(width)
    target = segment.bitwiseXOR(F.col("flip"))
    # In the first pass every fingerprint is also a probe, so by symmetry only the larger segment needs to probe.
    should_probe = (
        target <= segment if width == 32 else F.col("needs") <= F.col("allowance")
    )
    remaining_budget = F.col("allowance") - F.bit_count("flip")
    return expanded_df.filter(should_probe).select(
        "fingerprint",
        *alias_columns(
            bucket=F.xxhash64("bucket", "is_high", target),
            rest=remainder,
            allowance=remaining_budget,
        ),
    )


def _verify_candidates(
    probes: DataFrame, index: DataFrame, max_distance: int
) -> DataFrame:
    probe_side = probes.select("bucket", F.col("fingerprint").alias("a"))
    # Force a sort-merge join: Spark's size estimate ignores rows added by explode, so it would broadcast the probes.
    candidates = probe_side.hint("merge").join(
        index.select("bucket", F.col("fingerprint").alias("b")), "bucket"
    )
    return candidates.filter(
        F.bit_count(F.col("a").bitwiseXOR(F.col("b"))).between(1, max_distance)
    ).select("a", "b")
