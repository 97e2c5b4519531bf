"""Near-duplicate detection with SimHash (Charikar, "Similarity Estimation Techniques from Rounding Algorithms", 2002).

Clustering reads the texts once and never shuffles them. Fingerprints are deduplicated before the search, so
any number of exact duplicates adds only one graph node.
"""

from itertools import islice

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillhouse.functions.measures import alias_columns
from tillhouse.llm.frames import (
    Workspace,
    wrap_rows,
    content_key,
    materialize,
    nulls_last_key,
    to_utf8_bytes,
)
from tillhouse.llm.hamming import find_hamming_pairs
from tillhouse.llm.shingles import from_bits, shingle_hashes, shingles, to_bits
from tillhouse.llm.tasks import map_rows
from tillhouse.operators.graphs import connected_components
from tillhouse.operators.joins import salted_join

_SHINGLE_BATCH_SIZE = 50_000


def simhash(content: bytes, shingle_words: int = 3) -> int:
    """Compute a UTF-8 text's signed 64-bit fingerprint from the bits set in more than half of its shingle hashes.

    Words are split on ASCII whitespace, with A-Z lowercased. A text with fewer than `shingle_words` words forms
    a single shingle, and a text with no words has fingerprint zero.
    """
    words = content.lower().split()
    ngrams = shingles(words, min(shingle_words, len(words)))
    bit_counts = np.zeros(64, np.int64)
    shingle_count = 0
    while len(hashes := shingle_hashes(islice(ngrams, _SHINGLE_BATCH_SIZE))):
        bit_counts += to_bits(hashes).sum(axis=0, dtype=np.uint16)
        shingle_count += len(hashes)
    return int(from_bits(2 * bit_counts > shingle_count)[0])


def near_duplicate_groups(
    docs: DataFrame, shingle_words: int = 3, max_distance: int = 2
) -> DataFrame:
    """Return `doc_id`, `fingerprint`, `component_id` and `component_size` for each row of `docs` (`doc_id`, `text`).

    Fingerprints are linked if their Hamming distance is at most `max_distance`. Each connected component's id is
    its smallest `doc_id`, and is null only if all its ids are null. Null, empty and blank texts all have
    fingerprint zero. Rows that share a `doc_id` are clustered independently by their text.
    """
    with Workspace(docs.sparkSession) as workspace:
        fingerprints = workspace.stage(_fingerprints(docs, shingle_words))
        nodes = _cluster_fingerprints(fingerprints, max_distance, workspace)
        components = nodes.groupBy("root").agg(
            *alias_columns(
                component_id=F.min("first").doc_id,
                component_size=F.sum("copies"),
                node_ct=F.count("*"),
            )
        )
        components = workspace.stage(components)
        labels = salted_join(
            nodes,
            components,
            ["root"],
            components.select("root", "node_ct"),
            "fingerprint",
        )
        labels = labels.select("fingerprint", "component_id", "component_size")
        groups = salted_join(
            fingerprints,
            labels,
            ["fingerprint"],
            nodes.select("fingerprint", "copies"),
            "doc_id",
        )
        return materialize(groups.select("doc_id", *labels.columns))


def drop_near_duplicates(
    docs: DataFrame, shingle_words: int = 3, max_distance: int = 2
) -> DataFrame:
    """Keep exactly one row per group of `near_duplicate_groups`: the one with the smallest `doc_id`.

    Ties are broken by text hash and then by the other columns, so the result does not depend on row order.
    """
    with Workspace(docs.sparkSession) as workspace:
        nodes = _cluster_fingerprints(
            _fingerprints(docs, shingle_words), max_distance, workspace
        )
        representative_keys = materialize(
            nodes.groupBy("root").agg(F.min("first").row_key.alias("row_key"))
        )
    keyed_docs = wrap_rows(docs, row_key=content_key(to_utf8_bytes("text"), "doc_id"))
    tiebreaker = F.col("row").dropFields("text").cast("string")
    deduplicated = keyed_docs.groupBy("row_key").agg(
        F.min_by("row", tiebreaker).alias("row")
    )
    return deduplicated.join(representative_keys, "row_key").select("row.*")


def _fingerprints(docs: DataFrame, shingle_words: int) -> DataFrame:
    if shingle_words < 1:
        raise ValueError("shingle_words must be at least 1")
    columns = alias_columns(
        row_key=content_key(to_utf8_bytes("text"), "doc_id"),
        content=to_utf8_bytes("text"),
    )
    return map_rows(
        docs.select("doc_id", *columns),
        lambda doc_id, row_key, content: (
            doc_id,
            row_key,
            simhash(content, shingle_words),
        ),
        "doc_id long, row_key binary, fingerprint long",
    )


def _cluster_fingerprints(
    fingerprints: DataFrame, max_distance: int, workspace: Workspace
) -> DataFrame:
    """Return each distinct `fingerprint` with its row count (`copies`), `first` row and connected component `root`."""
    aggregates = alias_columns(
        copies=F.count("*"), first=F.min(nulls_last_key("doc_id", "row_key"))
    )
    nodes = workspace.stage(fingerprints.groupBy("fingerprint").agg(*aggregates))
    roots = connected_components(
        find_hamming_pairs(nodes, max_distance, workspace)
    ).withColumnRenamed("node", "fingerprint")
    return workspace.stage(
        nodes.join(roots, "fingerprint", "left").withColumn(
            "root", F.coalesce("root", "fingerprint")
        )
    )
