"""Test SimHash grouping against a brute-force pairwise comparison."""

import random
import re
from itertools import combinations

import pytest
import xxhash

from tests.llm.corpus import (
    to_multiset,
    documents,
    replace_words,
    make_edge_case_documents,
    generate_text,
    with_conflicting_columns,
    with_conflicting_values,
)
from tests.support import frame
from tillhouse.llm.frames import Workspace
from tillhouse.llm.hamming import find_hamming_pairs
from tillhouse.llm.simhash import drop_near_duplicates, near_duplicate_groups


def to_signed_int64(value: int) -> int:
    return value - (value >> 63 << 64)


def hamming_distance(left: int, right: int) -> int:
    return ((left ^ right) % 2**64).bit_count()


def reference_simhash(text: str | None) -> int:
    words = re.findall(
        r"[^\x20\x09-\x0D]+",
        re.sub("[A-Z]", lambda match: match[0].lower(), text or ""),
    )
    shingles = (
        [words[start : start + 3] for start in range(max(len(words) - 2, 1))]
        if words
        else []
    )
    hashes = [
        xxhash.xxh64(" ".join(shingle).encode(), seed=42).intdigest()
        for shingle in shingles
    ]
    return to_signed_int64(
        sum(
            1 << bit
            for bit in range(64)
            if 2 * sum(value >> bit & 1 for value in hashes) > len(hashes)
        )
    )


def reference_components(fingerprints: list[int]) -> list[set[int]]:
    components = [{node} for node in range(len(fingerprints))]
    for left, right in combinations(range(len(fingerprints)), 2):
        if hamming_distance(fingerprints[left], fingerprints[right]) <= 2:
            for node in (merged := components[left] | components[right]):
                components[node] = merged
    return components


@pytest.fixture(scope="module")
def corpus():
    near_duplicates = [
        (100 + n, replace_words(generate_text("original", 400), n * 7), "n")
        for n in range(50)
    ]
    rows = [
        *make_edge_case_documents(),
        *near_duplicates,
        (None, near_duplicates[0][1], "n"),
        (4, generate_text(5, 120).upper(), "z"),
    ]
    fingerprints = [reference_simhash(text) for _, text, _ in rows]
    return rows, fingerprints, reference_components(fingerprints)


def test_groups_match_brute_force_connected_components(spark, corpus):
    rows, fingerprints, groups = corpus
    assert any(
        hamming_distance(fingerprints[a], fingerprints[b]) > 2
        for group in groups
        for a, b in combinations(group, 2)
    )
    min_doc_ids = [
        min((rows[n][0] for n in group if rows[n][0] is not None), default=None)
        for group in groups
    ]
    expected = zip(
        [row[0] for row in rows], fingerprints, min_doc_ids, map(len, groups)
    )
    assert to_multiset(
        near_duplicate_groups(with_conflicting_columns(documents(spark, rows)))
    ) == to_multiset(expected)


def test_deduplication_keeps_only_first_row_per_group(spark, corpus):
    rows, _, groups = corpus
    first_indices = {
        min(group, key=lambda n: (rows[n][0] is None, rows[n][0], n))
        for group in groups
    }
    tied_row = (5, generate_text(5, 120), "later source")
    deduplicated_df = drop_near_duplicates(
        with_conflicting_columns(documents(spark, [tied_row, *rows]))
    )
    assert to_multiset(deduplicated_df) == with_conflicting_values(
        rows[n] for n in first_indices
    )


@pytest.mark.parametrize(
    ("max_distance", "bucket_size"), [(0, 256), (2, 256), (2, 4), (3, 16), (4, 256)]
)
def test_finds_all_hamming_pairs_in_skewed_buckets(spark, max_distance, bucket_size):
    rng = random.Random(max_distance)
    centres = [0, 2**64 - 1, rng.getrandbits(64)]
    flippable_bits = [0, 1, 2, 5, 9, 17, 31, 32, 33, 40, 63]
    flip_masks = (
        sum(1 << bit for bit in rng.sample(flippable_bits, rng.randint(0, 5)))
        for _ in range(400)
    )
    fingerprints = sorted(
        {to_signed_int64(rng.choice(centres) ^ mask) for mask in flip_masks}
    )
    with Workspace(spark) as workspace:
        pairs_df = find_hamming_pairs(
            frame(spark, "fingerprint bigint", zip(fingerprints)),
            max_distance,
            workspace,
            bucket_size,
        )
        actual = {tuple(sorted(pair)) for pair in pairs_df.collect()}
    assert actual == {
        pair
        for pair in combinations(fingerprints, 2)
        if hamming_distance(*pair) <= max_distance
    }


def test_empty_input_has_no_groups(spark):
    empty_df = documents(spark, [])
    assert near_duplicate_groups(empty_df).count() == 0
    assert (
        drop_near_duplicates(empty_df).columns,
        drop_near_duplicates(empty_df).count(),
    ) == (empty_df.columns, 0)
