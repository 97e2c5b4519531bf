"""Test that the shingle filter built by Spark agrees with the probe run inside tasks."""

import pytest

from tillhouse.llm.shingle_screen import count_possible_hits, build_shingle_filter


@pytest.mark.parametrize(("word_ct", "most_false_hits"), [(5000, 10), (3, 5000)])
def test_filter_has_no_false_negatives_even_when_saturated(
    spark, word_ct, most_false_hits
):
    shingles_df = spark.range(10_000).selectExpr("id", "xxhash64(id) AS shingle")
    hashes = shingles_df.toArrow()["shingle"].to_numpy()
    shingle_filter = build_shingle_filter(shingles_df.filter("id < 5000"), word_ct)
    assert count_possible_hits(shingle_filter, hashes[:5000]) == 5000
    assert count_possible_hits(shingle_filter, hashes[5000:]) <= most_false_hits
    assert count_possible_hits(shingle_filter, hashes[:0]) == 0


def test_empty_input_builds_filter_with_no_bits_set(spark):
    assert build_shingle_filter(spark.range(0).toDF("shingle"), 0).tolist() == [0]
