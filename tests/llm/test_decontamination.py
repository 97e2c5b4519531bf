"""Test leak detection against a brute-force comparison of every document window with every benchmark item."""

import random
from collections import Counter

import pytest
import xxhash
from pyspark.sql import functions as F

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
from tillhouse.llm.decontamination import (
    LeakRules,
    drop_contaminated,
    find_leaks,
    normalize_words,
    shingle_weight,
)

BENCHMARK_SCHEMA = "item_id bigint, text string"
PROMPT = "Answer the following question with one short sentence"


def reference_leaks(text: str, items: dict[int, str], rules: LeakRules) -> list[tuple]:
    def get_shingles(content: str) -> list[bytes]:
        words = normalize_words(content.encode())
        return [
            b" ".join(words[n : n + rules.shingle_words])
            for n in range(len(words) - rules.shingle_words + 1)
        ]

    item_frequencies = Counter(
        shingle for item in items.values() for shingle in set(get_shingles(item))
    )

    def sum_weights(counts: Counter) -> int:
        return sum(
            shingle_weight(item_frequencies[shingle] or 1, len(items)) * count
            for shingle, count in counts.items()
        )

    def compute_simhash(counts: Counter) -> list[bool]:
        hashes = {shingle: xxhash.xxh64_intdigest(shingle, 42) for shingle in counts}
        counts_by_bit = [
            Counter(
                {
                    shingle: n
                    for shingle, n in counts.items()
                    if hashes[shingle] >> bit & 1
                }
            )
            for bit in range(64)
        ]
        return [
            2 * sum_weights(bit_counts) > sum_weights(counts)
            for bit_counts in counts_by_bit
        ]

    doc_shingles, leaks = get_shingles(text), []
    for item_id, item in items.items():
        item_shingles, window_size = Counter(get_shingles(item)), min(
            len(get_shingles(item)), len(doc_shingles)
        )
        windows = [
            Counter(doc_shingles[start : start + window_size])
            for start in range(len(doc_shingles) - window_size + 1)
        ]
        scores = [
            (
                sum_weights(window & item_shingles)
                / sum_weights(window | item_shingles),
                -start,
            )
            for start, window in enumerate(windows)
        ]
        candidates = [
            (score, neg_start)
            for score, neg_start in scores
            if score >= rules.min_similarity
        ]
        matches = [
            hit
            for hit in candidates
            if sum(
                map(
                    bool.__xor__,
                    compute_simhash(windows[-hit[1]]),
                    compute_simhash(item_shingles),
                )
            )
            <= rules.radius
        ]
        if matches:
            leaks.append(
                (
                    item_id,
                    max(matches)[0],
                    -max(matches)[1],
                    window_size + rules.shingle_words - 1,
                )
            )
    return leaks


@pytest.mark.parametrize(
    ("rules", "portion_bytes"), [(LeakRules(), 1 << 20), (LeakRules(3, 0.6, 9), 1200)]
)
def test_leaks_match_brute_force_reference(spark, rules, portion_bytes):
    rng = random.Random(3)
    items = {
        n: f"{PROMPT * (n % 2)} {generate_text(f'item {n}', 15 + 9 * (n // 2))}"
        for n in range(12)
    }

    def make_contaminated_text(doc_id: int) -> str:
        item = items[doc_id % 12]
        passage = replace_words(
            item, *rng.sample(range(len(item.split(" "))), doc_id % 3)
        )
        return f"{generate_text(doc_id, doc_id % 7 * 5)} {passage} {generate_text(-doc_id, doc_id % 5 * 6)} {items[3] * (doc_id == 6)}"

    texts = {n: make_contaminated_text(n) for n in range(60)} | {
        60: f"{PROMPT} {generate_text(60, 40)}",
        61: items[10].rsplit(" ", 3)[0],
    }
    expected = {n: reference_leaks(text, items, rules) for n, text in texts.items()}
    assert {len(leaks) for leaks in expected.values()} == {0, 1, 2}
    assert any(leak[1] < 1 for leaks in expected.values() for leak in leaks)

    leaks_df = find_leaks(
        documents(spark, texts.items()),
        frame(spark, BENCHMARK_SCHEMA, items.items()),
        rules,
        portion_bytes,
    )
    assert {
        row.doc_id: list(map(tuple, row.leaks)) for row in leaks_df.collect()
    } == expected


def test_scans_corpus_once_when_benchmark_is_chunked(spark):
    items = [
        (1, generate_text("one", 30)),
        (2, generate_text("two", 30)),
        (3, generate_text("three", 30)),
        (4, None),
        (5, "Too short"),
    ]
    rows = [
        (1, f"{generate_text(1, 20)} {items[2][1]}"),
        (2, generate_text(2, 50)),
        (3, None),
        (4, ""),
    ]
    rows_read = spark.sparkContext.accumulator(0)
    count_reads_udf = F.udf(lambda text: rows_read.add(1) or text).asNondeterministic()
    docs = documents(spark, rows).withColumn("text", count_reads_udf("text"))
    leaks_df = find_leaks(
        docs, frame(spark, BENCHMARK_SCHEMA, items), portion_bytes=250
    )
    assert rows_read.value == len(rows)
    assert to_multiset(leaks_df.filter("contaminated").select("doc_id")) == to_multiset(
        [(1,)]
    )


def test_handles_edge_case_documents_and_benchmark_items(spark):
    item = (
        "What is the longest river of the made-up land Orrovia, and where does it end?"
    )
    benchmark_df = frame(
        spark,
        BENCHMARK_SCHEMA,
        [
            (1, item),
            (1, item),
            (None, generate_text("x", 20)),
            (2, None),
            (3, "One"),
            (4, ""),
        ],
    )
    contaminated_rows = [
        (5, f"{generate_text(1, 50_000)} {item.upper().replace(' ', ' | ')}", "a"),
        (None, f"{generate_text(2, 9)}\n{generate_text('x', 20)}", None),
        *[(30, f"{item} " * 500, "a")] * 2,
    ]
    docs = with_conflicting_columns(
        documents(spark, make_edge_case_documents() + contaminated_rows)
    )
    assert to_multiset(
        drop_contaminated(docs, benchmark_df)
    ) == with_conflicting_values(make_edge_case_documents())
    leaks_df = (
        find_leaks(docs, benchmark_df)
        .filter("contaminated")
        .selectExpr("doc_id", "inline(leaks)")
    )
    assert to_multiset(leaks_df) == to_multiset(
        [(5, 1, 1.0, 50_000, 16), (None, None, 1.0, 9, 20), *[(30, 1, 1.0, 0, 16)] * 2]
    )


def test_handles_empty_tables(spark):
    assert to_multiset(
        find_leaks(
            documents(spark, [(1, "a")]), frame(spark, BENCHMARK_SCHEMA, [])
        ).drop("leaks")
    ) == to_multiset([(1, False)])
    assert (
        find_leaks(
            documents(spark, []),
            frame(spark, BENCHMARK_SCHEMA, [(1, generate_text(1, 20))]),
        ).count()
        == 0
    )
