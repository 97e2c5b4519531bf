"""Test full word segmentation against examples and a brute-force reference."""

import random
from collections import defaultdict

from tests.support import frame, collect_sorted_rows, select_rows
from tillhouse.plans.segmentation import segment_keywords
from tillhouse.queries.search import smart_keyword_segmentation


def run_segmentation(spark, phrases, vocabulary) -> list[list[str]]:
    phrases_df = frame(spark, "seq int, phrase string", enumerate(phrases))
    tokens_df = segment_keywords(
        phrases_df, frame(spark, "word string", zip(vocabulary))
    )
    tokens_by_seq = defaultdict(list)
    for seq, _, keyword in collect_sorted_rows(tokens_df, "seq", "pos", "keyword"):
        tokens_by_seq[seq].append(keyword)
    return [tokens_by_seq[seq] for seq in range(len(phrases))]


def test_segments_overlapping_words_units_codes_and_edge_cases(spark):
    expected = {
        "研究生命": ["研究", "生命"],
        "研究生": ["研究生"],
        "台灯罩": ["台", "灯罩"],
        "灯罩": ["灯罩"],
        "3.5米台灯 500毫升": ["3.5米", "台灯", "500毫升"],
        "ｘ２０ type-c+１２件": ["x20", "type-c", "12件"],
        "2 米𠮷": ["2", "米", "𠮷"],
        "+ 😀": [],
        "": [],
        None: [],
    }
    vocabulary = ["研究", "研究生", "生命", "台灯", "灯罩"]
    assert (
        dict(zip(expected, run_segmentation(spark, expected, vocabulary))) == expected
    )


def test_segmentation_minimizes_token_count_then_unknown_characters(spark):
    rng, characters = random.Random(1), "甲乙丙丁"
    vocabulary = {
        "".join(rng.choices(characters, k=rng.choice((2, 2, 3, 4)))) for _ in range(25)
    }
    phrases = [
        "".join(rng.choices(characters, k=rng.randint(1, 12))) for _ in range(150)
    ]

    def list_segmentations(text):
        if not text:
            return [[]]
        prefixes = {text[0], *(word for word in vocabulary if text.startswith(word))}
        return [
            [prefix, *rest]
            for prefix in prefixes
            for rest in list_segmentations(text[len(prefix) :])
        ]

    def compute_cost(tokens):
        return len(tokens), sum(word not in vocabulary for word in tokens)

    for phrase, tokens in zip(phrases, run_segmentation(spark, phrases, vocabulary)):
        assert tokens in list_segmentations(phrase)
        assert compute_cost(tokens) == min(
            map(compute_cost, list_segmentations(phrase))
        )


def test_long_phrase_is_segmented_without_truncation(spark):
    segmentations = run_segmentation(
        spark, ["研究生命" * 15_000, "哈" * 10_000], ["研究", "研究生", "生命", "哈哈"]
    )
    assert segmentations == [["研究", "生命"] * 15_000, ["哈哈"] * 5000]


def test_keyword_counts_cover_all_searched_chinese_characters(spark, data_root):
    def count_chinese_characters(rows):
        counts = defaultdict(int)
        for window, keyword, count in rows:
            for character in filter(
                lambda character: "一" <= character <= "鿿", keyword
            ):
                counts[window, character] += count
        return counts

    data_dir = data_root / "sf0.01"
    smart_rows = collect_sorted_rows(
        smart_keyword_segmentation(spark, str(data_dir)),
        "stt",
        "keyword",
        "keyword_count",
    )
    baseline_rows = select_rows(
        data_dir,
        "-- uses: keyword_window\nSELECT stt, keyword, keyword_count FROM keyword_window",
    )
    assert count_chinese_characters(smart_rows) == count_chinese_characters(
        baseline_rows
    )
    assert sum(row[2] for row in smart_rows) <= sum(row[2] for row in baseline_rows)
