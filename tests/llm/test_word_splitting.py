"""Test word splitting by character class against the reference regex."""

import sys
from itertools import product

import regex
from hypothesis import given, settings
from hypothesis import strategies as st

from tillhouse.llm.word_splitting import WORD_PATTERN, split_words


def assert_split_matches_regex(texts: list[str]) -> None:
    assert split_words(texts).to_pylist() == [
        regex.findall(WORD_PATTERN, text) for text in texts
    ]


def test_split_matches_regex_for_all_short_character_class_sequences():
    assert_split_matches_regex(
        [
            "".join(characters)
            for length in range(6)
            for characters in product("'sl1 \n!é", repeat=length)
        ]
    )


def test_character_classes_match_regex_for_all_code_points():
    assert_split_matches_regex(
        [
            "".join(
                chr(code_point)
                for code_point in range(sys.maxunicode + 1)
                if not 0xD800 <= code_point <= 0xDFFF
            )
        ]
    )


@settings(max_examples=300, deadline=None, derandomize=True, database=None)
@given(
    st.lists(
        st.text("'''strevmld S  \n\x1c\x85\u00a0\u20281½-漢🙂", max_size=12),
        min_size=1,
        max_size=6,
    )
)
def test_words_do_not_cross_text_boundaries(texts):
    assert_split_matches_regex(texts)


def test_splits_with_custom_pattern():
    assert split_words(["12345 a", ""], r"\p{N}{1,3}|\D").to_pylist() == [
        ["123", "45", " ", "a"],
        [],
    ]
