"""Test the DuckDB BPE codec against tiktoken."""

import base64
import random
from pathlib import Path

import numpy as np
import pytest
import tiktoken
from hypothesis import given, settings
from hypothesis import strategies as st

from tests.llm.corpus import (
    to_multiset,
    documents,
    make_edge_case_documents,
    with_conflicting_columns,
)
from tests.support import frame
from tillhouse.llm import bpe
from tillhouse.llm.token_ids import vocabulary_path

RANKS_FILE = "byte_bpe_50k.tiktoken"


def tiktoken_encoder(name: str):
    lines = map(bytes.split, Path(vocabulary_path(name)).read_bytes().splitlines())
    ranks = {base64.b64decode(token): int(rank) for token, rank in lines}
    encoding = tiktoken.Encoding(
        name, pat_str=bpe.WORD_PATTERN, mergeable_ranks=ranks, special_tokens={}
    )
    return lambda text: np.array(encoding.encode_ordinary(text or ""), "<u4").tobytes()


@pytest.fixture(scope="module", params=[RANKS_FILE, "byte_bpe_multi_50k.tiktoken"])
def check(request):
    codec = bpe.Codec(Path(vocabulary_path(request.param)).read_bytes())
    reference_encode = tiktoken_encoder(request.param)

    def assert_matches_reference(texts):
        ids = codec.encode(texts)
        assert ids == [reference_encode(text) for text in texts]
        assert codec.decode(ids) == [text.encode() for text in texts]

    return assert_matches_reference


@settings(max_examples=25, deadline=None, derandomize=True, database=None)
@given(
    st.lists(
        st.text(st.characters(max_codepoint=0x500)) | st.text("ab '\n\t1=漢🙂"),
        max_size=8,
    )
)
def test_arbitrary_texts_match_tiktoken_and_round_trip(check, texts):
    check(texts)


def test_batched_merges_in_long_words_match_tiktoken(check):
    rng = random.Random(1)
    alphabets = [
        "a",
        "ab",
        "etaoin",
        "-=",
        "01",
        "0",
        "é漢",
        ["the", "ing", "re", "s"],
        ["-" * 7, "=", "*" * 30],
    ]
    check(
        [
            "".join(rng.choices(alphabet, k=size))
            for alphabet in alphabets
            for size in (95, 96, 97, 333, 1500)
        ]
    )


def test_encodes_very_long_words(check):
    check(["x" * 100_001, " " * 50_000 + "y"])


def test_edge_case_rows_round_trip(spark):
    rows = make_edge_case_documents()
    reference_encode = tiktoken_encoder(RANKS_FILE)
    path = vocabulary_path(RANKS_FILE)
    docs = with_conflicting_columns(documents(spark, rows))
    expected = [
        (doc_id, reference_encode(text), (text or "").encode(), True)
        for doc_id, text, _ in rows
    ]
    assert to_multiset(bpe.round_trip(docs, path)) == to_multiset(expected)
    assert to_multiset(bpe.decode(bpe.encode(docs, path), path)) == to_multiset(
        (doc_id, (text or "").encode()) for doc_id, text, _ in rows
    )
    assert bpe.round_trip(documents(spark, []), path).count() == 0


def test_decodes_null_as_empty_and_unknown_id_as_replacement_character(spark):
    encoded_df = frame(
        spark,
        "doc_id bigint, ids binary",
        [(1, None), (2, np.array([64, 99_999], "<u4").tobytes())],
    )
    assert to_multiset(
        bpe.decode(encoded_df, vocabulary_path(RANKS_FILE))
    ) == to_multiset([(1, b""), (2, "a\ufffd".encode())])


def test_decodes_variable_length_batch_and_ignores_truncated_ids():
    codec = bpe.Codec(Path(vocabulary_path(RANKS_FILE)).read_bytes())
    packed_ids = [
        np.arange(64, 64 + size, dtype="<u4").tobytes() + b"\1" * (size % 3)
        for size in range(27)
    ]
    assert codec.decode(packed_ids) == [
        b"abcdefghijklmnopqrstuvwxyz"[:size] for size in range(27)
    ]
