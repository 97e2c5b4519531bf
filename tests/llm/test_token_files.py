"""Test token files against the reference tokenizer and direct NumPy reads."""

import numpy as np
import pyarrow as pa
import pytest
from pyspark.errors import AnalysisException
from tokenizers import Tokenizer

from tests.llm.corpus import (
    to_multiset,
    documents,
    make_edge_case_documents,
    generate_text,
    with_conflicting_columns,
)
from tillhouse.llm.token_files import read_token_files, write_token_files
from tillhouse.llm.token_ids import CachedWordEncoder, unpack_ids, vocabulary_path

WORD_BPE = "word_bpe_49k.json"
BYTE_BPE = "byte_bpe_50k.json"


@pytest.mark.parametrize(
    ("name", "end_id", "by_word"), [(WORD_BPE, 1, True), (BYTE_BPE, 70_000, False)]
)
def test_files_store_token_ids_in_doc_id_order(
    spark, many_partitions, tmp_path, name, end_id, by_word
):
    rows = make_edge_case_documents() + [
        (n, generate_text(n, n % 50), "d") for n in range(100, 160)
    ]
    docs_df = with_conflicting_columns(documents(spark, rows))
    output_dir = tmp_path / "token files"
    write_token_files(docs_df, str(output_dir), vocabulary_path(name), end_id, by_word)

    stored_rows = read_token_files(spark, str(output_dir)).orderBy("start").collect()
    ids_per_doc = [np.frombuffer(row.ids, "<u4").tolist() for row in stored_rows]
    tokenizer = Tokenizer.from_file(vocabulary_path(name))
    expected = [
        (n, *tokenizer.encode(text or "", add_special_tokens=False).ids, end_id)
        for n, text, _ in rows
    ]
    assert to_multiset(
        (row.doc_id, *token_ids) for row, token_ids in zip(stored_rows, ids_per_doc)
    ) == to_multiset(expected)
    assert [row.doc_id for row in stored_rows] == [
        *sorted(row[0] for row in rows if row[0] is not None),
        None,
        None,
    ]
    assert [row.start for row in stored_rows] == np.cumsum([0, *map(len, ids_per_doc)])[
        :-1
    ].tolist()

    shards = spark.read.parquet(str(output_dir / "manifest")).orderBy("base").collect()
    assert len(shards) > 5
    assert {shard.id_type for shard in shards} == {"<u2" if end_id == 1 else "<u4"}
    shard_arrays = [
        np.memmap(output_dir / "shards" / f"{shard.name}.ids", shard.id_type, "r")
        for shard in shards
    ]
    assert np.concatenate(shard_arrays).tolist() == [
        token for token_ids in ids_per_doc for token in token_ids
    ]


def test_orphaned_shard_is_ignored_and_completed_output_is_not_overwritten(
    spark, tmp_path
):
    docs_df = documents(spark, [(1, "hello world")])
    write_token_files(docs_df, str(tmp_path), vocabulary_path(WORD_BPE), 1)
    (tmp_path / "shards" / "shard-000000-lost.ids").write_bytes(b"\1\2\3")
    with pytest.raises(AnalysisException, match="PATH_ALREADY_EXISTS"):
        write_token_files(docs_df, str(tmp_path), vocabulary_path(WORD_BPE), 1)
    assert read_token_files(spark, str(tmp_path)).select(
        unpack_ids("ids")
    ).collect() == [([3306, 1002, 1],)]


def test_empty_input_produces_no_shards(spark, tmp_path):
    write_token_files(
        documents(spark, []), str(tmp_path), vocabulary_path(WORD_BPE), 1, by_word=True
    )
    stored_df = read_token_files(spark, str(tmp_path))
    assert (stored_df.columns, stored_df.count()) == (["doc_id", "start", "ids"], 0)


def test_cache_eviction_does_not_change_encoding():
    encoder = CachedWordEncoder(
        lambda words: [word.upper().encode() for word in words], capacity=10
    )
    for seed in range(5):
        texts = [generate_text(seed, 30).split(), [], ["x" * 100]]
        assert encoder.encode(pa.array(texts)) == [
            "".join(words).upper().encode() for words in texts
        ]
