"""Test the corpus pipeline on synthetic cases and the queries on the sample tables."""

import html
import re
from hashlib import sha256

import duckdb
import pytest
from pyspark.sql import functions as F

import corpus_pipeline
from tests.llm.corpus import (
    to_multiset,
    documents,
    make_edge_case_documents,
    generate_text,
    with_conflicting_columns,
)
from tests.support import frame
from tillhouse.llm import queries
from tillhouse.llm.frames import materialize

ITEM = generate_text("item", 30)
PASSAGE = generate_text("passage", 100)
BANNER = "Welcome to our made-up site"


@pytest.fixture
def tables(spark, tmp_path):
    def write_tables(rows) -> str:
        docs = with_conflicting_columns(
            documents(spark, rows).withColumn("n_chars", F.length("text").cast("long"))
        )
        docs.write.parquet(str(tmp_path / "documents.parquet"))
        frame(spark, "item_id bigint, text string", [(1, ITEM)]).write.parquet(
            str(tmp_path / "benchmark.parquet")
        )
        return str(tmp_path)

    return write_tables


def test_each_stage_transforms_previous_stage_output(spark, tables):
    synthetic_rows = [
        *((n, f"{BANNER}\n{generate_text(n, 60)}") for n in range(100, 106)),
        (110, "spam " * 50),
        (120, generate_text(120, 200)),
        (121, generate_text(120, 200).replace(" ", "  ")),
        (130, f"{generate_text(130, 150)}<{PASSAGE}>"),
        (131, f"{generate_text(131, 150)}[{PASSAGE}]"),
        (140, f"{generate_text(140, 50)} {ITEM} {generate_text(141, 50)}"),
    ]
    sf_dir = tables(make_edge_case_documents() + synthetic_rows)
    docs = input_df = queries.read_corpus_table(spark, sf_dir, "documents")
    dropped_ids_by_stage = [[None, -3, 8, 9, 10, 11, 12, 110], [5, 121], [], [140]]
    for (_, stage), dropped_ids in zip(corpus_pipeline.STAGES, dropped_ids_by_stage):
        docs, previous_df = materialize(stage(spark, docs, sf_dir)), docs
        assert docs.dtypes == input_df.dtypes
        assert to_multiset(previous_df.select("doc_id")) == to_multiset(
            docs.select("doc_id")
        ) + to_multiset(zip(dropped_ids))

    texts = dict(docs.select("doc_id", "text").collect())
    assert (texts[100], texts[120], texts[130]) == (
        generate_text(100, 60),
        generate_text(120, 200),
        f"{generate_text(130, 150)}<>",
    )
    assert docs.filter("n_chars != length(text)").isEmpty()
    tokenized_df = corpus_pipeline.run(spark, sf_dir).select(
        "doc_id", "decoded_sha256", "lossless"
    )
    assert to_multiset(tokenized_df) == to_multiset(
        docs.select("doc_id", F.sha2("text", 256), F.lit(True))
    )


def test_substring_dedup_removes_passage_of_51_short_words_but_keeps_shared_sentence(
    spark,
):
    passage = " ".join(f"w{n:03}" for n in range(51))
    sentence = generate_text("sentence", 20)
    templates = {
        n: f"{generate_text(n, 80)} {n}{{}}{n} {generate_text(f'end {n}', 80)}"
        for n in range(4)
    }
    docs = documents(
        spark,
        [
            (n, template.format(passage if n < 2 else sentence))
            for n, template in templates.items()
        ],
    )
    cleaned_df = corpus_pipeline.substring_dedup(spark, docs, "").select(
        "doc_id", "text"
    )
    assert to_multiset(cleaned_df) == to_multiset(
        (n, template.format("" if n < 2 else sentence))
        for n, template in templates.items()
    )


def test_repeated_passages_threshold_is_400_bytes_regardless_of_word_count(
    spark, tables
):
    words = " ".join(f"w{n:03}" for n in range(200))
    texts = {n: f"{n}{words[:399] if n < 2 else words[-400:]}{n}" for n in range(4)}
    expected = [
        *((n, 401, 0, 0, sha256(texts[n].encode()).hexdigest()) for n in (0, 1)),
        *((n, 402, 400, 1, sha256(f"{n}{n}".encode()).hexdigest()) for n in (2, 3)),
    ]
    assert to_multiset(
        queries.repeated_passages(spark, tables(texts.items()))
    ) == to_multiset(expected)


def test_pipeline_handles_empty_corpus(spark, tables):
    assert corpus_pipeline.run(spark, tables([])).count() == 0


@pytest.mark.parametrize(
    ("query", "sql"),
    [
        (queries.quality_verdicts, queries.BASE_QUALITY_MEASURES_SQL),
        (queries.archived_records, queries.ARCHIVED_RECORD_TYPES_SQL),
    ],
    ids=["quality", "archive"],
)
def test_query_matches_reference_sql(spark, data_root, query, sql):
    connection = duckdb.connect()
    for name in ("documents", "pages"):
        connection.read_parquet(
            str(data_root / "sf0.001" / f"{name}.parquet")
        ).create_view(name)
    expected = connection.sql(sql)
    assert to_multiset(
        query(spark, str(data_root / "sf0.001")).select(*expected.columns)
    ) == to_multiset(expected.fetchall())


def test_extracts_article_text_from_sample_pages(spark, data_root):
    def extract_article(page_html: str) -> str:
        blocks = re.split(
            "</?(?:h1|p|br)>",
            re.search("(?s)<article>(.*)</article>", page_html)[1].replace("<b>", ""),
        )
        return "\n".join(
            filter(None, (" ".join(html.unescape(block).split()) for block in blocks))
        )

    sf_dir = str(data_root / "sf0.01")
    pages = queries.read_corpus_table(spark, sf_dir, "pages").collect()
    expected = [
        (
            page.page_id,
            page.url,
            extract_article(page.html),
            len(extract_article(page.html)),
        )
        for page in pages
    ]
    assert to_multiset(queries.page_main_texts(spark, sf_dir)) == to_multiset(expected)


def test_detects_licences_in_sample_documents(spark, data_root):
    patterns = {
        "Apache": "apache",
        "CC-BY-NC": "by-nc",
        "GPL": "gnu",
        "MIT": r"mit\W+license",
        "proprietary": "reserved",
    }
    sf_dir = str(data_root / "sf0.01")
    texts = dict(
        queries.read_corpus_table(spark, sf_dir, "documents")
        .select("doc_id", "text")
        .collect()
    )
    actual = dict(
        queries.document_licences(spark, sf_dir).select("doc_id", "licenses").collect()
    )
    assert actual == {
        doc_id: [
            family
            for family, pattern in patterns.items()
            if re.search(rf"(?i)\b{pattern}\b", text)
        ]
        for doc_id, text in texts.items()
    }
