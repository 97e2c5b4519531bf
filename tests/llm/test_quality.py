"""Test quality metrics against reference SQL and handwritten cases, and test per-host boilerplate removal."""

import duckdb
from hypothesis import given, settings
from hypothesis import strategies as st

from tests.llm.corpus import (
    to_multiset,
    documents,
    make_edge_case_documents,
    generate_text,
    with_conflicting_columns,
    with_conflicting_values,
)
from tillhouse.llm.quality import (
    MEASURES,
    QualityRules,
    apply_quality_rules,
    evaluate_quality,
    measure,
)
from tillhouse.llm.queries import BASE_QUALITY_MEASURES_SQL

FOOTER = "Page 7 of 12, all prices include tax"
TERMS = generate_text("terms", 100)


def test_metrics_match_known_values():
    text = "a b c d e f g h é#\n\na b c d e f g h é#\n \n \nx|y <z> a b c d e f g"
    assert measure(text.encode()) == (27, 33, 5, 1, 18)


@settings(deadline=None, derandomize=True, database=None)
@given(st.lists(st.sampled_from(["a", "a", "a", "b"]), max_size=40))
def test_counts_words_covered_by_duplicate_ngrams(words):
    ngrams = [words[start : start + 8] for start in range(len(words) - 7)]
    covered_positions = {
        start + n
        for start, ngram in enumerate(ngrams)
        if ngrams.count(ngram) > 1
        for n in range(8)
    }
    assert measure(" ".join(words).encode())[-1] == len(covered_positions)


def test_edge_case_metrics_match_reference_sql(spark):
    boundary_rows = [(20, generate_text(20, 19)), (21, generate_text(21, 20))]
    repetitive_rows = [
        (n, f"{generate_text(1, 15)} {generate_text(n, n)} {generate_text(1, 15)}")
        for n in (69, 70)
    ]
    docs = documents(
        spark, make_edge_case_documents() + boundary_rows + repetitive_rows
    )
    expected = (
        duckdb.connect()
        .register("documents", docs.toArrow())
        .sql(BASE_QUALITY_MEASURES_SQL)
        .fetchall()
    )
    quality_df = evaluate_quality(with_conflicting_columns(docs))
    assert to_multiset(
        quality_df.select("doc_id", *MEASURES, "base_failed")
    ) == to_multiset(expected)
    keep_flags_df = quality_df.filter("doc_id BETWEEN 20 AND 70").select(
        "doc_id", "kept"
    )
    assert to_multiset(keep_flags_df) == to_multiset(
        [(20, False), (21, True), (69, False), (70, True)]
    )


def test_removes_boilerplate_only_on_hosts_where_it_exceeds_thresholds(spark):
    footers = [
        FOOTER,
        FOOTER.upper(),
        FOOTER.replace("7", "3"),
        f"  {FOOTER}\r",
        FOOTER.replace(" ", "\t"),
    ]
    clean_rows = [
        (n, f"{generate_text(n, 30)}\n\n{generate_text(-n - 1, 5)}", None)
        for n in range(5)
    ]
    boilerplate_rows = [
        (n, f"{footer}\n{text}\n{footer}", None)
        for (n, text, _), footer in zip(clean_rows, footers)
    ]
    at_threshold = [
        (n, f"{generate_text(n, 30)}\n{FOOTER}\n{FOOTER[:-1]}", "quiet")
        for n in range(10, 14)
    ]
    duplicates = [
        (n, f"{generate_text(20, 30)}\n{FOOTER}", "mirror") for n in range(20, 30)
    ]
    too_short = [
        (n, f"{TERMS}\n{generate_text(n, 19)}", "legal") for n in range(30, 33)
    ]
    mostly_boilerplate = [
        (33, f"{TERMS}\n{generate_text(33, 42)}", "legal"),
        (34, f"{TERMS}\n{generate_text(34, 43)}", "legal"),
    ]
    rules = QualityRules(max_repeat_percent=50)
    docs = documents(
        spark,
        [
            *boilerplate_rows,
            boilerplate_rows[0],
            *at_threshold,
            *duplicates,
            *too_short,
            *mostly_boilerplate,
            (40, None, "x"),
        ],
    )

    expected = [
        *clean_rows,
        clean_rows[0],
        *at_threshold,
        *duplicates,
        (34, generate_text(34, 43), "legal"),
    ]
    assert to_multiset(
        apply_quality_rules(with_conflicting_columns(docs), rules)
    ) == with_conflicting_values(expected)
    quality_df = evaluate_quality(docs, rules)
    assert to_multiset(quality_df.filter("kept").select("doc_id")) == to_multiset(
        row[:1] for row in expected
    )
    assert to_multiset(
        quality_df.filter("doc_id = 1").select("n_removed_lines", "n_removed_words")
    ) == to_multiset([(2, 16)])


def test_boilerplate_requires_minimum_document_fraction_on_large_hosts(
    spark, many_partitions
):
    lines = {
        n: FOOTER if n % 3 == 0 else "a line of nine documents" if n < 14 else ""
        for n in range(900)
    }
    quality_df = evaluate_quality(
        documents(
            spark, [(n, f"{generate_text(n, 25)}\n{line}") for n, line in lines.items()]
        )
    )
    expected = ((n, True, int(line == FOOTER)) for n, line in lines.items())
    assert to_multiset(
        quality_df.select("doc_id", "kept", "n_removed_lines")
    ) == to_multiset(expected)


def test_handles_empty_table(spark):
    assert evaluate_quality(documents(spark, [])).count() == 0
