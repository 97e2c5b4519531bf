"""Check every query with an exact result against its reference SQL."""

import pytest

from tests.support import assert_same_table, run_sql, started_together, write_table
from tests.test_resume import STREAMING_QUERIES
from tillhouse.queries.directory import QUERIES
from tillhouse.queries.expected import load_expected_sql, has_sql
from tillhouse.sources.tables import SCHEMAS

QUERIES_WITH_SQL = [name for name in QUERIES if has_sql(name)]

CASES = [
    *((name, "sf0.001") for name in QUERIES_WITH_SQL),
    # Queries whose result does not depend on batching run on the adversarial tables in micro-batches, in test_resume.
    *((name, "hostile") for name in QUERIES_WITH_SQL if name not in STREAMING_QUERIES),
    *(
        pytest.param(name, "sf0.01", marks=pytest.mark.exhaustive)
        for name in QUERIES_WITH_SQL
    ),
]

DEFAULT_EMPTY_INPUT_QUERIES = "traffic_window payment_success_fact dim_sync cart_daily_snapshot sku_recommendations".split()
EMPTY_CASES = [
    pytest.param(
        name,
        "empty",
        marks=() if name in DEFAULT_EMPTY_INPUT_QUERIES else pytest.mark.exhaustive,
    )
    for name in QUERIES
]


@pytest.fixture(scope="module")
def folders(data_root, hostile_folder, tmp_path_factory):
    empty_dir = tmp_path_factory.mktemp("empty")
    for name in SCHEMAS:
        write_table(empty_dir / f"{name}.parquet", name, [])
    return {
        "sf0.001": data_root / "sf0.001",
        "sf0.01": data_root / "sf0.01",
        "hostile": hostile_folder,
        "empty": empty_dir,
    }


@pytest.fixture(scope="module")
def results(request, spark, folders):
    def run_query(name, tables):
        return QUERIES[name](spark, str(folders[tables])).toArrow()

    with started_together(request, run_query) as futures:
        yield futures


@pytest.mark.parametrize(("name", "tables"), CASES)
def test_query_matches_reference_sql(request, results, folders, name, tables):
    assert_same_table(
        results[request.node.nodeid].result(),
        run_sql(folders[tables], load_expected_sql(name)),
    )


@pytest.mark.parametrize(("name", "tables"), EMPTY_CASES)
def test_query_runs_on_empty_tables(request, results, folders, name, tables):
    expected_rows = (
        run_sql(folders[tables], load_expected_sql(name)).num_rows
        if has_sql(name)
        else 0
    )
    assert results[request.node.nodeid].result().num_rows == expected_rows


def test_reference_sql_returns_rows_on_adversarial_tables(hostile_folder):
    assert [
        name
        for name in QUERIES_WITH_SQL
        if not run_sql(hostile_folder, load_expected_sql(name)).num_rows
    ] == []
