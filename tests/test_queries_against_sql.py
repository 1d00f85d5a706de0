"""Compare every exact query with its reference SQL on sample, edge-case and empty data."""

from importlib import import_module

import pyarrow.parquet as pq
import pytest

from creaseline.queries.catalogue import get_all_queries
from creaseline.queries.validation import LEAGUE
from creaseline.runtime.parallel import ActionPool
from tests.builders import write_data_folder
from tests.duck import assert_same_rows, run_sql

QUERIES = get_all_queries()
SQL = {
    name: getattr(import_module(f"{query.__module__}_sql"), name.upper(), None)
    for name, query in QUERIES.items()
}


@pytest.fixture(scope="module")
def running(spark, request):
    """Run the selected comparisons concurrently, since a small query leaves most cores idle."""

    def run_query_and_sql(name: str, data_dir: str):
        return QUERIES[name](spark, data_dir).toArrow(), run_sql(data_dir, SQL[name])

    cases = [
        (item.callspec.params["name"], item.callspec.params["folder"])
        for item in request.session.items
        if "running" in item.fixturenames
    ]
    pool = ActionPool(spark, actions=8)
    yield {
        (name, folder): pool.submit(
            run_query_and_sql, name, request.getfixturevalue(folder)
        )
        for name, folder in cases
    }
    pool.shutdown(cancel_futures=True)


@pytest.mark.parametrize("folder", ["sample_dir", "awkward_dir", "barren_dir"])
@pytest.mark.parametrize("name", [name for name in QUERIES if SQL[name]])
def test_query_matches_reference_sql(running, name, folder):
    actual, expected = running[name, folder].result()
    assert len(expected) > 0 or folder == "barren_dir"
    assert_same_rows(actual, expected)


@pytest.mark.parametrize("name", [name for name in QUERIES if not SQL[name]])
def test_models_and_approximate_queries_handle_empty_input(spark, barren_dir, name):
    expected = [("all", "*", 0, 0, 0)] if name == "approx_distinct_matchups" else []
    assert [
        tuple(row) for row in QUERIES[name](spark, barren_dir).collect()
    ] == expected


def test_gated_export_writes_all_rows_when_validation_passes(
    spark, sample_dir, tmp_path
):
    tables = {
        "team_policy": pq.read_table(f"{sample_dir}/team_policy.parquet").to_pylist(),
        "stored_matches": [{"team1": LEAGUE.rebranded_franchise}],
        "stored_deliveries": [{}],
        "stored_players": [{"player_id": "ana"}],
    }
    data_dir = write_data_folder(tmp_path, tables)
    actual = QUERIES["gated_export"](spark, data_dir).toArrow()
    assert actual["exported_rows"] == actual["row_count"]
    assert_same_rows(actual, run_sql(data_dir, SQL["gated_export"]))
