"""Compare every query that has an exact result against its DuckDB reference SQL."""

from concurrent.futures import Future, ThreadPoolExecutor

import pytest

from airtally.catalog import QUERIES
from airtally.definitions import load_definitions
from tests.compare import assert_matches_sql
from tests.hostile import write_tables

DEFINITIONS = load_definitions()


@pytest.fixture(scope="module")
def comparisons(spark, request) -> dict[tuple[str, str], Future]:
    """Run the selected comparisons on four threads, since planning dominates small queries."""

    def compare(name: str, data_dir: str) -> None:
        assert_matches_sql(
            QUERIES[name](spark.newSession(), data_dir), DEFINITIONS[name], data_dir
        )

    tests = (
        item for item in request.session.items if "comparisons" in item.fixturenames
    )
    cases = [
        (test.callspec.params["name"], test.callspec.params["folder"]) for test in tests
    ]
    with ThreadPoolExecutor(4) as pool:
        return {
            (name, folder): pool.submit(compare, name, request.getfixturevalue(folder))
            for name, folder in cases
        }


@pytest.mark.parametrize("name", DEFINITIONS)
@pytest.mark.parametrize("folder", ["hostile_dir", "sample_dir"])
def test_query_matches_reference_sql(comparisons, name, folder):
    comparisons[name, folder].result()


@pytest.mark.parametrize(
    "name",
    [
        *(
            "stage_counts",
            "airing_column_profile",
            "airing_validation",
            "summary_pivot",
        ),
        *("call_sign_lineage", "overlapping_file_groups", "stream_summary_upsert"),
    ],
)
def test_query_matches_reference_sql_on_empty_tables(spark, tmp_path, name):
    write_tables(tmp_path)
    assert_matches_sql(QUERIES[name](spark, str(tmp_path)), DEFINITIONS[name], tmp_path)
