"""Check that every query with a SQL definition returns the same result as that SQL."""

from concurrent.futures import ThreadPoolExecutor
from importlib.resources import files

import pytest

from gatewatch.plans import named_queries
from gatewatch.plans.definitions import load_sql_definition
from tests.comparing import assert_matches_sql
from tests.tables import MANY_TASKS_CONF, settings

QUERIES = named_queries()
QUERIES_WITH_SQL = [
    name for name in QUERIES if (files("gatewatch.plans") / f"sql/{name}.sql").is_file()
]


@pytest.fixture(scope="module", params=["small_dir", "awkward_dir"])
def comparisons(request, spark):
    """Return a future per selected query. Comparisons run concurrently because planning dominates runtime."""
    data_dir = request.getfixturevalue(request.param)
    module_tests = (
        test for test in request.session.items if test.module is request.module
    )
    selected_queries = sorted({test.callspec.params["name"] for test in module_tests})

    def compare_with_sql(name: str) -> None:
        assert_matches_sql(
            QUERIES[name](spark, data_dir), load_sql_definition(name), data_dir
        )

    conf_overrides = MANY_TASKS_CONF if request.param == "awkward_dir" else {}
    with settings(spark, conf_overrides), ThreadPoolExecutor(4) as pool:
        return {name: pool.submit(compare_with_sql, name) for name in selected_queries}


@pytest.mark.parametrize("name", QUERIES_WITH_SQL)
def test_query_matches_sql_definition(comparisons, name):
    comparisons[name].result()
