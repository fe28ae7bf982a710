"""Check that each named query with reference SQL returns the same rows as that SQL in DuckDB."""

import importlib
import pkgutil
from concurrent.futures import ThreadPoolExecutor

import pytest

from riskloom import queries
from tests.support import LARGE_DATA_CONF, assert_same_rows, run_sql, write_tables


def _discover_sql_queries():
    for module_info in pkgutil.iter_modules(queries.__path__):
        module = importlib.import_module(f"{queries.__name__}.{module_info.name}")
        for name, sql in vars(module).items():
            if name.endswith("_SQL"):
                query = getattr(module, name.removesuffix("_SQL").lower())
                yield pytest.param(query, sql, id=query.__name__)


@pytest.fixture(scope="module")
def cases(small_tables, awkward_tables, tmp_path_factory):
    """Map each test case to its input directory and Spark session config."""
    return {
        "typical": (small_tables, {}),
        "awkward_as_if_large": (awkward_tables, LARGE_DATA_CONF),
        "empty": (write_tables(tmp_path_factory.mktemp("empty")), {}),
    }


@pytest.fixture(scope="module")
def results(spark, cases, request):
    """Run the selected tests' queries concurrently, since running them serially leaves most cores idle."""

    def run_query(query, case):
        data_dir, conf = cases[case]
        session = spark.newSession()
        for key, value in conf.items():
            session.conf.set(key, value)
        return query(session, data_dir).toArrow()

    selected_params = [
        item.callspec.params
        for item in request.session.items
        if item.module is request.module
    ]
    with ThreadPoolExecutor(6) as pool:
        yield {
            (params["query"], params["case"]): pool.submit(
                run_query, params["query"], params["case"]
            )
            for params in selected_params
        }
        pool.shutdown(cancel_futures=True)


@pytest.mark.parametrize("case", ["typical", "awkward_as_if_large", "empty"])
@pytest.mark.parametrize(("query", "sql"), list(_discover_sql_queries()))
def test_query_matches_reference_sql(cases, results, query, sql, case):
    data_dir, _ = cases[case]
    assert_same_rows(results[query, case].result(), run_sql(data_dir, sql))
