"""Compare each fleet model with its SQL definition on the "given", "rough" and "empty" datasets."""

from __future__ import annotations

from concurrent.futures import ThreadPoolExecutor

import pytest

from tests.support import assert_matches_definition
from tidemark.fleet.definitions import discover_models, get_sql_definition

MODELS_WITH_SQL = {
    name: model
    for name, model in discover_models().items()
    if get_sql_definition(model)
}


@pytest.fixture(scope="module")
def comparisons(request, spark, fleet_data):
    """Run the selected tests' comparisons in a thread pool and yield their futures."""
    selected_tests = [
        item for item in request.session.items if item.module is request.module
    ]
    cases = [
        (test.callspec.params["name"], test.callspec.params["tables"])
        for test in selected_tests
    ]
    pool = ThreadPoolExecutor(5)
    yield {
        (name, tables): pool.submit(
            assert_matches_definition, spark, MODELS_WITH_SQL[name], fleet_data[tables]
        )
        for name, tables in cases
    }
    pool.shutdown(cancel_futures=True)


@pytest.mark.parametrize("name", MODELS_WITH_SQL)
@pytest.mark.parametrize("tables", ["given", "rough", "empty"])
def test_model_matches_sql_definition(comparisons, name, tables):
    comparisons[name, tables].result()
