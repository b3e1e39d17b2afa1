"""Check that each query with a reference SQL statement returns the same rows as that SQL."""

import pkgutil
from importlib import import_module

import pytest

from holdshort import queries
from tests.support import assert_matches_sql


def _discover_queries_with_sql():
    for module_info in pkgutil.iter_modules(queries.__path__, f"{queries.__name__}."):
        module = import_module(module_info.name)
        for attr_name, statement in vars(module).items():
            if attr_name.endswith("_SQL"):
                query_name = attr_name.removesuffix("_SQL").lower()
                yield pytest.param(
                    getattr(module, query_name), statement, id=query_name
                )


@pytest.mark.parametrize("datasets", ["data_dir", "odd_dir"])
@pytest.mark.parametrize(("query", "statement"), list(_discover_queries_with_sql()))
def test_query_matches_reference_sql(spark, request, query, statement, datasets):
    dataset_dir = request.getfixturevalue(datasets)
    assert_matches_sql(query(spark, dataset_dir), statement, dataset_dir)
