"""Tests that compare each query with an independent DuckDB SQL implementation."""

import importlib
import pkgutil

import pytest

from tests.support import assert_matches_sql
from tillsift import plans
from tillsift.plans.catalogue import QUERIES

STATEMENTS = {
    name.lower(): statement
    for module in pkgutil.iter_modules(plans.__path__, f"{plans.__name__}.")
    if module.name.endswith("_sql")
    for name, statement in vars(importlib.import_module(module.name)).items()
    if name.lower() in QUERIES
}


@pytest.mark.parametrize("name", STATEMENTS)
def test_query_matches_reference_sql(spark, odd_dir, name):
    assert_matches_sql(QUERIES[name](spark, odd_dir), odd_dir, STATEMENTS[name])
