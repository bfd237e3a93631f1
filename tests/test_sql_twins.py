"""Every query with a SQL twin in its module returns the same rows as the twin.

A twin is the module constant ``<QUERY NAME>_SQL`` beside the query function.
Checked on the sf0.01 tables and on the small tables with NULLs, repeated rows
and repeated keys.
"""

import importlib
import pkgutil

import pytest

import ledgerlake.plans
from compare import assert_same, duckdb_over


def twins():
    found = []
    for mod in pkgutil.iter_modules(ledgerlake.plans.__path__):
        module = importlib.import_module(f"ledgerlake.plans.{mod.name}")
        for name in dir(module):
            if name.endswith("_SQL") and not name.startswith("_"):
                fn = getattr(module, name[:-4].lower(), None)
                if callable(fn):
                    found.append(pytest.param(fn, getattr(module, name), id=f"{mod.name}.{fn.__name__}"))
    return found


@pytest.fixture(scope="module")
def cons(sf, odd):
    return {"sf": duckdb_over(sf), "odd": duckdb_over(odd)}


@pytest.mark.parametrize("folder", ["sf", "odd"])
@pytest.mark.parametrize("fn,query", twins())
def test_query_matches_sql_twin(spark, request, cons, folder, fn, query):
    path = request.getfixturevalue(folder)
    assert_same(fn(spark, path), cons[folder], query)
