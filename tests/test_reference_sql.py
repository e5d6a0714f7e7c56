"""Every query with a stored SQL statement returns exactly what the statement returns."""

from __future__ import annotations

import os

import pytest

from feedline.plans import arrivals, loads, lookups, reference_sql, reference_sql_names, status, streams
from oracle import compare, duck_rows

MODULES = (status, arrivals, lookups, loads, streams)


def _query(name):
    for module in MODULES:
        if hasattr(module, name):
            return getattr(module, name)
    raise LookupError(name)


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
@pytest.mark.parametrize("name", reference_sql_names())
def test_query_matches_reference_sql(spark, data_root, folder, name):
    tables = os.path.join(data_root, folder)
    got = _query(name)(spark, tables).collect()
    ok, message = compare(got, duck_rows(tables, reference_sql(name)))
    assert ok, message
