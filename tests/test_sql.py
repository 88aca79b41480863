"""Tests that each query returns the same rows as its reference SQL, where one is defined."""

import sys

import pytest

from ownerline.queries.catalog import QUERIES
from tests.support import assert_same_rows

STATEMENTS = {
    name: statement
    for name, query in QUERIES.items()
    if (
        statement := getattr(sys.modules[query.__module__], f"{name.upper()}_SQL", None)
    )
}


@pytest.mark.parametrize("name", STATEMENTS)
def test_query_matches_reference_sql(spark, tables, name):
    assert_same_rows(QUERIES[name](spark, tables.folder), tables.sql(STATEMENTS[name]))
