"""Every query with reference SQL returns exactly the rows the SQL states."""

from __future__ import annotations

import pytest

from docketflow import queries as Q
from docketflow.oracle import oracle_statements
from tests.compare import assert_same

STATEMENTS = oracle_statements()


@pytest.mark.parametrize("name", sorted(STATEMENTS))
@pytest.mark.parametrize("folder_fixture", ["small_dir", "odd_dir"])
def test_query_matches_reference_sql(spark, request, name, folder_fixture):
    folder = request.getfixturevalue(folder_fixture)
    query = getattr(Q, name)
    assert_same(query(spark, folder), folder, STATEMENTS[name])
