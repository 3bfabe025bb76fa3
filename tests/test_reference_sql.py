"""Each report equals its DuckDB restatement over the same tables."""

from __future__ import annotations

import pytest

from offerscope.plans import reference_sql, reference_sql_names
from tests.conftest import duck_views
from tests.frames import assert_same_rows
from tests.registry import QUERIES

NAMES = [n for n in reference_sql_names() if n in QUERIES]


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
@pytest.mark.parametrize("name", NAMES)
def test_matches_reference_sql(spark, name, scale):
    import os

    root = os.path.join(os.environ["TEST_DATA_DIR"], scale)
    actual = QUERIES[name](spark, root).toPandas()
    expected = duck_views(root).execute(reference_sql(name)).df()
    expected = expected[list(actual.columns)] if set(actual.columns) == set(expected.columns) else expected
    assert_same_rows(actual, expected)
