"""Check that every report and replay with an exact result matches its equivalent SQL query."""

import pytest

from postpulse import catalog
from tests.helpers import assert_matches_sql

STATEMENTS = catalog.equivalent_sql()


@pytest.mark.parametrize("name", sorted(STATEMENTS))
def test_result_matches_sql(spark, mixed_dir, name):
    assert_matches_sql(
        catalog.reports()[name](spark, mixed_dir), mixed_dir, STATEMENTS[name]
    )
