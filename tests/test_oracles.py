"""Each query with a DuckDB statement of its result matches it, on clean and odd rows."""

import pytest

from ledgerlens import jobs
from ledgerlens.oracles import oracle_queries

from .compare import assert_same_rows

NAMES = sorted(oracle_queries())


@pytest.mark.parametrize("name", NAMES)
def test_matches_oracle_small(spark, small_dir, name):
    assert_same_rows(getattr(jobs, name)(spark, small_dir), small_dir, oracle_queries()[name])


@pytest.mark.parametrize("name", NAMES)
def test_matches_oracle_odd_rows(spark, odd_dir, name):
    assert_same_rows(getattr(jobs, name)(spark, odd_dir), odd_dir, oracle_queries()[name])
