"""Every packaged job equals its cross-check SQL on the small and odd tables."""

import pytest

from stockwise.plans import jobs
from stockwise.plans.checks import check_sql
from tests.compare import assert_same, duck

NAMES = sorted(check_sql())


@pytest.mark.parametrize("name", NAMES)
def test_small(spark, sf_small, name):
    df = getattr(jobs, name)(spark, sf_small)
    assert_same(df, duck(sf_small), check_sql()[name])


@pytest.mark.parametrize("name", NAMES)
def test_odd(spark, odd_dir, name):
    df = getattr(jobs, name)(spark, odd_dir)
    assert_same(df, duck(odd_dir), check_sql()[name])
