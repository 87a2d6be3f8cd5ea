"""Every batch job equals its DuckDB restatement, on the sf0.01 tables and on the odd tables."""

from __future__ import annotations

import pytest

from conftest import assert_same
from funnelcast.plans import jobs, reference_sql

NAMES = sorted(reference_sql.BY_QUERY)


@pytest.mark.parametrize("name", NAMES)
def test_sf001(spark, sf001, name):
    assert_same(getattr(jobs, name)(spark, sf001), reference_sql.BY_QUERY[name], sf001)


@pytest.mark.parametrize("name", NAMES)
def test_odd_tables(spark, odd, name):
    assert_same(getattr(jobs, name)(spark, odd), reference_sql.BY_QUERY[name], odd)
