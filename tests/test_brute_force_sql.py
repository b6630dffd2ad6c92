"""Every job with a brute-force SQL statement matches it on the sf0.01 tables."""

import pytest

from khonha import jobs
from khonha.plans.brute_force_sql import ORACLES

from compare import diff, duck, duck_rows, spark_rows


@pytest.fixture(scope="module")
def con(sf001):
    return duck(sf001)


@pytest.mark.parametrize("name", sorted(ORACLES))
def test_job_matches_sql(spark, sf001, con, name):
    got = spark_rows(getattr(jobs, name)(spark, sf001))
    want = duck_rows(con, ORACLES[name])
    assert got == want, diff(got, want)
