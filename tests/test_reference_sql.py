"""Every job with reference SQL returns the rows that SQL states, on two data sets."""

from __future__ import annotations

import pytest

from martlet.plans import account_jobs, catalog_jobs, mart_jobs, progress_jobs, run_jobs
from martlet.plans.reference_sql import reference_sql
from martlet.streaming import jobs as stream_jobs
from tests.compare import assert_same_rows

JOB_MODULES = [mart_jobs, progress_jobs, account_jobs, catalog_jobs, run_jobs, stream_jobs]
# Jobs whose result is an estimate and must be within this relative error.
TOLERANCE = {"lesson_reach_approx": 0.05, "weekly_active_learners": 0.05}


def job(name):
    for module in JOB_MODULES:
        fn = getattr(module, name, None)
        if callable(fn):
            return fn
    raise LookupError(name)


SQL = reference_sql()


def test_every_reference_sql_has_a_job():
    for name in SQL:
        job(name)


@pytest.mark.parametrize("name", sorted(SQL))
def test_matches_reference_on_small_tables(spark, small_dir, name):
    assert_same_rows(job(name)(spark, small_dir), small_dir, SQL[name],
                     TOLERANCE.get(name, 1e-9))


@pytest.mark.parametrize("name", sorted(SQL))
def test_matches_reference_on_odd_tables(spark, odd_dir, name):
    assert_same_rows(job(name)(spark, odd_dir), odd_dir, SQL[name],
                     TOLERANCE.get(name, 1e-9))
