"""Every job with an oracle statement returns exactly the oracle's rows (as a multiset)."""

import pytest

import compare
from handsetiq.plans import cdr, ingest, modeling, oracles, scoring, subscribers

MODULES = [subscribers, cdr, scoring, modeling, ingest]
JOBS = {name: getattr(m, name) for name in oracles.available() for m in MODULES if hasattr(m, name)}
SLOW = {"ingest_subscriber_months", "current_profiles_incremental_restart"}


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
@pytest.mark.parametrize("name", sorted(set(JOBS) - SLOW))
def test_job_matches_oracle(spark, name, folder):
    base = compare.data_dir(folder)
    con = compare.duck(base)
    compare.assert_same_rows(JOBS[name](spark, base), con, oracles.oracle_sql(name))
