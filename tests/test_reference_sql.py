"""Every job that has reference SQL returns exactly what the SQL returns."""

import os

import pytest

from tramline.plans import delays, feeds, realtime, streams, timetable
from tramline.plans.sql import reference_sql

from compare import assert_same, duckdb_result

MODULES = [timetable, feeds, realtime, delays, streams]
SQL = reference_sql()


def job(name):
    for m in MODULES:
        fn = getattr(m, f"{name}_job", None)
        if fn is not None:
            return fn
    raise KeyError(name)


FOLDERS = ["sf0.01", "odd"]


@pytest.mark.parametrize("folder", FOLDERS)
@pytest.mark.parametrize("name", sorted(SQL))
def test_job_matches_reference_sql(spark, name, folder):
    path = os.path.join(os.environ["TEST_DATA_DIR"], folder)
    if not os.path.isdir(path):
        pytest.skip(f"no {folder} tables")
    expected = duckdb_result(path, SQL[name])
    assert_same(job(name)(spark, path), expected)
