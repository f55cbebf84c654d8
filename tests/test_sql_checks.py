"""Each named job whose result SQL can state is compared with that SQL on the landing tables."""

import pytest
from compare import compare

from encore import jobs
from encore.sql_checks import ORACLE_SQL

NAMES = sorted(n for n in ORACLE_SQL if hasattr(jobs, n))


@pytest.mark.parametrize("name", NAMES)
def test_job_matches_sql(spark, data_root, name):
    data_dir = f"{data_root}/sf0.001"
    assert compare(getattr(jobs, name)(spark, data_dir), data_dir, ORACLE_SQL[name]) is None
