"""Every batch job against its reference SQL, on the regular and the odd tables."""

import pytest

from tests.compare import compare, duck
from tidemark.plans import batch, batch_sql

NAMES = sorted(batch_sql.REFERENCE_SQL)


@pytest.fixture(scope="module", params=["sf0.01", "odd"])
def folder(request, data_root):
    return f"{data_root}/{request.param}"


@pytest.fixture(scope="module")
def con(folder):
    return duck(folder)


@pytest.mark.parametrize("name", NAMES)
def test_job_matches_sql(spark, folder, con, name):
    problems = compare(getattr(batch, name)(spark, folder), con, batch_sql.REFERENCE_SQL[name])
    assert not problems, problems
