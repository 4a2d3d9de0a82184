"""Each job with a reference statement returns exactly what the statement returns,
on the regular tables and on the odd copy (nulls, repeated rows, repeated keys)."""

import os

import pytest

from stockcast import reference_sql
from stockcast.plans import jobs

from .compare import duck, frames_equal
from .keys import KEYS

NAMES = [n for n in reference_sql.names() if n in KEYS]


def _folder(data_root: str, name: str) -> str:
    """Scale folders lie in the test data folder; the odd copy beside them or in it."""
    inside = os.path.join(data_root, name)
    if os.path.isdir(inside):
        return inside
    return os.path.join(os.path.dirname(os.path.abspath(data_root)), name)


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
@pytest.mark.parametrize("name", NAMES)
def test_job_matches_reference_sql(spark, data_root, name, folder):
    data_dir = _folder(data_root, folder)
    if not os.path.isdir(data_dir):
        pytest.skip(f"no {folder} tables")
    actual = getattr(jobs, name)(spark, data_dir).toPandas()
    expected = duck(data_dir, reference_sql.sql(name))
    problems = frames_equal(actual, expected, KEYS[name])
    assert not problems, problems
