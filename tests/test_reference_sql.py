"""Every analysis with reference SQL returns the same rows as DuckDB on the same files."""

import os

import pytest

from civicframe.plans import reference_sql, reference_sql_names
from compare import diff
from jobs import job

FOLDERS = ["sf0.001", "odd"]


@pytest.mark.parametrize("folder", FOLDERS)
@pytest.mark.parametrize("name", reference_sql_names())
def test_matches_reference_sql(spark, data_root, folder, name):
    data_dir = os.path.join(data_root, folder)
    if not os.path.isdir(data_dir):
        pytest.skip(f"no {folder} folder")
    result = job(name)(spark, data_dir)
    problem = diff(result, reference_sql(name), data_dir)
    assert problem is None, problem
