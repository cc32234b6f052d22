"""Every query that has expected-result SQL beside its code matches it, on the
sf0.01 tables and on the small tables with nulls, repeats and odd rows."""

import glob
import os

import pytest

from almanac import jobs
from tests.conftest import data_root
from tests.oracle import compare

_LIB = os.path.join(os.path.dirname(os.path.dirname(os.path.abspath(__file__))), "almanac")
SQL = {os.path.basename(p)[:-4]: p for p in sorted(glob.glob(os.path.join(_LIB, "*", "*.sql")))}
FOLDERS = ["sf0.01", "odd"]


@pytest.mark.parametrize("folder", FOLDERS)
@pytest.mark.parametrize("name", sorted(SQL))
def test_query_matches_expected_sql(spark, name, folder):
    path = os.path.join(data_root(), folder)
    if not os.path.isdir(path):
        pytest.skip(f"no {folder} tables")
    with open(SQL[name], encoding="utf-8") as f:
        sql = f.read()
    problems = compare(getattr(jobs, name)(spark, path), sql, path)
    assert not problems, problems
