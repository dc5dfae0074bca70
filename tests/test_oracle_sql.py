"""Every job that has SQL beside its code agrees with DuckDB on the test tables."""

from __future__ import annotations

import pytest

from runledger.plans import catalog
from tests.conftest import data_dir
from tests.oracle import compare, sql_files

CASES = sorted(sql_files())


def job(name: str):
    return getattr(catalog, name)


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
@pytest.mark.parametrize("name", CASES)
def test_job_matches_sql(spark, name, scale):
    folder = data_dir(scale)
    result = job(name)(spark, folder)
    compare(result, folder, sql_files()[name].read_text())
