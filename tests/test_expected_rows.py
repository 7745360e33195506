"""Every view, report and check against its rows for the hand-written school."""

import datetime
import math

import pytest
from edge import write_raw_folder
from expected_rows import ROWS

from schoolstar import jobs


def plain(value):
    if isinstance(value, float):
        return None if math.isnan(value) else round(value, 6)
    if isinstance(value, datetime.date):
        return value.isoformat()
    return tuple(value) if isinstance(value, list) else value


@pytest.fixture(scope="module")
def school(spark, tmp_path_factory):
    return write_raw_folder(spark, str(tmp_path_factory.mktemp("school")))


@pytest.mark.parametrize("name", sorted(ROWS))
def test_rows(spark, school, name):
    found = [tuple(plain(v) for v in row) for row in getattr(jobs, name)(spark, school).collect()]
    assert sorted(found, key=repr) == ROWS[name]
