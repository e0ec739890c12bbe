"""Every report that has a DuckDB statement of its result returns the same rows as that statement.

Runs on the small table set and on the odd set (nulls, repeated rows and
repeated keys).
"""

from __future__ import annotations

import pytest

from churnlens import jobs
from churnlens.sql_statements import sql_texts
from duckviews import duck
from frames import assert_same_rows

NAMES = sorted(sql_texts())


def test_every_statement_names_a_report():
    assert NAMES
    missing = [n for n in NAMES if not callable(getattr(jobs, n, None))]
    assert not missing


@pytest.mark.parametrize("which", ["small_dir", "odd_dir"])
@pytest.mark.parametrize("name", NAMES)
def test_report_matches_statement(spark, request, which, name):
    data_dir = request.getfixturevalue(which)
    actual = getattr(jobs, name)(spark, data_dir).toPandas()
    expected = duck(data_dir).execute(sql_texts()[name]).df()
    assert_same_rows(actual, expected, rtol=1e-6, atol=1e-6)
