"""Each query with a reference statement returns the same rows as DuckDB.

The statements in ``skyledger/plans/sql`` restate every rule of a query in
plain SQL over the raw tables; agreement on the small tables and on the odd
tables (nulls, repeated rows and keys) checks the Spark plans end to end.
"""

from __future__ import annotations

import pytest

from skyledger import jobs
from skyledger.oracle import ORACLE_SQL
from compare import assert_same_rows, duck, rows_of_spark

# Statements whose rows are ordered; they are compared as multisets here.
NAMES = sorted(ORACLE_SQL)


@pytest.mark.parametrize("name", NAMES)
@pytest.mark.parametrize("folder", ["small_dir", "odd_dir"])
def test_matches_reference(spark, request, folder, name):
    data_dir = request.getfixturevalue(folder)
    df = getattr(jobs, name)(spark, data_dir)
    con = duck(data_dir)
    res = con.execute(ORACLE_SQL[name])
    cols = [d[0] for d in res.description]
    want = res.fetchall()
    assert cols == df.columns
    assert_same_rows(rows_of_spark(df, cols), want)
