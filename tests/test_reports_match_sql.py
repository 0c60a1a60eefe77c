"""Every report with a plain-SQL statement returns the same rows as that statement.

Run over the small dirty tables, which hold NULLs, repeated rows and repeated keys.
"""

from __future__ import annotations

import os

import pytest

from table_rows import assert_rows_equal, duck_rows
from tillroll.plans import jobs
from tillroll.plans import reference_sql as sql

# Report name -> its SQL statement, for every report that has one.
STATEMENTS = {
    name.lower(): getattr(sql, name)
    for name in dir(sql)
    if name.isupper() and not name.startswith("_") and hasattr(jobs, name.lower())
}


@pytest.mark.parametrize("folder", ["odd"])
@pytest.mark.parametrize("name", sorted(STATEMENTS))
def test_report_matches_sql(spark, data_dir, folder, name):
    tables = os.path.join(data_dir, folder)
    df = getattr(jobs, name)(spark, tables)
    cols, want = duck_rows(tables, STATEMENTS[name])
    assert df.columns == cols
    assert_rows_equal([tuple(r) for r in df.collect()], want)
