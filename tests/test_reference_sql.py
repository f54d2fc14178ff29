"""Every job that has reference SQL returns the same rows as the SQL, on the
smoke-test tables and on the small tables with nulls, repeats and odd keys."""

from __future__ import annotations

import pytest

from screenflat import jobs
from screenflat.oracles import reference_sql
from tests.compare import duckdb_result, rows_of, spark_rows

NAMES = sorted(reference_sql())


@pytest.mark.parametrize("name", NAMES)
@pytest.mark.parametrize("which", ["smoke", "odd"])
def test_job_matches_reference_sql(spark, smoke_dir, odd_dir, name, which):
    root = smoke_dir if which == "smoke" else odd_dir
    result = getattr(jobs, name)(spark, root)
    expected = duckdb_result(root, reference_sql()[name])
    columns = result.columns
    assert sorted(columns) == sorted(expected.columns), (columns, list(expected.columns))
    got = spark_rows(result, columns)
    want = rows_of(expected, columns)
    assert len(got) == len(want), (len(got), len(want))
    mismatches = [(g, w) for g, w in zip(got, want) if g != w]
    assert not mismatches, mismatches[:5]
