"""Every query that has reference SQL returns exactly the rows of that SQL,
on the regular tables and on the copy with nulls, repeats and repeated keys."""

import pytest

from lossdev.plans import jobs, reference_sql
from tests.compare import duck, rows_of_duck, rows_of_spark

NAMES = sorted(reference_sql.BY_QUERY)


@pytest.mark.parametrize("name", NAMES)
@pytest.mark.parametrize("which", ["sf001", "odd"])
def test_query_matches_reference_sql(spark, request, which, name):
    folder = request.getfixturevalue(which)
    df = getattr(jobs, name)(spark, folder)
    cols, expected = rows_of_duck(duck(folder), reference_sql.BY_QUERY[name])
    assert cols == df.columns
    got = rows_of_spark(df)
    assert len(got) == len(expected)
    assert got == expected
