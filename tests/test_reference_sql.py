"""Every batch report against its reference SQL run by DuckDB on the same files."""

from __future__ import annotations

import pytest

from procura.operators.reference import REFERENCE_SQL
from procura.plans import jobs

from .conftest import sample
from .helpers import duck, normalised, sql_rows

SAMPLES = ["sf0.001", "odd"]


@pytest.fixture(scope="module", params=SAMPLES)
def source(request):
    folder = sample(request.param)
    return folder, duck(folder)


@pytest.mark.parametrize("name", sorted(REFERENCE_SQL))
def test_matches_reference_sql(spark, source, name):
    folder, con = source
    df = getattr(jobs, name)(spark, folder)
    cols, expected = sql_rows(con, REFERENCE_SQL[name])
    assert df.columns == cols
    assert normalised(df.collect()) == expected
