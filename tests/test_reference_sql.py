"""Every query with reference SQL returns exactly the reference rows.

Run on the smallest scale and on the deliberately dirty copy of the tables
(nulls, repeated rows and repeated keys).
"""

from __future__ import annotations

import pytest

from compare import diff, duck, duck_rows, spark_rows
from postlake.plans import queries
from postlake.plans.reference_sql import all_sql

NAMES = sorted(all_sql())


@pytest.mark.parametrize("name", NAMES)
@pytest.mark.parametrize("folder", ["sf0001", "odd_dir"])
def test_matches_reference(spark, request, folder, name):
    data_dir = request.getfixturevalue(folder)
    got = spark_rows(getattr(queries, f"{name}_query")(spark, data_dir))
    want = duck_rows(duck(data_dir), all_sql()[name])
    assert got == want, diff(got, want)
