"""Each job with a SQL statement of its result matches DuckDB on the same tables."""

from __future__ import annotations

import pytest

from compare import duck, same_rows
from paycadence.plans import queries as Q
from paycadence.plans.statements import statements

STATEMENTS = statements()


@pytest.mark.parametrize("name", sorted(STATEMENTS))
@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_job_matches_statement(spark, name, folder):
    from conftest import data_root

    base = f"{data_root()}/{folder}"
    df = getattr(Q, name)(spark, base)
    same_rows([tuple(r) for r in df.collect()], duck(base, STATEMENTS[name]))
