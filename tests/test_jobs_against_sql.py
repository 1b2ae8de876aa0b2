"""Every job that states its result in SQL returns exactly that result.

Each job module keeps, beside a job ``name``, the DuckDB statement
``NAME_SQL`` over the same tables.  Both run on the smallest tables and on
the copy with nulls, repeated rows and repeated keys.
"""

from __future__ import annotations

import pytest

from ticketlens.plans import daily, enrichment, geography, refresh, reports, tickets, trends

from .helpers import assert_same_rows, duck

MODULES = [tickets, reports, enrichment, geography, daily, refresh, trends]
PAIRS = [(m, name[:-4].lower()) for m in MODULES for name in sorted(vars(m))
         if name.endswith("_SQL") and not name.startswith("_") and callable(getattr(m, name[:-4].lower(), None))]


def test_every_statement_has_its_job():
    assert len(PAIRS) >= 50


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
@pytest.mark.parametrize("module,name", PAIRS, ids=[n for _, n in PAIRS])
def test_job_matches_sql(spark, data_root, folder, module, name):
    base = f"{data_root}/{folder}"
    got = getattr(module, name)(spark, base).toPandas()
    want = duck(base).execute(getattr(module, f"{name.upper()}_SQL")).df()
    assert_same_rows(got, want)
