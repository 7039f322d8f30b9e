"""Every query with reference SQL returns, as a multiset of rows, what the
SQL returns in DuckDB over the same tables (sf0.01 and the odd copy)."""

from __future__ import annotations

import pytest

from feedprep.plans import audits, earned_media, events, modelling, orders, paid_media, pricing, publish, sales, stories
from tests.conftest import as_multiset, duck

MODULES = [sales, paid_media, events, earned_media, pricing, orders, audits, publish, modelling, stories]


def _pairs():
    for mod in MODULES:
        for name in dir(mod):
            if name.endswith("_SQL") and not name.startswith("_"):
                job = getattr(mod, name[: -len("_SQL")].lower() + "_job", None)
                if job is not None:
                    yield pytest.param(job, getattr(mod, name), id=f"{mod.__name__.split('.')[-1]}.{name[:-4].lower()}")


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
@pytest.mark.parametrize("job, sql", list(_pairs()))
def test_query_matches_reference_sql(spark, data_dir, folder, job, sql):
    root = f"{data_dir}/{folder}"
    got = as_multiset(job(spark, root).collect())
    expected = as_multiset(duck(root).execute(sql).fetchall())
    assert got == expected
    assert sum(got.values()) > 0
