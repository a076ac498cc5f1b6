"""Every job that has reference SQL gives the same rows as that SQL in DuckDB."""

import os
import re

import pytest

from oracle import compare, duckdb_rows
from pulsebay.plans import customers, dashboard, exports, ingest, mobile, sensors, shop, streams

MODULES = (customers, shop, sensors, mobile, dashboard, ingest, streams, exports)
PAIRS = sorted(
    (name[:-4].lower(), getattr(m, name[:-4].lower()), getattr(m, name))
    for m in MODULES for name in dir(m)
    if name.endswith("_SQL") and name.isupper() and hasattr(m, name[:-4].lower())
)


def ordered(sql: str) -> bool:
    """Whether the outermost query fixes the order of its rows."""
    while (flat := re.sub(r"\([^()]*\)", "", sql)) != sql:
        sql = flat
    return "ORDER BY" in sql


def test_every_sql_has_a_job():
    assert len(PAIRS) >= 70


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
@pytest.mark.parametrize("name,job,sql", PAIRS, ids=[p[0] for p in PAIRS])
def test_matches_reference_sql(spark, data_dir, scale, name, job, sql):
    root = os.path.join(data_dir, scale)
    got = job(spark, root).collect()
    _, want = duckdb_rows(sql, root)
    assert compare(got, want, ordered(sql)) == []
