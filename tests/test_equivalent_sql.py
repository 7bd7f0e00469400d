"""Every report that has an equivalent SQL statement gives the same rows as that SQL run in
DuckDB over the same tables."""

import duckdb
import pytest

from stockwave.plans import cascade_reports as cr
from stockwave.plans import inventory_reports as ir
from stockwave.plans import landing_reports as lr
from tests.helpers import bag, rows_of

TABLES = ("positions", "amounts", "messages", "message_texts", "users", "reposts", "landing_lines",
          "repost_log")


def _pairs():
    out = []
    for module in (ir, cr, lr):
        for name in dir(module):
            if name.endswith("_SQL") and hasattr(module, name[:-4].lower()):
                out.append((module, name[:-4].lower(), getattr(module, name)))
    return out


PAIRS = _pairs()


@pytest.fixture(scope="module")
def duck(small_dir):
    con = duckdb.connect()
    for t in TABLES:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{small_dir}/{t}.parquet')")
    return con


def test_enough_reports_have_sql():
    assert len(PAIRS) >= 35


@pytest.mark.parametrize("module,name,sql", PAIRS, ids=[p[1] for p in PAIRS])
def test_report_matches_sql(spark, small_dir, duck, module, name, sql):
    got = rows_of(getattr(module, name)(spark, small_dir))
    assert bag(got) == bag(duck.execute(sql).fetchall())
