"""Each query with reference SQL beside its code equals that SQL, run by DuckDB.

Checked on sf0.01, on sf0.1 (where range sampling and multi-partition effects appear) and on the odd
tables, which carry NULLs, repeated rows and repeated keys.
"""

from pathlib import Path

import pytest

from dimsmith.plans import customer, orders, product, sales
from tests.conftest import data_root
from tests.oracle import assert_same

SQL_DIR = Path(__file__).resolve().parent.parent / "dimsmith" / "plans" / "sql"
MODULES = [customer, product, sales, orders]


def _query(name):
    for module in MODULES:
        fn = getattr(module, name, None)
        if fn is not None:
            return fn
    raise LookupError(name)


@pytest.mark.parametrize("folder", ["sf0.01", "odd", "sf0.1"])
@pytest.mark.parametrize("name", sorted(p.stem for p in SQL_DIR.glob("*.sql")))
def test_query_matches_reference_sql(spark, name, folder):
    sf_dir = f"{data_root()}/{folder}"
    df = _query(name)(spark, sf_dir)
    n = assert_same(df, (SQL_DIR / f"{name}.sql").read_text(), sf_dir)
    assert n > 0
