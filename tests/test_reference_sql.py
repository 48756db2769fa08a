"""Every analysis that states its result as SQL must agree with that SQL.

Each plans module keeps ``<NAME>_SQL`` beside ``<name>_job``; DuckDB runs the
SQL over the same Parquet tables and the two results must be equal bags of
rows with the same column names and types.  Run on the 0.01 scale set and on
the small set with nulls, repeated rows and repeated keys.
"""

from __future__ import annotations

import importlib
import os

import pytest

from comparing import compare_with_sql, duckdb_connection

MODULES = ["loyalty", "orders", "couriers", "pricing", "ingredients", "reports", "quality", "cleaning", "payroll", "fleet", "feedback", "sales", "members"]


def _cases():
    for mname in MODULES:
        mod = importlib.import_module(f"tablewise.plans.{mname}")
        for key, value in vars(mod).items():
            if key.endswith("_SQL") and isinstance(value, str):
                name = key[:-4].lower()
                yield pytest.param(mod, name, value, id=f"{mname}.{name}")


@pytest.fixture(scope="module", params=["sf0.01", "odd"])
def source(request, data_dir):
    root = os.path.join(data_dir, request.param)
    return root, duckdb_connection(root)


@pytest.mark.parametrize("mod,name,sql", list(_cases()))
def test_matches_reference_sql(spark, source, mod, name, sql):
    root, con = source
    job = getattr(mod, f"{name}_job", None) or getattr(mod, name)
    problems = compare_with_sql(job(spark, root), con, sql)
    assert not problems, problems
