"""Every job that has reference SQL beside it must return what the SQL returns.

The SQL constants sit next to the jobs in ``eventlake.plans``: a constant
``NAME_SQL`` states the result of job ``name``. Both run over the same Parquet
tables: the small scale folder and the folder of odd rows (nulls, repeats,
repeated keys).
"""

from __future__ import annotations

import importlib
import os
import pkgutil

import pytest

import eventlake.plans
from tests.conftest import data_root
from tests.oracle import assert_same, duckdb_result


def _pairs():
    out = []
    for info in pkgutil.iter_modules(eventlake.plans.__path__):
        mod = importlib.import_module(f"eventlake.plans.{info.name}")
        for attr in dir(mod):
            if attr.endswith("_SQL"):
                fn = getattr(mod, attr[: -len("_SQL")].lower(), None)
                if fn is not None:
                    out.append((f"{info.name}.{fn.__name__}", fn, getattr(mod, attr)))
    return sorted(out, key=lambda t: t[0])


PAIRS = _pairs()
FOLDERS = [f for f in os.environ.get("TEST_FOLDERS", "odd,sf0.001").split(",")
           if os.path.isdir(os.path.join(data_root(), f))]


@pytest.mark.parametrize("folder", FOLDERS)
@pytest.mark.parametrize("name,fn,sql", PAIRS, ids=[p[0] for p in PAIRS])
def test_matches_reference_sql(spark, folder, name, fn, sql):
    base = os.path.join(data_root(), folder)
    assert_same(fn(spark, base), duckdb_result(base, sql))
