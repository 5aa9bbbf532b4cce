"""Every job with a reference statement returns the same rows as DuckDB running it.

A job `name` in a module of `ledgerlake.plans` has a reference statement when the
module defines `NAME_SQL`. Both run on the regular tables and on the small table set
with nulls, repeated rows and repeated keys.
"""

from __future__ import annotations

import importlib
import pkgutil

import pytest

import ledgerlake.plans as plans_pkg

from .oracle import assert_same, duck


def _cases():
    found = []
    for info in pkgutil.iter_modules(plans_pkg.__path__):
        mod = importlib.import_module(f"ledgerlake.plans.{info.name}")
        for attr in dir(mod):
            if attr.endswith("_SQL") and not attr.startswith("_"):
                fn = getattr(mod, attr[: -len("_SQL")].lower(), None)
                if callable(fn):
                    found.append(pytest.param(fn, getattr(mod, attr), id=fn.__name__))
    return sorted(found, key=lambda p: p.id)


@pytest.mark.parametrize("fn,sql", _cases())
@pytest.mark.parametrize("which", ["sf001", "odd"])
def test_matches_reference_sql(spark, request, which, fn, sql):
    data_dir = request.getfixturevalue(which)
    assert_same(fn(spark, data_dir), duck(data_dir), sql, fn.__name__)
