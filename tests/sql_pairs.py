"""Pair each job of a plans module with the SQL constant named after it."""

from __future__ import annotations

import inspect


def pairs(module, skip=()):
    out = []
    for name, fn in inspect.getmembers(module, inspect.isfunction):
        if fn.__module__ != module.__name__ or name.startswith("_") or name in skip:
            continue
        sql = getattr(module, name.upper() + "_SQL", None)
        if sql is not None:
            out.append(pytest_param(fn, sql, name))
    return out


def pytest_param(fn, sql, name):
    import pytest
    return pytest.param(fn, sql, id=name)
