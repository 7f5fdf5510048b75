"""Totals over everyone below a person, against a walk from each person upwards."""

import os
from decimal import Decimal

import pytest
from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st

from tablewright.operators.hierarchy import span_of_control
from tablewright.plans import staff
from tests.oracle import assert_same, duckdb_connect


def _walk(people):
    below = {}
    manager = {i: m for i, m, _ in people}
    for person in manager:
        at, steps, seen = manager[person], 1, {person}
        while at in manager and at not in seen:
            below.setdefault(at, {})[person] = steps
            seen.add(at)
            at, steps = manager[at], steps + 1
    pay = {i: a for i, _, a in people}
    found = {}
    for boss, under in below.items():
        known = [pay[p] for p in under if pay[p] is not None]
        found[boss] = (sum(manager[p] == boss for p in under), len(under),
                       sum(known) if known else None, max(under.values()))
    return found


def _spans(spark, people):
    rows = span_of_control(spark.createDataFrame(people, "id long, manager_id long, amount decimal(19,4)"))
    return {r["id"]: (r["direct"], r["all"], r["total"], r["levels"]) for r in rows.collect()}


@settings(max_examples=10, deadline=None, suppress_health_check=list(HealthCheck))
@given(managers=st.lists(st.one_of(st.none(), st.integers(0, 15)), max_size=14),
       pay=st.lists(st.one_of(st.none(), st.integers(0, 9).map(Decimal)), min_size=14, max_size=14))
def test_spans_equal_a_walk(spark, managers, pay):
    people = [(i, m, a) for i, (m, a) in enumerate(zip(managers, pay))]
    assert _spans(spark, people) == _walk(people)


@pytest.mark.parametrize("size", [2, 3, 7, 8, 9])
def test_loops_chains_and_unknown_managers(spark, size):
    # Made-up staff: a loop with chains of several lengths on it, a long chain, and odd rows.
    people = [(i, (i + 1) % size, Decimal(i)) for i in range(size)]
    for start in range(size):
        for step in range(start * 2 % 5):
            people.append((100 * (start + 1) + step, 100 * (start + 1) + step - 1 if step else start, None))
    people += [(2000 + i, 2001 + i, Decimal(1)) for i in range(40)]
    people += [(3000, 3000, Decimal(5)), (3001, 3000, None), (3002, 9999, Decimal(5))]
    assert _spans(spark, people) == _walk(people)


@pytest.mark.parametrize("folder", ["odd", "sf0.001"])
def test_management_span_matches_sql(spark, data_root, folder):
    path = os.path.join(data_root, folder)
    assert_same(staff.management_span(spark, path), duckdb_connect(path), staff.MANAGEMENT_SPAN_SQL)
