"""Frequent condition sets and sequences against counts of all of them on small made-up histories."""

from __future__ import annotations

import datetime as dt
import random
from collections import defaultdict
from itertools import combinations

import pytest

from carepulse.operators import patterns

NAMES = ["Anemia", "Asthma", "asthma", "Asthma ", "Obesity"]


@pytest.fixture(scope="module")
def histories():
    """Patient ids, and made-up (patient, day, description) rows with repeats, gaps in days and unknown patients."""
    rnd = random.Random(4)
    patients = [f"p{i}" for i in range(40)]
    rows = [(p, rnd.choice([None, *range(1, 9)]), rnd.choice(NAMES)) for p in patients[:30] for _ in range(rnd.randint(0, 7))]
    rows += rows[:20] + [("unknown", 3, "Obesity"), ("unknown", 4, "Anemia")]
    return patients, [(p, d and dt.date(2018, 5, d), n) for p, d, n in rows]


def tables(spark, histories):
    patients, rows = histories
    return spark.createDataFrame([(p,) for p in patients], "patient_source_id string"), spark.createDataFrame(rows, "patient_source_id string, start date, description string")


def test_sets_equal_counted_subsets(spark, histories):
    patients, rows = histories
    having = defaultdict(set)
    for p in patients:
        names = sorted({n for q, _, n in rows if q == p})
        for size in range(1, len(names) + 1):
            for found in combinations(names, size):
                having[found].add(p)
    share = {s: len(p) / len(patients) for s, p in having.items()}
    expected = {}
    for names, p in having.items():
        if len(names) > 1 and len(p) * 10 >= len(patients):
            lift = share[names]
            for n in names:
                lift /= share[n,]
            expected[names] = (len(p), share[names], pytest.approx(lift))
    got = {tuple(r.conditions): (r.patients, r.support, r.lift) for r in patterns.frequent_condition_sets(*tables(spark, histories)).collect()}
    assert got == expected and any(v[0] == 4 for v in expected.values())


def test_sequences_equal_a_count_of_all(spark, histories):
    patients, rows = histories
    having = defaultdict(set)
    for p in patients:
        mine = sorted({(d, n) for q, d, n in rows if q == p and d})
        ways = {((), dt.date.min)}
        for day, name in mine:
            ways |= {((*s, name), day) for s, last in ways if last < day}
        for sequence, _ in ways:
            having[sequence].add(p)
    expected = {s: (len(p), len(p) / len(patients), len(p) / len(having[s[:-1]])) for s, p in having.items() if len(s) > 1 and len(p) * 10 >= len(patients)}
    got = {tuple(r.sequence): (r.patients, r.support, r.confidence) for r in patterns.condition_sequences(*tables(spark, histories)).collect()}
    assert got == expected and got


@pytest.mark.parametrize("total", [10, 30, 70, 110])
def test_exactly_a_tenth_is_enough(spark, total):
    patients = spark.range(total).selectExpr("string(id) as patient_source_id")
    names = spark.createDataFrame([("A", dt.date(2018, 1, 1)), ("B", dt.date(2018, 1, 2))], "description string, start date")
    rows = patients.where(f"int(patient_source_id) < {total // 10}").join(names)
    assert [r.patients for r in patterns.frequent_condition_sets(patients, rows).collect()] == [total // 10]
    assert [r.patients for r in patterns.condition_sequences(patients, rows).collect()] == [total // 10]


def test_no_conditions(spark, histories):
    patients, rows = tables(spark, histories)
    assert patterns.frequent_condition_sets(patients, rows.where("false")).count() == 0
    assert patterns.condition_sequences(patients, rows.where("false")).count() == 0
