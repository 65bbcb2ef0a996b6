"""Indexed search returns what a scan returns, and lookups of few values skip most rows."""

import datetime as dt
import random
from types import SimpleNamespace

import pytest
from pyspark.sql import functions as F

from carepulse.functions.lookup import rows_with
from carepulse.operators import condition_search, utilization
from carepulse.sources.store import TableStore

DESCRIPTIONS = ["Diabetes", "PREDIABETES ", "Diabetic retinopathy (disorder)", "diab", "etes", "ab", "", None, "Ménière's disease", "MÉNIÈRE'S DISEASE",
                "Kidney stone", "kidney stone", "İschemia", "dia betes", "abetesdiab", "x" * 50_000 + "Diabetes", "100% blocked", "a_b"]


@pytest.fixture(scope="module")
def entries(spark):
    rows = [(f"p{i % 7}", d) for i, d in enumerate(DESCRIPTIONS * 2)]
    return spark.createDataFrame(rows, "_id string, description string")


@pytest.mark.parametrize("pattern", ["diabet", "DIABETES", "kidney", "ménière", "disease", "ab", "", "^dia", "diab|kid", r"\(dis", "s disease", "isch", "nothing here", "100%", "a_b", "aaa"])
def test_same_patients_as_a_scan(spark, entries, scratch, pattern):
    store = TableStore(spark, scratch)
    store.write_all(condition_search.condition_index(entries), condition_search.INDEX_SORT)
    got = condition_search.patients_with_condition(store.read_all(list(condition_search.INDEX_SORT)), pattern)
    expected = entries.where(F.col("description").rlike("(?iu)" + pattern)).select("_id").distinct()
    assert sorted(r[0] for r in got.collect()) == sorted(r[0] for r in expected.collect())


def test_few_values_read_few_rows(spark, scratch):
    rows = spark.range(20_000).select(F.md5(F.col("id").cast("string")).alias("_id"), "id").repartition(20, "id")
    store = TableStore(spark, scratch)
    store.write("records", rows, sort_by=["_id"])
    stored = store.read("records")
    wanted = spark.createDataFrame([(7,), (7,), (19_000,), (-1,), (None,)], "id long").select(F.md5(F.col("id").cast("string")).alias("_id"))
    got = rows_with(stored, "_id", wanted)
    assert sorted(r.id for r in got.collect()) == [7, 19_000]
    scan = got._jdf.queryExecution().executedPlan().collectLeaves().apply(0)
    assert 2 <= scan.metrics().apply("numOutputRows").value() <= 3_000
    assert sorted(r.id for r in rows_with(stored, "_id", wanted, pushed=1).collect()) == [7, 19_000]
    assert rows_with(stored, "_id", wanted.where("false")).isEmpty()


def test_peak_over_many_days_equals_a_plain_count(spark):
    rnd, first = random.Random(4), dt.datetime(2018, 1, 1)
    rows = []
    for _ in range(400):
        start = first + dt.timedelta(hours=rnd.randrange(24 * 20))
        rows.append((rnd.choice("ab"), start, start + dt.timedelta(hours=rnd.choice([0, 1, 5, 24, 90]))))
    model = SimpleNamespace(encounters=spark.createDataFrame(rows, "org_source_id string, start timestamp_ntz, stop timestamp_ntz"),
                            organizations=spark.createDataFrame([("a", "A"), ("b", "B")], "org_source_id string, name string"))
    expected = set()
    for org in "ab":
        counts = {s: sum(o == org and a <= s < b for o, a, b in rows) for o, s, e in rows if o == org and e > s}
        most = max(counts.values())
        expected.add((org, org.upper(), most, min(s for s, n in counts.items() if n == most)))
    assert {tuple(r) for r in utilization.peak_occupancy(model).collect()} == expected
