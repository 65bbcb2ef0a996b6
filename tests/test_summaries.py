"""Merged sketches against exact distinct counts and percentiles."""

from __future__ import annotations

import datetime as dt
from collections import defaultdict

import pytest

from carepulse.operators import summaries
from carepulse.plans import jobs


@pytest.mark.parametrize("folder", ["sf0.01", "sf0.1", "odd"])
def test_rolling_patients_near_exact_counts(spark, data_root, folder):
    path = f"{data_root}/{folder}"
    seen = defaultdict(set)
    for r in jobs.build_encounters(spark, path).select("patient_source_id", "start", "dept_group").collect():
        seen[r.start.date(), r.dept_group].add(r.patient_source_id)
        seen[r.start.date(), None].add(r.patient_source_id)
    got = {(r.day, r.dept_group): r for r in jobs.rolling_patients(spark, path).collect()}
    groups = {g for _, g in seen}
    days = [dt.date(2017, 1, 1) + dt.timedelta(i) for i in range(730)]
    assert set(got) == {(d, g) for d in days for g in groups}
    for (day, group), row in got.items():
        for span in (1, 7, 30):
            exact = len(set().union(*(seen.get((day - dt.timedelta(i), group), set()) for i in range(span))))
            assert abs(row[f"patients_{span}d"] - exact) <= max(1, 0.05 * exact) * (exact > 0), (day, group, span)


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_percentiles_have_nearly_the_rank_asked_for(spark, data_root, folder):
    path = f"{data_root}/{folder}"
    names = {r.org_source_id: r.name for r in jobs.build_organizations(spark, path).collect()}
    rows, values = defaultdict(int), defaultdict(list)
    for r in jobs.build_encounters(spark, path).collect():
        for month in (r.start.month, None):
            key = (names.get(r.org_source_id), r.start.year, month)
            rows[key] += 1
            if r.stop is not None:
                values[key, "stay"].append((r.stop - r.start) // dt.timedelta(minutes=1))
            if r.total_claim_cost is not None:
                values[key, "cost"].append(float(r.total_claim_cost))
    got = {(r.organization, r.year, r.month): r for r in jobs.stay_cost_percentiles(spark, path).collect()}
    assert {k: r.encounters for k, r in got.items()} == rows
    for key, row in got.items():
        for kind in ("stay", "cost"):
            known = values[key, kind]
            for share in (0.5, 0.9):
                value = row[f"{kind}_p{round(100 * share)}"]
                if not known:
                    assert value is None
                    continue
                assert value in known
                assert sum(x < value for x in known) / len(known) <= share + 0.02
                assert sum(x <= value for x in known) / len(known) >= share - 0.02


def test_months_of_many_encounters_merge_within_the_bounds(spark):
    encounters = spark.range(120_000).selectExpr(
        "'o' || id % 2 as org_source_id", "timestamp_ntz'2018-01-01 00:00:00' + make_interval(0, int(id % 12)) as start",
        "timestamp_ntz'2018-01-01 00:00:00' + make_interval(0, int(id % 12), 0, 0, 0, int(id * 7919 % 120000)) as stop", "decimal(id) as total_claim_cost")
    organizations = spark.createDataFrame([("o0", "Same"), ("o1", "Same")], "org_source_id string, name string")
    year = summaries.stay_cost_percentiles(summaries.monthly_stays(encounters, organizations)).where("month is null").collect()
    assert [(r.organization, r.encounters) for r in year] == [("Same", 120_000)]
    for name, share in (("stay_p50", 0.5), ("cost_p50", 0.5), ("stay_p90", 0.9), ("cost_p90", 0.9)):
        assert abs(year[0][name] / 120_000 - share) < 0.02
