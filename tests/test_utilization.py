"""Hand-worked cases for use of organizations and payers, the table store and unlinked parents."""

import datetime as dt
from decimal import Decimal
from types import SimpleNamespace

import pytest
from pyspark.sql import functions as F

from carepulse.functions import cleaning
from carepulse.operators import quality, utilization
from carepulse.sources.store import TableStore

ENCOUNTERS = ("encounter_source_id string, patient_source_id string, org_source_id string, payer_source_id string, class string, "
              "start timestamp_ntz, stop timestamp_ntz, total_claim_cost decimal(14,2), payer_coverage decimal(14,2)")


def at(day, hour=0, minute=0):
    return dt.datetime(2018, 1, 1, hour, minute) + dt.timedelta(days=day)


@pytest.fixture
def model(spark):
    rows = [
        ("e1", "p1", "o1", "y1", "inpatient", at(0, 9), at(0, 10), Decimal("10.00"), Decimal("4.00")),
        ("e2", "p1", "o2", "y1", "INPATIENT", at(30, 10), None, None, None),
        ("e3", "p2", "o1", None, "inpatient", at(0, 9, 30), at(0, 11), Decimal("5.50"), None),
        ("e4", "p2", "o1", "y1", "inpatient", at(0, 11), at(1), Decimal("1.00"), None),
        ("e5", "p3", None, "y1", "inpatient", at(0, 10), at(0, 10, 30), Decimal("2.00"), None),
        ("e6", "p3", "o1", "y1", "wellness", at(0, 10), at(0, 10, 30), Decimal("2.00"), None)]
    organizations = spark.createDataFrame([("o1", "General"), ("o2", "General")], "org_source_id string, name string")
    payers = spark.createDataFrame([("y1", "One"), ("y2", "Two")], "payer_source_id string, name string")
    medications = spark.createDataFrame([("p1", "y1", Decimal("3.00"), None)] * 2 + [("p1", None, Decimal("9.00"), None)],
                                        "patient_source_id string, payer_source_id string, total_cost decimal(14,2), payer_coverage decimal(14,2)")
    tables = {"encounters": spark.createDataFrame(rows, ENCOUNTERS), "organizations": organizations, "payers": payers, "medications": medications}
    patients = spark.createDataFrame([("p1",), ("p2",)], "patient_source_id string")
    return SimpleNamespace(**tables, tables=lambda: {**tables, "patients": patients})


def test_ranking_and_levels(model):
    ranking = [tuple(r) for r in utilization.organization_ranking(model).orderBy("rank").collect()]
    assert ranking == [(1, "General", 5, 3, Decimal("1.7"), Decimal("18.50")), (2, None, 1, 1, Decimal("1.0"), Decimal("2.00"))]
    assert [tuple(r) for r in utilization.organization_activity_levels(model).collect()] == [("General", 5, 0, "Low")]


def test_payers_count_encounters_and_medications_apart(model):
    got = {r[0]: tuple(r)[1:] for r in utilization.payer_utilization(model).collect()}
    zero = Decimal("0.00")
    assert got == {"y1": ("One", 5, 3, Decimal("15.00"), Decimal("4.00"), 2, Decimal("6.00"), zero), "y2": ("Two", 0, 0, zero, zero, 0, zero, zero)}


def test_readmission_limits(model):
    """A stay that starts exactly 720 hours after a stop counts; one that starts at the stop does not."""
    got = {r.organization: (r.discharges, r.readmitted, r.readmission_percent) for r in utilization.readmissions(model).collect()}
    assert got == {"General": (3, 1, Decimal("33.3")), None: (1, 0, Decimal("0.0"))}


def test_peak_excludes_the_stop(model):
    got = utilization.peak_occupancy(model).collect()
    assert [tuple(r) for r in got] == [("o1", "General", 2, at(0, 9, 30))]


def test_link_counts(model):
    got = {(r.child_table, r.parent_table): (r.linked, r.unlinked, r.orphans) for r in quality.link_counts(model).collect()}
    assert got[("encounters", "patients")] == (6, 0, 2) and got[("encounters", "organizations")] == (5, 1, 0)
    assert got[("medications", "payers")] == (2, 1, 0)


def test_text_that_ends_in_a_line_break_is_not_typed(spark):
    row = spark.createDataFrame([("5\n", "2018-01-01\n", "Ana12\n")], "n string, d string, name string").select(
        cleaning.to_integer(F.col("n")), cleaning.parse_time(F.col("d")), cleaning.parse_date(F.col("d")), cleaning.strip_trailing_digits(F.col("name"))).first()
    assert tuple(row) == (None, None, None, "Ana12\n")


def test_store_reads_empty_tables_and_whole_commits(spark, scratch):
    store = TableStore(spark, scratch, "v1")
    assert not store.exists("a")
    store.write_all({"a": spark.range(3), "b": spark.range(0)})
    assert store.read("a").count() == 3 and store.read("b").count() == 0

    stopped = TableStore(spark, scratch, "v2")
    broken = spark.range(1).select(F.raise_error(F.lit("made to fail")).cast("long").alias("id"))
    with pytest.raises(Exception, match="made to fail"):
        stopped.write_all({"a": spark.range(9), "b": broken})
    assert store.read("a").count() == 3
    TableStore(spark, scratch, "v3").write("a", spark.range(1))
    assert store.read("a").count() == 1 and store.read("a", "v1").count() == 3
