"""Column cleaning and staging rules on hand-built rows, odd values included."""

from __future__ import annotations

import datetime as dt
from decimal import Decimal

from pyspark.sql import functions as F

from carepulse.functions import cleaning as cl
from carepulse.functions.numeric import half_up_ratio
from carepulse.operators.staging import stage
from carepulse.sources.raw import RAW_COLUMNS


def _one(spark, values, fn, dtype="string"):
    df = spark.createDataFrame([(v,) for v in values], f"x {dtype}")
    return [r[0] for r in df.select(fn(F.col("x"))).collect()]


def test_blank_to_null_keeps_spaces(spark):
    assert _one(spark, ["", " ", None, "a"], cl.blank_to_null) == [None, " ", None, "a"]


def test_parse_time_shapes(spark):
    got = _one(spark, ["2018-03-11T02:30:00.987Z", "2018-03-11", "2018-02-30", "2018-03-11 02:30:00",
                       "2019", "2018-03-11T24:00:00Z", None], cl.parse_time)
    assert got == [dt.datetime(2018, 3, 11, 2, 30), dt.datetime(2018, 3, 11), None,
                   dt.datetime(2018, 3, 11, 2, 30), None, None, None]


def test_decimal_and_integer_text(spark):
    assert _one(spark, ["0.3628096", "x", "0.125"], lambda c: cl.to_decimal(c, 6, 3)) == [
        Decimal("0.363"), None, Decimal("0.125")]
    assert _one(spark, ["12", "-3", "2.5", "n/a", "+7"], lambda c: cl.to_integer(c)) == [12, -3, None, None, 7]


def test_name_digits_and_proper_case(spark):
    assert _one(spark, ["Ana123", "A1na2", "123"], cl.strip_trailing_digits) == ["Ana", "A1na", None]
    assert _one(spark, ["o'BRIEN  st-MARY", "émile ZOLA"], cl.proper_case) == ["O'brien  St-mary", "Émile Zola"]


def test_phones_org_names_labels_payers(spark):
    assert _one(spark, ["(617) 555-0100", "1-800-555-0100", "n/a"], cl.format_phone) == [
        "617-555-0100", "18005550100", ""]
    assert _one(spark, ["PCP123 EAST", "pcp9 x", "VA NORTH"], cl.clean_org_name) == ["PCP123 EAST", "pcp9 x", "Va North"]
    assert _one(spark, ["ana12_maria7 DIAZ9", "42"], lambda c: cl.clean_label(c, drop_digits=True)) == [
        "Ana Maria Diaz", None]
    assert _one(spark, ["no_insurance", "NO_INSURANCE", "UnitedHealthcare", "BLUE_SKY", "plan_2"],
                cl.canonical_payer_name) == ["No Insurance", "No Insurance", "United Healthcare", "Blue Sky", "Plan 2"]


def test_half_up_ratio_is_exact(spark):
    rows = [(1, 2), (5, 2), (105, 1000), (1, 3), (7, 0), (-5, 2)]
    df = spark.createDataFrame(rows, "n long, d long")
    got = [r[0] for r in df.select(half_up_ratio(F.col("n"), F.col("d"), 2, 20)).collect()]
    assert got == [Decimal("0.50"), Decimal("2.50"), Decimal("0.11"), Decimal("0.33"), None, Decimal("-2.50")]


def test_stage_keeps_rows_and_order(spark):
    cols = RAW_COLUMNS["medications"]
    raw = [tuple("" if c != "dispenses" else d for c in cols) for d in ("3", "2.5", "")]
    raw = [tuple(["2018-01-01"] + list(r[1:])) for r in raw] * 2
    df = stage(spark.createDataFrame(raw, ", ".join(f"{c} string" for c in cols)), "medications")
    out = df.collect()
    assert df.columns == cols and len(out) == 6
    assert [r.dispenses for r in out] == [3, None, None] * 2
    assert all(r.patient is None for r in out)


def test_stage_allergy_times_become_dates(spark):
    cols = RAW_COLUMNS["allergies"]
    df = spark.createDataFrame([("2018-03-11T02:30:00Z", "2019-01-01", "p", "", "c", "d")],
                               ", ".join(f"{c} string" for c in cols))
    row = stage(df, "allergies").first()
    assert row.start == dt.date(2018, 3, 11) and row.stop == dt.date(2019, 1, 1) and row.encounter is None
