"""Surrogate keys: unique, and the same however the input is split."""

from __future__ import annotations

from pyspark.sql import functions as F

from carepulse.functions.ranking import numbered
from carepulse.operators import model as mdl

CHILD = "start date, stop date, patient string, encounter string, code string, description string"


def _conditions(spark, parts: int) -> list[tuple]:
    """Keyed conditions of made-up rows, half of them exact copies, read in ``parts`` partitions."""
    rows = [(None, None, f"p{i % 3}", f"e{i % 5}", str(i), "d") for i in range(40)] + [(None, None, "p1", None, "7", "d")] * 40
    patients = spark.createDataFrame([("p0", 1), ("p1", 2)], "patient_source_id string, patient_id long")
    encounters = spark.createDataFrame([("e1", 5), ("e2", 6)], "encounter_source_id string, encounter_id long")
    staged = spark.createDataFrame(rows[::-1] if parts > 1 else rows, CHILD).repartition(parts)
    return sorted(map(tuple, mdl.build_conditions(staged, patients, encounters).collect()))


def test_child_keys_do_not_depend_on_partitions(spark):
    one, many = _conditions(spark, 1), _conditions(spark, 7)
    assert one == many and [r[0] for r in one] == list(range(1, len(one) + 1))
    assert {r[1]: r[-2] for r in one} == {"p0": 1, "p1": 2}
    assert {(r[2], r[-1]) for r in one} == {(None, None), ("e1", 5), ("e2", 6)}


def test_numbers_follow_the_order_over_partitions(spark):
    df = spark.createDataFrame([(i * 37 % 101, None if i % 2 else "x") for i in range(101)], "k int, other string")
    for parts in (1, 6):
        assert {r.k: r.n for r in numbered(df, "n", ["k"], parts).collect()} == {k: k + 1 for k in range(101)}
    assert numbered(df.limit(0), "n").collect() == []


def test_ranges_of_the_first_column_give_the_same_numbers(spark):
    df = spark.range(300).selectExpr("id % 7 a", "id % 11 b", "id c").repartition(4)
    numbers = [sorted(map(tuple, numbered(df, "n", partitions=5, spread_by=by).collect())) for by in (None, 1)]
    assert numbers[0] == numbers[1] and [r[3] for r in sorted(numbers[0])] == list(range(1, 301))


def test_keys_of_many_patients_are_not_copied_to_every_executor(spark, scratch):
    rows = spark.range(150_000).select(F.format_string("%036d", "id").alias("patient_source_id"), F.col("id").alias("patient_id"))
    rows.write.parquet(f"{scratch}/patients")
    patients = spark.read.parquet(f"{scratch}/patients")
    joins = lambda parents: rows.select(F.col("patient_source_id").alias("patient")).join(mdl._patient_links(parents), "patient")
    plan = lambda df: df._jdf.queryExecution().toString()
    assert "BroadcastHashJoin" not in plan(joins(patients))
    assert "BroadcastHashJoin" in plan(joins(patients.limit(100)))
    assert joins(patients).count() == 150_000
