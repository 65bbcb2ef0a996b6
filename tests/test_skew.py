"""Results stay exact when one patient and one organization hold a third of the rows."""

from __future__ import annotations

import datetime
import decimal
import os

import duckdb
import pytest
from pyspark.sql import functions as F

from carepulse.plans import jobs
from carepulse.plans.oracles import oracle_sql

CHECKED = {
    "candidate_patients": jobs.candidate_patients, "length_of_stay": jobs.length_of_stay,
    "department_utilization_view": jobs.department_utilization_view, "top_conditions": jobs.top_conditions,
    "organization_efficiency": jobs.organization_efficiency, "chronic_burden": jobs.chronic_burden,
    "frequent_visitors": jobs.frequent_visitors, "condition_cooccurrence": jobs.condition_cooccurrence,
    "patient_history": jobs.patient_history, "find_orphans": jobs.find_orphans,
    "provider_workload": jobs.provider_workload, "top_diagnoses": jobs.top_diagnoses,
}


@pytest.fixture(scope="module")
def skewed(spark, data_root):
    """A delivery where one patient has as many extra encounters as the whole extract (made up for the test)."""
    import tempfile

    src = f"{data_root}/sf0.001"
    out = tempfile.mkdtemp(prefix="carepulse-skew-")
    enc = spark.read.parquet(f"{src}/encounters.parquet")
    cond = spark.read.parquet(f"{src}/conditions.parquet")
    hot_patient = (enc.filter(F.col("start").startswith("2018")).groupBy("patient").count()
                   .orderBy(F.desc("count"), "patient").first()["patient"])
    hot_org = enc.groupBy("organization").count().orderBy(F.desc("count"), "organization").first()["organization"]
    n = enc.count()
    template = enc.filter(F.col("patient") == hot_patient).orderBy("id").limit(1)
    extra = (template.crossJoin(spark.range(n).withColumnRenamed("id", "k"))
             .withColumn("id", F.concat(F.lit("hot-"), F.col("k").cast("string")))
             .withColumn("organization", F.lit(hot_org))
             .withColumn("start", F.concat(F.lit("2018-05-"), F.lpad(((F.col("k") % 28) + 1).cast("string"), 2, "0"),
                                           F.lit("T08:00:00Z")))
             .withColumn("stop", F.when(F.col("k") % 7 == 0, F.lit(""))
                         .otherwise(F.concat(F.lit("2018-05-"), F.lpad(((F.col("k") % 28) + 1).cast("string"), 2, "0"),
                                             F.lit("T09:30:00Z"))))
             .select(enc.columns))
    conds = (extra.select(F.col("id").alias("encounter"), "patient", "start")
             .withColumn("k", F.monotonically_increasing_id())
             .select(F.col("start"), F.when(F.col("k") % 3 == 0, F.lit("")).otherwise(F.lit("2018-06-01")).alias("stop"),
                     "patient", "encounter", F.lit("38341003").alias("code"),
                     F.when(F.col("k") % 2 == 0, F.lit("Hypertension")).otherwise(F.lit("Diabetes")).alias("description")))
    copies = cond.limit(1).crossJoin(spark.range(n // 2)).select(cond.columns)
    for f in os.listdir(src):
        if not f.endswith(".parquet"):
            continue
        name = f[:-8]
        df = spark.read.parquet(f"{src}/{f}")
        if name == "encounters":
            df = df.unionByName(extra)
        elif name == "conditions":
            df = df.unionByName(conds.select(cond.columns)).unionByName(copies)
        df.write.parquet(f"{out}/{f}")
    return out


def _norm(v):
    if isinstance(v, datetime.datetime) and v.tzinfo is not None:
        return v.astimezone(datetime.timezone.utc).replace(tzinfo=None)
    if isinstance(v, list):
        return tuple(_norm(x) for x in v)
    if isinstance(v, float):
        return round(v, 6)
    if isinstance(v, decimal.Decimal):
        return round(float(v), 6)
    return v


def _rows(rows):
    return sorted((tuple(_norm(v) for v in r) for r in rows), key=lambda r: tuple((x is None, str(x)) for x in r))


@pytest.mark.parametrize("name", sorted(CHECKED))
def test_skewed_delivery_matches_duckdb_sql(spark, skewed, name):
    con = duckdb.connect()
    for f in os.listdir(skewed):
        if f.endswith(".parquet"):
            con.execute(f"CREATE VIEW {f[:-8]} AS SELECT * FROM read_parquet('{skewed}/{f}/*.parquet')")
    df = CHECKED[name](spark, skewed)
    assert _rows(df.collect()) == _rows(con.execute(oracle_sql(name)).fetchall())
