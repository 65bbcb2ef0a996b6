"""Use of organizations and payers, from the clinical model."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from carepulse.functions.numeric import half_up_ratio, percent
from carepulse.operators.model import ClinicalModel
from carepulse.operators.readmission import discharges


def _money(total: Column) -> Column:
    return F.coalesce(total, F.lit(0)).cast("decimal(24,2)")


def _with_organization(df: DataFrame, model: ClinicalModel) -> DataFrame:
    """``df`` with the model name of its organization, NULL without one."""
    names = model.organizations.select("org_source_id", F.col("name").alias("organization"))
    return df.join(names, "org_source_id", "left")


def organization_ranking(model: ClinicalModel) -> DataFrame:
    """All organization names ranked by encounters; ties by name, encounters without an organization last."""
    visits = model.encounters.groupBy("org_source_id", "patient_source_id").agg(
        F.count(F.lit(1)).alias("n"), F.sum("total_claim_cost").alias("claims"))
    per_patient = _with_organization(visits, model).groupBy("organization", "patient_source_id").agg(
        F.sum("n").alias("n"), F.sum("claims").alias("claims"))
    totals = per_patient.groupBy("organization").agg(
        F.sum("n").alias("encounters"), F.count(F.lit(1)).alias("unique_patients"), _money(F.sum("claims")).alias("revenue"))
    order = Window.orderBy(F.desc("encounters"), F.asc_nulls_last("organization"))
    return totals.select(
        F.row_number().over(order).alias("rank"), "organization", "encounters", "unique_patients",
        half_up_ratio(F.col("encounters"), F.col("unique_patients"), 1, 12).alias("encounters_per_patient"), "revenue")


def organization_activity_levels(model: ClinicalModel) -> DataFrame:
    """A day's activity of every organization name, taken as a hundredth of its encounters."""
    counts = model.encounters.where("org_source_id is not null").groupBy("org_source_id").agg(F.count(F.lit(1)).alias("n"))
    totals = _with_organization(counts, model).groupBy("organization").agg(F.sum("n").alias("total_encounters"))
    today = F.floor(F.col("total_encounters") / 100).cast("long")
    return totals.select("organization", "total_encounters", today.alias("today_encounters"),
                         F.when(today > 10, "High").when(today > 5, "Normal").otherwise("Low").alias("status"))


def payer_utilization(model: ClinicalModel) -> DataFrame:
    """Encounters and medications per payer, each counted on its own; payers without any have zeros."""
    per_patient = model.encounters.groupBy("payer_source_id", "patient_source_id").agg(
        F.count(F.lit(1)).alias("n"), F.sum("total_claim_cost").alias("claims"), F.sum("payer_coverage").alias("covered"))
    encounters = per_patient.groupBy("payer_source_id").agg(
        F.sum("n").alias("encounters"), F.count(F.lit(1)).alias("patients"), F.sum("claims").alias("claim_total"), F.sum("covered").alias("claim_covered"))
    medications = model.medications.groupBy("payer_source_id").agg(
        F.count(F.lit(1)).alias("medications"), F.sum("total_cost").alias("medication_total"), F.sum("payer_coverage").alias("medication_covered"))
    payers = model.payers.select("payer_source_id", F.col("name").alias("payer_name"))
    joined = payers.join(encounters, "payer_source_id", "left").join(medications, "payer_source_id", "left")
    count = lambda name: F.coalesce(name, F.lit(0)).cast("long").alias(name)
    return joined.select(
        "payer_source_id", "payer_name", count("encounters"), count("patients"),
        *[_money(F.col(c)).alias(c) for c in ("claim_total", "claim_covered")], count("medications"),
        *[_money(F.col(c)).alias(c) for c in ("medication_total", "medication_covered")])


def readmissions(model: ClinicalModel) -> DataFrame:
    """Discharges per organization name, and those followed by another stay of the patient within 30 days."""
    counts = discharges(model.encounters).groupBy("org_source_id").agg(F.count(F.lit(1)).alias("discharges"), F.count_if("readmitted").alias("readmitted"))
    totals = _with_organization(counts, model).groupBy("organization").agg(F.sum("discharges").alias("discharges"), F.sum("readmitted").alias("readmitted"))
    return totals.withColumn("readmission_percent", percent(F.col("readmitted"), F.col("discharges"), 1, 5))


def peak_occupancy(model: ClinicalModel) -> DataFrame:
    """Most encounters in progress at one moment per organization, and the first moment with so many.

    Changes are summed within each day, then the days of an organization are added up, so a large hospital's
    history is spread over as many groups as it has days.
    """
    closed = model.encounters.where("org_source_id is not null and stop > start")
    change = F.explode(F.array(F.struct(F.col("start").alias("time"), F.lit(1).alias("by")), F.struct(F.col("stop").alias("time"), F.lit(-1).alias("by"))))
    day = F.col("c.time").cast("date").alias("day")
    changes = closed.select("org_source_id", change.alias("c")).groupBy("org_source_id", day, "c.time").agg(F.sum("c.by").alias("by"))
    running = changes.withColumn("n", F.sum("by").over(Window.partitionBy("org_source_id", "day").orderBy("time")))
    first = lambda time: F.min_by(time, F.struct(-F.col("n"), F.col(time)))
    days = running.groupBy("org_source_id", "day").agg(F.max("n").alias("most"), first("time").alias("time"), F.sum("by").alias("by"))
    earlier = Window.partitionBy("org_source_id").orderBy("day").rowsBetween(Window.unboundedPreceding, -1)
    days = days.withColumn("n", F.coalesce(F.sum("by").over(earlier), F.lit(0)) + F.col("most"))
    peaks = days.groupBy("org_source_id").agg(F.max("n").alias("peak_encounters"), first("time").alias("peak_start"))
    return _with_organization(peaks, model).select("org_source_id", "organization", "peak_encounters", "peak_start")
