"""Operational reports over the clinical model.

Facts are aggregated on their own keys before any dimension join, so a hot
organization or provider is collapsed by partial aggregation instead of
skewing a join, and dimension joins see one row per key.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from carepulse.functions.numeric import half_up_ratio
from carepulse.operators.model import ClinicalModel

REPORT_START = "2017-01-01"
REPORT_END = "2018-12-31"
DEPARTMENT_VIEW = "vw_department_utilization"


def _hours() -> Column:
    return F.timestamp_diff("HOUR", F.col("start"), F.col("stop"))


def _minutes() -> Column:
    return F.timestamp_diff("MINUTE", F.col("start"), F.col("stop"))


def length_of_stay(model: ClinicalModel) -> DataFrame:
    """Closed encounters by organization name (NULL kept) and department group.

    ``avg_stay_hours`` is the mean of whole hours, half up to one decimal.
    """
    closed = model.encounters.filter(F.col("stop").isNotNull())
    per_org = closed.groupBy("org_source_id", "dept_group").agg(
        F.count(F.lit(1)).alias("n"), F.sum(_hours()).alias("h"))
    names = model.organizations.select("org_source_id", F.col("name").alias("organization"))
    return (
        per_org.join(names, "org_source_id", "left")
        .groupBy("organization", F.col("dept_group").alias("department"))
        .agg(F.sum("n").alias("num_encounters"), F.sum("h").alias("hours"))
        .select("organization", "department", "num_encounters",
                half_up_ratio(F.col("hours"), F.col("num_encounters"), 1, 12).alias("avg_stay_hours"))
    )


def top_diagnoses(model: ClinicalModel, k: int = 10) -> DataFrame:
    """The ``k`` commonest (code, description) among conditions linked to a model encounter."""
    return (
        model.conditions.filter(F.col("encounter_source_id").isNotNull())
        .groupBy("code", "description").agg(F.count(F.lit(1)).alias("num_cases"))
        .orderBy(F.desc("num_cases"), "code", "description").limit(k)
    )


def _appointment_stats(df: DataFrame, *keys: str) -> DataFrame:
    return df.groupBy(*keys).agg(
        F.count(F.lit(1)).alias("num_appointments"),
        F.coalesce(F.sum("duration_minutes"), F.lit(0)).cast("long").alias("total_minutes"),
        F.count("duration_minutes").alias("_timed"),
    )


def provider_workload(model: ClinicalModel, k: int = 10) -> DataFrame:
    """Top ``k`` (provider, appointment organization) pairs by appointments.

    Aggregation runs first; only the ``k`` winners are joined to provider names.
    """
    appts = model.appointments.filter(F.col("provider_source_id").isNotNull())
    stats = _appointment_stats(appts, "provider_source_id", "org_source_id")
    top = stats.orderBy(F.desc("num_appointments"), "provider_source_id",
                        F.asc_nulls_first("org_source_id")).limit(k)
    names = model.providers.select("provider_source_id", F.col("name").alias("provider_name"))
    return (
        top.join(names, "provider_source_id", "inner")
        .select("provider_source_id", "provider_name", "org_source_id", "num_appointments", "total_minutes",
                half_up_ratio(F.col("total_minutes"), F.col("_timed"), 1, 12).alias("avg_minutes_per_appt"))
        .orderBy(F.desc("num_appointments"), "provider_source_id", F.asc_nulls_first("org_source_id"))
    )


def above_average_providers(model: ClinicalModel) -> DataFrame:
    """Providers with strictly more appointments than the mean per provider group.

    The NULL provider is one group in the mean; idle providers are not.  The
    comparison ``count * groups > total`` is exact.  The mean is a one-row
    frame, so broadcasting it is bounded.
    """
    stats = _appointment_stats(model.appointments, "provider_source_id")
    overall = stats.agg(F.count(F.lit(1)).alias("_groups"), F.sum("num_appointments").alias("_total"))
    above = (
        stats.filter(F.col("provider_source_id").isNotNull())
        .crossJoin(F.broadcast(overall))
        .filter(F.col("num_appointments") * F.col("_groups") > F.col("_total"))
    )
    providers = model.providers.select("provider_source_id", F.col("name").alias("provider_name"),
                                       "speciality_group")
    return (
        above.join(providers, "provider_source_id", "inner")
        .select("provider_source_id", "provider_name", "speciality_group", "num_appointments", "total_minutes")
        .orderBy(F.desc("num_appointments"), "provider_source_id")
    )


def busiest_provider(model: ClinicalModel) -> DataFrame:
    """One-row frame: the provider with most appointments, ties by smallest id."""
    return (
        model.appointments.filter(F.col("provider_source_id").isNotNull())
        .groupBy("provider_source_id").agg(F.count(F.lit(1)).alias("n"))
        .orderBy(F.desc("n"), "provider_source_id").limit(1).select("provider_source_id")
    )


def provider_daily_workload(model: ClinicalModel, provider: str | DataFrame | None = None,
                            start: str = REPORT_START, end: str = REPORT_END) -> DataFrame:
    """One provider's appointments per calendar day, ``start`` to ``end`` inclusive.

    ``provider`` is a source id, a one-row frame of one, or by default the
    busiest provider.  The date range is a half-open bare-column comparison.
    """
    appts = model.appointments
    lo = F.lit(start).cast("date").cast("timestamp_ntz")
    hi = F.date_add(F.lit(end).cast("date"), 1).cast("timestamp_ntz")
    ranged = appts.filter((F.col("appointment_datetime") >= lo) & (F.col("appointment_datetime") < hi))
    if isinstance(provider, str):
        chosen = ranged.filter(F.col("provider_source_id") == provider)
    else:
        pick = busiest_provider(model) if provider is None else provider
        chosen = ranged.join(F.broadcast(pick), "provider_source_id", "left_semi")
    stats = _appointment_stats(chosen.withColumn("appt_date", F.to_date("appointment_datetime")),
                               "provider_source_id", "appt_date")
    return stats.select(
        "provider_source_id", "appt_date", "num_appointments", "total_minutes",
        half_up_ratio(F.col("total_minutes"), F.col("_timed"), 1, 12).alias("avg_minutes"),
    ).orderBy("appt_date")


def _department_totals(df: DataFrame) -> dict:
    minutes = F.when(F.col("stop").isNotNull(), _minutes())
    return {
        "closed_minutes": F.coalesce(F.sum(minutes), F.lit(0)).cast("long"),
        "closed": F.count(minutes),
    }


def department_utilization(model: ClinicalModel) -> DataFrame:
    """Encounters and hours by department group.

    ``total_hours`` = whole minutes of closed encounters / 60 (open count 0),
    one decimal; ``avg_stay_hours`` = mean over closed encounters, two.
    """
    enc = model.encounters
    totals = _department_totals(enc)
    agg = enc.groupBy(F.col("dept_group").alias("department")).agg(
        F.count(F.lit(1)).alias("num_encounters"), *[v.alias(k) for k, v in totals.items()])
    return agg.select(
        "department", "num_encounters",
        half_up_ratio(F.col("closed_minutes"), F.lit(60), 1, 14).alias("total_hours"),
        half_up_ratio(F.col("closed_minutes"), F.col("closed") * 60, 2, 12).alias("avg_stay_hours"),
    ).orderBy(F.desc("num_encounters"), "department")


def department_utilization_view(model: ClinicalModel, view_name: str | None = DEPARTMENT_VIEW) -> DataFrame:
    """Department utilization with appointment counts, optionally registered as a temp view.

    Encounter ids are unique in the model and each encounter has at most one
    appointment, so the left join adds no rows and plain counts of the two
    keys are their distinct counts; the model load verifies that uniqueness.
    """
    enc = model.encounters
    appts = model.appointments.select("encounter_source_id", "appointment_id")
    joined = enc.join(appts, "encounter_source_id", "left")
    totals = _department_totals(joined)
    agg = joined.groupBy(F.col("dept_group").alias("department")).agg(
        F.count("encounter_source_id").alias("num_encounters"),
        F.count("appointment_id").alias("num_appointments"),
        *[v.alias(k) for k, v in totals.items()])
    out = agg.select(
        "department", "num_encounters", "num_appointments",
        half_up_ratio(F.col("closed_minutes"), F.lit(60), 1, 14).alias("total_encounter_hours"),
        half_up_ratio(F.col("closed_minutes"), F.col("closed") * 60, 2, 12).alias("avg_stay_hours"),
    )
    if view_name:
        out.createOrReplaceTempView(view_name)
    return out


def organization_stays(model: ClinicalModel) -> DataFrame:
    """Closed encounters with a model organization, by organization name: unrounded mean whole hours."""
    closed = model.encounters.filter(F.col("stop").isNotNull() & F.col("org_source_id").isNotNull())
    per_org = closed.groupBy("org_source_id").agg(F.count(F.lit(1)).alias("n"), F.sum(_hours()).alias("h"))
    names = model.organizations.select("org_source_id", F.col("name").alias("department"))
    return (
        per_org.join(names, "org_source_id", "inner")
        .groupBy("department").agg(F.sum("n").alias("num_encounters"), F.sum("h").alias("_h"))
        .select("department", "num_encounters",
                (F.col("_h").cast("double") / F.col("num_encounters")).alias("avg_stay_hours"))
    )


def top_condition_descriptions(model: ClinicalModel, k: int = 10) -> DataFrame:
    """The ``k`` commonest condition descriptions over the whole history (rows, not patients)."""
    return (
        model.conditions.groupBy("description").agg(F.count(F.lit(1)).alias("occurrences"))
        .orderBy(F.desc("occurrences"), "description").limit(k)
    )


def most_seen_patient(model: ClinicalModel) -> DataFrame:
    """One-row frame: the patient with most model encounters, ties by smallest id."""
    return (
        model.encounters.groupBy("patient_source_id").agg(F.count(F.lit(1)).alias("n"))
        .orderBy(F.desc("n"), "patient_source_id").limit(1).select("patient_source_id")
    )


def patient_history(model: ClinicalModel, patient: str | DataFrame | None = None) -> DataFrame:
    """Flat (patient, encounter, linked condition) rows of one patient.

    ``patient`` is a source id, a one-row frame, or by default the patient
    with the most encounters.  Encounters without a linked condition drop out.
    """
    if isinstance(patient, str):
        pick = model.patients.filter(F.col("patient_source_id") == patient).select("patient_source_id")
    else:
        pick = most_seen_patient(model) if patient is None else patient
    pick = F.broadcast(pick)
    person = model.patients.join(pick, "patient_source_id", "left_semi").select("patient_source_id", "first", "last")
    enc = model.encounters.join(pick, "patient_source_id", "left_semi").select(
        "patient_source_id", "encounter_source_id", "start", "class")
    cond = model.conditions.join(enc.select("encounter_source_id"), "encounter_source_id", "left_semi").select(
        "encounter_source_id", F.col("code").alias("condition_code"),
        F.col("description").alias("condition_description"))
    return (
        person.join(enc, "patient_source_id").join(cond, "encounter_source_id")
        .select("patient_source_id", "first", "last", "encounter_source_id", "start", "class",
                "condition_code", "condition_description")
    )


def workload_concentration(model: ClinicalModel, fraction: float = 0.1) -> DataFrame:
    """Share of appointments handled by the busiest ``ceil(fraction * P)`` providers.

    Provider counts are folded into a histogram (count value -> providers),
    whose size is bounded by the number of distinct counts, and the top
    providers' total is a running sum over that histogram in descending
    order.  Ties at the cut do not change the sum.
    """
    counts = (model.appointments.filter(F.col("provider_source_id").isNotNull())
              .groupBy("provider_source_id").agg(F.count(F.lit(1)).alias("c")))
    hist = counts.groupBy("c").agg(F.count(F.lit(1)).alias("k"))
    totals = hist.agg(F.coalesce(F.sum("k"), F.lit(0)).alias("providers"),
                      F.coalesce(F.sum(F.col("c") * F.col("k")), F.lit(0)).alias("total_appointments"))
    totals = totals.withColumn("top_providers", F.ceil(F.col("providers") * F.lit(fraction)).cast("long"))
    w = Window.orderBy(F.desc("c")).rowsBetween(Window.unboundedPreceding, -1)
    ranked = hist.withColumn("_before", F.coalesce(F.sum("k").over(w), F.lit(0)))
    taken = (
        ranked.crossJoin(F.broadcast(totals.select("top_providers")))
        .withColumn("_take", F.greatest(F.lit(0), F.least(F.col("k"), F.col("top_providers") - F.col("_before"))))
        .agg(F.coalesce(F.sum(F.col("_take") * F.col("c")), F.lit(0)).cast("long").alias("top_appointments"))
    )
    return totals.crossJoin(taken).select(
        F.col("providers").cast("long"), F.col("top_providers").cast("long"), "top_appointments",
        F.col("total_appointments").cast("long"),
        F.when(F.col("total_appointments") > 0,
               F.col("top_appointments").cast("double") / F.col("total_appointments")).alias("share"),
    )
