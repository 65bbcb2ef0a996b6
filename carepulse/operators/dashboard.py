"""Dashboard metrics: the cached snapshot, its leaderboards, summaries and alerts.

The snapshot is a long table ``(metric, member, value, as_of, data_version)``
standing in for a key-value cache; every figure in it is computed from the
records, never a constant.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from carepulse.functions.numeric import half_up_ratio, percent
from carepulse.operators import analytics as an
from carepulse.operators.model import ClinicalModel
from carepulse.operators.records import DATA_VERSION, PatientRecords, as_of_instant, as_of_ntz

SNAPSHOT_COLUMNS = ["metric", "member", "value", "as_of", "data_version"]
TOP_ORGANIZATIONS = 15
TOP_CONDITIONS = 20
CRITICAL_HIGH_COST_PERCENT = 80
BUSY_ORGANIZATION_ENCOUNTERS = 250
FREQUENT_VISITOR_ALERT = 50
ACTIVITY_HIGH = 10
ACTIVITY_NORMAL = 5
ANALYTICS_SUMMARY_ID = "analytics_summary"
OPERATIONAL_ID = "operational_dashboard"
DATA_TIMEFRAME = "2017-2018"


def _metric(df: DataFrame, metric: str, member, value) -> DataFrame:
    return df.select(F.lit(metric).alias("metric"), member.alias("member"), value.cast("long").alias("value"))


def dashboard_snapshot(records: PatientRecords, top_orgs: int = TOP_ORGANIZATIONS,
                       top_conditions: int = TOP_CONDITIONS,
                       threshold: float = an.HIGH_COST_THRESHOLD) -> DataFrame:
    """Compute the snapshot: totals, busiest organizations, commonest conditions, cost brackets."""
    totals = records.people.agg(
        F.count(F.lit(1)).alias("total"), F.count_if(F.col("total_expenses") > F.lit(threshold)).alias("high"))
    parts = [
        _metric(totals, "total_patients", F.lit(""), F.col("total")),
        _metric(totals, "high_cost_patients", F.lit(""), F.col("high")),
        _metric(
            records.encounters.filter(F.col("organization").isNotNull())
            .groupBy("organization").agg(F.count(F.lit(1)).alias("n"))
            .orderBy(F.desc("n"), "organization").limit(top_orgs),
            "departments", F.col("organization"), F.col("n")),
        _metric(
            records.conditions.groupBy("description").agg(F.count(F.lit(1)).alias("n"))
            .orderBy(F.desc("n"), "description").limit(top_conditions),
            "top_conditions", F.col("description"), F.col("n")),
        _metric(an.cost_distribution(records), "cost_distribution", F.col("bracket"), F.col("patients")),
    ]
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out.select("metric", "member", "value", as_of_instant(records.as_of).alias("as_of"),
                      F.lit(DATA_VERSION).alias("data_version"))


def leaderboard(snapshot: DataFrame, metric: str = "departments", k: int = 5) -> DataFrame:
    """The ``k`` highest members of ``metric`` with rank, and the metric's member count."""
    rows = snapshot.filter(F.col("metric") == F.lit(metric))
    members = rows.agg(F.count(F.lit(1)).alias("members"))
    top = rows.orderBy(F.desc("value"), "member").limit(k)
    return (
        top.withColumn("rank", F.row_number().over(Window.orderBy(F.desc("value"), "member")).cast("int"))
        .crossJoin(members).select("rank", "member", "value", "members").orderBy("rank")
    )


def _scalar(snapshot: DataFrame, metric: str, alias: str) -> DataFrame:
    return snapshot.filter(F.col("metric") == metric).agg(F.max("value").alias(alias))


def executive_summary(records: PatientRecords, snapshot: DataFrame) -> DataFrame:
    """Patients and high-cost percent from the snapshot; encounters, spend per patient, tracked organizations."""
    people = records.people.agg(
        F.count(F.lit(1)).alias("_records"), F.sum("total_expenses").alias("_expenses"))
    encounters = records.visits.agg(F.count(F.lit(1)).alias("total_encounters"))
    tracked = snapshot.filter(F.col("metric") == "departments").agg(F.count(F.lit(1)).alias("tracked_organizations"))
    cents = (F.col("_expenses") * 100).cast("decimal(38,0)")
    return (
        _scalar(snapshot, "total_patients", "total_patients")
        .crossJoin(_scalar(snapshot, "high_cost_patients", "_high"))
        .crossJoin(people).crossJoin(encounters).crossJoin(tracked)
        .select(
            "total_patients",
            percent(F.col("_high"), F.col("total_patients"), 1, 5).alias("high_cost_percent"),
            "total_encounters",
            half_up_ratio(cents, F.col("_records") * 100, 2, 24).alias("expenses_per_patient"),
            "tracked_organizations",
        )
    )


def headline_metrics(records: PatientRecords, organization: str = an.FREQUENT_VISITOR_ORGANIZATION,
                     threshold: float = an.HIGH_COST_THRESHOLD,
                     min_visits: int = an.FREQUENT_VISITOR_MIN) -> DataFrame:
    """Patients, high-cost count and percent, hypertension patients and frequent visitors, one row."""
    people = records.people.agg(
        F.count(F.lit(1)).alias("total_patients"),
        F.count_if(F.col("total_expenses") > F.lit(threshold)).alias("high_cost_patients"))
    hyper = (records.conditions.filter(F.lower("description").contains("hypertension"))
             .select("_id").distinct().agg(F.count(F.lit(1)).alias("hypertension_count")))
    visitors = an.frequent_visitors(records, organization, min_visits).agg(
        F.count(F.lit(1)).alias("frequent_visitors"))
    return people.crossJoin(hyper).crossJoin(visitors).select(
        "total_patients", "high_cost_patients",
        percent(F.col("high_cost_patients"), F.col("total_patients"), 1, 5).alias("high_cost_percent"),
        "hypertension_count", "frequent_visitors")


def dashboard_alerts(snapshot: DataFrame, headline: DataFrame,
                     critical_percent: float = CRITICAL_HIGH_COST_PERCENT,
                     busy_encounters: int = BUSY_ORGANIZATION_ENCOUNTERS,
                     visitor_alert: int = FREQUENT_VISITOR_ALERT) -> DataFrame:
    """Critical, warning and alert rows; no rule met gives no rows."""
    share = (_scalar(snapshot, "high_cost_patients", "_h").crossJoin(_scalar(snapshot, "total_patients", "_t"))
             .select(F.when(F.col("_t") > 0, F.col("_h") * 100.0 / F.col("_t")).alias("value")))
    critical = share.filter(F.col("value") > critical_percent).select(
        F.lit("critical").alias("severity"), F.lit("high_cost").alias("subject"), "value",
        F.format_string("%.1f%% of patients are high-cost", F.col("value")).alias("message"))
    warning = snapshot.filter((F.col("metric") == "departments") & (F.col("value") > busy_encounters)).select(
        F.lit("warning").alias("severity"), F.col("member").alias("subject"), F.col("value").cast("double"),
        F.format_string("%s has %d encounters", F.col("member"), F.col("value")).alias("message"))
    alert = headline.filter(F.col("frequent_visitors") > visitor_alert).select(
        F.lit("alert").alias("severity"), F.lit("frequent_visitors").alias("subject"),
        F.col("frequent_visitors").cast("double").alias("value"),
        F.format_string("%d frequent visitors", F.col("frequent_visitors")).alias("message"))
    return critical.unionByName(warning).unionByName(alert)


def activity_level(count) -> F.Column:
    """``High`` above 10, ``Normal`` above 5, else ``Low``."""
    return (F.when(count > ACTIVITY_HIGH, F.lit("High"))
            .when(count > ACTIVITY_NORMAL, F.lit("Normal")).otherwise(F.lit("Low")))


def activity_status(daily: DataFrame, totals: DataFrame, today: DataFrame, k: int = 5) -> DataFrame:
    """Today's total, active patients and the ``k`` busiest organizations with their level.

    ``daily`` is ``(day, organization, encounters)`` with the all-organization
    row under a NULL organization; ``totals`` holds ``total_patients``;
    ``today`` is a one-row frame with ``day``.
    """
    day_rows = daily.join(F.broadcast(today), "day", "left_semi")
    total = day_rows.filter(F.col("organization").isNull()).agg(
        F.coalesce(F.sum("encounters"), F.lit(0)).alias("today_total"))
    top = (day_rows.filter(F.col("organization").isNotNull())
           .orderBy(F.desc("encounters"), "organization").limit(k))
    return (
        top.crossJoin(total).crossJoin(totals.select(F.col("total_patients").alias("active_patients")))
        .select("day", "organization", F.col("encounters").alias("today_encounters"),
                activity_level(F.col("encounters")).alias("status"), "today_total", "active_patients")
        .orderBy(F.desc("today_encounters"), "organization")
    )


def to_payload(report: DataFrame, name: str, key: str, order_by: list) -> DataFrame:
    """One row ``(name, payload)``: the bounded report as an ordered JSON array under ``key``.

    Order is carried by a row number inside the collected structs, and NULL
    fields are written as JSON nulls.
    """
    fields = report.columns
    numbered = report.withColumn("_ord", F.row_number().over(Window.orderBy(*order_by)))
    packed = numbered.agg(F.sort_array(F.collect_list(F.struct("_ord", F.struct(*fields).alias("v")))).alias("_a"))
    return packed.select(
        F.lit(name).alias("name"),
        F.to_json(F.struct(F.transform("_a", lambda x: x["v"]).alias(key)),
                  {"ignoreNullFields": "false"}).alias("payload"))


def operational_metrics(model: ClinicalModel, records: PatientRecords, stays: DataFrame,
                        top_descriptions: DataFrame) -> DataFrame:
    """The single operational record: migration counts, stays per organization, top conditions."""
    docs = records.people.select("_id")
    migrated = docs.agg(F.count(F.lit(1)).alias("total_patients_migrated"))
    errors = (model.patients.select(F.col("patient_source_id").alias("_id")).join(docs, "_id", "left_anti")
              .agg(F.count(F.lit(1)).alias("total_errors")))
    depts = stays.agg(F.sort_array(F.collect_list(F.struct(
        (-F.col("num_encounters")).alias("_o"), F.col("department"),
        F.col("num_encounters").alias("encounter_count"),
        F.coalesce("avg_stay_hours", F.lit(0.0)).alias("average_stay_hours")))).alias("_d"))
    conds = top_descriptions.agg(F.sort_array(F.collect_list(F.struct(
        (-F.col("occurrences")).alias("_o"), F.col("description").alias("condition"),
        F.col("occurrences").alias("patient_count")))).alias("_c"))
    return migrated.crossJoin(errors).crossJoin(depts).crossJoin(conds).select(
        F.lit(OPERATIONAL_ID).alias("_id"),
        F.struct("total_patients_migrated", "total_errors", as_of_ntz(records.as_of).alias("migration_date"),
                 F.lit(DATA_TIMEFRAME).alias("data_timeframe")).alias("migration_summary"),
        F.transform("_d", lambda x: F.struct(x["department"].alias("department"),
                                             x["encounter_count"].alias("encounter_count"),
                                             x["average_stay_hours"].alias("average_stay_hours")))
        .alias("department_utilization"),
        F.struct(F.transform("_c", lambda x: F.struct(x["condition"].alias("condition"),
                                                      x["patient_count"].alias("patient_count")))
                 .alias("top_conditions")).alias("clinical_insights"),
    )


def analytics_summary(records: PatientRecords, threshold: float = an.HIGH_COST_THRESHOLD,
                      terms: tuple[str, ...] = an.PREVALENCE_TERMS) -> DataFrame:
    """The analytics summary record: patients, mean encounters, spend, high-cost count, tracked terms."""
    s = records.summary()
    agg = s.agg(
        F.count(F.lit(1)).alias("total_patients"),
        F.avg("total_encounters").cast("double").alias("avg_encounters_per_patient"),
        F.coalesce(F.sum("total_expenses"), F.lit(0)).cast("decimal(24,2)").alias("total_healthcare_costs"),
        F.count_if(F.col("total_expenses") > F.lit(threshold)).alias("high_cost_patients_count"))
    return agg.select(
        F.lit(ANALYTICS_SUMMARY_ID).alias("_id"),
        as_of_ntz(records.as_of).alias("timestamp"),
        F.struct("total_patients", "avg_encounters_per_patient", "total_healthcare_costs",
                 "high_cost_patients_count").alias("key_metrics"),
        F.array(*[F.lit(t) for t in terms]).alias("top_conditions"),
        F.lit(ANALYTICS_SUMMARY_ID).alias("generated_by"),
    )
