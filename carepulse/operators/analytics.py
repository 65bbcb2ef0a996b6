"""Population analytics over patient records.

Every analysis reads the flat entry tables of ``PatientRecords`` and reduces
them with grouped aggregation (partial aggregation before each shuffle);
per-patient arrays are assembled only for the few rows a top-k report
returns.  Several figures are computed in one scan with conditional counts
instead of one scan per bracket or term.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from carepulse.functions.numeric import half_up_ratio, percent
from carepulse.operators.records import PatientRecords, full_name

HIGH_COST_THRESHOLD = 50000
EXTREME_COST_THRESHOLD = 1000000

# Cardiovascular terms reported by the prevalence analysis, in report order.
PREVALENCE_TERMS = (
    "Hypertension", "Heart Disease", "Myocardial Infarction", "Atrial Fibrillation", "Congestive heart failure",
)
# Chronic terms of the burden ranking, matched as substrings ignoring case.
CHRONIC_BURDEN_TERMS = ("Hypertension", "Diabetes", "Heart Disease", "COPD", "Obesity")
# Chronic terms of the extreme-cost report, matched as substrings with case as written.
EXTREME_CHRONIC_TERMS = ("Hypertension", "Diabetes", "Heart", "Chronic")
# Primary conditions of the co-occurrence analysis.
COOCCURRENCE_PRIMARIES = ("Hypertension", "Diabetes", "COPD")

# Lifetime-expense brackets: label, display label, lower bound (inclusive), upper bound (exclusive).
COST_BRACKETS = (
    ("low", "Low", 0, 10000),
    ("medium", "Medium", 10000, 50000),
    ("high", "High", 50000, 100000),
    ("very_high", "Very High", 100000, 1000000),
    ("extreme", "Extreme", 1000000, 5000000),
)

FREQUENT_VISITOR_ORGANIZATION = "Riverbend General Hospital"
FREQUENT_VISITOR_MIN = 50


def _record_count(records: PatientRecords) -> DataFrame:
    return records.people.agg(F.count(F.lit(1)).alias("_records"))


def _contains_any(text: Column, terms: tuple[str, ...], ignore_case: bool) -> Column:
    subject = F.lower(text) if ignore_case else text
    cond = F.lit(False)
    for t in terms:
        cond = cond | F.coalesce(subject.contains(t.lower() if ignore_case else t), F.lit(False))
    return cond


def _ranked(df: DataFrame, *order: Column) -> DataFrame:
    """Add ``rank`` 1..n over an already limited frame (a bounded, single-partition window)."""
    return df.withColumn("rank", F.row_number().over(Window.orderBy(*order)).cast("int"))


def patients_with_active_condition(records: PatientRecords, name: str = "Hypertensive disorder") -> DataFrame:
    """Records whose active conditions include ``name`` exactly (case, accents, spaces count)."""
    ids = (records.conditions.filter(F.col("is_active") & (F.col("description") == F.lit(name)))
           .select("_id").distinct())
    summary = records.summary().join(ids, "_id", "left_semi").select("_id", "first", "last", "total_encounters")
    return summary.join(records.active_conditions(ids), "_id", "left").select(
        "_id", "first", "last", "active_conditions", "total_encounters")


def search_rows(summary: DataFrame) -> DataFrame:
    """What a search shows of each record."""
    return summary.select("_id", full_name(F.col("first"), F.col("last")).alias("name"), "total_encounters", "total_expenses")


def search_conditions(records: PatientRecords, pattern: str = "diabet") -> DataFrame:
    """Records with any condition whose description matches ``pattern`` anywhere, ignoring case.

    Case folding covers non-ASCII letters.  The pattern is a literal value,
    never SQL text.  An empty pattern matches every record with a condition.
    """
    regex = "(?iu)" + pattern
    ids = records.conditions.filter(F.col("description").rlike(regex)).select("_id").distinct()
    return search_rows(records.summary().join(ids, "_id", "left_semi"))


def condition_prevalence(records: PatientRecords, terms: tuple[str, ...] = PREVALENCE_TERMS) -> DataFrame:
    """Patients and percent per term (case-insensitive substring), zeros included, in term order."""
    flags = [F.max(F.lower("description").contains(t.lower()).cast("int")).alias(f"t{i}")
             for i, t in enumerate(terms)]
    per_patient = records.conditions.groupBy("_id").agg(*flags)
    counts = per_patient.agg(*[F.coalesce(F.sum(f"t{i}"), F.lit(0)).alias(f"t{i}") for i in range(len(terms))])
    rows = F.array(*[F.struct(F.lit(i).alias("ord"), F.lit(t).alias("term"), F.col(f"t{i}").alias("patients"))
                     for i, t in enumerate(terms)])
    return (
        counts.crossJoin(_record_count(records))
        .select(F.inline(rows), "_records")
        .select("ord", "term", F.col("patients").cast("long").alias("patients"),
                percent(F.col("patients"), F.col("_records"), 1, 5).alias("percent"))
        .orderBy("ord").drop("ord")
    )


def top_conditions(records: PatientRecords, k: int = 10) -> DataFrame:
    """The ``k`` commonest condition entries by exact description; percent of records may pass 100."""
    top = (records.conditions.groupBy("description").agg(F.count(F.lit(1)).alias("occurrences"))
           .orderBy(F.desc("occurrences"), "description").limit(k))
    return (
        top.crossJoin(_record_count(records))
        .select("description", "occurrences", percent(F.col("occurrences"), F.col("_records"), 1, 8).alias("percent"))
        .orderBy(F.desc("occurrences"), "description")
    )


def _organization_totals(records: PatientRecords) -> DataFrame:
    """Per organization name: encounters, revenue, and distinct patients.

    Two aggregation levels (organization and patient, then organization)
    replace a distinct count, so a large organization's patient set is never
    collected.
    """
    per_patient = records.encounters.groupBy("organization", "_id").agg(
        F.count(F.lit(1)).alias("n"), F.sum("total_claim_cost").alias("claims"))
    return per_patient.groupBy("organization").agg(
        F.sum("n").alias("encounters"), F.sum("claims").cast("decimal(24,2)").alias("revenue"),
        F.count(F.lit(1)).alias("patients"))


def organization_utilization(records: PatientRecords, k: int = 8) -> DataFrame:
    """Top ``k`` organization names by encounter entries: count, mean claim and revenue."""
    totals = _organization_totals(records)
    return (
        totals.select("organization", "encounters",
                      (F.col("revenue").cast("double") / F.col("encounters")).alias("avg_claim"), "revenue")
        .orderBy(F.desc("encounters"), F.asc_nulls_last("organization")).limit(k)
    )


def organization_efficiency(records: PatientRecords, k: int = 10) -> DataFrame:
    """Top ``k`` organization names by revenue, with patients and encounters per patient."""
    totals = _organization_totals(records)
    return (
        totals.select("organization", "encounters",
                      (F.col("revenue").cast("double") / F.col("encounters")).alias("avg_claim"), "revenue",
                      "patients", (F.col("encounters") / F.col("patients")).alias("encounters_per_patient"))
        .orderBy(F.desc("revenue"), F.asc_nulls_last("organization")).limit(k)
    )


def high_cost_patients(records: PatientRecords, threshold: float = HIGH_COST_THRESHOLD, k: int = 5) -> DataFrame:
    """Count of records above ``threshold`` and the ``k`` costliest, with three active conditions."""
    above = records.people.filter(F.col("total_expenses") > F.lit(threshold))
    count = above.agg(F.count(F.lit(1)).alias("high_cost_count"))
    top = above.orderBy(F.desc("total_expenses"), "_id").limit(k).select(
        "_id", full_name(F.col("first"), F.col("last")).alias("name"), F.col("total_expenses").alias("expenses"))
    active = records.active_conditions(top)
    return (
        _ranked(top, F.desc("expenses"), "_id")
        .join(active, "_id", "left")
        .crossJoin(count)
        .select("rank", "_id", "name", "expenses",
                F.slice("active_conditions", 1, 3).alias("top_active_conditions"), "high_cost_count")
        .orderBy("rank")
    )


def extreme_cost_patients(records: PatientRecords, threshold: float = EXTREME_COST_THRESHOLD, k: int = 5,
                          terms: tuple[str, ...] = EXTREME_CHRONIC_TERMS) -> DataFrame:
    """The ``k`` costliest records above ``threshold`` with encounters and a case-sensitive chronic count."""
    top = (records.people.filter(F.col("total_expenses") > F.lit(threshold))
           .orderBy(F.desc("total_expenses"), "_id").limit(k))
    chronic = (records.conditions.join(top.select("_id"), "_id", "left_semi")
               .groupBy("_id").agg(F.sum(_contains_any(F.col("description"), terms, False).cast("int"))
                                   .alias("chronic_count")))
    encounters = (records.visits.join(top.select("_id"), "_id", "left_semi")
                  .groupBy("_id").agg(F.count(F.lit(1)).alias("total_encounters")))
    return (
        top.join(chronic, "_id", "left").join(encounters, "_id", "left")
        .select("_id", full_name(F.col("first"), F.col("last")).alias("name"),
                F.col("total_expenses").alias("expenses"),
                F.coalesce("total_encounters", F.lit(0)).cast("int").alias("total_encounters"),
                F.coalesce("chronic_count", F.lit(0)).cast("int").alias("chronic_count"))
        .orderBy(F.desc("expenses"), "_id")
    )


def cost_distribution(records: PatientRecords, brackets: tuple = COST_BRACKETS, display: bool = False) -> DataFrame:
    """Records and percent per half-open expense bracket, empty brackets included, one scan."""
    e = F.coalesce(F.col("total_expenses"), F.lit(0))
    counts = records.people.agg(
        F.count(F.lit(1)).alias("_records"),
        *[F.count_if((e >= lo) & (e < hi)).alias(f"b{i}") for i, (_, _, lo, hi) in enumerate(brackets)])
    rows = F.array(*[F.struct(F.lit(i).alias("ord"), F.lit(b[1] if display else b[0]).alias("bracket"),
                              F.col(f"b{i}").alias("patients")) for i, b in enumerate(brackets)])
    return (
        counts.select(F.inline(rows), "_records")
        .select("ord", "bracket", F.col("patients").cast("long").alias("patients"),
                percent(F.col("patients"), F.col("_records"), 1, 5).alias("percent"))
        .orderBy("ord").drop("ord")
    )


def risk_scores(records: PatientRecords, min_encounters: int = 5, k: int = 5) -> DataFrame:
    """Top ``k`` of ``2*encounters + 5*conditions + expenses/1000`` among records with more encounters than the minimum."""
    s = records.summary().filter(F.col("total_encounters") > min_encounters)
    score = (F.col("total_encounters") * 2 + F.col("total_conditions") * 5).cast("decimal(20,0)") \
        + F.col("total_expenses") / F.lit(1000)
    return (
        s.select("_id", full_name(F.col("first"), F.col("last")).alias("name"), "total_encounters",
                 "total_conditions", F.col("total_expenses").alias("expenses"), score.alias("_score"))
        .orderBy(F.desc("_score"), "_id").limit(k)
        .select("_id", "name", "total_encounters", "total_conditions", "expenses",
                F.col("_score").cast("double").alias("score"))
    )


def chronic_counts(records: PatientRecords, terms: tuple[str, ...] = CHRONIC_BURDEN_TERMS) -> DataFrame:
    """``(_id, chronic_count)`` of records with at least one condition entry; an entry counts once."""
    return records.conditions.groupBy("_id").agg(
        F.sum(_contains_any(F.col("description"), terms, True).cast("int")).cast("int").alias("chronic_count"))


def chronic_burden(records: PatientRecords, min_count: int = 2, k: int | None = 10,
                   terms: tuple[str, ...] = CHRONIC_BURDEN_TERMS) -> DataFrame:
    """Records with at least ``min_count`` chronic entries, by count then expenses; ``qualifying`` counts all."""
    q = chronic_counts(records, terms).filter(F.col("chronic_count") >= min_count)
    q = q.join(records.people.select("_id", F.col("total_expenses").alias("expenses")), "_id", "inner")
    qualifying = q.agg(F.count(F.lit(1)).alias("qualifying"))
    order = (F.desc("chronic_count"), F.desc("expenses"), F.asc("_id"))
    if k is None:
        ranked = q.withColumn("rank", F.row_number().over(Window.orderBy(*order)).cast("int"))
    else:
        ranked = _ranked(q.orderBy(*order).limit(k), *order)
    return ranked.crossJoin(qualifying).select("rank", "_id", "chronic_count", "expenses", "qualifying").orderBy("rank")


def monthly_trend(records: PatientRecords, months: int = 12) -> DataFrame:
    """Encounters and claims per calendar month; the earliest ``months`` months with data."""
    enc = records.visits.filter(F.col("start").isNotNull())
    return (
        enc.groupBy(F.year("start").alias("year"), F.month("start").alias("month"))
        .agg(F.count(F.lit(1)).alias("encounters"),
             F.sum("total_claim_cost").cast("decimal(24,2)").alias("total_claim"))
        .withColumn("avg_claim", F.col("total_claim").cast("double") / F.col("encounters"))
        .orderBy("year", "month").limit(months)
    )


def demographics_by_gender(records: PatientRecords) -> DataFrame:
    """Count and mean known age per gender, plus an overall row (``level='all'``), in one rollup."""
    agg = records.people.rollup("gender").agg(
        F.count(F.lit(1)).alias("patients"), F.sum("age").alias("_age"), F.count("age").alias("_aged"),
        F.grouping("gender").alias("_all"))
    return agg.select(
        F.when(F.col("_all") == 1, F.lit("all")).otherwise(F.lit("gender")).alias("level"),
        "gender", "patients", half_up_ratio(F.col("_age"), F.col("_aged"), 1, 5).alias("avg_age"),
    ).orderBy(F.desc("level"), F.asc_nulls_first("gender"))


def frequent_visitors(records: PatientRecords, organization: str = FREQUENT_VISITOR_ORGANIZATION,
                      min_visits: int = FREQUENT_VISITOR_MIN) -> DataFrame:
    """Records with more than ``min_visits`` encounter entries at ``organization`` (exact name)."""
    return (
        records.encounters.filter(F.col("organization") == F.lit(organization))
        .groupBy("_id").agg(F.count(F.lit(1)).alias("encounters"))
        .filter(F.col("encounters") > min_visits)
    )


def comorbidity_overlap(records: PatientRecords, primary: str = "Diabetes", other: str = "Hypertension") -> DataFrame:
    """Among records with an entry equal to ``primary``, counts with and without ``other``."""
    flags = (records.conditions.filter(F.col("description").isin(primary, other))
             .groupBy("_id").agg(F.max((F.col("description") == primary).cast("int")).alias("_p"),
                                 F.max((F.col("description") == other).cast("int")).alias("_o")))
    return (flags.filter(F.col("_p") == 1).groupBy((F.col("_o") == 1).alias("has_other"))
            .agg(F.count(F.lit(1)).alias("patients")).orderBy("has_other"))


def condition_cooccurrence(records: PatientRecords, primaries: tuple[str, ...] = COOCCURRENCE_PRIMARIES,
                           k: int = 3) -> DataFrame:
    """For each primary: its record count and its ``k`` commonest other descriptions by records.

    Each record contributes its distinct descriptions once per primary it
    has, so the join fans out by at most ``len(primaries)``.
    """
    distinct = records.conditions.select("_id", "description").distinct()
    primary_rows = (distinct.filter(F.col("description").isin(*primaries))
                    .select("_id", F.col("description").alias("primary_condition")))
    primary_counts = primary_rows.groupBy("primary_condition").agg(F.count(F.lit(1)).alias("primary_patients"))
    pairs = (primary_rows.join(distinct, "_id")
             .filter(F.col("description") != F.col("primary_condition"))
             .groupBy("primary_condition", F.col("description").alias("co_condition"))
             .agg(F.count(F.lit(1)).alias("co_patients")))
    w = Window.partitionBy("primary_condition").orderBy(F.desc("co_patients"), "co_condition")
    top = pairs.withColumn("rank", F.row_number().over(w).cast("int")).filter(F.col("rank") <= k)
    return (top.join(primary_counts, "primary_condition")
            .select("primary_condition", "primary_patients", "rank", "co_condition", "co_patients")
            .orderBy("primary_condition", "rank"))


def multi_condition_cost_ratio(records: PatientRecords, min_count: int = 2,
                               terms: tuple[str, ...] = CHRONIC_BURDEN_TERMS) -> DataFrame:
    """Mean expenses of multi-chronic records over the mean of the rest."""
    counts = chronic_counts(records, terms)
    flagged = records.people.join(counts, "_id", "left").withColumn(
        "_multi", F.coalesce(F.col("chronic_count"), F.lit(0)) >= min_count)
    e = F.col("total_expenses")
    agg = flagged.agg(
        F.count_if(F.col("_multi")).alias("multi_patients"),
        F.count_if(~F.col("_multi")).alias("other_patients"),
        F.avg(F.when(F.col("_multi"), e)).cast("double").alias("multi_mean"),
        F.avg(F.when(~F.col("_multi"), e)).cast("double").alias("other_mean"))
    return agg.withColumn("ratio", F.when(F.col("other_mean") != 0, F.col("multi_mean") / F.col("other_mean")))
