"""Data quality and referential maintenance as set-based jobs.

Checks return violating rows with a rule name instead of firing per row.
Orphan and key checks aggregate the child side first (one row per distinct
value with its row count), so a hot key is one row before the anti-join.
Cascading deletes and re-keying return new tables; callers write them to a
new location.
"""

from __future__ import annotations

from collections.abc import Callable, Mapping
from concurrent.futures import ThreadPoolExecutor
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from carepulse.functions.lookup import copied_numbers
from carepulse.functions.ranking import dense_rank_keys
from carepulse.operators import model as mdl
from carepulse.operators.model import ClinicalModel

# Foreign references checked in raw extracts: (child extract, entity, column, parent entity).
RAW_REFERENCES = (
    ("encounters", "encounters", "patient", "patients"),
    ("conditions", "conditions", "patient", "patients"),
    ("clinical_procedures", "procedures", "patient", "patients"),
    ("medications", "medications", "patient", "patients"),
    ("payer_transitions", "payer_transitions", "patient", "patients"),
    ("observations", "observations", "patient", "patients"),
    ("allergies", "allergies", "patient", "patients"),
    ("conditions", "conditions", "encounter", "encounters"),
    ("clinical_procedures", "procedures", "encounter", "encounters"),
    ("medications", "medications", "encounter", "encounters"),
    ("observations", "observations", "encounter", "encounters"),
    ("allergies", "allergies", "encounter", "encounters"),
    ("encounters", "encounters", "organization", "organizations"),
    ("providers", "providers", "organization", "organizations"),
    ("encounters", "encounters", "provider", "providers"),
    ("encounters", "encounters", "payer", "payers"),
    ("medications", "medications", "payer", "payers"),
    ("payer_transitions", "payer_transitions", "payer", "payers"),
)

# Foreign keys of the model: (child table, key column, parent table, parent key).
MODEL_REFERENCES = (
    ("providers", "organization_id", "organizations", "org_id"),
    ("encounters", "patient_id", "patients", "patient_id"),
    ("encounters", "organization_id", "organizations", "org_id"),
    ("encounters", "provider_id", "providers", "provider_id"),
    ("encounters", "payer_id", "payers", "payer_id"),
    ("appointments", "encounter_id", "encounters", "encounter_id"),
    ("appointments", "patient_id", "patients", "patient_id"),
    ("appointments", "organization_id", "organizations", "org_id"),
    ("appointments", "provider_id", "providers", "provider_id"),
    ("conditions", "patient_id", "patients", "patient_id"),
    ("conditions", "encounter_id", "encounters", "encounter_id"),
    ("procedures", "patient_id", "patients", "patient_id"),
    ("procedures", "encounter_id", "encounters", "encounter_id"),
    ("medications", "patient_id", "patients", "patient_id"),
    ("medications", "encounter_id", "encounters", "encounter_id"),
    ("medications", "payer_source_id", "payers", "payer_source_id"),
    ("payer_transitions", "patient_id", "patients", "patient_id"),
    ("payer_transitions", "payer_id", "payers", "payer_id"),
)

MODEL_KEYS = {
    "patients": "patient_id", "organizations": "org_id", "providers": "provider_id", "payers": "payer_id",
    "encounters": "encounter_id", "appointments": "appointment_id", "conditions": "condition_id",
    "procedures": "procedure_id", "medications": "medication_id", "payer_transitions": "transition_id",
}
STAGED_KEY_TABLES = ("patients", "organizations", "providers", "payers", "encounters")

# Longest text, in characters, each model column may hold.
TEXT_LIMITS: dict[str, dict[str, int]] = {
    "patients": {
        "patient_source_id": 64, "ssn": 32, "drivers": 64, "passport": 64, "prefix": 16, "first": 64,
        "last": 64, "suffix": 16, "maiden": 64, "marital": 32, "race": 64, "ethnicity": 64, "gender": 16,
        "birthplace": 128, "address": 128, "city": 64, "state": 32, "county": 64, "zip": 16,
    },
    "organizations": {
        "org_source_id": 64, "name": 255, "address": 128, "city": 64, "state": 32, "zip": 16, "phone": 32,
    },
    "providers": {
        "provider_source_id": 64, "name": 255, "gender": 16, "specialty": 128, "address": 128, "city": 64,
        "state": 32, "zip": 16,
    },
    "payers": {
        "payer_source_id": 64, "name": 255, "address": 128, "city": 64, "state_headquartered": 32, "zip": 16,
        "phone": 32,
    },
    "encounters": {
        "encounter_source_id": 64, "class": 64, "code": 64, "description": 255, "reason_code": 64,
        "reason_description": 255,
    },
    "conditions": {"code": 64, "description": 255},
    "appointments": {
        "appointment_class": 64, "code": 64, "description": 255, "reason_code": 64, "reason_description": 255,
    },
    "procedures": {"code": 64, "description": 255, "reason_code": 64, "reason_description": 255},
    "medications": {
        "payer_source_id": 64, "code": 64, "description": 255, "reason_code": 64, "reason_description": 255,
    },
    "payer_transitions": {"ownership": 64},
}


class ValidationError(Exception):
    """Raised when a model fails a check that must pass before writing."""


def apply_check(rows: DataFrame, violations: DataFrame, keys: list[str],
                on_violation: str = "quarantine") -> tuple[DataFrame, DataFrame]:
    """Split ``rows`` into (valid, rejected) by the keys found in ``violations``.

    ``on_violation="raise"`` fails before anything downstream runs if any
    violation exists; ``"quarantine"`` returns the rejected rows apart.
    """
    bad = violations.select(*keys).distinct()
    if on_violation == "raise":
        sample = bad.limit(5).collect()
        if sample:
            raise ValidationError(f"rule violated by {sample}")
    elif on_violation != "quarantine":
        raise ValueError(f"unknown violation handling {on_violation!r}")
    return rows.join(bad, keys, "left_anti"), rows.join(bad, keys, "left_semi")


def check_time_order(candidates: DataFrame) -> DataFrame:
    """Distinct encounters with both times and stop strictly before start."""
    return (candidates.filter(mdl.time_order_violations(candidates))
            .select(F.col("id").alias("encounter_source_id"), "start", "stop").distinct()
            .withColumn("rule", F.lit("stop_before_start")))


def check_appointment_duration(candidates: DataFrame, stg_organizations: DataFrame, stg_providers: DataFrame,
                               stg_payers: DataFrame) -> DataFrame:
    """Appointments that would carry a negative duration if the time-order quarantine were skipped."""
    enc = mdl.build_encounters(candidates, stg_organizations, stg_providers, stg_payers, check_time_order=False)
    return (mdl.derive_appointments(enc).filter(F.col("duration_minutes") < 0)
            .select("encounter_source_id", "duration_minutes").distinct()
            .withColumn("rule", F.lit("negative_duration")))


def check_unique_keys(staged: Mapping[str, DataFrame], tables: tuple[str, ...] = STAGED_KEY_TABLES) -> DataFrame:
    """Non-NULL ids occurring in two or more rows of their staged table."""
    out = None
    for t in tables:
        dup = (staged[t].filter(F.col("id").isNotNull()).groupBy(F.col("id").alias("key_value"))
               .agg(F.count(F.lit(1)).alias("occurrences")).filter(F.col("occurrences") > 1)
               .select(F.lit(t).alias("table_name"), "key_value", "occurrences"))
        out = dup if out is None else out.unionByName(dup)
    return out


def check_unique(df: DataFrame, keys: list[str]) -> DataFrame:
    """Key combinations occurring more than once, with their count."""
    return df.groupBy(*keys).agg(F.count(F.lit(1)).alias("occurrences")).filter(F.col("occurrences") > 1)


def check_column_rules(model_inputs: Mapping[str, DataFrame]) -> DataFrame:
    """Rows breaking the not-NULL rules and the appointment status domain, per table and column.

    ``model_inputs`` maps model table names to the rows that would enter
    those tables (before quarantine).
    """
    out = None
    for table, cols in mdl.NOT_NULL_RULES.items():
        df = model_inputs[table]
        agg = df.agg(*[F.count_if(F.col(c).isNull()).alias(c) for c in cols])
        rows = agg.select(F.inline(F.array(*[F.struct(F.lit(c).alias("column_name"), F.col(c).alias("rows"))
                                              for c in cols])))
        rows = rows.select(F.lit(table).alias("table_name"), "column_name", "rows")
        out = rows if out is None else out.unionByName(rows)
    status = (model_inputs["appointments"]
              .agg(F.count_if(~F.coalesce(F.col("status").isin(*mdl.APPOINTMENT_STATUSES), F.lit(False)))
                   .alias("rows"))
              .select(F.lit("appointments").alias("table_name"), F.lit("status").alias("column_name"), "rows"))
    return out.unionByName(status).filter(F.col("rows") > 0)


def check_text_lengths(model: ClinicalModel, limits: dict[str, dict[str, int]] = TEXT_LIMITS) -> DataFrame:
    """Per table and column: text values longer than the column's limit, in one scan per table."""
    out = None
    tables = model.tables()
    for table, cols in limits.items():
        agg = tables[table].agg(*[F.count_if(F.char_length(F.col(c)) > n).alias(c) for c, n in cols.items()])
        rows = agg.select(F.inline(F.array(*[
            F.struct(F.lit(c).alias("column_name"), F.lit(n).alias("max_length"), F.col(c).alias("rows"))
            for c, n in cols.items()])))
        rows = rows.select(F.lit(table).alias("table_name"), "column_name", "max_length", "rows")
        out = rows if out is None else out.unionByName(rows)
    return out.filter(F.col("rows") > 0)


def find_orphans(staged: Mapping[str, DataFrame], references: tuple = RAW_REFERENCES) -> DataFrame:
    """Non-NULL foreign values in raw extracts with no parent id equal to them, with row counts.

    Each child extract is scanned once: its reference columns are unpivoted
    into ``(child, column, parent, value)`` rows, all children are counted in
    one aggregation (a hot value collapses before the shuffle), and one
    anti-join against the tagged parent ids finds the missing ones.
    """
    by_entity: dict[str, list[tuple[str, str, str]]] = {}
    for child_name, entity, column, parent in references:
        by_entity.setdefault(entity, []).append((child_name, column, parent))
    values = None
    for entity, refs in by_entity.items():
        rows = F.array(*[F.struct(F.lit(child).alias("child_table"), F.lit(column).alias("fk_column"),
                                  F.lit(parent).alias("parent"), F.col(column).alias("missing_value"))
                         for child, column, parent in refs])
        part = staged[entity].select(F.inline(rows)).filter(F.col("missing_value").isNotNull())
        values = part if values is None else values.unionByName(part)
    counts = values.groupBy("child_table", "fk_column", "parent", "missing_value").agg(
        F.count(F.lit(1)).alias("rows"))
    parents = None
    for parent in sorted({p for *_, p in references}):
        ids = staged[parent].select(F.lit(parent).alias("parent"), F.col("id").alias("missing_value"))
        parents = ids if parents is None else parents.unionByName(ids)
    return (counts.join(parents.filter(F.col("missing_value").isNotNull()).distinct(),
                        ["parent", "missing_value"], "left_anti")
            .select("child_table", "fk_column", "missing_value", "rows"))


def find_model_orphans(model: ClinicalModel, references: tuple = MODEL_REFERENCES) -> DataFrame:
    """Non-NULL model foreign keys without a parent row."""
    tables = model.tables()
    out = None
    for child, column, parent, parent_key in references:
        values = (tables[child].filter(F.col(column).isNotNull())
                  .groupBy(F.col(column).cast("string").alias("missing_value")).agg(F.count(F.lit(1)).alias("rows")))
        parents = tables[parent].select(F.col(parent_key).cast("string").alias("missing_value"))
        missing = values.join(parents, "missing_value", "left_anti").select(
            F.lit(child).alias("child_table"), F.lit(column).alias("fk_column"), "missing_value", "rows")
        out = missing if out is None else out.unionByName(missing)
    return out


#: Source key of each model table that others refer to.
PARENT_KEYS = {"patients": "patient_source_id", "organizations": "org_source_id", "providers": "provider_source_id",
               "payers": "payer_source_id", "encounters": "encounter_source_id"}
#: Surrogate key that goes with each source key where other tables refer to it.
LINK_KEYS = {"patient_source_id": "patient_id", "org_source_id": "organization_id", "provider_source_id": "provider_id",
             "payer_source_id": "payer_id", "encounter_source_id": "encounter_id"}


def link_counts(model: ClinicalModel) -> DataFrame:
    """Rows with a link, without one, and with one that names no parent, per foreign key of the model."""
    tables, out = model.tables(), None
    for child, df in tables.items():
        for parent, key in PARENT_KEYS.items():
            if child == parent or key not in df.columns:
                continue
            links = df.groupBy(key).agg(F.count(F.lit(1)).alias("rows"))
            parents = tables[parent].select(F.col(key).alias("_parent")).distinct()
            counts = links.join(parents, links[key] == parents["_parent"], "left").select(
                F.lit(child).alias("child_table"), F.lit(parent).alias("parent_table"),
                *[F.when(c, F.col("rows")).otherwise(0).alias(n) for n, c in (
                    ("linked", F.col(key).isNotNull()), ("unlinked", F.col(key).isNull()),
                    ("orphans", F.col(key).isNotNull() & F.col("_parent").isNull()))])
            one = counts.agg(*[F.coalesce(F.sum(n), F.lit(0)).alias(n) for n in ("linked", "unlinked", "orphans")]).select(
                F.lit(child).alias("child_table"), F.lit(parent).alias("parent_table"), "*")
            out = one if out is None else out.unionByName(one)
    return out


def model_key_violations(model: ClinicalModel) -> DataFrame:
    """Keys that are NULL or repeated, per table: source ids of parents, surrogate keys of other tables."""
    out = None
    for table, key in (MODEL_KEYS | PARENT_KEYS).items():
        bad = (model.tables()[table].groupBy(F.col(key).alias("key_value"))
               .agg(F.count(F.lit(1)).alias("occurrences"))
               .filter(F.col("key_value").isNull() | (F.col("occurrences") > 1))
               .select(F.lit(table).alias("table_name"), F.col("key_value").cast("string"), "occurrences"))
        out = bad if out is None else out.unionByName(bad)
    return out


def validate_model(model: ClinicalModel) -> None:
    """Raise before anything is written if a key repeats or a foreign key dangles."""
    with ThreadPoolExecutor(1) as jobs:
        links = jobs.submit(validate_links, model)
        keys = model_key_violations(model).limit(5).collect()
        if keys:
            raise ValidationError(f"key violations: {keys}")
        links.result()


def validate_links(model: ClinicalModel) -> None:
    """Raise if a foreign key of the model names no parent."""
    orphans = find_model_orphans(model).limit(5).collect()
    if orphans:
        raise ValidationError(f"dangling foreign keys: {orphans}")


@dataclass
class CascadeResult:
    model: ClinicalModel
    report: DataFrame


Save = Callable[[ClinicalModel], ClinicalModel]


def _without(rows: DataFrame, gone: DataFrame, key: str) -> DataFrame:
    return rows.join(gone, key, "left_anti").select(rows.columns)


def _unlink(rows: DataFrame, gone: DataFrame, key: str) -> DataFrame:
    """``rows`` whose link to one of the ``gone`` parents is set to NULL.

    ``gone`` holds each parent once, by its source key ``key`` or by the surrogate key that goes with it.
    """
    link = (key, LINK_KEYS[key])
    by = next(c for c in link if c in gone.columns)
    joined = rows.join(gone.withColumnRenamed(by, "_gone"), F.col(by) == F.col("_gone"), "left")
    return joined.select(*[F.when(F.col("_gone").isNull(), F.col(c)).alias(c) if c in link else F.col(c) for c in rows.columns])


def _deletion_report(before: Mapping[str, DataFrame], stay: Mapping[str, DataFrame], after: Mapping[str, DataFrame],
                     links: Mapping[str, str]) -> DataFrame:
    """Rows of each table before and after, and how many of those that stay lost a link.

    ``links`` maps each column of the report to the source key that it counts.
    """
    report = None
    for name in mdl.MODEL_TABLES:
        held = {column: key for column, key in links.items() if key in stay[name].columns and key != PARENT_KEYS.get(name)}
        counts = before[name].agg(F.count(F.lit(1)).alias("rows_before")).crossJoin(
            after[name].agg(F.count(F.lit(1)).alias("rows_after"), *[F.count(key).alias(f"_{column}") for column, key in held.items()]))
        if held:
            counts = counts.crossJoin(stay[name].agg(*[F.count(key).alias(column) for column, key in held.items()]))
        row = counts.select(F.lit(name).alias("table_name"), "rows_before", "rows_after", *[
            (F.col(c) - F.col(f"_{c}") if c in held else F.lit(0).cast("long")).alias(c) for c in links])
        report = row if report is None else report.unionByName(row)
    return report


def delete_cascade(model: ClinicalModel, doomed_patients: DataFrame, save: Save = lambda model: model) -> CascadeResult:
    """Delete patients and everything that cascades from them.

    Patients' encounters, appointments, conditions, procedures, medications
    and payer transitions go; remaining child rows that pointed at a deleted
    encounter keep their row with a NULL encounter link; parents stay.
    ``doomed_patients`` holds ``patient_source_id``.  ``save`` may write the new
    tables and return them read back: the report then counts what was written.
    Rows are found by surrogate keys, which are small enough to be copied to the tables.
    """
    before = model.tables()
    ids = doomed_patients.select("patient_source_id").distinct()
    doomed = copied_numbers(before["patients"].join(ids, "patient_source_id", "left_semi").select("patient_id"))
    gone = copied_numbers(before["encounters"].join(doomed, "patient_id", "left_semi").select("encounter_id"))
    stay = {name: _without(df, doomed, "patient_id") if "patient_id" in df.columns else df for name, df in before.items()}
    stay["appointments"] = _without(stay["appointments"], gone, "encounter_id")
    unlinked = {name: _unlink(stay[name], gone, "encounter_source_id") for name in ("conditions", "procedures", "medications")}
    new = save(model.replace(**{**stay, **unlinked}))
    return CascadeResult(new, _deletion_report(before, stay, new.tables(), {"rows_nulled": "encounter_source_id"}))


def delete_parents(model: ClinicalModel, organizations: DataFrame, providers: DataFrame, payers: DataFrame,
                   save: Save = lambda model: model) -> CascadeResult:
    """Delete organizations, providers and payers, given by their source keys.

    Rows that refer to them stay and lose that link, but for the coverage history of a
    payer, which goes with it.  ``save`` is that of ``delete_cascade``.
    """
    gone = {name: ids.select(PARENT_KEYS[name]).distinct()
            for name, ids in (("organizations", organizations), ("providers", providers), ("payers", payers))}
    before = model.tables()
    stay = {name: _without(df, gone[name], PARENT_KEYS[name]) if name in gone else df for name, df in before.items()}
    stay["payer_transitions"] = _without(stay["payer_transitions"], gone["payers"], "payer_source_id")
    after = dict(stay)
    for parent, ids in gone.items():
        for child in ("providers", "encounters", "appointments", "medications"):
            if child != parent and PARENT_KEYS[parent] in after[child].columns:
                after[child] = _unlink(after[child], ids, PARENT_KEYS[parent])
    new = save(model.replace(**after))
    return CascadeResult(new, _deletion_report(before, stay, new.tables(), {
        "organization_nulled": "org_source_id", "provider_nulled": "provider_source_id", "payer_nulled": "payer_source_id"}))


def compare_models(model: ClinicalModel, other: ClinicalModel) -> DataFrame:
    """Rows of each table of ``model``, and ``differing_rows``: those found in only one of the two models.

    Surrogate keys and stored fingerprints are left out, so links compare by source key.  Empty text equals NULL; repeats
    count.  Rows are matched by new fingerprints of what is left, since those alone have to meet.
    """
    surrogates, out = {*MODEL_KEYS.values(), *LINK_KEYS.values(), "source_row"}, None
    for name, df in model.tables().items():
        columns = [F.when(F.col(c) != "", F.col(c)).alias(c) if kind == "string" else F.col(c)
                   for c, kind in df.dtypes if c not in surrogates]
        both = df.select(*columns, F.lit(1).alias("_here"), F.lit(0).alias("_there")).unionByName(
            other.tables()[name].select(*columns, F.lit(0).alias("_here"), F.lit(1).alias("_there")))
        row = mdl.fingerprint([c for c in df.columns if c not in surrogates])
        counts = both.select(row.alias("_row"), "_here", "_there").groupBy("_row").agg(F.sum("_here").alias("_here"), F.sum("_there").alias("_there"))
        row = counts.agg(F.coalesce(F.sum("_here"), F.lit(0)).alias("rows"),
                         F.coalesce(F.sum(F.abs(F.col("_here") - F.col("_there"))), F.lit(0)).alias("differing_rows"))
        row = row.select(F.lit(name).alias("table_name"), "rows", "differing_rows")
        out = row if out is None else out.unionByName(row)
    return out


def deceased_patients(model: ClinicalModel) -> DataFrame:
    """Model patients with a death date."""
    return model.patients.filter(F.col("deathdate").isNotNull()).select("patient_source_id")


def rekey_cascade(spark: SparkSession, model: ClinicalModel, save: Save = lambda model: model) -> CascadeResult:
    """Renumber organization keys densely (1, 2, ... by source id) and carry them to referencing rows.

    ``save`` is that of ``delete_cascade``.
    """
    mapping = dense_rank_keys(spark, model.organizations.select("org_source_id"), "org_source_id", "new_org_id")
    lookup = mapping.select("org_source_id", "new_org_id")

    def carry(df: DataFrame) -> DataFrame:
        return (df.join(lookup, "org_source_id", "left").withColumn("organization_id", F.col("new_org_id"))
                .drop("new_org_id").select(df.columns))

    orgs = model.organizations.join(lookup, "org_source_id").withColumn("org_id", F.col("new_org_id")) \
        .select(model.organizations.columns)
    new = save(model.replace(organizations=orgs, providers=carry(model.providers), encounters=carry(model.encounters),
                             appointments=carry(model.appointments)))
    counts = lookup
    for name in ("providers", "encounters", "appointments"):
        c = (new.tables()[name].filter(F.col("organization_id").isNotNull())
             .groupBy(F.col("organization_id").alias("new_org_id")).agg(F.count(F.lit(1)).alias(name)))
        counts = counts.join(c, "new_org_id", "left")
    report = counts.select("org_source_id", "new_org_id",
                           *[F.coalesce(n, F.lit(0)).cast("long").alias(n) for n in ("providers", "encounters",
                                                                                    "appointments")])
    return CascadeResult(new, report)


def reconcile_counts(stg_patients: DataFrame, model: ClinicalModel, documents: DataFrame) -> DataFrame:
    """Patient counts across the extract, the model and the records, with both gaps."""
    model_ids = model.patients.select(F.col("patient_source_id").alias("_id"))
    doc_ids = documents.select("_id")
    source = stg_patients.filter(F.col("id").isNotNull()).select("id").distinct().agg(
        F.count(F.lit(1)).alias("source_patients"))
    return (
        source
        .crossJoin(model_ids.agg(F.count(F.lit(1)).alias("model_patients")))
        .crossJoin(doc_ids.agg(F.count(F.lit(1)).alias("documents")))
        .crossJoin(model_ids.join(doc_ids, "_id", "left_anti").agg(F.count(F.lit(1)).alias("missing_documents")))
        .crossJoin(doc_ids.join(model_ids, "_id", "left_anti").agg(F.count(F.lit(1)).alias("extra_documents")))
    )
