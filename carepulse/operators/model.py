"""The ten-table clinical model built from staged extracts.

Dimensions are joined with the *distinct* ids that model encounters use
(partial aggregation collapses the fact side before the shuffle), and facts are
linked with left joins on source ids, which bring the parents' keys along.

Surrogate keys are numbers 1, 2, ... in the order of a table's content, its
source id first.  They are unique by construction, and the same input gives the
same tables whatever the size of the cluster.  Rows that repeat exactly are told
apart by where they were read, so that many copies spread over partitions;
which copy gets which number makes no difference.  An appointment has the key of
its encounter.
"""

from __future__ import annotations

from collections.abc import Callable, Mapping
from concurrent.futures import ThreadPoolExecutor
from functools import cache

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from carepulse.functions.lookup import joined_by_number
from carepulse.functions.ranking import dense_rank_keys, numbered
from carepulse.operators import cohort as co

MODEL_TABLES = (
    "patients", "organizations", "providers", "payers", "encounters",
    "appointments", "conditions", "procedures", "medications", "payer_transitions",
)

CONCURRENT_BUILDS = 4

# Encounter classes that become appointments, compared in lower case; NULL also qualifies.
APPOINTMENT_CLASSES = ("ambulatory", "outpatient", "wellness", "urgentcare", "emergency")
APPOINTMENT_MAX_HOURS = 24
APPOINTMENT_STATUSES = ("scheduled", "completed", "cancelled", "no_show")

# Department group of an encounter class, compared in lower case.
DEPARTMENT_GROUPS = (
    (("emergency", "urgentcare"), "Acute Care (ER/Urgent)"),
    (("inpatient",), "Inpatient / Acute"),
    (("outpatient",), "Outpatient Clinic"),
    (("ambulatory",), "Ambulatory / Clinic"),
    (("wellness",), "Primary / Preventive"),
)
OTHER_GROUP = "Other / Unknown"

# Specialty group rules in order, first match wins: (test, value list, group).
SPECIALTY_GROUPS = (
    ("contains", ("pediatric",), "Pediatrics"),
    ("contains", ("cardio",), "Cardiology"),
    ("contains", ("oncology",), "Oncology"),
    ("contains", ("gastroenterology",), "Gastroenterology"),
    ("contains", ("neurology",), "Neurology"),
    ("equals", ("psychiatry", "clinical psychologist", "clinical social worker"), "Mental Health"),
    ("equals", ("family practice", "general practice", "internal medicine"), "Primary Care / General"),
    ("equals", ("emergency medicine",), "Emergency Medicine"),
    ("contains", ("critical care",), "Critical Care / ICU"),
    ("contains", ("radiology", "nuclear medicine"), "Radiology / Imaging"),
)

ENCOUNTER_COLUMNS = [
    "encounter_id", "encounter_source_id", "patient_id", "patient_source_id", "organization_id",
    "org_source_id", "provider_id", "provider_source_id", "payer_id", "payer_source_id", "class",
    "dept_group", "code", "description", "start", "stop", "base_encounter_cost", "total_claim_cost",
    "payer_coverage", "reason_code", "reason_description",
]
APPOINTMENT_COLUMNS = [
    "appointment_id", "encounter_source_id", "patient_source_id", "org_source_id",
    "provider_source_id", "appointment_datetime", "duration_minutes", "appointment_class", "code",
    "description", "reason_code", "reason_description", "status",
]
CONDITION_COLUMNS = [
    "condition_id", "patient_source_id", "encounter_source_id", "start", "stop", "code", "description",
]
PROCEDURE_COLUMNS = [
    "procedure_id", "patient_source_id", "encounter_source_id", "procedure_date", "code",
    "description", "base_cost", "reason_code", "reason_description",
]
MEDICATION_COLUMNS = [
    "medication_id", "patient_source_id", "encounter_source_id", "payer_source_id", "start", "stop",
    "code", "description", "base_cost", "payer_coverage", "dispenses", "total_cost", "reason_code",
    "reason_description",
]
TRANSITION_COLUMNS = [
    "transition_id", "patient_source_id", "payer_source_id", "start_year", "end_year", "ownership",
]
PROVIDER_COLUMNS = [
    "provider_id", "provider_source_id", "organization_id", "org_source_id", "name", "gender",
    "specialty", "speciality_group", "address", "city", "state", "zip", "lat", "lon", "utilization",
]

# Columns each model table must never hold NULL in.
NOT_NULL_RULES: dict[str, tuple[str, ...]] = {
    "organizations": ("name",),
    "conditions": ("code", "description"),
    "procedures": ("code", "description"),
    "medications": ("code", "description"),
}


class ClinicalModel:
    """The ten normalized tables plus the rows kept out of them.

    Tables are given as DataFrames or as zero-argument builders; a builder
    runs on first access, so a report that reads two tables never plans
    the other eight.
    """

    def __init__(self, quarantine: DataFrame | Callable[[], DataFrame] | None = None,
                 **tables: DataFrame | Callable[[], DataFrame]):
        missing = set(MODEL_TABLES) - set(tables)
        if missing:
            raise TypeError(f"missing model tables: {sorted(missing)}")
        self._sources = dict(tables, quarantine=quarantine)
        self._built: dict[str, DataFrame | None] = {}

    def _get(self, name: str) -> DataFrame | None:
        if name not in self._built:
            source = self._sources[name]
            self._built[name] = source() if callable(source) else source
        return self._built[name]

    def __getattr__(self, name: str):
        if name.startswith("_") or (name not in MODEL_TABLES and name != "quarantine"):
            raise AttributeError(name)
        return self._get(name)

    def build(self) -> ClinicalModel:
        """Build every table, those that don't need each other side by side."""
        steps = [("patients", "payers"), ("encounters",), ("organizations",)]
        steps.append(tuple(name for name in MODEL_TABLES if not any(name in step for step in steps)))
        with ThreadPoolExecutor(CONCURRENT_BUILDS) as jobs:
            for step in steps:
                list(jobs.map(self._get, step))
        return self

    def tables(self) -> dict[str, DataFrame]:
        return {name: self._get(name) for name in MODEL_TABLES}

    def replace(self, **tables: DataFrame) -> ClinicalModel:
        values = {name: (lambda n=name: self._get(n)) for name in MODEL_TABLES}
        values.update(tables)
        return ClinicalModel(quarantine=lambda: self._get("quarantine"), **values)


def classify_department(encounter_class: Column) -> Column:
    """``dept_group`` of an encounter class (lower-cased); anything else is Other."""
    lowered = F.lower(encounter_class)
    expr = None
    for classes, group in DEPARTMENT_GROUPS:
        cond = lowered.isin(*classes)
        expr = F.when(cond, F.lit(group)) if expr is None else expr.when(cond, F.lit(group))
    return expr.otherwise(F.lit(OTHER_GROUP))


def classify_specialty(specialty: Column) -> Column:
    """``speciality_group`` by the ordered rules, matching case-insensitively."""
    lowered = F.lower(specialty)
    expr = None
    for test, values, group in SPECIALTY_GROUPS:
        if test == "contains":
            cond = None
            for v in values:
                c = lowered.contains(v)
                cond = c if cond is None else (cond | c)
        else:
            cond = lowered.isin(*values)
        cond = F.coalesce(cond, F.lit(False))
        expr = F.when(cond, F.lit(group)) if expr is None else expr.when(cond, F.lit(group))
    return expr.otherwise(F.lit(OTHER_GROUP))


def _ids(df: DataFrame, column: str, alias: str) -> DataFrame:
    """Distinct non-NULL values of one id column, for semi-joins and lookups."""
    return df.select(F.col(column).alias(alias)).filter(F.col(alias).isNotNull()).distinct()


def _links(df: DataFrame, source_id: str, key: str, alias: str) -> DataFrame:
    """Distinct non-NULL source ids of a table, with their surrogate key as ``alias``."""
    return df.filter(F.col(source_id).isNotNull()).groupBy(source_id).agg(F.min(key).alias(alias))


def _parent_keys(parents: DataFrame, alias: str) -> DataFrame:
    """Ids of a staged parent extract with their surrogate keys."""
    return dense_rank_keys(parents.sparkSession, parents, "id", alias)


def all_parent_keys(stg_organizations: DataFrame, stg_providers: DataFrame, stg_payers: DataFrame) -> tuple[DataFrame, DataFrame, DataFrame]:
    """Ids and keys of organizations, providers and payers, numbered side by side."""
    with ThreadPoolExecutor(3) as jobs:
        return tuple(jobs.map(_parent_keys, (stg_organizations, stg_providers, stg_payers), ("organization_id", "provider_id", "payer_id")))


def _resolve(df: DataFrame, column: str, parents: DataFrame, alias: str) -> DataFrame:
    """Replace ``column`` by ``alias``: its value if the first column of ``parents`` holds it, else NULL.

    Other columns of ``parents``, such as their key, are added.
    """
    flag = f"_found_{alias}"
    lookup = parents.withColumnRenamed(parents.columns[0], column).withColumn(flag, F.lit(True))
    return (
        df.join(lookup, column, "left")
        .withColumn(alias, F.when(F.col(flag), F.col(column)))
        .drop(flag)
    )


def time_order_violations(encounters: DataFrame) -> Column:
    """True where both times are present and stop is strictly before start."""
    return F.coalesce(F.col("stop") < F.col("start"), F.lit(False))


class ContentKeys:
    """Surrogate keys in the order of a table's content, and links to the keys of parents."""

    def parents(self, table: str, keys: DataFrame) -> DataFrame:
        """Ids of a parent extract with their keys, from their ranks."""
        return keys

    def rows(self, table: str, rows: DataFrame, key: str) -> DataFrame:
        """Patients or encounters, known by their first column, with ``key``."""
        return numbered(rows, key, spread_by=1)

    def linked(self, table: str, staged: DataFrame, patients: DataFrame, encounters: DataFrame | None = None) -> DataFrame:
        """Child rows of model patients, linked to model encounters, with ``source_row`` and ``_copy`` to tell repeats apart."""
        linked = staged.withColumn("_copy", F.monotonically_increasing_id()).join(_patient_links(patients), "patient")
        if encounters is not None:
            links = joined_by_number(_links(encounters, "encounter_source_id", "encounter_id", "encounter_id"), encounters)
            linked = _resolve(linked, "encounter", links, "encounter_source_id")
        # Fingerprints hardly compress, so they are added once the rows have been joined.
        linked = linked.withColumn("source_row", fingerprint(staged.columns)).filter(not_null(linked, table))
        return linked.withColumnRenamed("patient", "patient_source_id")

    def children(self, table: str, rows: DataFrame, key: str) -> DataFrame:
        """Linked child rows, whose last column is ``_copy``, with ``key``."""
        return numbered(rows, key)


BY_CONTENT = ContentKeys()


def build_patients(stg_patients: DataFrame, members: DataFrame, keys: ContentKeys = BY_CONTENT) -> DataFrame:
    """Staged patients whose id is in ``members``, with surrogate keys."""
    kept = stg_patients.join(members.select(F.col("patient_source_id").alias("id")), "id", "left_semi")
    rest = [c for c in stg_patients.columns if c != "id"]
    keyed = keys.rows("patients", kept.select("id", *rest), "patient_id")
    return keyed.select("patient_id", F.col("id").alias("patient_source_id"), *rest)


def model_encounter_candidates(stg_encounters: DataFrame, patients: DataFrame,
                               start: str = co.WINDOW_START, end: str = co.WINDOW_END) -> DataFrame:
    """Windowed staged encounters of model patients with their ``patient_id``, repeats counted once."""
    return co.window_encounters(stg_encounters, start, end).join(_patient_links(patients), "patient").distinct()


def build_encounters(candidates: DataFrame, stg_organizations: DataFrame, stg_providers: DataFrame,
                     stg_payers: DataFrame, check_time_order: bool = True,
                     parent_keys: tuple[DataFrame, DataFrame, DataFrame] | None = None,
                     keys: ContentKeys = BY_CONTENT) -> DataFrame:
    """Model encounters from windowed candidates that pass the time-order check.

    Organization, provider and payer ids survive only if the staged parent
    exists.  The three parent id sets are small and distinct, so adaptive
    execution broadcasts them when their measured size allows.
    ``check_time_order=False`` keeps stop-before-start rows (for checks).
    ``parent_keys`` are those of the three parents, if they are known already.
    """
    enc = candidates.filter(~time_order_violations(candidates)) if check_time_order else candidates
    organizations, providers, payers = parent_keys or all_parent_keys(stg_organizations, stg_providers, stg_payers)
    enc = _resolve(enc, "organization", organizations, "org_source_id")
    enc = _resolve(enc, "provider", providers, "provider_source_id")
    enc = _resolve(enc, "payer", payers, "payer_source_id")
    enc = enc.select(
        F.col("id").alias("encounter_source_id"), "patient_id", F.col("patient").alias("patient_source_id"),
        "organization_id", "org_source_id", "provider_id", "provider_source_id", "payer_id", "payer_source_id",
        F.col("encounterclass").alias("class"),
        classify_department(F.col("encounterclass")).alias("dept_group"),
        "code", "description", "start", "stop",
        "base_encounter_cost", "total_claim_cost", "payer_coverage",
        F.col("reasoncode").alias("reason_code"),
        F.col("reasondescription").alias("reason_description"),
    )
    return keys.rows("encounters", enc, "encounter_id").select("encounter_id", *enc.columns)


def build_organizations(stg_organizations: DataFrame, encounters: DataFrame) -> DataFrame:
    """Staged organizations used by at least one model encounter."""
    used = _links(encounters, "org_source_id", "organization_id", "org_id")
    kept = stg_organizations.join(used.withColumnRenamed("org_source_id", "id"), "id")
    rest = [c for c in stg_organizations.columns if c != "id"]
    return kept.select("org_id", F.col("id").alias("org_source_id"), *rest)


def build_providers(stg_providers: DataFrame, encounters: DataFrame, organizations: DataFrame) -> DataFrame:
    """Staged providers used by a model encounter, with their specialty group.

    The organization is kept only if it is a model organization.
    """
    used = _links(encounters, "provider_source_id", "provider_id", "provider_id")
    kept = stg_providers.join(used.withColumnRenamed("provider_source_id", "id"), "id")
    kept = _resolve(kept, "organization", _links(organizations, "org_source_id", "org_id", "organization_id"), "org_source_id")
    return kept.select(
        "provider_id", F.col("id").alias("provider_source_id"), "organization_id", "org_source_id", "name", "gender",
        F.col("speciality").alias("specialty"),
        classify_specialty(F.col("speciality")).alias("speciality_group"),
        "address", "city", "state", "zip", "lat", "lon", "utilization",
    )


def build_payers(stg_payers: DataFrame, keys: DataFrame | None = None) -> DataFrame:
    """Every staged payer, whatever the cohort; ``keys`` are their ids and keys, if known already."""
    rest = [c for c in stg_payers.columns if c != "id"]
    keyed = stg_payers.join(keys or _parent_keys(stg_payers, "payer_id"), "id", "left")
    return keyed.select("payer_id", F.col("id").alias("payer_source_id"), *rest)


def derive_appointments(encounters: DataFrame, classes: tuple[str, ...] = APPOINTMENT_CLASSES,
                        max_hours: int = APPOINTMENT_MAX_HOURS) -> DataFrame:
    """One completed appointment per short visit-type encounter.

    Qualifies when the lower-cased class is listed (or NULL) and the encounter
    is open or lasts at most ``max_hours`` whole hours (truncated, so
    24:59:59 passes).  Duration is whole minutes, truncated toward zero.
    """
    cls = F.col("class")
    hours = F.timestamp_diff("HOUR", F.col("start"), F.col("stop"))
    keep = (cls.isNull() | F.lower(cls).isin(*classes)) & (F.col("stop").isNull() | (hours <= max_hours))
    return encounters.filter(keep).select(
        F.col("encounter_id").alias("appointment_id"),
        "encounter_source_id", "patient_source_id", "org_source_id", "provider_source_id",
        F.col("start").alias("appointment_datetime"),
        F.timestamp_diff("MINUTE", F.col("start"), F.col("stop")).cast("int").alias("duration_minutes"),
        F.col("class").alias("appointment_class"),
        "code", "description", "reason_code", "reason_description",
        F.lit("completed").alias("status"),
        "encounter_id", "patient_id", "organization_id", "provider_id",
    )


def not_null(df: DataFrame, table: str) -> Column:
    cols = NOT_NULL_RULES.get(table, ())
    cond = F.lit(True)
    for c in cols:
        cond = cond & F.col(c).isNotNull()
    return cond


def fingerprint(names: list[str]) -> Column:
    """What a row is known by, such as an extract row in later loads: two hashes of its columns and of which are NULL."""
    columns = [*names, F.array(*[F.col(c).isNull() for c in names])]
    return F.struct(F.xxhash64(*columns).alias("a"), F.xxhash64(F.lit(1), *columns).alias("b"))


def _patient_links(patients: DataFrame) -> DataFrame:
    """Source ids of model patients, as ``patient``, with their keys."""
    links = _links(patients, "patient_source_id", "patient_id", "patient_id").withColumnRenamed("patient_source_id", "patient")
    return joined_by_number(links, patients)


def _with_child_key(keys: ContentKeys, table: str, rows: DataFrame, key: str) -> DataFrame:
    """Rows with their key in front and without ``_copy``, their last column."""
    return keys.children(table, rows, key).select(key, *rows.columns[:-1])


def _child_nulls(staged: DataFrame, patients: DataFrame, table: str) -> DataFrame:
    """Child rows of model patients that break a not-NULL rule."""
    kept = staged.join(patients.select(F.col("patient_source_id").alias("patient")), "patient", "left_semi")
    return kept.filter(~not_null(kept, table))


def build_conditions(stg_conditions: DataFrame, patients: DataFrame, encounters: DataFrame,
                     keys: ContentKeys = BY_CONTENT) -> DataFrame:
    """Lifetime conditions of model patients; the encounter link is kept only for model encounters."""
    rows = keys.linked("conditions", stg_conditions, patients, encounters)
    return _with_child_key(keys, "conditions", rows.select(
        "patient_source_id", "encounter_source_id", "start", "stop", "code", "description",
        "source_row", "patient_id", "encounter_id", "_copy",
    ), "condition_id")


def build_procedures(stg_procedures: DataFrame, patients: DataFrame, encounters: DataFrame,
                     keys: ContentKeys = BY_CONTENT) -> DataFrame:
    """Lifetime procedures of model patients, linked like conditions."""
    rows = keys.linked("procedures", stg_procedures, patients, encounters)
    return _with_child_key(keys, "procedures", rows.select(
        "patient_source_id", "encounter_source_id",
        F.col("date").alias("procedure_date"), "code", "description", "base_cost",
        F.col("reasoncode").alias("reason_code"), F.col("reasondescription").alias("reason_description"),
        "source_row", "patient_id", "encounter_id", "_copy",
    ), "procedure_id")


def build_medications(stg_medications: DataFrame, patients: DataFrame, encounters: DataFrame,
                      stg_payers: DataFrame, keys: ContentKeys = BY_CONTENT) -> DataFrame:
    """Lifetime medications of model patients; the payer stays a source id, kept only if known."""
    rows = keys.linked("medications", stg_medications, patients, encounters)
    rows = _resolve(rows, "payer", _ids(stg_payers, "id", "id"), "payer_source_id")
    return _with_child_key(keys, "medications", rows.select(
        "patient_source_id", "encounter_source_id", "payer_source_id", "start", "stop",
        "code", "description", "base_cost", "payer_coverage", "dispenses",
        F.col("totalcost").alias("total_cost"),
        F.col("reasoncode").alias("reason_code"), F.col("reasondescription").alias("reason_description"),
        "source_row", "patient_id", "encounter_id", "_copy",
    ), "medication_id")


def build_payer_transitions(stg_transitions: DataFrame, patients: DataFrame, payers: DataFrame,
                            keys: ContentKeys = BY_CONTENT) -> DataFrame:
    """Coverage history rows whose patient and payer both resolve."""
    kept = keys.linked("payer_transitions", stg_transitions, patients)
    kept = kept.join(_links(payers, "payer_source_id", "payer_id", "payer_id").withColumnRenamed("payer_source_id", "payer"), "payer")
    return _with_child_key(keys, "payer_transitions", kept.select(
        "patient_source_id", F.col("payer").alias("payer_source_id"),
        "start_year", "end_year", "ownership", "source_row", "patient_id", "payer_id", "_copy",
    ), "transition_id")


def _quarantine_rows(df: DataFrame, table: str, rule: str) -> DataFrame:
    return df.select(
        F.lit(table).alias("table_name"), F.lit(rule).alias("rule"),
        F.to_json(F.struct(*[F.col(c) for c in df.columns]), {"ignoreNullFields": "false"}).alias("record"),
    )


def build_model(staged: Mapping[str, DataFrame], members: DataFrame | None = None,
                start: str = co.WINDOW_START, end: str = co.WINDOW_END,
                materialize: Callable[[DataFrame], DataFrame] | None = None, keys: ContentKeys = BY_CONTENT) -> ClinicalModel:
    """Build the ten tables from staged extracts.

    ``members`` is the patient set (``patient_source_id``); by default every
    candidate patient of the window.  Rows failing the time-order or
    not-NULL rules are collected in ``quarantine`` instead of the tables.
    Tables are numbered when they are first built, which writes them to the shared checkpoint folder;
    ``materialize`` does the same for those that take their keys from others, so that no table is computed twice.
    ``keys`` gives the surrogate keys.
    """
    keep = materialize or (lambda df: df)
    if members is None:
        members = co.candidate_patients(co.window_encounters(staged["encounters"], start, end))

    @cache
    def patients() -> DataFrame:
        return build_patients(staged["patients"], members, keys)

    @cache
    def candidates() -> DataFrame:
        return model_encounter_candidates(staged["encounters"], patients(), start, end)

    known = not_null(staged["organizations"], "organizations")
    stg_organizations, unnamed = staged["organizations"].filter(known), staged["organizations"].filter(~known)

    @cache
    def parent_keys() -> tuple[DataFrame, DataFrame, DataFrame]:
        ranked = all_parent_keys(stg_organizations, staged["providers"], staged["payers"])
        return tuple(map(keys.parents, ("organizations", "providers", "payers"), ranked))

    @cache
    def encounters() -> DataFrame:
        """A link to a quarantined organization is dropped like one to an unknown organization."""
        return build_encounters(candidates(), stg_organizations, staged["providers"], staged["payers"], parent_keys=parent_keys(), keys=keys)

    @cache
    def organizations() -> DataFrame:
        return keep(build_organizations(stg_organizations, encounters()))

    @cache
    def payers() -> DataFrame:
        return keep(build_payers(staged["payers"], parent_keys()[2]))

    def quarantine() -> DataFrame:
        used = candidates().select(F.col("organization").alias("org_source_id"), F.lit(None).cast("long").alias("organization_id"))
        rows = _quarantine_rows(candidates().filter(time_order_violations(candidates())).drop("patient_id"), "encounters",
                                "stop_before_start")
        rows = rows.unionByName(
            _quarantine_rows(build_organizations(unnamed, used), "organizations", "not_null"))
        for table in ("conditions", "procedures", "medications"):
            rows = rows.unionByName(_quarantine_rows(_child_nulls(staged[table], patients(), table), table, "not_null"))
        return rows

    return ClinicalModel(
        patients=patients, organizations=organizations,
        providers=lambda: keep(build_providers(staged["providers"], encounters(), organizations())),
        payers=payers, encounters=encounters,
        appointments=lambda: keep(derive_appointments(encounters())),
        conditions=lambda: build_conditions(staged["conditions"], patients(), encounters(), keys),
        procedures=lambda: build_procedures(staged["procedures"], patients(), encounters(), keys),
        medications=lambda: build_medications(staged["medications"], patients(), encounters(), staged["payers"], keys),
        payer_transitions=lambda: build_payer_transitions(staged["payer_transitions"], patients(), payers(), keys),
        quarantine=quarantine,
    )
