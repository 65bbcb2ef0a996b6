"""One record per patient: demographics, clinical summary and ordered history.

``PatientRecords`` keeps the record in two equivalent forms:

* flat *entry* tables (one row per encounter, condition, procedure and
  medication entry, keyed by the record ``_id``) and a ``people`` table of
  per-patient scalars.  Analytics aggregate over these, so their work is
  partial aggregation and shuffles on ``_id`` or a report key, and a patient
  with a very long history never has to fit in one row or one task;
* the nested document (``documents()``), assembled by grouping each entry
  table by ``_id`` once and left-joining the four results to ``people``,
  which is what the document store receives.

``PatientRecords.from_documents`` recovers the flat form from stored
documents, so the analytics run the same way on a re-read collection.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from carepulse.functions.lookup import rows_with
from carepulse.operators.model import ClinicalModel

AS_OF = "2019-01-01"
DATA_VERSION = "1.0"

PEOPLE_COLUMNS = [
    "_id", "patient_id", "first", "last", "prefix", "suffix", "birthdate", "age", "gender", "race",
    "ethnicity", "marital_status", "address", "city", "state", "zip", "lat", "lon",
    "total_expenses", "total_coverage",
]


def zero_money() -> Column:
    """Money zero, for missing amounts."""
    return F.lit(0).cast("decimal(14,2)")


def as_of_ntz(as_of: str) -> Column:
    """The as-of date as a ``timestamp_ntz`` literal."""
    return F.lit(as_of).cast("date").cast("timestamp_ntz")


def as_of_instant(as_of: str) -> Column:
    """The as-of date at 00:00 UTC as a ``timestamp``, independent of the session zone."""
    day = dt.datetime.fromisoformat(as_of).replace(tzinfo=dt.timezone.utc)
    return F.timestamp_seconds(F.lit(int(day.timestamp())))


def with_age(patients: DataFrame, as_of: str = AS_OF) -> DataFrame:
    """Completed years from birth to ``as_of``; the death date is ignored."""
    return patients.withColumn(
        "age", F.timestamp_diff("YEAR", F.col("birthdate").cast("timestamp_ntz"), as_of_ntz(as_of)).cast("int"))


def full_name(first: Column, last: Column) -> Column:
    """``first last``; NULL when either part is NULL."""
    return F.concat(first, F.lit(" "), last)


class PatientRecords:
    """Patient records in flat form; see the module docstring.

    Each part is given as a DataFrame or as a zero-argument builder, which runs on first access, so a report about
    people never builds the tables of their medications.
    """

    def __init__(self, people: DataFrame | Callable[[], DataFrame], encounters: DataFrame | Callable[[], DataFrame],
                 conditions: DataFrame | Callable[[], DataFrame], procedures: DataFrame | Callable[[], DataFrame],
                 medications: DataFrame | Callable[[], DataFrame], as_of: str = AS_OF,
                 visits: DataFrame | Callable[[], DataFrame] | None = None):
        """``visits`` are the encounters without the names of organizations, providers and payers, for what needs no join."""
        self.as_of = as_of
        self._sources = {"people": people, "encounters": encounters, "conditions": conditions, "procedures": procedures,
                         "medications": medications, "visits": encounters if visits is None else visits}

    def __getattr__(self, name: str) -> DataFrame:
        if name.startswith("_") or name not in self._sources:
            raise AttributeError(name)
        source = self._sources[name]
        part = source() if callable(source) else source
        setattr(self, name, part)
        return part

    # ------------------------------------------------------------ summary

    def summary(self) -> DataFrame:
        """``people`` plus the four history counts and the summed claims.

        Each entry table is reduced to one row per ``_id`` by partial
        aggregation before it is joined, so joins see one row per patient.
        """
        enc = self.visits.groupBy("_id").agg(
            F.count(F.lit(1)).alias("total_encounters"),
            F.sum("total_claim_cost").alias("calculated_costs"))
        counts = [
            (self.conditions, "total_conditions"),
            (self.procedures, "total_procedures"),
            (self.medications, "total_medications"),
        ]
        out = self.people.join(enc, "_id", "left")
        for entries, name in counts:
            out = out.join(entries.groupBy("_id").agg(F.count(F.lit(1)).alias(name)), "_id", "left")
        return out.select(
            *PEOPLE_COLUMNS,
            F.coalesce("total_encounters", F.lit(0)).cast("int").alias("total_encounters"),
            F.coalesce("total_conditions", F.lit(0)).cast("int").alias("total_conditions"),
            F.coalesce("total_procedures", F.lit(0)).cast("int").alias("total_procedures"),
            F.coalesce("total_medications", F.lit(0)).cast("int").alias("total_medications"),
            F.coalesce("calculated_costs", F.lit(0).cast("decimal(24,2)")).alias("calculated_costs"),
        )

    def active_conditions(self, ids: DataFrame | None = None) -> DataFrame:
        """``(_id, active_conditions)``: descriptions of open conditions in record order.

        Record order is newest start first (NULL starts last), then
        description and code.  ``ids`` restricts the patients; patients
        without an active condition get an empty array when ``ids`` is given.
        """
        cond = self.conditions.filter(F.col("is_active"))
        if ids is not None:
            cond = cond.join(ids.select("_id"), "_id", "left_semi")
        arrays = cond.groupBy("_id").agg(
            F.sort_array(F.collect_list(F.struct("start", "description", "code")), asc=False).alias("_a"))
        arrays = arrays.select("_id", F.transform("_a", lambda x: x["description"]).alias("active_conditions"))
        if ids is None:
            return arrays
        return ids.select("_id").join(arrays, "_id", "left").select(
            "_id", F.coalesce("active_conditions", F.array().cast("array<string>")).alias("active_conditions"))

    # ------------------------------------------------------------ documents

    def documents(self) -> DataFrame:
        """The nested record of every patient; no history gives empty arrays."""
        def nested(entries: DataFrame, order: list[str], fields: list[Column], name: str) -> DataFrame:
            keyed = F.struct(*[F.col(c).alias(f"_k{i}") for i, c in enumerate(order)], F.struct(*fields).alias("v"))
            return entries.groupBy("_id").agg(
                F.transform(F.sort_array(F.collect_list(keyed), asc=False), lambda x: x["v"]).alias(name))

        enc = nested(self.encounters, ["start", "encounter_id"], [
            F.col("encounter_id"),
            F.struct(F.col("start"), F.col("end")).alias("date"),
            F.col("type"), F.col("class"),
            F.struct("reason_code", "reason_description").alias("clinical"),
            F.struct("organization", "provider", "specialty").alias("providers"),
            F.struct("base_cost", "total_claim_cost", "payer_coverage", "payer").alias("financial"),
        ], "encounters")
        cond = nested(self.conditions, ["start", "description", "code"], [
            F.col("description"), F.col("code"),
            F.struct("start", "end", "is_active").alias("timeline"),
        ], "conditions")
        proc = nested(self.procedures, ["date", "description", "code"], [
            F.col("description"), F.col("code"), F.col("date"), F.col("cost"),
        ], "procedures")
        meds = nested(self.medications, ["start", "description"], [
            F.col("description"), F.struct("start", "end").alias("timeline"),
            F.struct(F.col("base_cost").alias("base"), F.col("total_cost").alias("total")).alias("cost"),
        ], "medications")

        summary = self.summary()
        docs = summary.join(enc, "_id", "left").join(cond, "_id", "left").join(proc, "_id", "left") \
            .join(meds, "_id", "left")

        def arr(name: str) -> Column:
            return F.coalesce(F.col(name), F.array().cast(docs.schema[name].dataType))

        active = F.transform(F.filter(arr("conditions"), lambda c: c["timeline"]["is_active"]),
                             lambda c: c["description"])
        return docs.select(
            "_id",
            F.struct(F.col("patient_id"), as_of_ntz(self.as_of).alias("migration_timestamp"),
                     F.lit(DATA_VERSION).alias("data_version")).alias("metadata"),
            F.struct(
                F.struct("first", "last", "prefix", "suffix").alias("name"),
                F.col("birthdate"), F.col("age"), F.col("gender"), F.col("race"), F.col("ethnicity"),
                F.col("marital_status"),
                F.struct("address", "city", "state", "zip",
                         F.struct(F.col("lat").cast("double").alias("lat"),
                                  F.col("lon").cast("double").alias("lon")).alias("coordinates")
                         ).alias("location"),
            ).alias("demographics"),
            F.struct(
                F.col("total_encounters"), active.alias("active_conditions"), F.col("total_conditions"),
                F.col("total_procedures"), F.col("total_medications"),
                F.struct("total_expenses", "total_coverage", "calculated_costs").alias("healthcare_metrics"),
            ).alias("clinical_summary"),
            arr("encounters").alias("encounters"),
            arr("conditions").alias("conditions"),
            arr("procedures").alias("procedures"),
            arr("medications").alias("medications"),
        )

    @classmethod
    def from_documents(cls, docs: DataFrame, as_of: str = AS_OF) -> PatientRecords:
        """Flat records from nested documents (arrays exploded next to ``_id``)."""
        d = F.col("demographics")
        people = docs.select(
            "_id", F.col("metadata.patient_id").alias("patient_id"),
            d["name"]["first"].alias("first"), d["name"]["last"].alias("last"),
            d["name"]["prefix"].alias("prefix"), d["name"]["suffix"].alias("suffix"),
            d["birthdate"].alias("birthdate"), d["age"].alias("age"), d["gender"].alias("gender"),
            d["race"].alias("race"), d["ethnicity"].alias("ethnicity"),
            d["marital_status"].alias("marital_status"), d["location"]["address"].alias("address"),
            d["location"]["city"].alias("city"), d["location"]["state"].alias("state"),
            d["location"]["zip"].alias("zip"),
            d["location"]["coordinates"]["lat"].cast("decimal(9,6)").alias("lat"),
            d["location"]["coordinates"]["lon"].cast("decimal(9,6)").alias("lon"),
            F.col("clinical_summary.healthcare_metrics.total_expenses").alias("total_expenses"),
            F.col("clinical_summary.healthcare_metrics.total_coverage").alias("total_coverage"),
        )
        enc = docs.select("_id", F.inline("encounters")).select(
            "_id", "encounter_id", F.col("date.start").alias("start"), F.col("date.end").alias("end"), "type",
            "class", "clinical.*", "providers.*", "financial.*")
        cond = docs.select("_id", F.inline("conditions")).select(
            "_id", "description", "code", "timeline.*")
        proc = docs.select("_id", F.inline("procedures"))
        meds = docs.select("_id", F.inline("medications")).select(
            "_id", "description", "timeline.*", F.col("cost.base").alias("base_cost"),
            F.col("cost.total").alias("total_cost"))
        return cls(people, enc, cond, proc, meds, as_of)


def build_patient_records(model: ClinicalModel, as_of: str = AS_OF) -> PatientRecords:
    """Records of every model patient as of ``as_of``.

    Encounters carry organization, provider, specialty and payer names (left
    joins to the dimensions); missing money is 0; every condition,
    procedure and medication of the patient's lifetime is included.
    """
    def people() -> DataFrame:
        return with_age(model.patients, as_of).select(
            F.col("patient_source_id").alias("_id"), "patient_id", "first", "last", "prefix", "suffix", "birthdate",
            "age", "gender", "race", "ethnicity", F.col("marital").alias("marital_status"), "address", "city",
            "state", "zip", "lat", "lon",
            F.coalesce("healthcare_expenses", zero_money()).alias("total_expenses"),
            F.coalesce("healthcare_coverage", zero_money()).alias("total_coverage"),
        )

    def encounters() -> DataFrame:
        orgs = model.organizations.select("org_source_id", F.col("name").alias("organization"))
        provs = model.providers.select("provider_source_id", F.col("name").alias("provider"), "specialty")
        payers = model.payers.select("payer_source_id", F.col("name").alias("payer"))
        return (
            model.encounters.join(orgs, "org_source_id", "left").join(provs, "provider_source_id", "left")
            .join(payers, "payer_source_id", "left")
            .select(
                F.col("patient_source_id").alias("_id"), F.col("encounter_source_id").alias("encounter_id"),
                "start", F.col("stop").alias("end"), F.col("description").alias("type"), "class",
                "reason_code", "reason_description", "organization", "provider", "specialty",
                F.coalesce("base_encounter_cost", zero_money()).alias("base_cost"),
                F.coalesce("total_claim_cost", zero_money()).alias("total_claim_cost"),
                F.coalesce("payer_coverage", zero_money()).alias("payer_coverage"),
                "payer",
            )
        )

    def conditions() -> DataFrame:
        return model.conditions.select(
            F.col("patient_source_id").alias("_id"), "description", "code", "start", F.col("stop").alias("end"),
            F.col("stop").isNull().alias("is_active"))

    def procedures() -> DataFrame:
        return model.procedures.select(
            F.col("patient_source_id").alias("_id"), "description", "code", F.col("procedure_date").alias("date"),
            F.coalesce("base_cost", zero_money()).alias("cost"))

    def medications() -> DataFrame:
        return model.medications.select(
            F.col("patient_source_id").alias("_id"), "description", "start", F.col("stop").alias("end"),
            F.coalesce("base_cost", zero_money()).alias("base_cost"),
            F.coalesce("total_cost", zero_money()).alias("total_cost"))

    def visits() -> DataFrame:
        return model.encounters.select(F.col("patient_source_id").alias("_id"), "start",
                                       F.coalesce("total_claim_cost", zero_money()).alias("total_claim_cost"))

    return PatientRecords(people, encounters, conditions, procedures, medications, as_of, visits)


def record_rows(docs: DataFrame) -> DataFrame:
    """One flat row per record: id, names, how much history it has, and the whole record as JSON."""
    name, summary = F.col("demographics.name"), F.col("clinical_summary")
    return docs.select(
        "_id", name["first"].alias("first"), name["last"].alias("last"),
        *[summary[c].alias(c) for c in ("total_encounters", "total_conditions", "total_procedures", "total_medications")],
        F.to_json(F.struct(*docs.columns), {"ignoreNullFields": "false"}).alias("record"))


def get_patients(docs: DataFrame, ids: list[str] | DataFrame) -> DataFrame:
    """Whole records by id, from a list or from a frame with ``_id``; few ids read only the row groups that hold them."""
    if isinstance(ids, DataFrame):
        return rows_with(docs, "_id", ids)
    return docs.filter(F.col("_id").isin(list(ids)))
