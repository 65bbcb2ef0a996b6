"""Raw extract layouts and the reader that binds extract columns by position.

Every extract is read with an explicit all-text schema: the load never infers
types, and a column is identified by its position in the file, not by its
header text.  CSV and Parquet extracts are both supported.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StringType, StructField, StructType

# Column order of each raw extract, as delivered by the source system.
RAW_COLUMNS: dict[str, list[str]] = {
    "patients": [
        "id", "birthdate", "deathdate", "ssn", "drivers", "passport", "prefix", "first", "last",
        "suffix", "maiden", "marital", "race", "ethnicity", "gender", "birthplace", "address",
        "city", "state", "county", "zip", "lat", "lon", "healthcare_expenses", "healthcare_coverage",
    ],
    "organizations": [
        "id", "name", "address", "city", "state", "zip", "lat", "lon", "phone", "revenue", "utilization",
    ],
    "providers": [
        "id", "organization", "name", "gender", "speciality", "address", "city", "state", "zip",
        "lat", "lon", "utilization",
    ],
    "encounters": [
        "id", "start", "stop", "patient", "organization", "provider", "payer", "encounterclass",
        "code", "description", "base_encounter_cost", "total_claim_cost", "payer_coverage",
        "reasoncode", "reasondescription",
    ],
    "conditions": ["start", "stop", "patient", "encounter", "code", "description"],
    "careplans": [
        "id", "start", "stop", "patient", "encounter", "code", "description", "reasoncode",
        "reasondescription",
    ],
    "devices": ["start", "stop", "patient", "encounter", "code", "description", "udi"],
    "imaging_studies": [
        "id", "date", "patient", "encounter", "bodysite_code", "bodysite_description",
        "modality_code", "modality_description", "sop_code", "sop_description",
    ],
    "immunizations": ["date", "patient", "encounter", "code", "description", "base_cost"],
    "medications": [
        "start", "stop", "patient", "payer", "encounter", "code", "description", "base_cost",
        "payer_coverage", "dispenses", "totalcost", "reasoncode", "reasondescription",
    ],
    "observations": ["date", "patient", "encounter", "code", "description", "value", "units", "type"],
    "allergies": ["start", "stop", "patient", "encounter", "code", "description"],
    "procedures": [
        "date", "patient", "encounter", "code", "description", "base_cost", "reasoncode",
        "reasondescription",
    ],
    "payers": [
        "id", "name", "address", "city", "state_headquartered", "zip", "phone", "amount_covered",
        "amount_uncovered", "revenue", "covered_encounters", "uncovered_encounters",
        "covered_medications", "uncovered_medications", "covered_procedures",
        "uncovered_procedures", "covered_immunizations", "uncovered_immunizations",
        "unique_customers", "qols_avg", "member_months",
    ],
    "payer_transitions": ["patient", "start_year", "end_year", "payer", "ownership"],
}

# File name of each entity's extract where it differs from the entity name.
EXTRACT_NAMES: dict[str, str] = {"procedures": "clinical_procedures"}


def raw_schema(entity: str) -> StructType:
    """The all-text schema of an entity's extract."""
    return StructType([StructField(c, StringType(), True) for c in RAW_COLUMNS[entity]])


def read_raw(spark: SparkSession, path: str, entity: str, fmt: str = "parquet") -> DataFrame:
    """Read one raw extract as text, binding columns by position.

    CSV: one header line, optional '"' quoting with doubled quotes and line breaks
    inside, and the ``\\N`` NULL marker of database dumps read as NULL.  A quoted line
    break keeps Spark from splitting a file, so deliver large extracts as a folder of
    files.  Parquet: the file's columns are taken in order and renamed to the entity layout.
    """
    names = RAW_COLUMNS[entity]
    if fmt == "csv":
        return (
            spark.read.schema(raw_schema(entity))
            .option("header", True)
            .option("quote", '"')
            .option("escape", '"')
            .option("multiLine", True)
            .option("nullValue", "\\N")
            .option("enforceSchema", True)
            .csv(path)
        )
    found = spark.read.format(fmt).load(path).columns
    if len(found) < len(names):
        raise ValueError(f"{entity} extract at {path} has {len(found)} columns, expected {len(names)}")
    df = spark.read.schema(StructType([StructField(c, StringType()) for c in found])).format(fmt).load(path)
    return df.select([F.col(f"`{src}`").alias(dst) for src, dst in zip(found, names)])


class RawExtracts:
    """Locates the raw extracts of one delivery: ``<root>/<extract>.<fmt>``."""

    def __init__(self, spark: SparkSession, root: str, fmt: str = "parquet", names: dict[str, str] | None = None):
        self.spark = spark
        self.root = root.rstrip("/")
        self.fmt = fmt
        self.names = dict(EXTRACT_NAMES if names is None else names)

    def path(self, entity: str) -> str:
        return f"{self.root}/{self.names.get(entity, entity)}.{self.fmt}"

    def read(self, entity: str) -> DataFrame:
        return read_raw(self.spark, self.path(entity), entity, self.fmt)
