"""Staging: type and clean one raw extract in a single projection.

``stage(raw, entity)`` turns every '' into NULL, then applies the entity's
column rules.  It is one narrow ``select``: no shuffle, one output row per
input row, repeats kept, and Parquet column pruning reaches the scan.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from carepulse.functions import cleaning as cl
from carepulse.sources.raw import RAW_COLUMNS

Rule = Callable[[Column], Column]


def _dec(p: int, s: int) -> Rule:
    def rule(c: Column) -> Column:
        return cl.to_decimal(c, p, s)

    return rule


def _INT(c: Column) -> Column:
    return cl.to_integer(c, "int")


def _BIGINT(c: Column) -> Column:
    return cl.to_integer(c, "bigint")


def _TIME_AS_DATE(c: Column) -> Column:
    return F.to_date(cl.parse_time(c))


def _PROVIDER_NAME(c: Column) -> Column:
    return cl.clean_label(c, drop_digits=True)


_TIME: Rule = cl.parse_time
_MONEY = _dec(14, 2)
_AMOUNT = _dec(16, 2)
_COORD = _dec(9, 6)

# Per entity: output column -> rule applied after blank-to-NULL.  Columns not
# listed keep their text.  Output order is the extract's order.
STAGE_RULES: dict[str, dict[str, Rule]] = {
    "patients": {
        "birthdate": cl.parse_date,
        "deathdate": cl.parse_date,
        "first": cl.strip_trailing_digits,
        "last": cl.strip_trailing_digits,
        "maiden": cl.strip_trailing_digits,
        "lat": _COORD,
        "lon": _COORD,
        "healthcare_expenses": _MONEY,
        "healthcare_coverage": _MONEY,
    },
    "organizations": {
        "name": cl.clean_org_name,
        "address": cl.proper_case,
        "city": cl.proper_case,
        "lat": _COORD,
        "lon": _COORD,
        "phone": cl.format_phone,
        "revenue": _AMOUNT,
        "utilization": _dec(9, 2),
    },
    "providers": {
        "name": _PROVIDER_NAME,
        "speciality": cl.clean_label,
        "address": cl.clean_label,
        "city": cl.clean_label,
        "lat": _COORD,
        "lon": _COORD,
        "utilization": _dec(6, 2),
    },
    "encounters": {
        "start": _TIME,
        "stop": _TIME,
        "base_encounter_cost": _MONEY,
        "total_claim_cost": _MONEY,
        "payer_coverage": _MONEY,
    },
    "conditions": {"start": _TIME, "stop": _TIME},
    "careplans": {"start": _TIME, "stop": _TIME},
    "devices": {"start": _TIME, "stop": _TIME},
    "imaging_studies": {"date": _TIME},
    "immunizations": {"date": _TIME, "base_cost": _MONEY},
    "medications": {
        "start": _TIME,
        "stop": _TIME,
        "base_cost": _MONEY,
        "payer_coverage": _MONEY,
        "dispenses": _INT,
        "totalcost": _MONEY,
    },
    "observations": {"date": _TIME},
    "allergies": {"start": _TIME_AS_DATE, "stop": _TIME_AS_DATE},
    "procedures": {"date": _TIME, "base_cost": _MONEY},
    "payers": {
        "name": cl.canonical_payer_name,
        "amount_covered": _AMOUNT,
        "amount_uncovered": _AMOUNT,
        "revenue": _AMOUNT,
        "covered_encounters": _BIGINT,
        "uncovered_encounters": _BIGINT,
        "covered_medications": _BIGINT,
        "uncovered_medications": _BIGINT,
        "covered_procedures": _BIGINT,
        "uncovered_procedures": _BIGINT,
        "covered_immunizations": _BIGINT,
        "uncovered_immunizations": _BIGINT,
        "unique_customers": _BIGINT,
        "qols_avg": _dec(6, 3),
        "member_months": _BIGINT,
    },
    "payer_transitions": {"start_year": _INT, "end_year": _INT},
}

ENTITIES = tuple(STAGE_RULES)


def stage(raw: DataFrame, entity: str) -> DataFrame:
    """Type and clean a raw extract of ``entity`` (see ``STAGE_RULES``)."""
    rules = STAGE_RULES[entity]
    cols = []
    for name in RAW_COLUMNS[entity]:
        value = cl.blank_to_null(F.col(name))
        rule = rules.get(name)
        cols.append((rule(value) if rule else value).alias(name))
    return raw.select(cols)
