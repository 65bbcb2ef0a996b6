"""Insurance coverage in force at encounters."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def encounter_coverage(encounters: DataFrame, transitions: DataFrame) -> DataFrame:
    """Each model encounter's payer beside the payers whose coverage was in force when it started.

    A coverage is in force from its first to its last year, both included; without a last year it still runs, and
    without a first year, or with a last year before it, it never is.  ``payers_in_force`` holds each payer once
    however many coverages overlap, and is empty in a gap.  ``covered`` is NULL without a payer.

    Coverages are compared with the distinct years in which a patient was seen, not with the encounters, so the
    join stays small for patients with a long history.
    """
    year = F.year("start").alias("year")
    visits = encounters.select("encounter_source_id", "patient_source_id", "start", "payer_source_id", year)
    periods = transitions.select("patient_source_id", F.col("payer_source_id").alias("payer"), "start_year", "end_year").distinct()
    in_year = F.col("year").between(F.col("start_year"), F.coalesce("end_year", "year"))
    payers = (visits.select("patient_source_id", "year").distinct().join(periods, "patient_source_id").where(in_year)
              .groupBy("patient_source_id", "year").agg(F.array_sort(F.collect_set("payer")).alias("payers_in_force")))
    found = visits.join(payers, ["patient_source_id", "year"], "left")
    in_force = F.coalesce("payers_in_force", F.array().cast("array<string>"))
    return found.select("encounter_source_id", "start", "payer_source_id", in_force.alias("payers_in_force"),
                        F.array_contains(in_force, F.col("payer_source_id")).alias("covered"))
