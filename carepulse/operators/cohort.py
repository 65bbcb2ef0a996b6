"""Cohort selection: the encounter time window and a seeded patient sample."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# The study window: encounters starting in 2017 and 2018.
WINDOW_START = "2017-01-01 00:00:00"
WINDOW_END = "2019-01-01 00:00:00"
COHORT_SIZE = 1000
COHORT_SEED = 7


def window_encounters(encounters: DataFrame, start: str = WINDOW_START, end: str = WINDOW_END) -> DataFrame:
    """Staged encounters with ``start <= start-time < end``; a NULL start drops out.

    A bare comparison on the typed column, so it is pushed to a stored scan.
    """
    lo = F.lit(start).cast("timestamp_ntz")
    hi = F.lit(end).cast("timestamp_ntz")
    return encounters.filter((F.col("start") >= lo) & (F.col("start") < hi))


def candidate_patients(windowed: DataFrame) -> DataFrame:
    """Distinct non-NULL patient ids of windowed encounters (partial aggregation first)."""
    return (
        windowed.select(F.col("patient").alias("patient_source_id"))
        .filter(F.col("patient_source_id").isNotNull())
        .distinct()
    )


def sample_cohort(candidates: DataFrame, n: int | None = COHORT_SIZE, seed: int = COHORT_SEED) -> DataFrame:
    """Seeded, order-independent sample of at most ``n`` candidates.

    Members are the ``n`` ids with the smallest ``md5('<seed>:' || id)``, ties
    by id, so the result depends only on the candidate set.  Spark plans the
    sort-and-limit as a per-partition top-n, so no task holds more than ``n``
    rows.  ``n=None`` keeps every candidate.
    """
    if n is None:
        return candidates.select("patient_source_id")
    key = F.md5(F.concat(F.lit(f"{seed}:"), F.col("patient_source_id")))
    return (
        candidates.select("patient_source_id", key.alias("_order"))
        .orderBy("_order", "patient_source_id")
        .limit(n)
        .select("patient_source_id")
    )


def restrict_to_cohort(df: DataFrame, cohort: DataFrame, key: str = "patient") -> DataFrame:
    """Rows of ``df`` whose ``key`` names a cohort member (a semi-join, rows unchanged)."""
    members = cohort.select(F.col("patient_source_id").alias(key))
    return df.join(members, key, "left_semi").select(df.columns)
