"""Conditions that many patients have together or one after the other.

Both searches are exact and grow patterns from frequent ones only (FP-growth and PrefixSpan), so nobody's
conditions are paired with each other.  A patient's distinct conditions are one row.
"""

from __future__ import annotations

from math import ceil

from pyspark.ml.fpm import FPGrowth, PrefixSpan
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from carepulse.functions.lineage import checkpoint
from carepulse.functions.lookup import joined_by_number

LONGEST = (1 << 31) - 1


def _least_share(total: int, percent: int, rows: int) -> float:
    """A share of ``rows`` that exactly ``percent`` of ``total`` patients reach, whatever the rounding."""
    return max(0.0, (ceil(total * percent / 100) - 0.5) / rows)


def _conditions_of(patients: DataFrame, conditions: DataFrame) -> DataFrame:
    return conditions.join(joined_by_number(patients.select("patient_source_id"), patients), "patient_source_id", "left_semi")


def frequent_condition_sets(patients: DataFrame, conditions: DataFrame, percent: int = 10) -> DataFrame:
    """(conditions, patients, support, lift) of each set of two or more that ``percent`` of all patients have.

    Dates and repeats don't matter, and descriptions compare exactly.  ``support`` is the share of all patients,
    those without conditions included; ``lift`` is how much larger it is than if the conditions were independent.
    """
    total = patients.count()
    baskets = checkpoint(_conditions_of(patients, conditions).groupBy("patient_source_id").agg(F.collect_set("description").alias("items")))
    rows = baskets.count()
    if not rows:
        return patients.sparkSession.createDataFrame([], "conditions array<string>, patients long, support double, lift double")
    found = checkpoint(FPGrowth(itemsCol="items", minSupport=_least_share(total, percent, rows)).fit(baskets).freqItemsets)
    support = F.col("freq") / F.lit(total)
    # At most as many single conditions are frequent as 100 / percent times those of an average patient.
    single = found.where(F.size("items") == 1).agg(F.map_from_entries(F.collect_list(F.struct(F.col("items")[0], support))).alias("single"))
    sets = found.where(F.size("items") > 1).select(F.array_sort("items").alias("conditions"), F.col("freq").alias("patients"), support.alias("support"))
    independent = F.aggregate("conditions", F.lit(1.0), lambda product, name: product * F.col("single")[name])
    return sets.join(F.broadcast(single)).select("conditions", "patients", "support", (F.col("support") / independent).alias("lift"))


def condition_sequences(patients: DataFrame, conditions: DataFrame, percent: int = 10) -> DataFrame:
    """(sequence, patients, support, confidence) of the diagnoses that ``percent`` of all patients get in that order.

    Each diagnosis of a sequence is on a later day than the one before; others may lie between, and one may recur.
    Diagnoses of one day never follow each other, and those without a day take no part.  ``confidence`` is the
    share of patients with all but the last diagnosis who get that one too.
    """
    total = patients.count()
    days = (_conditions_of(patients, conditions).where(F.col("start").isNotNull())
            .groupBy("patient_source_id", F.to_date("start").alias("day")).agg(F.collect_set("description").alias("names")))
    histories = days.groupBy("patient_source_id").agg(F.array_sort(F.collect_list(F.struct("day", "names"))).alias("days")).select(F.col("days.names").alias("sequence"))
    histories = checkpoint(histories)
    rows = histories.count()
    if not rows:
        return patients.sparkSession.createDataFrame([], "sequence array<string>, patients long, support double, confidence double")
    search = PrefixSpan(minSupport=_least_share(total, percent, rows), maxPatternLength=LONGEST)
    found = checkpoint(search.findFrequentSequentialPatterns(histories))
    # Patterns may hold several diagnoses of one day; only those with one at a time are sequences here.
    found = found.where(F.forall("sequence", lambda names: F.size(names) == 1)).select(F.flatten("sequence").alias("sequence"), F.col("freq").alias("patients"))
    before = found.select(F.col("sequence").alias("before"), F.col("patients").alias("before_patients"))
    found = found.where(F.size("sequence") > 1).withColumn("before", F.slice("sequence", 1, F.size("sequence") - 1))
    return found.join(before, "before").select("sequence", "patients", (F.col("patients") / F.lit(total)).alias("support"), (F.col("patients") / F.col("before_patients")).alias("confidence"))
