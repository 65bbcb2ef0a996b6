"""Readmissions: which discharges led to another stay, and how likely a later one does.

Histories are summed up per patient and day before anything runs along them, so a patient with very many encounters
costs a row a day, and discharges are spread over the cluster by patient and day.
"""

from __future__ import annotations

from pyspark.ml.classification import LogisticRegression, LogisticRegressionModel
from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from carepulse.functions.lineage import checkpoint

READMISSION_DAYS = 30
#: What a risk rests on: encounters and stays a day before the stay, as logarithms.
FACTS = ["encounter_rate", "stay_rate"]
#: Days between two encounters, and between two stays, of a patient of whom nothing is known.
USUAL_DAYS = [50, 500]


def _stays(encounters: DataFrame) -> DataFrame:
    return encounters.where(F.lower("class") == "inpatient")


def _along_days(*order: Column) -> Window:
    """Everything of a patient before the present day, in ``order``."""
    return Window.partitionBy("patient_source_id").orderBy(*order).rowsBetween(Window.unboundedPreceding, -1)


def discharges(encounters: DataFrame, days: int = READMISSION_DAYS) -> DataFrame:
    """Inpatient stays that ended, and whether the patient was ``readmitted``.

    That is so if another stay of the patient, at any organization, starts after the stop and at most ``days`` times
    24 hours after it.  ``days`` is 1 or more.
    """
    stays = _stays(encounters)
    ended = stays.where("stop is not null").select(
        "encounter_source_id", "patient_source_id", "org_source_id", "start", "stop", F.to_date("stop").alias("day"))
    starts = stays.select("patient_source_id", F.to_date("start").alias("day"), "start")
    daily = (starts.unionByName(ended.select("patient_source_id", "day"), allowMissingColumns=True)
             .groupBy("patient_source_id", "day").agg(F.min("start").alias("first"), F.max("start").alias("last")))
    following = daily.select("patient_source_id", "day", "last", F.min("first").over(_along_days(F.desc("day"))).alias("next"))
    again = (F.col("last") > F.col("stop")) | (F.col("next") <= F.col("stop") + F.make_dt_interval(F.lit(days)))
    return ended.join(following, ["patient_source_id", "day"]).select(
        "encounter_source_id", "patient_source_id", "org_source_id", "start", "stop", F.coalesce(again, F.lit(False)).alias("readmitted"))


def with_history(stays: DataFrame, encounters: DataFrame, since: Column) -> DataFrame:
    """``stays`` with the ``FACTS`` known before the day on which each began.

    ``since`` is the day from which ``encounters`` are complete.  Rates, unlike counts, stay comparable while the
    history grows.  They start from one in ``USUAL_DAYS`` and are rounded to tenths, so that few differ.
    """
    began = F.to_date(F.least("start", "stop")).alias("day")
    seen = encounters.select("patient_source_id", F.to_date("start").alias("day"), F.lit(1).alias("one"), F.when(F.lower("class") == "inpatient", 1).alias("stay"))
    daily = (seen.unionByName(stays.select("patient_source_id", began), allowMissingColumns=True)
             .groupBy("patient_source_id", "day").agg(F.count("one").alias("encounters"), F.count("stay").alias("stays")))
    before = _along_days(F.col("day"))
    known = F.greatest(F.datediff("day", since), F.lit(0))
    rates = [F.round(F.log((F.coalesce(F.sum(n).over(before), F.lit(0)) + 1) / (known + usual)), 1).alias(fact)
             for n, usual, fact in zip(("encounters", "stays"), USUAL_DAYS, FACTS)]
    facts = daily.select("patient_source_id", "day", *rates)
    return stays.withColumn("day", began).join(facts, ["patient_source_id", "day"]).drop("day")


def _features(df: DataFrame) -> DataFrame:
    return df.withColumn("features", array_to_vector(F.array(*FACTS)))


def learn_risk(past: DataFrame) -> LogisticRegressionModel:
    """A logistic regression of ``readmitted`` on the ``FACTS`` of past discharges.

    Discharges with equal facts are counted first.  The fit reads these counts, a few thousand rows however many
    discharges there are, in a fixed order, so the same input gives the same model.  Past discharges that all ended alike
    give a risk of 0 or 1, and none at all give 0.
    """
    label = F.col("readmitted").cast("double").alias("label")
    counts = checkpoint(past.groupBy(*FACTS, label).agg(F.count("*").cast("double").alias("weight")))
    if counts.isEmpty():
        counts = counts.sparkSession.createDataFrame([(0.0, 0.0, 0.0, 1.0)], counts.schema)
    ordered = counts.coalesce(1).sortWithinPartitions(*FACTS, "label")
    return LogisticRegression(weightCol="weight", regParam=0.001, family="binomial").fit(_features(ordered))


def readmission_risk(model: LogisticRegressionModel, stays: DataFrame) -> DataFrame:
    """What happened after each discharge, beside the ``risk`` that ``model`` gives it."""
    return model.transform(_features(stays)).select(
        "encounter_source_id", "patient_source_id", "readmitted", vector_to_array("probability")[1].alias("risk"))
