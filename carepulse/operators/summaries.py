"""Stored summaries that merge: distinct patients of any span of days, percentiles of any span of months.

Distinct counts and percentiles of single days or months don't add up, but sketches of them merge.  So encounters
are read once, and longer spans come from the stored rows, of which there is one per day or month and group.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

#: Registers of a distinct-count sketch (2^14: a standard error below 1 %) and items of a percentile sketch.
REGISTERS, ITEMS = 14, 1000


def daily_patients(encounters: DataFrame) -> DataFrame:
    """(day, dept_group, patients): a sketch of the patients seen per day and department group."""
    day = F.to_date("start").alias("day")
    return encounters.where(F.col("start").isNotNull()).groupBy(day, "dept_group").agg(F.hll_sketch_agg("patient_source_id", REGISTERS).alias("patients"))


def rolling_patients(daily: DataFrame, first: Column, last: Column, spans: tuple[int, ...] = (1, 7, 30)) -> DataFrame:
    """Distinct patients of the spans of days that end with each day from ``first`` to ``last``.

    One row per day and department group, and one with a NULL group for all of them.  Days before ``first`` add
    nobody.  Counts are within 5 % of the exact ones.
    """
    spark = daily.sparkSession
    groups = daily.select("dept_group").distinct().unionByName(spark.createDataFrame([(None,)], "dept_group string"))
    days = spark.range(1).select(F.explode(F.sequence(first, last)).alias("day"))
    everyone = daily.groupBy("day").agg(F.hll_union_agg("patients").alias("patients")).withColumn("dept_group", F.lit(None).cast("string"))
    present = daily.unionByName(everyone).withColumnRenamed("dept_group", "of").withColumnRenamed("day", "on")
    grid = days.join(F.broadcast(groups)).join(present, (F.col("day") == F.col("on")) & F.col("dept_group").eqNullSafe(F.col("of")), "left")
    within = lambda n: Window.partitionBy("dept_group").orderBy(F.unix_date("day")).rangeBetween(1 - n, 0)
    merged = grid.select("day", "dept_group", *(F.hll_union_agg("patients").over(within(n)).alias(f"patients_{n}d") for n in spans))
    return merged.select("day", "dept_group", *(F.coalesce(F.hll_sketch_estimate(c), F.lit(0)).cast("long").alias(c) for c in merged.columns[2:]))


def monthly_stays(encounters: DataFrame, organizations: DataFrame) -> DataFrame:
    """(organization, year, month, encounters, stay, cost): sketches of stay in minutes and of cost.

    Encounters are summed up by organization first, so that a large one is few rows before its name is joined.
    """
    minutes = F.timestamp_diff("MINUTE", F.col("start"), F.col("stop")).cast("double")
    by_id = encounters.groupBy("org_source_id", F.year("start").alias("year"), F.month("start").alias("month")).agg(
        F.count("*").alias("encounters"), F.kll_sketch_agg_double(minutes, F.lit(ITEMS)).alias("stay"),
        F.kll_sketch_agg_double(F.col("total_claim_cost").cast("double"), F.lit(ITEMS)).alias("cost"))
    names = organizations.select("org_source_id", F.col("name").alias("organization"))
    return _merged(by_id.join(names, "org_source_id", "left"), "organization", "year", "month")


def _merged(summaries: DataFrame, *keys: str) -> DataFrame:
    sketches = [F.kll_merge_agg_double(c).alias(c) for c in ("stay", "cost")]
    return summaries.groupBy(*keys).agg(F.sum("encounters").alias("encounters"), *sketches)


def stay_cost_percentiles(monthly: DataFrame, shares: tuple[float, ...] = (0.5, 0.9)) -> DataFrame:
    """Percentiles of stay and cost per organization and month, and per year with a NULL month.

    Open encounters have no stay and those without a claim no cost; a percentile of nothing is NULL.  Each is a
    value of its group whose rank is within 0.02 of the one asked for.
    """
    yearly = _merged(monthly, "organization", "year").withColumn("month", F.lit(None).cast("int"))
    values = [F.when(F.kll_sketch_get_n_double(c) > 0, F.kll_sketch_get_quantile_double(c, F.lit(p))).alias(f"{c}_p{round(100 * p)}")
              for c in ("stay", "cost") for p in shares]
    return monthly.unionByName(yearly).select("organization", "year", "month", "encounters", *values)
