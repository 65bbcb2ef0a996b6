"""Encounters per hour of the event feed, those that arrive too late counted apart.

An encounter is late if its hour had ended long enough before the latest event that arrived earlier.  That depends
on the order of arrival alone, not on how the stream is cut into batches.  So each batch is judged by itself, with
two rows carried over that tell the latest event so far, and adds its counts to those written before: no hour is
held in state, however late its encounters come.
"""

from __future__ import annotations

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from carepulse.functions.lineage import checkpoint
from carepulse.streaming import live

CARRIED = "received timestamp, ts timestamp"
HOURS = "hour timestamp, on_time long, late long"


def latest_before(events: DataFrame) -> DataFrame:
    """``events`` with ``latest``, the largest ``ts`` of those with a smaller ``received``; NULL for the first.

    Only one row per minute of arrival is put in one order; within a minute events have windows of their own.
    """
    rows = events.withColumn("minute", F.floor(F.unix_seconds("received") / 60))
    so_far = Window.orderBy("minute").rowsBetween(Window.unboundedPreceding, -1)
    minutes = rows.groupBy("minute").agg(F.max("ts").alias("peak")).select("minute", F.max("peak").over(so_far).alias("before"))
    earlier = Window.partitionBy("minute").orderBy(F.unix_micros("received")).rangeBetween(Window.unboundedPreceding, -1)
    return rows.withColumn("within", F.max("ts").over(earlier)).join(minutes, "minute").withColumn("latest", F.greatest("before", "within")).drop("minute", "before", "within")


def hourly_counts(events: DataFrame, grace: str = "24 hours") -> DataFrame:
    """(hour, on_time, late) of the encounters among ``events``, which hold each event once."""
    hour = F.floor(F.unix_seconds("ts") / 3600) * 3600
    over = F.timestamp_seconds(hour + 3600) + F.expr(f"interval {grace}")
    late = F.coalesce(over <= F.col("latest"), F.lit(False))
    encounters = latest_before(events).where("kind = 'encounter'").select(F.timestamp_seconds(hour).alias("hour"), late.alias("is_late"))
    return encounters.groupBy("hour").agg(F.count_if(~F.col("is_late")).alias("on_time"), F.count_if("is_late").alias("late"))


class HourlyLog:
    """Counts and carried rows of each batch, in a partition that a repeated batch replaces."""

    def __init__(self, spark: SparkSession, root: str):
        self.spark, self.root = spark, root
        self.counts, self.carried = live.UpsertLog(spark, f"{root}/counts", []), live.UpsertLog(spark, f"{root}/carried", [])

    def add(self, batch: DataFrame, batch_id: int) -> None:
        events = checkpoint(batch.select("kind", "received", "ts"))
        before = self._read(self.carried.path, CARRIED).where(F.col(live.BATCH_COLUMN) < batch_id)
        last = before.agg(F.max(live.BATCH_COLUMN)).first()[0]
        carried = before.where(F.col(live.BATCH_COLUMN) == last).select("received", "ts") if last is not None else before.select("received", "ts")
        events = events.unionByName(carried, allowMissingColumns=True)
        newest = events.agg(F.max("received")).first()[0]
        if newest is None:
            return
        # Of the events so far two moments matter: the latest up to the newest arrival, and the latest before it.
        at = F.when(F.col("received") < F.lit(newest), F.lit(newest) - F.expr("interval 1 microsecond")).otherwise(F.lit(newest))
        self.carried.write_batch(events.groupBy(at.alias("received")).agg(F.max("ts").alias("ts")), batch_id)
        self.counts.write_batch(hourly_counts(events), batch_id)

    def totals(self) -> DataFrame:
        """Encounters per hour over all batches."""
        return self._read(self.counts.path, HOURS).groupBy("hour").agg(F.sum("on_time").alias("on_time"), F.sum("late").alias("late"))

    def _read(self, path: str, schema: str) -> DataFrame:
        schema = f"{schema}, {live.BATCH_COLUMN} long"
        try:
            return self.spark.read.schema(schema).parquet(path)
        except AnalysisException as error:
            if error.getCondition() != "PATH_NOT_FOUND":
                raise
            return self.spark.createDataFrame([], schema)


def run_hourly(spark: SparkSession, events: DataFrame, root: str, replay_horizon: str = "1 hour") -> HourlyLog:
    """Count the encounters of a stream of events until the present ones are processed.

    The ids of events are remembered for ``replay_horizon``.  A replay repeats its first arrival, so an older one
    is known without its id.
    """
    log = HourlyLog(spark, root)
    unique = live.unique_events(events, replay_horizon)
    query = unique.writeStream.foreachBatch(log.add).option("checkpointLocation", f"{root}/checkpoint").trigger(availableNow=True).start()
    query.awaitTermination()
    return log
