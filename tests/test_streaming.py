"""Live counters: stream equals batch, also across a stop and restart."""

from __future__ import annotations

import datetime as dt
import os

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import functions as F

from carepulse.operators import dashboard as db


def _split_feed(spark, source: str, folder: str, parts: int = 2) -> list[str]:
    """Write the feed as ``parts`` arrival-ordered chunks; returns their folders."""
    events = spark.read.parquet(source).withColumn("_row", F.monotonically_increasing_id())
    bounds = events.selectExpr(f"percentile_approx(_row, array({', '.join(str((i + 1) / parts) for i in range(parts - 1))}))").first()[0]
    edges = [None, *bounds, None]
    out = []
    for i in range(parts):
        chunk = events
        if edges[i] is not None:
            chunk = chunk.filter(F.col("_row") > edges[i])
        if edges[i + 1] is not None:
            chunk = chunk.filter(F.col("_row") <= edges[i + 1])
        path = f"{folder}/part{i}"
        chunk.drop("_row").coalesce(1).write.parquet(path)
        out.append(path)
    return out


def _sorted(df):
    return sorted(map(tuple, df.collect()), key=str)


def test_activity_status_from_daily_counts(spark):
    day = dt.date(2021, 1, 17)
    daily = spark.createDataFrame([(day, "a", 11), (day, "b", 6), (day, None, 30), (dt.date(2021, 1, 16), "c", 50)],
                                  "day date, organization string, encounters long")
    totals = spark.createDataFrame([(7,)], "total_patients long")
    today = spark.createDataFrame([(day,)], "day date")
    got = [(r.organization, r.status, r.today_total, r.active_patients)
           for r in db.activity_status(daily, totals, today).collect()]
    assert got == [("a", "High", 30, 7), ("b", "Normal", 30, 7)]
