"""Dense numbers in the order of a table's columns, without a single-partition window."""

from __future__ import annotations

from itertools import accumulate

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from carepulse.functions.lineage import checkpoint

#: Bits of a partition-qualified row id that hold the row's place in its partition.
PLACE_BITS = 33


def numbered(df: DataFrame, alias: str, columns: list[str] | None = None, partitions: int | None = None,
             spread_by: int | None = None) -> DataFrame:
    """``df`` with ``alias``: each row's place 1, 2, ... in the ascending order of ``columns`` (default: all).

    Rows are range-partitioned and sorted inside each partition, so partition ``p`` holds a contiguous run
    of the order, and a row's number is its place there plus the rows of the partitions before.  The ordered
    rows are written to the shared checkpoint folder first, so that counts and places come from the same
    layout, also after an executor is lost.  Only one count per partition and a sample of the rows, which sets the
    ranges, reach the driver.  If few rows agree in the first ``spread_by`` columns, those are enough for the sample.
    """
    n = partitions or int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    columns = columns or df.columns
    placed = checkpoint(df.repartitionByRange(n, *columns[:spread_by]).sortWithinPartitions(*columns)
                        .withColumn(alias, F.monotonically_increasing_id()))
    return placed.withColumn(alias, _place(placed, alias))


def _place(counted: DataFrame, column: str) -> Column:
    """A row's number, from its partition-qualified id in ``column`` and the ``counted`` rows of the partitions before."""
    partition = F.shiftright(column, PLACE_BITS).cast("int")
    counts = dict(counted.groupBy(partition).agg(F.count(F.lit(1))).collect())
    before = list(accumulate((counts.get(p, 0) for p in range(max(counts, default=0))), initial=0))
    place = F.col(column).bitwiseAND(F.lit((1 << PLACE_BITS) - 1))
    return F.get(F.lit(before).cast("array<bigint>"), partition) + place + 1


def numbered_after(df: DataFrame, key: str, last: int) -> DataFrame:
    """``df`` with the numbers after ``last`` where ``key`` is NULL; rows stay in their partitions.

    Rows without a key come first in each partition, so their places there have no gaps.
    """
    placed = checkpoint(df.sortWithinPartitions(F.col(key).isNotNull()).withColumn("_place", F.monotonically_increasing_id()))
    new = _place(placed.where(F.col(key).isNull()), "_place") + last
    return placed.withColumn(key, F.coalesce(key, new)).drop("_place")


def dense_rank_keys(spark: SparkSession, df: DataFrame, column: str, alias: str,
                    partitions: int | None = None) -> DataFrame:
    """``(column, alias)``: each distinct non-NULL value with its rank 1, 2, ... in ascending order."""
    return numbered(df.select(column).filter(F.col(column).isNotNull()).distinct(), alias, partitions=partitions)
