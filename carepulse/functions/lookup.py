"""Looking up rows of stored tables: a few by their values, or many by a join that fits their number."""

from __future__ import annotations

from functools import reduce
from operator import or_

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

#: Values that are looked up in the files; more are joined.
PUSHED_VALUES = 200

#: Rows of a table whose keys a join may copy to every executor.
COPIED_ROWS = 100_000
#: The same for keys that are numbers, which take a small part of the memory.
COPIED_NUMBERS = 1_000_000


def joined_by_number(keys: DataFrame, table: DataFrame) -> DataFrame:
    """``keys``, made of the rows of a stored ``table``, for a join that copies them to every executor only if they are few.

    Spark judges by the size of the files, where ids and repeated text take far less space than in memory.  So keys
    of millions of rows would pass through its driver.
    """
    return keys.hint("merge") if table.count() > COPIED_ROWS else keys


def copied_numbers(keys: DataFrame) -> DataFrame:
    """``keys``, one column of numbers, for a join that copies them to every executor unless they are very many.

    The rows on the other side then stay where they are, however wide they are.
    """
    return F.broadcast(keys) if keys.count() <= COPIED_NUMBERS else keys.hint("merge")


def rows_with(df: DataFrame, column: str, wanted: DataFrame, pushed: int = PUSHED_VALUES) -> DataFrame:
    """Rows of ``df`` whose ``column`` has one of the values in ``wanted``, compared exactly; NULL equals nothing.

    Up to ``pushed`` values go into the scan as equalities, so Parquet's statistics and Bloom filters skip the
    row groups that hold none of them.  More values would touch most of the files anyway and are joined.
    """
    values = wanted.select(column).where(F.col(column).isNotNull()).distinct()
    few = [row[0] for row in values.limit(pushed + 1).collect()]
    if len(few) > pushed:
        return df.join(values, column, "left_semi")
    return df.where(reduce(or_, [F.col(column) == F.lit(value) for value in few], F.lit(False)))
