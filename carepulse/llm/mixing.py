"""Mixing sources to target weights along a time-varying curriculum.

Every source has a share of all words to be read, and a schedule: how fast it is read at each moment of
training.  The schedule's integral is the source's cumulative demand.  Turning that function around gives
the moment at which a document is due, from the number of words of its source that come before it.  The
documents, repeated where a source must be read more than once, are range-sorted by that moment.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from carepulse.functions.lineage import checkpoint

WORD = r"[^\x20\x09-\x0D]+"
MAX_REPEATS = 3
#: Rows per group within which documents get their place by a sort in one task.
GROUP_ROWS = 20_000


def source_targets(sources: DataFrame, max_repeats: int = MAX_REPEATS) -> DataFrame:
    """``sources`` (source, source_size) with ``weight`` and ``target``.

    Sources in code-point order, NULL last, weigh 1, 2, 3 and so on again, and share the sum of all sizes
    by weight.  A target stops at ``max_repeats`` times its source's size; what is over is shared by weight
    among the others until none is above.  One row a source goes through one task here.
    """
    order = Window.orderBy(F.col("source").asc_nulls_last())
    weighed = sources.withColumn("weight", (F.row_number().over(order) - 1) % 3 + 1)
    # The sources that stop are those with the lowest limit for their weight; "level" is what one unit
    # of weight gets if exactly the sources before this one have stopped.
    limit = F.col("source_size") * max_repeats
    full = Window.orderBy(limit / F.col("weight"), F.col("source").asc_nulls_last())
    before, after, every = full.rowsBetween(Window.unboundedPreceding, -1), full.rowsBetween(0, Window.unboundedFollowing), Window.partitionBy()
    left = F.sum("source_size").over(every) - F.coalesce(F.sum(limit).over(before), F.lit(0))
    levels = weighed.withColumn("level", left / F.sum("weight").over(after))
    stops = limit / F.col("weight") >= F.col("level")
    level = F.min(F.when(stops, F.struct((limit / F.col("weight")).alias("at"), "level"))).over(every)["level"]
    return levels.select("source", "source_size", "weight", F.least(limit.cast("double"), level * F.col("weight")).alias("target"))


def usual_schedule(weight: Column) -> Column:
    """Schedule of a source without one of its own: weight 1 is read ever more slowly, 2 evenly, 3 ever faster."""
    slope = (weight - 2) * F.lit(0.8)
    return F.array(F.struct(F.lit(0.0).alias("start"), F.lit(0.0).alias("read"), (1 - slope).alias("rate"), (2 * slope).alias("growth")))


def integrated(schedules: DataFrame) -> DataFrame:
    """``schedules`` (source, at, rate) as one row per source with its ``schedule``.

    Rates change evenly between the points of a source, which lie from 0 to 1 and have rates of 0 or more;
    nothing is read before the first and after the last.  A schedule is the list of its stretches in order:
    ``start``, the share ``read`` before it, and the ``rate`` at its start and its ``growth``, for a whole of 1.
    Sources whose points hold no reading at all are left out.
    """
    points = Window.partitionBy("source").orderBy("at")
    span, rate = F.lead("at").over(points) - F.col("at"), F.col("rate")
    stretches = schedules.select("source", F.col("at").cast("double").alias("at"), rate.cast("double").alias("rate"))
    stretches = stretches.select("source", "at", "rate", span.alias("span"), F.lead("rate").over(points).alias("next"))
    stretches = stretches.withColumn("words", F.col("span") * (rate + F.col("next")) / 2).where("words > 0")
    every, before = F.sum("words").over(Window.partitionBy("source")), F.sum("words").over(points) - F.col("words")
    stretch = F.struct(F.col("at").alias("start"), (before / every).alias("read"), (rate / every).alias("rate"),
                       ((F.col("next") - rate) / F.col("span") / every).alias("growth"))
    return stretches.select("source", stretch.alias("stretch")).groupBy("source").agg(F.sort_array(F.collect_list("stretch")).alias("schedule"))


def due(share: Column, schedule: Column) -> Column:
    """Moment (0 to 1) at which a source has been read to ``share``: the inverse of its cumulative demand.

    Within a stretch demand is rate * t + growth / 2 * t^2.  Where reading pauses, the moment it goes on counts.
    """
    stretch = F.element_at(F.filter(schedule, lambda s: (s["read"] <= share) | (s["read"] == 0)), -1)
    left = F.greatest(share - stretch["read"], F.lit(0.0))
    root = F.sqrt(F.greatest(stretch["rate"] * stretch["rate"] + 2 * stretch["growth"] * left, F.lit(0.0)))
    return F.least(F.lit(1.0), stretch["start"] + F.coalesce(F.try_divide(2 * left, stretch["rate"] + root), F.lit(0.0)))


def mix(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", source_col: str = "source",
        max_repeats: int = MAX_REPEATS, seed: int = 5, group_rows: int = GROUP_ROWS, row_col: str | None = None,
        schedules: DataFrame | None = None) -> DataFrame:
    """Rows of ``docs`` that have words to be read, with how often and when.

    One row per row of ``docs``: its id, ``source``, ``size`` (words), ``source_size``, ``target``, ``repeats``
    (how often the mix reads it, 0 to ``max_repeats``), ``taken`` (words read) and ``position`` (when it is
    first due, 0 to 1; NULL if never).  A source's rows are read in a seeded random order, whole rounds first;
    the last round stops when the target is met, so the taken words miss it by less than one document.
    ``schedules`` (source, at, rate) says how fast a source is read at moments of training, see ``integrated``.
    Of the sources without one, heavier ones are read more towards the end and lighter ones towards the start.  NULL texts have
    no words and are not read; NULL sources are one source; repeated rows each count.  ``row_col``, a column that
    tells rows apart, is passed on if given.
    """
    row = [F.col(row_col)] if row_col else []
    size = F.size(F.regexp_extract_all(F.coalesce(F.col(text_col), F.lit("")), F.lit(WORD), F.lit(0))).cast("long")
    rows = checkpoint(docs.select(
        F.col(id_col).alias("id"), F.col(source_col).alias("source"), size.alias("size"),
        F.xxhash64(F.lit(seed), F.col(id_col), F.col(text_col)).alias("order"), *row))
    groups = 1 << max(0, (rows.count() // group_rows)).bit_length() + 2
    rows = rows.withColumn("group", F.pmod("order", F.lit(groups)))
    grouped = checkpoint(rows.groupBy("source", "group").agg(F.sum("size").alias("words")))
    targets = source_targets(grouped.groupBy("source").agg(F.sum("words").alias("source_size")), max_repeats)
    earlier = Window.partitionBy("source").orderBy("group")
    starts = grouped.withColumn("start", F.sum("words").over(earlier) - F.col("words"))
    targets = targets.withColumn("schedule", usual_schedule(F.col("weight")))
    if schedules is not None:
        own = integrated(schedules).withColumnsRenamed({"source": "own_source", "schedule": "own"})
        targets = targets.join(own, F.col("source").eqNullSafe(F.col("own_source")), "left").withColumn("schedule", F.coalesce("own", "schedule"))
    per_group = starts.alias("s").join(targets.alias("t"), F.col("s.source").eqNullSafe(F.col("t.source"))).select(
        "s.source", "s.group", "s.start", "t.source_size", "t.weight", "t.target", "t.schedule")
    placed = rows.alias("r").join(per_group.alias("g"), F.col("r.source").eqNullSafe(F.col("g.source")) & (F.col("r.group") == F.col("g.group")))
    within = Window.partitionBy("r.source", "r.group").orderBy("order", "id", "size")
    before = F.col("start") + F.sum("size").over(within.rowsBetween(Window.unboundedPreceding, 0)) - F.col("size")
    rounds = F.floor(F.col("target") / F.col("source_size"))
    # A document is in the last round if its middle comes before the target's end.
    last = (F.col("before") + F.col("size") / 2 < F.col("target") - rounds * F.col("source_size")).cast("int")
    repeats = F.when(F.col("size") == 0, 0).otherwise(F.least(rounds + last, F.lit(max_repeats))).cast("int")
    out = placed.select("id", "r.source", "size", "source_size", "target", "weight", "schedule", before.alias("before"), *row).withColumn("repeats", repeats)
    position = F.when(F.col("repeats") > 0, due(F.least(F.lit(1.0), F.col("before") / F.col("target")), F.col("schedule")))
    return out.select(F.col("id").alias(id_col), "source", "size", "source_size", "target", "weight", "schedule", "before", "repeats",
                      (F.col("size") * F.col("repeats")).alias("taken"), position.alias("position"), *row)


def in_training_order(docs: DataFrame, mixed: DataFrame, row_col: str = "doc_id") -> DataFrame:
    """The columns of ``docs``, each row as often as the mix reads it, range-sorted by the moment it is due.

    ``row_col`` must tell the rows apart; ``mix`` passes it on.  Rows where it is NULL are left out.
    """
    share = (F.col("before") + F.col("round") * F.col("source_size")) / F.col("target")
    reads = mixed.where("repeats > 0").select(
        F.col(row_col).alias("_read_id"), "before", "source_size", "target", "schedule",
        F.explode(F.sequence(F.lit(0), F.col("repeats") - 1)).alias("round"))
    reads = reads.select("_read_id", due(F.least(F.lit(1.0), share), F.col("schedule")).alias("_due"))
    joined = docs.join(reads, docs[row_col] == reads["_read_id"])
    return joined.orderBy("_due", "_read_id").select(*[docs[f"`{c}`"] for c in docs.columns])


def document_mix(spark: SparkSession, source_dir: str) -> DataFrame:
    """How many words of every document the mix reads, and when it first comes up, in that order; unread ones last."""
    mixed = mix(spark.read.parquet(f"{source_dir}/documents.parquet")).drop("weight", "schedule", "before")
    return mixed.orderBy(F.col("position").asc_nulls_last(), "doc_id")
