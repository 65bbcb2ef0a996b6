"""Shuffled training shards of equal row counts, by a two-pass external shuffle.

The first pass scatters records uniformly into buckets that fit in memory, by a seeded hash.  The second
draws a random order of each bucket with a Fisher-Yates shuffle (Spark's ``shuffle``).  The buckets one
after another are a random order of all records, which is dealt to the shards like cards.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from carepulse.functions.lineage import checkpoint

BUCKET_BYTES = 8 << 20


def record_bytes(text: Column) -> Column:
    """Size of a record in bytes: its text in UTF-8 (NULL: none) and its 8-byte id."""
    return F.coalesce(F.octet_length(text), F.lit(0)).cast("long") + 8


def shuffled_shards(docs: DataFrame, shards: int = 24, seed: int = 11, bucket_bytes: int = BUCKET_BYTES,
                    id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """All rows and columns of ``docs`` with ``shard`` (0 to shards-1) and ``slot`` (the place in it, from 0).

    Row counts of two shards differ by one at most and slots have no gaps.  Every row keeps a place of
    its own: repeated rows and rows with a NULL id or text are dealt like others.  Columns named ``shard``
    or ``slot`` are replaced.  An empty table gives an empty result.  The drawn order is written to the
    shared checkpoint folder before places are given out, so that a lost executor can't change it; another
    run draws another order within the buckets.
    """
    docs = docs.drop("shard", "slot")
    total = docs.agg(F.sum(record_bytes(F.col(text_col)))).first()[0] or 0
    buckets = max(1, -(-total // bucket_bytes))
    # Copies of a row that has no id of its own are spread by its text.
    bucket = F.pmod(F.xxhash64(F.lit(seed), id_col, text_col), F.lit(buckets)).alias("bucket")
    record = F.struct(*[F.col(f"`{c}`") for c in docs.columns])
    scattered = docs.select(bucket, record.alias("record")).groupBy("bucket").agg(F.collect_list("record").alias("records"))
    drawn = checkpoint(scattered.select("bucket", F.shuffle("records", seed).alias("records")))
    sizes = drawn.select("bucket", F.size("records").alias("n"))
    offsets = sizes.select("bucket", (F.sum("n").over(Window.orderBy("bucket")) - F.col("n")).alias("before"))
    place = F.col("before") + F.col("pos")
    return (drawn.join(offsets, "bucket").select("before", F.posexplode("records").alias("pos", "record"))
            .select("record.*", F.pmod(place, F.lit(shards)).cast("int").alias("shard"), F.floor(place / shards).cast("long").alias("slot")))


def write_shards(sharded: DataFrame, path: str) -> None:
    """Writes a folder of Parquet files per shard, each file in slot order."""
    sharded.repartition("shard").sortWithinPartitions("shard", "slot").write.partitionBy("shard").parquet(path)


def document_shards(spark: SparkSession, source_dir: str) -> DataFrame:
    """Shard and slot of every document in 24 shuffled shards of equal row counts, with its size and checksum."""
    sharded = shuffled_shards(spark.read.parquet(f"{source_dir}/documents.parquet"))
    return sharded.select(
        "doc_id", record_bytes(F.col("text")).alias("size"), F.crc32(F.coalesce("text", F.lit(""))).alias("text_crc32"),
        F.lit("rows").alias("law"), "shard", "slot", F.lit(None).cast("int").alias("grown_shard"))
