"""Secrets in texts, told from copied examples by how many repositories and owners have them.

Every text is searched for values that look like credentials.  Their hashes are counted over the whole
corpus: in how many repositories and with how many owners each occurs.  A value in many repositories, be it of
one owner, or with several owners is a widely copied example; one in a few places may be live.  Weak candidates,
long random-looking values without a telling name or prefix, count as secrets only if they may be live.
"""

from __future__ import annotations

import re
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from carepulse.functions.lineage import checkpoint

#: Kind, pattern, group that holds the value, and its least length; letters of "assign" in either case.
BASE = (
    ("assign", re.compile(r"""(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""", re.A | re.I), 2, 6),
    ("access", re.compile(r"AKIA[A-Z0-9]+"), 0, 20),
    ("hex", re.compile(r"[0-9a-f]{24,}"), 0, 24),
)
#: A run that may be a random value; it is a candidate if it has a digit and letters of both cases.
LONG = re.compile(r"[A-Za-z0-9+/_-]{20,}")
MIXED = tuple(map(re.compile, ("[0-9]", "[a-z]", "[A-Z]")))
KINDS = (*(kind for kind, *_ in BASE), "random")
SPAN = "struct<start:int,end:int,kind:int,value:string>"


def candidates(text: str) -> list[tuple[int, int, int, str]]:
    """Start, end, kind (place in ``KINDS``) and value of every candidate, in that order."""
    found = [(m.start(), m.end(), kind, m[group]) for kind, (_, pattern, group, least) in enumerate(BASE)
             for m in pattern.finditer(text) if len(m[group]) >= least]
    taken = [(start, end) for start, end, *_ in found]
    found += [(m.start(), m.end(), len(BASE), m[0]) for m in LONG.finditer(text)
              if all(x.search(m[0]) for x in MIXED) and not any(start < m.end() and m.start() < end for start, end in taken)]
    return sorted(found)


def find_secrets(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", owner_col: str = "source",
                 repository_cols: tuple[str, ...] = ("source", "doc_id"), max_owners: int = 2, max_repositories: int = 10) -> DataFrame:
    """One row per row of ``docs``: its id and ``secrets``, an array sorted by start and kind.

    A secret has ``start``, ``end`` (in code points, end exclusive), ``kind``, ``value``, ``owners`` and
    ``repositories`` (how many distinct ones have the value anywhere in the corpus) and ``live``: at most
    ``max_owners`` owners and ``max_repositories`` repositories have it.  Named or prefixed values are always listed, "random" ones only if live.
    NULL and empty texts have no secrets.  A NULL owner is an owner.  Repeated rows each get their result.
    """

    def spans(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = [candidates(t.as_py() or "") for t in batch.column("text")]
            kind = pa.list_(pa.struct([("start", pa.int32()), ("end", pa.int32()), ("kind", pa.int32()), ("value", pa.string())]))
            rows = [[dict(zip(("start", "end", "kind", "value"), x, strict=True)) for x in one] for one in found]
            yield pa.RecordBatch.from_arrays([batch.column("id"), batch.column("owner"), batch.column("repository"), pa.array(rows, kind)], ["id", "owner", "repository", "spans"])

    id_type = docs.schema[id_col].dataType.simpleString()
    # A row's number is written with its spans, so that repeated rows and NULL ids stay apart.
    texts = docs.select(F.col(id_col).alias("id"), _hash(owner_col).alias("owner"), _hash(*repository_cols).alias("repository"), F.col(text_col).alias("text"))
    found = texts.mapInArrow(spans, f"id {id_type}, owner long, repository long, spans array<{SPAN}>")
    found = checkpoint(found.withColumn("row", F.monotonically_increasing_id()))
    each = found.select("row", "owner", "repository", F.explode("spans").alias("span")).withColumn("hash", F.sha2("span.value", 256))
    owners = each.select("hash", "owner").distinct().groupBy("hash").agg(F.count("*").alias("owners"))
    repositories = each.select("hash", "repository").distinct().groupBy("hash").agg(F.count("*").alias("repositories"))
    live = (F.col("owners") <= max_owners) & (F.col("repositories") <= max_repositories)
    judged = each.join(owners.join(repositories, "hash"), "hash").where(live | (F.col("span.kind") < len(BASE)))
    names = F.array(*[F.lit(kind) for kind in KINDS])
    secret = F.struct("span.start", F.col("span.kind").alias("order"), "span.end", names[F.col("span.kind")].alias("kind"), "span.value", "owners", "repositories", live.alias("live"))
    per_row = judged.groupBy("row").agg(F.array_sort(F.collect_list(secret)).alias("secrets"))
    joined = found.select("row", "id").join(per_row, "row", "left")
    return joined.select(F.col("id").alias(id_col), F.coalesce("secrets", F.array().cast(per_row.schema["secrets"].dataType)).alias("secrets"))


def _hash(*columns: str) -> Column:
    return F.xxhash64(*[F.coalesce(F.col(c).cast("string"), F.lit("\0")) for c in columns])


def spans_text(secrets: Column) -> Column:
    """``kind:start:end`` of each secret, comma-joined."""
    return F.array_join(F.transform(secrets, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")


def document_secrets(spark: SparkSession, source_dir: str) -> DataFrame:
    """Secrets of every document: counts by kind, their spans, and how many look live or copied."""
    found = find_secrets(spark.read.parquet(f"{source_dir}/documents.parquet"))

    def count(field: str, value) -> Column:
        return F.size(F.filter("secrets", lambda s: s[field] == value)).cast("long")

    base = F.filter("secrets", lambda s: s["order"] < len(BASE))
    return found.select(
        "doc_id", *[count("kind", kind).alias(f"n_{kind}") for kind in KINDS[:3]],
        F.sha2(spans_text(base), 256).alias("base_sha256"), spans_text(F.col("secrets")).alias("spans"),
        count("live", True).alias("n_live"), count("live", False).alias("n_copied"))
