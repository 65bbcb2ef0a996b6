"""Language of texts by Bayesian fusion of what the text, its markup and its address say.

The text gives a likelihood for each language from its byte trigrams.  The declared language counts by how
often declarations agree with texts.  The prior is hierarchical: languages of all rows smooth those of an
address suffix, which smooth those of a host.  The counts behind all three are grouped aggregations over the
whole table.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from carepulse.functions.lineage import checkpoint

BUCKETS = 1 << 16
#: Trigrams after which a longer text adds no more certainty: neighbouring ones aren't independent.
FULL_EVIDENCE = 60
#: Weight, in rows, of the level above in a smoothed count.
SMOOTHING = 20.0


@dataclass(frozen=True)
class LanguageModel:
    """Log-probability of each hashed byte trigram in each language."""

    languages: tuple[str, ...]
    weights: np.ndarray

    def log_likelihoods(self, texts: list[str | None]) -> np.ndarray:
        """One row per text and one column per language; zeros for a text without letters."""
        out = np.zeros((len(texts), len(self.languages)))
        for row, text in enumerate(texts):
            for total, n in _chunks(text, lambda grams: self.weights[:, grams].sum(axis=1, dtype=np.float64)):
                out[row] += total
                texts_n = n
            if text and out[row].any():
                out[row] *= min(1.0, FULL_EVIDENCE / texts_n)
        return out


def _chunks(text: str | None, of) -> Iterator[tuple]:
    """``of`` the trigrams of each piece of a text, and how many there are up to its end."""
    data = np.frombuffer((text or "").encode("utf-8", "replace").lower(), np.uint8)
    if not ((data >= 97) & (data <= 122) | (data >= 128)).any():
        return
    data = np.concatenate([[32], data, [32]]).astype(np.uint32)
    for at in range(0, len(data) - 2, 1 << 16):
        part = data[at: at + (1 << 16) + 2]
        grams = ((part[:-2] << 16 | part[1:-1] << 8 | part[2:]) * np.uint32(2654435761)) >> np.uint32(16)
        yield of(grams), at + len(grams)


def train(labelled: DataFrame, text_col: str, language_col: str, rows: int = 4000, seed: int = 3) -> LanguageModel:
    """A model from at most ``rows`` rows that have a language, drawn by a seeded hash of their text."""

    def counted(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts: dict[str, np.ndarray] = {}
        for batch in batches:
            for language, text in zip(batch.column(0).to_pylist(), batch.column(1).to_pylist(), strict=True):
                for part, _ in _chunks(text, lambda grams: np.bincount(grams, minlength=BUCKETS)):
                    counts[language] = counts.get(language, 0) + part
        for language, count in counts.items():
            yield pa.RecordBatch.from_arrays([pa.array([language]), pa.array([count.astype(np.int64).tobytes()])], ["language", "counts"])

    known = labelled.where(F.col(language_col).isNotNull() & F.col(text_col).isNotNull())
    draw = F.xxhash64(F.lit(seed), F.col(text_col))
    chosen = known.select(draw.alias("draw")).orderBy("draw").limit(rows).agg(F.max("draw")).first()[0]
    sample = known.where(draw <= F.lit(chosen)).select(F.col(language_col), F.col(text_col)).limit(rows)
    totals: dict[str, np.ndarray] = {}
    for language, counts in sample.mapInArrow(counted, "language string, counts binary").collect():
        totals[language] = totals.get(language, 0) + np.frombuffer(counts, np.int64)
    languages = tuple(sorted(totals))
    table = np.array([totals[x] for x in languages]).reshape(len(languages), BUCKETS) + 0.5
    return LanguageModel(languages, np.log(table / table.sum(axis=1, keepdims=True)).astype(np.float32))


def markup_language(html: Column) -> Column:
    """Language that a page's ``html`` tag declares, or NULL."""
    found = F.lower(F.regexp_extract(html, r"""(?i)<html[^>]*\slang\s*=\s*["']?([a-z]{2,3})""", 1))
    return F.when(found != "", found)


def address_host(url: Column) -> Column:
    """Host name of an address, or NULL."""
    found = F.lower(F.regexp_extract(url, r"^[a-zA-Z][a-zA-Z0-9+.-]*://(?:[^/@?#]*@)?([^/:?#]+)", 1))
    return F.when(found != "", found)


def address_suffix(host: Column) -> Column:
    """Last label of a host name such as ``de``, or NULL if it has one label only."""
    found = F.regexp_extract(host, r"\.([^.]+)$", 1)
    return F.when(found != "", found)


def identify(docs: DataFrame, model: LanguageModel, text: Column, declared: Column, host: Column,
             id_col: str = "doc_id", min_probability: float = 0.5) -> DataFrame:
    """One row per row of ``docs``: its id, ``language``, ``probability``, ``text_language`` and ``accepted``.

    ``text_language`` is what the text alone says, NULL if it has no letters.  A row is accepted if it has
    letters and its language reaches ``min_probability``.  NULL declarations say nothing; NULL hosts and
    suffixes are groups of their own.  Repeated rows each get their result.  A model without languages, as
    trained on no rows, accepts everything with a NULL language.
    """
    languages, n = model.languages, len(model.languages)
    id_type = docs.schema[id_col].dataType.simpleString()

    def scored(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            scores = model.log_likelihoods(batch.column("text").to_pylist())
            best = [int(s.argmax()) if s.any() else None for s in scores]
            yield pa.RecordBatch.from_arrays(
                [*(batch.column(c) for c in ("id", "declared", "host")), pa.array(list(scores - scores.max(axis=1, keepdims=True)), pa.list_(pa.float64())), pa.array(best, pa.int32())],
                ["id", "declared", "host", "scores", "best"])

    if not n:
        nothing = F.lit(None).cast("string")
        return docs.select(id_col, nothing.alias("language"), F.lit(None).cast("double").alias("probability"), nothing.alias("text_language"), F.lit(True).alias("accepted"))
    rows = docs.select(F.col(id_col).alias("id"), text.alias("text"), declared.cast("string").alias("declared"), host.cast("string").alias("host"))
    rows = rows.mapInArrow(scored, f"id {id_type}, declared string, host string, scores array<double>, best int")
    rows = checkpoint(rows.withColumn("host", F.coalesce("host", F.lit(""))).withColumn("suffix", F.coalesce(address_suffix(F.col("host")), F.lit(""))))

    def smoothed(level: str, above: Column) -> Column:
        """Share of each language at a level, with the level above counting as ``SMOOTHING`` rows."""
        return F.zip_with(level, above, lambda count, share: (count + share * SMOOTHING) / (F.aggregate(level, F.lit(0.0), lambda a, x: a + x) + SMOOTHING))

    counts = F.array(*[F.sum((F.col("best") == i).cast("double")) for i in range(n)])
    counts = F.transform(counts, lambda c: F.coalesce(c, F.lit(0.0)))
    added = F.array(*[F.sum(F.col("hosts")[i]) for i in range(n)])
    hosts = checkpoint(rows.groupBy("host", "suffix").agg(counts.alias("hosts")))
    suffixes = hosts.groupBy("suffix").agg(added.alias("suffixes"))
    everything = hosts.agg(F.coalesce(added, F.array(*[F.lit(0.0)] * n)).alias("every"))
    prior = smoothed("hosts", smoothed("suffixes", smoothed("every", F.array(*[F.lit(1.0 / n)] * n))))
    hosts = hosts.join(suffixes, "suffix").crossJoin(everything).select("host", prior.alias("prior"))
    # How often texts in each language carry a declaration; declarations are few, rows of any are counted first.
    declared_counts = rows.where("declared is not null").groupBy("declared").agg(counts.alias("declared_counts"))
    ratio = lambda i: F.log((F.col("declared_counts")[i] + 0.5) / (F.col("every")[i] + 0.5 * (n + 1)))
    said = declared_counts.crossJoin(everything).select("declared", F.array(*[ratio(i) for i in range(n)]).alias("said"))
    joined = rows.join(hosts, "host").join(said, "declared", "left")
    total = F.zip_with("scores", "prior", lambda s, p: s + F.log(p))
    total = F.when(F.col("said").isNull(), total).otherwise(F.zip_with(total, "said", lambda a, b: a + b))
    names = F.array(*[F.lit(x) for x in languages])
    out = joined.select("id", "best", total.alias("total"))
    out = out.withColumn("most", F.array_max(F.arrays_zip(F.col("total").alias("total"), names.alias("language"))))
    probability = 1 / F.aggregate("total", F.lit(0.0), lambda a, x: a + F.exp(x - F.col("most.total")))
    return out.select(
        F.col("id").alias(id_col), F.col("most.language").alias("language"), probability.alias("probability"),
        F.get(names, F.col("best")).alias("text_language"), (F.col("best").isNotNull() & (probability >= min_probability)).alias("accepted"))


def identify_documents(docs: DataFrame, id_col: str = "doc_id") -> DataFrame:
    """Languages of documents whose ``lang`` is a declaration and whose ``source`` is the host."""
    model = train(docs, "text", "lang")
    return identify(docs, model, F.col("text"), F.col("lang"), F.col("source"), id_col)


def document_languages(spark: SparkSession, source_dir: str) -> DataFrame:
    """Language of every document, with its probability and whether it is accepted."""
    return identify_documents(spark.read.parquet(f"{source_dir}/documents.parquet"))
