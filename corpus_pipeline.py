"""From raw documents to training tokens: language, copies, personal data, mixture, tokens.

Each stage takes the documents that the one before it left, and all but the last return the columns of
``documents``, others included.  Stages are written to the shared checkpoint folder and read again, so a lost
executor costs no more than the stage that runs.  Rows are told apart by their place in those files, so documents
without an id or with the same one are treated like any others.
"""

from __future__ import annotations

import os

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from carepulse.functions.lineage import checkpoint
from carepulse.functions.lookup import copied_numbers
from carepulse.llm import bpe, language, mixing, simhash, surrogates


def _told_apart(docs: DataFrame) -> tuple[DataFrame, str]:
    """``docs`` with a column that is different in each row, its file and place there, and that column's name.

    Both stay the same however often and on whichever executors the files are read.  Documents that don't come
    straight from files are written first.
    """
    row = "_row"
    while row in docs.columns:
        row = f"_{row}"
    number = lambda df: df.withColumn(row, F.struct(F.xxhash64(df.metadataColumn("_metadata")["file_path"]).alias("file"), df.metadataColumn("_metadata")["row_index"].alias("at")))
    try:
        return number(docs), row
    except AnalysisException:
        return number(checkpoint(docs)), row


def known_language(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents that have letters and a recognizable language."""
    rows, row = _told_apart(docs)
    rejected = checkpoint(language.identify_documents(rows, row).where(~F.col("accepted")).select(row))
    return rows.join(rejected, row, "left_anti").select(docs.columns)


def one_of_each_group(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """The document with the smallest id of each group of near-duplicates; one without an id only if none has one."""
    rows, row = _told_apart(docs)
    groups = checkpoint(simhash.near_duplicates(rows, row).select(row, "component_id").join(rows.select(row, "doc_id"), row))
    first = F.min(F.struct(F.col("doc_id").isNull(), "doc_id", row))[row]
    kept = groups.groupBy("component_id").agg(first.alias(row)).select(row)
    # Far fewer documents go than stay, so their numbers can be copied to the texts.
    copies = checkpoint(groups.select(row).join(kept, row, "left_anti"))
    return rows.join(copied_numbers(copies), row, "left_anti").select(docs.columns)


def without_personal_data(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents with surrogates for personal data."""
    return surrogates.documents_with_surrogates(docs).select(docs.columns)


def in_target_mixture(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents in training order, each as often as its source's target asks."""
    rows, row = _told_apart(docs)
    return mixing.in_training_order(rows, mixing.mix(rows, row_col=row), row).select(docs.columns)


def tokens(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Token ids of each document, and their number."""
    encoded = bpe.encode(docs, os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json"))
    return encoded.withColumn("n_tokens", (F.length("ids") / 4).cast("long"))


STAGES = [
    ("language", known_language),
    ("near-duplicates", one_of_each_group),
    ("personal data", without_personal_data),
    ("mixture", in_target_mixture),
    ("tokens", tokens),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """All stages over the documents of a folder."""
    docs = spark.read.parquet(f"{sf_dir}/documents.parquet")
    for _, stage in STAGES:
        docs = checkpoint(stage(spark, docs, sf_dir))
    return docs
