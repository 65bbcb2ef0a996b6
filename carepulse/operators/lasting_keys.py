"""Surrogate keys that last: a later load keeps the keys of every source row that the model already holds.

A parent or an encounter is known by its source id, other rows by ``source_row``, a fingerprint of their extract
row.  Of rows that repeat exactly, which one has which key makes no difference.
New rows get the numbers after the last key ever given, so the key of a row that is gone is never used again.
"""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from carepulse.functions.lineage import checkpoint
from carepulse.functions.lookup import joined_by_number
from carepulse.functions.ranking import numbered, numbered_after
from carepulse.operators import model as mdl
from carepulse.operators.model import MODEL_TABLES, ClinicalModel, ContentKeys
from carepulse.operators.quality import MODEL_KEYS, PARENT_KEYS

#: What tells the source row of each table's rows.
IDENTITIES = {name: "source_row" for name in MODEL_TABLES} | PARENT_KEYS | {"appointments": "encounter_source_id"}


def last_keys(model: ClinicalModel, before: Mapping[str, int] | None = None) -> dict[str, int]:
    """The largest key of each table, or that of ``before`` if it is larger."""
    found = {name: df.agg(F.max(MODEL_KEYS[name])).first()[0] or 0 for name, df in model.tables().items()}
    return {name: max(last, (before or {}).get(name, 0)) for name, last in found.items()}


def _keys(rows: DataFrame, known: DataFrame, on: list[str], last: int) -> DataFrame:
    """``rows`` with ``_key``: the one that ``known`` has for the columns ``on``, else a new one."""
    found = checkpoint(rows.join(known, on, "left"))
    new = numbered(found.where("_key is null").drop("_key"), "_key", on)
    return checkpoint(found.where("_key is not null").unionByName(new.withColumn("_key", F.col("_key") + last)))


def _digest(*columns: str) -> list[Column]:
    """What ``fingerprint`` makes of the columns, as two columns: joins then keep rows where a grouping has put them."""
    made = mdl.fingerprint([*columns])
    return [made[part].alias(f"_{part}") for part in ("a", "b")]


class LastingKeys(ContentKeys):
    """Surrogate keys of the ``previous`` model, if any, wherever it has the source row, else those after the ``last`` one.

    Keys are found while the tables are built, by ids and fingerprints.  Wide child rows are therefore moved only once:
    their links and keys are looked up by fingerprints and meet them there.  Which new row gets which new key is open.
    """

    def __init__(self, previous: ClinicalModel | None = None, last: Mapping[str, int] | None = None):
        self.previous, self.last = previous.tables() if previous else {}, last or {}

    def parents(self, table: str, keys: DataFrame) -> DataFrame:
        if not self.previous:
            return keys
        source, key = keys.columns
        known = self.previous[table].select(F.col(PARENT_KEYS[table]).alias(source), F.col(MODEL_KEYS[table]).alias("_key"))
        return _keys(keys.select(source), known, [source], self.last[table]).select(source, F.col("_key").alias(key))

    def rows(self, table: str, rows: DataFrame, key: str) -> DataFrame:
        if not self.previous:
            return super().rows(table, rows, key)
        source, previous = rows.columns[0], self.previous[table]
        known = joined_by_number(previous.select(F.col(PARENT_KEYS[table]).alias(source), key), previous)
        return numbered_after(rows.join(known, source, "left"), key, self.last[table])

    def linked(self, table: str, staged: DataFrame, patients: DataFrame, encounters: DataFrame | None = None) -> DataFrame:
        """``_copy`` is the key that the row has already, or NULL.  Rows that repeat are moved as one and their number."""
        row, columns = ["_a", "_b"], staged.columns
        rows = staged.filter(mdl.not_null(staged, table)).select("*", *_digest(*columns))

        def found(column: str, parents: DataFrame, source: str, key: str) -> DataFrame:
            """The key of each row's parent, looked up by the fingerprint of its id."""
            digest = ["_id0", "_id1"]
            ids = rows.where(F.col(column).isNotNull()).select(*row, *[c.alias(i) for c, i in zip(_digest(column), digest)])
            links = parents.where(F.col(source).isNotNull()).select(key, *[c.alias(i) for c, i in zip(_digest(source), digest)])
            links = joined_by_number(links.groupBy(digest).agg(F.min(key).alias(key)), parents)
            return ids.join(links, digest).groupBy(row).agg(F.first(key).alias(key))

        linked = rows.groupBy(row).agg(F.first(F.struct(*columns)).alias("_row"), F.count("*").cast("int").alias("_rows"))
        linked = linked.join(found("patient", patients, "patient_source_id", "patient_id"), row)
        if encounters is not None:
            linked = linked.join(found("encounter", encounters, "encounter_source_id", "encounter_id"), row, "left").withColumn(
                "encounter_source_id", F.when(F.col("encounter_id").isNotNull(), F.col("_row.encounter")))
        keys = F.array_repeat(F.lit(None).cast("long"), F.col("_rows"))
        if self.previous:
            known = self.previous[table].select(F.col("source_row.a").alias("_a"), F.col("source_row.b").alias("_b"), F.col(MODEL_KEYS[table]).alias("_key"))
            linked = linked.join(known.groupBy(row).agg(F.sort_array(F.collect_list("_key")).alias("_known")), row, "left")
            keys = F.slice(F.concat(F.coalesce("_known", F.array().cast("array<long>")), keys), F.lit(1), F.col("_rows"))
        linked = linked.withColumn("_copy", F.explode(keys)).withColumn("source_row", F.struct(F.col("_a").alias("a"), F.col("_b").alias("b")))
        return linked.select("_row.*", *[c for c in linked.columns if c not in ("_row", *row)]).withColumnRenamed("patient", "patient_source_id")

    def children(self, table: str, rows: DataFrame, key: str) -> DataFrame:
        return numbered_after(rows.withColumnRenamed("_copy", key), key, self.last.get(table, 0))


def compare_keys(before: ClinicalModel, after: ClinicalModel) -> DataFrame:
    """Rows of each table before and after a load, and how many keys the same source row still has or has lost."""
    out = None
    for name, df in before.tables().items():
        pair = _digest(IDENTITIES[name], MODEL_KEYS[name])
        kept = df.select(pair).join(after.tables()[name].select(pair), ["_a", "_b"], "left_semi")
        counts = [t.agg(F.count("*").alias(alias)) for t, alias in ((df, "rows_before"), (after.tables()[name], "rows_after"), (kept, "kept_keys"))]
        row = counts[0].join(counts[1]).join(counts[2]).select(F.lit(name).alias("table_name"), "*", (F.col("rows_before") - F.col("kept_keys")).alias("lost_keys"))
        out = row if out is None else out.unionByName(row)
    return out
