"""Search in condition descriptions through a stored index of three-letter pieces.

Many entries share few descriptions.  The index lists the pieces of each distinct description and the patients
who have it, so a search reads the descriptions that hold every piece of the pattern and then their patients,
not the conditions of everybody.
"""

from __future__ import annotations

import re

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from carepulse.functions.lookup import rows_with

#: Order of each index table inside its files.
INDEX_SORT = {"condition_pieces": ["piece"], "condition_patients": ["description"]}
PIECE = 3
#: Patterns that stand for themselves: no character has a special meaning, none but A-Z has two cases.
PLAIN = re.compile(r"""[A-Za-z0-9 ,;:'"/_%&<>=@!~-]{3,}""")
#: Stands in for the pieces of a description with letters beyond ASCII, whose cases may match in unexpected ways.
ANY_PIECE = ""


def condition_index(conditions: DataFrame) -> dict[str, DataFrame]:
    """The index of entries (``_id``, ``description``): pieces of descriptions, and patients by description."""
    held = conditions.where("description is not null").select("description", "_id").distinct()
    text = F.lower("description")
    # Neighbouring pieces overlap: one pass for each offset finds them all, in time that grows with the text.
    passes = [F.regexp_extract_all(F.substr(text, F.lit(at + 1)), F.lit(f"(?s).{{{PIECE}}}"), F.lit(0)) for at in range(PIECE)]
    pieces = F.array_distinct(F.concat(*passes))
    beyond = F.col("description").rlike(r"[^\x00-\x7F]")
    every = held.select("description").distinct()
    # Texts without a piece are kept under NULL: patterns that can't use the pieces are compared with every description.
    listed = every.select(F.explode_outer(F.when(beyond, F.array(F.lit(ANY_PIECE))).otherwise(pieces)).alias("piece"), "description")
    return {"condition_pieces": listed, "condition_patients": held}


def matching_descriptions(pieces: DataFrame, pattern: str) -> DataFrame:
    """Distinct descriptions that the regular expression matches anywhere, ignoring case in all scripts.

    The pieces narrow down plain text of three or more characters.  Other patterns are compared with each
    distinct description.  Either way the pattern itself decides.
    """
    if PLAIN.fullmatch(pattern):
        text = pattern.lower()
        wanted = sorted({text[at: at + PIECE] for at in range(len(text) - PIECE + 1)})
        found = pieces.where(F.col("piece").isin([ANY_PIECE, *wanted])).groupBy("description").agg(
            F.count(F.lit(1)).alias("n"), F.min("piece").alias("least"))
        candidates = found.where((F.col("n") == len(wanted)) | (F.col("least") == ANY_PIECE)).select("description")
    else:
        candidates = pieces.select("description").distinct()
    return candidates.where(F.col("description").rlike("(?iu)" + pattern))


def patients_with_condition(index: dict[str, DataFrame], pattern: str) -> DataFrame:
    """Distinct ``_id`` of the patients with a condition that matches ``pattern``."""
    matches = matching_descriptions(index["condition_pieces"], pattern)
    return rows_with(index["condition_patients"], "description", matches).select("_id").distinct()
