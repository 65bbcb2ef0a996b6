"""Column expressions that clean and type raw extract text.

Every function takes and returns a ``Column`` and uses only built-in Spark
expressions, so cleaning stays inside whole-stage code generation.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Shapes accepted as times after the fraction is cut and 'T'/'Z' are removed.
_TIME_SHAPE = r"^[0-9]{4}-[0-9]{2}-[0-9]{2}( [0-9]{2}:[0-9]{2}:[0-9]{2})?\z"
_DATE_SHAPE = r"^[0-9]{4}-[0-9]{2}-[0-9]{2}\z"
_INTEGER_SHAPE = r"^[+-]?[0-9]+\z"

# Payer names that are rewritten before the general label rule applies.
NO_INSURANCE_NAME = "No Insurance"
UNITED_HEALTHCARE_RAW = "UnitedHealthcare"
UNITED_HEALTHCARE_NAME = "United Healthcare"


def blank_to_null(c: Column) -> Column:
    """An empty field becomes NULL; nothing is trimmed."""
    return F.nullif(c, F.lit(""))


def to_decimal(c: Column, precision: int, scale: int) -> Column:
    """Decimal text rounded half up to ``scale``; text that is no number is NULL."""
    return c.try_cast(f"decimal({precision},{scale})")


def to_integer(c: Column, kind: str = "int") -> Column:
    """Optional sign and digits as an integer; anything else ('2.5', 'n/a') is NULL."""
    return F.when(c.rlike(_INTEGER_SHAPE), c.try_cast(kind))


def parse_time(c: Column) -> Column:
    """Read an extract time as ``timestamp_ntz``.

    The text is cut at its first '.', 'T' becomes a space and 'Z' is dropped.
    What remains must be ``YYYY-MM-DD`` (midnight) or ``YYYY-MM-DD HH:MM:SS``;
    other shapes and impossible dates are NULL.  No zone shift is applied.
    """
    text = F.replace(F.replace(F.substring_index(c, ".", 1), F.lit("T"), F.lit(" ")), F.lit("Z"), F.lit(""))
    return F.when(text.rlike(_TIME_SHAPE), text.try_cast("timestamp_ntz"))


def parse_date(c: Column) -> Column:
    """``YYYY-MM-DD`` text that is a real calendar date, else NULL."""
    return F.when(c.rlike(_DATE_SHAPE), c.try_cast("date"))


def strip_trailing_digits(c: Column) -> Column:
    """Remove trailing digits only (``A1na2`` -> ``A1na``); an empty result is NULL."""
    return F.nullif(F.regexp_replace(c, r"[0-9]+\z", ""), F.lit(""))


def proper_case(c: Column) -> Column:
    """First character of each space-separated word upper case, the rest lower.

    Runs of spaces survive and other separators (hyphen, apostrophe, tab) do
    not start a word, which is exactly Spark's ``initcap``.
    """
    return F.initcap(c)


def format_phone(c: Column) -> Column:
    """Keep the digits; exactly ten become ``ddd-ddd-dddd``, other counts stay bare."""
    digits = F.regexp_replace(c, r"[^0-9]", "")
    dashed = F.concat_ws("-", F.substring(digits, 1, 3), F.substring(digits, 4, 3), F.substring(digits, 7, 4))
    return F.when(F.length(digits) == 10, dashed).otherwise(digits)


def clean_org_name(c: Column, keep_pattern: str = r"(?i)^PCP[0-9]") -> Column:
    """Leave names that start with a PCP code alone; proper-case the rest."""
    return F.when(c.rlike(keep_pattern), c).otherwise(proper_case(c))


def clean_label(c: Column, drop_digits: bool = False) -> Column:
    """'_' becomes a space, then proper case; optionally drop every digit first.

    With ``drop_digits`` an empty result is NULL (a name made only of digits).
    """
    text = F.regexp_replace(c, r"[0-9]", "") if drop_digits else c
    cased = proper_case(F.replace(text, F.lit("_"), F.lit(" ")))
    return F.nullif(cased, F.lit("")) if drop_digits else cased


def canonical_payer_name(c: Column) -> Column:
    """Canonical payer name: aliases first, otherwise the label rule keeping digits."""
    return (
        F.when(F.lower(c) == "no_insurance", F.lit(NO_INSURANCE_NAME))
        .when(c == UNITED_HEALTHCARE_RAW, F.lit(UNITED_HEALTHCARE_NAME))
        .otherwise(clean_label(c))
    )
