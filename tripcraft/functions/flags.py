"""Y/N flags of the trip files, which arrive padded or in lower case."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from tripcraft.functions.dates import col_of


def flag_set(c: str | Column) -> Column:
    """True when the flag trimmed and upper-cased is ``Y``; NULL, blank and others are unset."""
    return F.coalesce(F.upper(F.trim(col_of(c))) == F.lit("Y"), F.lit(False))


def normalised_base(c: str | Column) -> Column:
    """Base code without surrounding white space (tabs and line ends too), upper-cased."""
    return F.upper(F.regexp_replace(col_of(c), r"^\s+|\s+$", ""))
