"""Surrogate keys and validity columns for versioned (SCD Type 2) tables."""

from datetime import date

from pyspark.sql import Column
from pyspark.sql import functions as F

from routemart.functions.measures import flag

# A version is valid from START to END, both inclusive.
START = "__start_date"
END = "__end_date"
VALIDITY = (START, END)


def surrogate_key(*key_cols: str, date_format: str = "yyyyMMdd") -> Column:
    """Concatenate the natural keys and validity dates with '|'; null if any key is null."""
    parts = [f"`{key_col}`" for key_col in key_cols]
    parts += [f"date_format({bound}, '{date_format}')" for bound in VALIDITY]
    return F.expr(" || '|' || ".join(parts))


def extract_natural_key(key_col: str) -> Column:
    """Extract the natural key from a surrogate key, avoiding a join with the dimension."""
    return F.regexp_replace(key_col, r"\|[^|]*\|[^|]*\z", "")


def is_current(run_date: date) -> Column:
    """Return the ``__is_active`` flag: 1 if the version ends on or after ``run_date``."""
    return flag(F.col(END) >= run_date).alias("__is_active")
