"""Text normalization for name matching."""

import pandas as pd
from pyspark.sql import Column
from pyspark.sql import functions as F


def normalize_name(column: str) -> Column:
    """Normalize a name to lowercase Unicode NFC, then collapse repeated spaces and trim."""

    # Spark has no built-in Unicode normalization.
    @F.pandas_udf("string")
    def normalize_nfc(names: pd.Series) -> pd.Series:
        return names.str.normalize("NFC")

    return F.trim(F.regexp_replace(F.lower(normalize_nfc(column)), " +", " "))
