"""Row signatures for detecting changes between snapshots of an entity."""

from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F

# Replaces null attributes in a signature.
NULL_PLACEHOLDER = "Blank"


def concat_signature(attributes: Sequence[str]) -> Column:
    """Concatenate the attributes. Any null makes the signature null, which starts a new version."""
    return F.concat(*attributes)


def null_filled_signature(attributes: Sequence[str]) -> Column:
    """Concatenate the attributes, replacing nulls with ``NULL_PLACEHOLDER``."""
    return F.concat(
        *(F.expr(f"coalesce(`{name}`, '{NULL_PLACEHOLDER}')") for name in attributes)
    )


def null_safe_signature(attributes: Sequence[str]) -> Column:
    """Return the attributes as a struct: null equals only null, and ('ab', 'c') != ('a', 'bc')."""
    return F.struct(*attributes)
