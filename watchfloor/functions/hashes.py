"""File hash normalization and classification."""

from pyspark.sql import Column
from pyspark.sql import functions as F

from watchfloor.functions.text import (
    ColumnOrName,
    to_column,
    first_matching_label,
    trim_whitespace,
)

# Hex digest length of each hash type.
HASH_HEX_LENGTHS = {"md5": 32, "sha1": 40, "sha256": 64}


def normalize_hash(text: ColumnOrName) -> Column:
    """Trim and lowercase a hash for comparison."""
    return F.lower(trim_whitespace(text))


def hash_type(value: ColumnOrName) -> Column:
    """Return 'md5', 'sha1' or 'sha256' for a normalized hash, or null for any other text."""
    value = to_column(value)
    length = F.octet_length(value)
    type_by_length = first_matching_label(
        {name: length == digits for name, digits in HASH_HEX_LENGTHS.items()}
    )
    return F.when(value.rlike(r"\A[0-9a-f]+\z"), type_by_length)


def is_blockable(algorithm: ColumnOrName) -> Column:
    """Return whether blocklist entries support this hash type; they have no MD5 field."""
    return to_column(algorithm).isin("sha1", "sha256")
