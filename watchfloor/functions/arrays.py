"""Array column helpers. Null arrays are treated as empty."""

from pyspark.sql import Column
from pyspark.sql import functions as F

from watchfloor.functions.text import ColumnOrName


def null_to_empty_array(array_col: ColumnOrName) -> Column:
    """Replace a null array with an empty array."""
    return F.coalesce(array_col, F.array())


def item_count(array_col: ColumnOrName) -> Column:
    """Return the array size including null elements, or 0 for a null array."""
    return F.coalesce(F.array_size(array_col), F.lit(0))


def is_non_empty(array_col: ColumnOrName) -> Column:
    """Return whether the array has at least one element. The result is never null."""
    return item_count(array_col) > 0
