"""String column helpers. Text is *empty* if it is null or '', and *present* otherwise."""

from collections.abc import Mapping

from pyspark.sql import Column
from pyspark.sql import functions as F

ColumnOrName = Column | str

# The characters with the Unicode White_Space property.
WHITESPACE = (
    "\t\n\v\f\r \x85\xa0\u1680\u2000\u2001\u2002\u2003\u2004\u2005\u2006\u2007\u2008\u2009"
    "\u200a\u2028\u2029\u202f\u205f\u3000"
)


def to_column(value: ColumnOrName) -> Column:
    """Convert a column name to a Column; return a Column unchanged."""
    return F.col(value) if isinstance(value, str) else value


def present(text: ColumnOrName) -> Column:
    """Return whether the text is neither null nor ''. Never null, so it is safe to negate."""
    text = to_column(text)
    return text.isNotNull() & (text != "")


def null_safe_equals(text: ColumnOrName, value: str) -> Column:
    """Test for exact equality, returning false for null so that negating it keeps null rows."""
    return to_column(text).eqNullSafe(value)


def null_to_empty(text: ColumnOrName) -> Column:
    """Replace null with ''."""
    return F.coalesce(text, F.lit(""))


def empty_to_null(text: ColumnOrName) -> Column:
    """Replace '' with null."""
    text = to_column(text)
    return F.when(text != "", text)


def null_to_zero(count: ColumnOrName) -> Column:
    """Cast a count to bigint, replacing null with 0."""
    return F.coalesce(count, F.lit(0)).cast("bigint")


def fill_null_strings(*names: str) -> list[Column]:
    """Replace null with '' in the given string columns, preserving their names."""
    return [null_to_empty(name).alias(name) for name in names]


def trim_whitespace(text: ColumnOrName) -> Column:
    """Strip leading and trailing Unicode whitespace; Spark's `trim` removes only spaces."""
    return F.btrim(text, F.lit(WHITESPACE))


def substring_before(text: ColumnOrName, delimiter: str) -> Column:
    """Return the text before the first `delimiter`, or the whole text if there is none."""
    return F.substring_index(text, delimiter, 1)


def substring_after(text: ColumnOrName, delimiter: str) -> Column:
    """Return the text after the first `delimiter`, or null if there is none."""
    position = F.instr(text, delimiter)
    return F.when(position > 0, F.substr(text, position + len(delimiter)))


def concat_distinct(values: ColumnOrName) -> Column:
    """Join an array's distinct non-empty values with ',' in code point order; '' if it has none."""
    distinct = F.array_distinct(F.array_remove(values, ""))
    return null_to_empty(F.array_join(F.sort_array(distinct), ","))


def format_counts(counts: Mapping[str, Column]) -> Column:
    """Format the positive counts, sorted by label, e.g. 'failed=1, resolved=9'."""
    parts = [
        F.when(
            counts[label] > 0,
            F.concat(F.lit(f"{label}="), counts[label].cast("string")),
        )
        for label in sorted(counts)
    ]
    return F.concat_ws(", ", *parts)


def first_matching_label(
    rules: Mapping[str, Column], otherwise: str | None = None
) -> Column:
    """Return the label of the first matching rule. A null condition counts as false."""
    (label, condition), *rest = rules.items()
    result = F.when(condition, label)
    for label, condition in rest:
        result = result.when(condition, label)
    return result.otherwise(otherwise)
