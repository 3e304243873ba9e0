"""Strict JSON parsing on top of `from_json`, and JSON rendering for flat reports."""

import uuid

from pyspark.sql import Column
from pyspark.sql import functions as F

from watchfloor.functions.text import ColumnOrName, to_column

# Randomized so that the input cannot collide with or spoof the wrapper key.
_WRAPPER_KEY = f"frame_{uuid.uuid4().hex}"
_STRICT_JSON_OPTIONS = {
    "allowSingleQuotes": "false",
    "allowNonNumericNumbers": "false",
    "columnNameOfCorruptRecord": "malformed",
}

# Matches from the end of the previous match to the next number, skipping string literals.
# Possessive quantifiers keep matching linear and non-recursive for input of any length.
_NEXT_NUMBER = (
    r'\G((?:[^"\d-]++|"(?:[^"\\]++|\\.)*+")*+)'
    r"(-?(?:0|[1-9]\d*+)(?:\.\d++)?(?:[eE][+-]?\d++)?)(?=\s*+[,\]}])"
)
# Cells encoding non-finite numbers, which JSON can't represent. Quotes inside string literals are
# escaped, so neither pattern can match there.
_INFINITE_CELL = r'\{\s*"special"\s*:\s*"(?:\+|(-))infinity"\s*\}'
_NAN_CELL = r'\{\s*"special"\s*:\s*"NaN"\s*\}'


def parse_json_strict(text: ColumnOrName, schema: str) -> Column:
    """Parse text as exactly one JSON value of type `schema`, returning null for anything else.

    `from_json` alone ignores trailing content and returns partial results for truncated input.
    Wrapping the text as the first of exactly two members of an object makes both cases errors.
    """
    wrapped = F.concat(
        F.lit(f'{{"{_WRAPPER_KEY}":{{"value":'),
        text,
        F.lit(f',"{_WRAPPER_KEY}":null}}}}'),
    )
    parsed = F.from_json(
        wrapped,
        f"{_WRAPPER_KEY} map<string, {schema}>, malformed string",
        _STRICT_JSON_OPTIONS,
    )

    def unwrap(document: Column) -> Column:
        has_expected_keys = F.map_keys(document[_WRAPPER_KEY]) == F.lit(
            ["value", _WRAPPER_KEY]
        )
        return F.when(
            has_expected_keys & document["malformed"].isNull(),
            document[_WRAPPER_KEY]["value"],
        )

    # Bind the result to a lambda variable so the text is parsed once rather than three times.
    return F.transform(F.array(parsed), unwrap)[0]


def stringify_cells(text: ColumnOrName) -> Column:
    """Rewrite the numeric cells in JSON text as strings in their report display format.

    Numbers keep their original digits (the parser would turn 1.50 into 1.5), and non-finite
    cells become Infinity, -Infinity and NaN. Malformed input stays malformed.
    """
    inf_replaced = F.regexp_replace(text, _INFINITE_CELL, '"$1Infinity"')
    normalized = F.when(
        to_column(text).contains('"special"'),
        F.regexp_replace(inf_replaced, _NAN_CELL, '"NaN"'),
    )
    return F.regexp_replace(F.coalesce(normalized, text), _NEXT_NUMBER, '$1"$2"')


def json_type(value: ColumnOrName) -> Column:
    """Return the JSON type of a variant: string, number, boolean, object, array or null."""
    type_name = F.lower(F.substring_index(F.schema_of_variant(value), "<", 1))
    return (
        F.when(type_name.isNull() | (type_name == "void"), "null")
        .when(type_name.isin("string", "boolean", "object", "array"), type_name)
        .otherwise("number")
    )


def to_json_cell(value: ColumnOrName) -> Column:
    """Serialize a struct, array or map to JSON, keeping null fields."""
    return F.to_json(value, {"ignoreNullFields": "false", "timeZone": "UTC"})
