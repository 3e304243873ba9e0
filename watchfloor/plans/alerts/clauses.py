"""Alert filters. A filter is a list of clauses combined with AND, as in this clause file:

    [{"fieldId": "status", "stringEqual": {"value": "NEW"}},
     {"or": [{"fieldId": "severity", "stringIn": {"values": ["Low", "Info"]}},
             {"fieldId": "name", "match": {"value": "logon"}, "isNegated": true}]}]

A null field never matches an operator, so it always matches a negated one. `notes` matches if any
note does. `match` is case-insensitive, and `dateTimeRange` is start-inclusive and end-exclusive.
Bulk actions cannot be undone, so anything unexpected in a clause is rejected rather than ignored.
"""

import json
import operator
from collections.abc import Callable, Mapping, Sequence
from functools import reduce
from typing import NamedTuple

from pyspark.sql import Column
from pyspark.sql import functions as F

from watchfloor.errors import InvalidRequest
from watchfloor.plans.alerts.fields import FIELD_COLUMNS, TEXT_FIELD_COLUMNS
from watchfloor.windows import ALL_TIME

Clause = Mapping[str, object]

# Maps each field that supports text operators to its column.
FILTER_COLUMNS = TEXT_FIELD_COLUMNS | {
    name: name
    for name in (
        "account_id",
        "site_id",
        "group_id",
        "asset.agent_uuid",
        "asset.endpoint_name",
        "notes",
    )
}

# `stringIn` takes a list of `values`; the other operators take a single `value`.
TEXT_OPERATORS: dict[str, Callable[..., Column]] = {
    "stringEqual": lambda text, value: text == value,
    "stringIn": lambda text, values: text.isin(values),
    "stringStartsWith": lambda text, value: text.startswith(value),
    "stringEndsWith": lambda text, value: text.endswith(value),
    "match": lambda text, value: F.lower(text).contains(F.lower(F.lit(value))),
}


class ClauseGroup(NamedTuple):
    """Clauses combined with AND if `needs_all` is true, otherwise with OR."""

    needs_all: bool
    members: Sequence[Clause]


class Comparison(NamedTuple):
    """A validated clause. `operand` holds `value`, `values`, or `start`/`end` in epoch ms."""

    field: str
    operator: str
    operand: dict
    negated: bool


def equality_clause(field: str, value: str) -> Clause:
    """Build a clause that matches when `field` equals `value` exactly."""
    return {"fieldId": field, "stringEqual": {"value": value}}


def parse_shorthand(text: str) -> Clause:
    """Parse 'field=value' into an equality clause, trimming the field but not the value."""
    field, separator, value = text.partition("=")
    if not (separator and field.strip()):
        raise InvalidRequest(f"the filter {text!r} is not of the form field=value")
    return equality_clause(field.strip(), value)


def parse_clause_file(text: str) -> list[Clause]:
    """Parse the JSON contents of a clause file into a list of clauses."""
    try:
        clauses = json.loads(text)
    except (ValueError, RecursionError) as error:
        raise InvalidRequest(f"the clause file is not JSON: {error}") from error
    if not isinstance(clauses, list):
        raise InvalidRequest("a clause file must hold a JSON array of clauses")
    return clauses


def filter_condition(clauses: Sequence[Clause]) -> Column:
    """Build a filter condition for the alerts table by combining all clauses with AND."""
    return reduce(operator.and_, map(_clause_condition, clauses), F.lit(True))


def parse_node(clause: Clause) -> ClauseGroup | Comparison:
    """Parse and validate a single filter node without recursing into group members."""
    match clause:
        case {"and": [_, *_] as members, **others} if not others:
            return ClauseGroup(True, members)
        case {"or": [_, *_] as members, **others} if not others:
            return ClauseGroup(False, members)
        case {"fieldId": str(field), **others}:
            negated = others.pop("isNegated", False)
            if not isinstance(negated, bool):
                raise InvalidRequest(
                    f"isNegated must be true or false, not {negated!r}"
                )
            if len(others) != 1:
                raise InvalidRequest(
                    f"the clause on {field} needs exactly one operator"
                )
            name, operand = others.popitem()
            return Comparison(
                field, name, _validate_operand(field, name, operand), negated
            )
    raise InvalidRequest(
        f"neither a clause nor a group of one or more clauses: {clause!r:.200}"
    )


def _clause_condition(clause: Clause) -> Column:
    node = parse_node(clause)
    if isinstance(node, ClauseGroup):
        combine = operator.and_ if node.needs_all else operator.or_
        return reduce(combine, map(_clause_condition, node.members))
    condition = _field_condition(node.field, node.operator, node.operand)
    return ~condition.eqNullSafe(True) if node.negated else condition


def _field_condition(field: str, name: str, operand: dict) -> Column:
    if name == "dateTimeRange":
        timestamp = F.col(FIELD_COLUMNS[field])
        ops = {"start": operator.ge, "end": operator.lt}
        checks = (
            ops[key](timestamp, F.timestamp_millis(F.lit(ms)))
            for key, ms in operand.items()
        )
        return reduce(operator.and_, checks)
    predicate, [filter_value] = TEXT_OPERATORS[name], operand.values()
    if field == "notes":
        return F.exists(field, lambda note: predicate(note, filter_value))
    return predicate(F.col(FILTER_COLUMNS[field]), filter_value)


def _validate_operand(field: str, name: str, operand: object) -> dict:
    if (field, name) == ("detectedAt", "dateTimeRange"):
        return _parse_time_range(operand)
    if field not in FILTER_COLUMNS or name not in TEXT_OPERATORS:
        raise InvalidRequest(
            f"cannot apply {name} to {field}: the fields {', '.join(FILTER_COLUMNS)} take "
            f"{', '.join(TEXT_OPERATORS)}, and detectedAt takes dateTimeRange"
        )
    return _parse_text_operand(name, operand)


def _parse_text_operand(name: str, operand: object) -> dict:
    match name == "stringIn", operand:
        case True, {"values": list(values), **others} if not others:
            if all(isinstance(value, str) for value in values):
                return {"values": values}
        case False, {"value": str(value), **others} if not others:
            return {"value": value}
    raise InvalidRequest(f"{name} can't take {operand!r:.200}")


def _parse_time_range(bounds: object) -> dict:
    items = bounds.items() if isinstance(bounds, dict) else ()
    if not items or not all(
        key in ("start", "end") and type(ms) is int for key, ms in items
    ):
        raise InvalidRequest(
            f"dateTimeRange takes a start or end in epoch ms, not {bounds!r:.200}"
        )
    return {
        key: min(max(ms, ALL_TIME.start_ms), ALL_TIME.end_ms + 1) for key, ms in items
    }
