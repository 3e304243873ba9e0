"""Clause files as data: flat lists of steps, which one fixed expression runs on any alert.

A step is a clause with a label, and the labels to go on at if it holds and if it doesn't. Those
jumps stand for the groups and negations. They only lead forward, so one pass folds any nesting.
"""

import json
import sys
from collections.abc import Iterator, Sequence
from itertools import count

import pyarrow as pa
from pyspark import cloudpickle
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from watchfloor import errors
from watchfloor.errors import InvalidRequest
from watchfloor.plans.alerts import clauses
from watchfloor.plans.alerts.clauses import (
    FILTER_COLUMNS,
    TEXT_OPERATORS,
    Clause,
    ClauseGroup,
    parse_clause_file,
    parse_node,
)
from watchfloor.plans.alerts.fields import FIELD_COLUMNS

# Task code travels with each job, so executors need no copy of this package.
for _module in (errors, clauses, sys.modules[__name__]):
    cloudpickle.register_pickle_by_value(_module)

_FIRST, _SELECTED, _REJECTED = 0, -1, -2
_FILE_SCHEMA = (
    "detail string, steps array<struct<label int, if_true int, if_false int, field string, "
    "operator string, value string, values array<string>, start long, end long>>"
)


def flatten_files(files: DataFrame) -> DataFrame:
    """For each (file_key, text) its `file_key`, and its `steps` or the `detail` of its fault."""
    flat = files.mapInArrow(_flatten_batches, "file_key string, flat string")
    parsed = flat.withColumn(
        "flat", F.from_json("flat", _FILE_SCHEMA, {"mode": "FAILFAST"})
    )
    return parsed.select("file_key", "flat.*")


def evaluate_steps(steps: Column) -> Column:
    """Whether the alert in this row is selected by the steps of a file."""

    def follow(label: Column, step: Column) -> Column:
        skipped = F.when(step["label"] != label, label)
        return skipped.when(_evaluate_step(step), step["if_true"]).otherwise(
            step["if_false"]
        )

    return F.aggregate(steps, F.lit(_FIRST), follow) != _REJECTED


def _evaluate_step(step: Column) -> Column:
    def pick(key: str, choices: dict[str, Column]) -> Column:
        (name, value), *others = choices.items()
        chosen = F.when(step[key] == name, value)
        for name, value in others:
            chosen = chosen.when(step[key] == name, value)
        return chosen

    def fits(text: Column) -> Column:
        tests = {
            name: test(text, step["value"])
            for name, test in TEXT_OPERATORS.items()
            if name != "stringIn"
        }
        return pick(
            "operator", tests | {"stringIn": F.array_contains(step["values"], text)}
        )

    texts = {field: F.array(name) for field, name in FILTER_COLUMNS.items()}
    has_text = F.exists(pick("field", texts | {"notes": F.col("notes")}), fits)
    detected = F.col(FIELD_COLUMNS["detectedAt"])
    start = F.timestamp_millis(step["start"])
    end = F.timestamp_millis(step["end"])
    in_range = (start.isNull() | (detected >= start)) & (
        end.isNull() | (detected < end)
    )
    return F.when(step["operator"] == "dateTimeRange", in_range).otherwise(has_text)


def _flatten_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    def flatten(text: str) -> str:
        try:
            return json.dumps({"steps": list(_compile_steps(parse_clause_file(text)))})
        except InvalidRequest as error:
            return json.dumps({"detail": str(error)})

    for batch in batches:
        flat = pa.array(map(flatten, batch["text"].to_pylist()), pa.string())
        yield pa.record_batch({"file_key": batch["file_key"], "flat": flat})


def _compile_steps(nodes: Sequence[Clause]) -> Iterator[dict]:
    """The clauses in the order written; a group's label is that of its first clause."""
    unused = count(_FIRST + 1)
    pending = [({"and": nodes}, _FIRST, _SELECTED, _REJECTED)] if nodes else []
    while pending:
        written, label, if_true, if_false = pending.pop()
        node = parse_node(written)
        if isinstance(node, ClauseGroup):
            later = [next(unused) for _ in node.members[1:]]
            jumps = [
                (to, if_false) if node.needs_all else (if_true, to) for to in later
            ]
            members = zip(node.members, [label, *later], [*jumps, (if_true, if_false)])
            pending += reversed([(member, own, *jump) for member, own, jump in members])
        else:
            yield {
                "label": label,
                "if_true": if_false if node.negated else if_true,
                "if_false": if_true if node.negated else if_false,
                "field": node.field,
                "operator": node.operator,
                **node.operand,
            }
