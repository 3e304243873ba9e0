"""Define a bulk resolve request: the alerts to select and the actions to apply."""

import re
from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from watchfloor.errors import InvalidRequest
from watchfloor.plans.alerts.clauses import Clause, filter_condition
from watchfloor.plans.alerts.fields import DEFAULT_FIELDS

RESOLVED = "RESOLVED"
SCOPE_ID_COLUMNS = {"ACCOUNT": "account_id", "SITE": "site_id", "GROUP": "group_id"}
# Format of the console's status and verdict values.
ENUM_PATTERN = "[A-Za-z_][A-Za-z0-9_]*"


@dataclass(frozen=True)
class ResolveRequest:
    """A bulk resolve request, validated on construction.

    Targets the given `scope_ids`, or all existing scopes of its type if `every_scope` is set. A
    request without clauses matches every alert in scope, so it must opt in with `match_all`.
    """

    scope_type: str
    scope_ids: Sequence[str] = ()
    every_scope: bool = False
    clauses: Sequence[Clause] = ()
    match_all: bool = False
    status: str | None = None
    verdict: str | None = None
    note: str | None = None
    fields: Sequence[str] = DEFAULT_FIELDS
    batch_size: int = 250

    def __post_init__(self) -> None:
        enum_values = [value for value in (self.status, self.verdict) if value]
        requirements = {
            "a scope type of ACCOUNT, SITE or GROUP": self.scope_type
            in SCOPE_ID_COLUMNS,
            "either scope ids or every-scope": bool(self.scope_ids) != self.every_scope,
            "a batch size of at least 1": self.batch_size >= 1,
            f"a status and verdict like {ENUM_PATTERN}": all(
                re.fullmatch(ENUM_PATTERN, value) for value in enum_values
            ),
            "a filter, or match-all to confirm that there is none": self.clauses
            or self.match_all,
            "an action: a status, a verdict or a note": enum_values or self.note,
            "the field id": "id" in self.fields,
        }
        unmet = [
            description for description, is_met in requirements.items() if not is_met
        ]
        if unmet:
            raise InvalidRequest(f"a bulk resolve needs {'; and '.join(unmet)}")

    def match(self, alerts: DataFrame, scopes: DataFrame | None = None) -> DataFrame:
        """Return the in-scope alerts that match all clauses. `every_scope` requires `scopes`."""
        scope_col = SCOPE_ID_COLUMNS[self.scope_type]
        filtered = alerts.filter(filter_condition(self.clauses))
        if not self.every_scope:
            return filtered.filter(F.col(scope_col).isin(list(self.scope_ids)))
        if scopes is None:
            raise InvalidRequest("every-scope needs the scopes table")
        targets = scopes.filter(F.col("scope_type") == self.scope_type)
        return filtered.join(
            targets, filtered[scope_col] == targets["scope_id"], "left_semi"
        )

    def describe(self) -> dict:
        """Serialize the request to the dict format used in manifests."""
        actions = {"status": self.status, "verdict": self.verdict, "note": self.note}
        return {
            "scope": {
                "scopeType": self.scope_type,
                "scopeIds": list(self.scope_ids),
                "everyScope": self.every_scope,
            },
            "filters": list(self.clauses),
            "actions": {name: value for name, value in actions.items() if value},
            "fields": list(self.fields),
            "batchSize": self.batch_size,
        }


def dry_run_outcome(status: Column) -> Column:
    """Build the dry-run outcome label for the target `status`, or 'would-act' if it is null."""
    verb = F.when(status == RESOLVED, "resolve").otherwise(F.lower(status))
    return F.concat(F.lit("would-"), F.coalesce(verb, F.lit("act"))).alias("outcome")
