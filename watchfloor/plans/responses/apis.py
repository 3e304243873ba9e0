"""Response schemas, error checks and pagination rules for each API."""

from abc import ABC, abstractmethod
from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F

from watchfloor.functions.arrays import is_non_empty, null_to_empty_array
from watchfloor.functions.events import DETAIL_COLUMNS, SOURCE_FIELD_NAMES
from watchfloor.functions.text import null_safe_equals, first_matching_label, present

JOIN_KEY = SOURCE_FIELD_NAMES["agent_uuid"]
COUNT_COLUMN = SOURCE_FIELD_NAMES["event_count"]
DETAIL_FIELDS = {name: SOURCE_FIELD_NAMES[name] for name in DETAIL_COLUMNS}

# Maps each blocklist column to its field name in the console API.
ENTRY_FIELDS = {
    "entry_id": "id",
    "entry_type": "type",
    "sha1_value": "value",
    "sha256_value": "sha256Value",
    "os_type": "osType",
    "scope_id": "scopeId",
    "scope_path": "scopePath",
    "scope_name": "scopeName",
    "entry_source": "source",
    "description": "description",
    "created_at": "createdAt",
    "user_name": "userName",
}


def _format_schema_fields(names: Sequence[str], data_type: str) -> str:
    return ", ".join(f"`{name}` {data_type}" for name in names)


class Api(ABC):
    """Schema and parsing rules for one API's responses. Methods take the parsed body.

    `body_type` has an `{item}` placeholder so jobs that only count items can avoid fully
    deserializing them.
    """

    body_type: str
    item_type: str
    skipped_item_type = "struct<_unread string>"

    @abstractmethod
    def problem(self, body: Column) -> Column:
        """Return the rejection reason for a well-formed body, or null if it is valid."""

    @abstractmethod
    def items(self, body: Column) -> Column:
        """Return the array of rows, events, edges or entries."""

    def next_cursor(self, body: Column) -> Column:
        """Return the cursor for the next page."""
        return F.lit(None).cast("string")

    def has_more(self, body: Column) -> Column:
        """Return whether another page is expected."""
        return present(self.next_cursor(body))


class TableApi(Api):
    """Unpaginated responses with a header and rows. Only `omittedEvents` indicates truncation."""

    body_type = """struct<status string, columns array<struct<name string>>, values array<{item}>,
        omittedEvents string>"""
    item_type = skipped_item_type = "array<string>"

    def __init__(self, required_columns: Sequence[str]) -> None:
        self._required = list(required_columns)

    def problem(self, body: Column) -> Column:
        missing_cols = F.array_except(
            F.lit(self._required), null_to_empty_array(body["columns"]["name"])
        )
        is_error = ~null_safe_equals(body["status"], "success")
        return first_matching_label(
            {"error-status": is_error, "missing-column": is_non_empty(missing_cols)}
        )

    def items(self, body: Column) -> Column:
        return body["values"]

    @staticmethod
    def omitted_rows(body: Column) -> Column:
        """Return the number of rows the service omitted, or 0 if the response is not truncated."""
        return F.greatest(body["omittedEvents"].try_cast("double"), F.lit(0.0))


class EventApi(Api):
    """Paginated events. A token may follow the last event, so only an empty page ends pagination.

    Top-level event fields are parsed as variants to distinguish null from missing fields.
    """

    body_type = "struct<status string, matches array<{item}>, continuationToken string>"

    def __init__(self, fields: Sequence[str]) -> None:
        attributes = f"attributes struct<{_format_schema_fields(fields, 'string')}>"
        self.item_type = (
            f"struct<{_format_schema_fields(fields, 'variant')}, {attributes}>"
        )

    def problem(self, body: Column) -> Column:
        return F.when(body["status"].startswith("error"), "error-status")

    def items(self, body: Column) -> Column:
        return body["matches"]

    def next_cursor(self, body: Column) -> Column:
        return body["continuationToken"]

    def has_more(self, body: Column) -> Column:
        return is_non_empty(self.items(body))


class AlertApi(Api):
    """GraphQL connection pages of alerts. Nodes are maps to distinguish null from missing fields."""

    body_type = """struct<errors array<string>, data struct<alerts struct<
        pageInfo struct<hasNextPage boolean, endCursor string>, edges array<{item}>>>>"""
    item_type = "struct<node map<string, string>>"

    def problem(self, body: Column) -> Column:
        return first_matching_label(
            {
                "api-errors": is_non_empty(body["errors"]),
                "no-data": body["data"].isNull(),
            }
        )

    def items(self, body: Column) -> Column:
        return body["data"]["alerts"]["edges"]

    def next_cursor(self, body: Column) -> Column:
        return body["data"]["alerts"]["pageInfo"]["endCursor"]

    def has_more(self, body: Column) -> Column:
        return body["data"]["alerts"]["pageInfo"]["hasNextPage"].eqNullSafe(True)


class ListApi(Api):
    """Cursor-paginated lists of flat items whose fields are all strings."""

    body_type = """struct<errors array<string>, data array<{item}>,
        pagination struct<nextCursor string>>"""

    def __init__(self, fields: Sequence[str]) -> None:
        self.item_type = f"struct<{_format_schema_fields(fields, 'string')}>"

    def problem(self, body: Column) -> Column:
        return F.when(is_non_empty(body["errors"]), "api-errors")

    def items(self, body: Column) -> Column:
        return body["data"]

    def next_cursor(self, body: Column) -> Column:
        return body["pagination"]["nextCursor"]


APIS: dict[str, Api] = {
    "counts": TableApi([JOIN_KEY, COUNT_COLUMN]),
    "detail": TableApi([JOIN_KEY]),
    "events": EventApi(list(DETAIL_FIELDS.values())),
    "alerts": AlertApi(),
    "blocklist": ListApi(list(ENTRY_FIELDS.values())),
    "indicators": ListApi(["value", "type", "source", "name"]),
}
PAGED_KINDS = [kind for kind, api in APIS.items() if not isinstance(api, TableApi)]
