"""Half-open time windows in epoch milliseconds, used as job parameters."""

from __future__ import annotations

from dataclasses import dataclass
from datetime import datetime, timedelta, timezone

from watchfloor.errors import InvalidRequest

MINUTE_MS = 60_000
HOUR_MS = 60 * MINUTE_MS

_EPOCH = datetime(1970, 1, 1, tzinfo=timezone.utc)
_MILLISECOND = timedelta(milliseconds=1)


def parse_bound(text: str) -> int:
    """Parse an ISO 8601 date or datetime to epoch milliseconds; the offset defaults to UTC."""
    try:
        parsed = datetime.fromisoformat(text.strip())
    except ValueError as error:
        raise InvalidRequest(
            f"{text!r} is not an ISO 8601 date or date-time"
        ) from error
    return (
        parsed.replace(tzinfo=parsed.tzinfo or timezone.utc) - _EPOCH
    ) // _MILLISECOND


def to_datetime(epoch_ms: int) -> datetime:
    """Convert epoch milliseconds to a UTC datetime."""
    return _EPOCH + epoch_ms * _MILLISECOND


def format_utc_stamp(epoch_ms: int) -> str:
    """Format epoch milliseconds as a path-safe UTC timestamp, such as 20260302T090700Z."""
    return f"{to_datetime(epoch_ms):%Y%m%dT%H%M%SZ}"


@dataclass(frozen=True, order=True)
class TimeWindow:
    """A non-empty, half-open time interval: `[start_ms, end_ms)`."""

    start_ms: int
    end_ms: int

    def __post_init__(self) -> None:
        if self.start_ms >= self.end_ms:
            raise InvalidRequest(
                f"empty window: {self.start_ms} ms to {self.end_ms} ms"
            )

    @classmethod
    def between(cls, start: str, end: str) -> TimeWindow:
        """Create a window from two ISO 8601 bounds."""
        return cls(parse_bound(start), parse_bound(end))

    @classmethod
    def ending(cls, end_ms: int, minutes: float) -> TimeWindow:
        """Create a window of the given duration that ends at `end_ms`."""
        return cls(end_ms - round(minutes * MINUTE_MS), end_ms)

    @property
    def minutes(self) -> int:
        """The duration in minutes, rounded up."""
        return -((self.start_ms - self.end_ms) // MINUTE_MS)

    def slices(self, minutes: int) -> list[TimeWindow]:
        """Split the window into consecutive slices, oldest first; the last may be shorter."""
        slice_ms = minutes * MINUTE_MS
        starts = range(self.start_ms, self.end_ms, slice_ms)
        return [
            TimeWindow(start, min(start + slice_ms, self.end_ms)) for start in starts
        ]

    def describe(self) -> dict:
        """Return the window bounds in manifest format."""
        return {
            "startMs": self.start_ms,
            "endMs": self.end_ms,
            "startUtc": to_datetime(self.start_ms).isoformat(),
            "endUtc": to_datetime(self.end_ms).isoformat(),
        }


ALL_TIME = TimeWindow.between("0001-01-01", "9999-12-31T23:59:59.999")
