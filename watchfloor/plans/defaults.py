"""Default reporting day for the predefined queries."""

from watchfloor.windows import TimeWindow

REPORT_DAY = TimeWindow.between("2026-03-02", "2026-03-03")
