"""Validate landed API responses and transform their raw JSON into reports and table updates."""
