"""Outbox of planned alert actions and blocklist changes, batched for sending to the console."""
