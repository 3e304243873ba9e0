"""Container report: each container event enriched with its node's process count."""
