"""Security-operations analytics on Spark: container reports, alert triage and hash blocklists."""

__version__ = "0.1.0"
