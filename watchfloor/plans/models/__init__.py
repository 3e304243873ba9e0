"""Spark ML models that predict missing analyst verdicts and endpoint types."""
