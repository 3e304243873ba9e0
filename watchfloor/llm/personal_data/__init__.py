"""Find and redact personal data, with built-in functions only."""
