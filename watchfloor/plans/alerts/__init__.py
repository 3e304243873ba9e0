"""Alert jobs: detect alert floods, match alerts by scope and filter, and resolve them in bulk."""
