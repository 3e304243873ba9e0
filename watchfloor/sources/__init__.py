"""I/O for input tables, CSV reports, manifests, persisted tables and scratch space.

Data folders are immutable and never deleted. A job that replaces data writes a new version
folder alongside the previous one, so an interrupted job cannot corrupt existing data.
"""
