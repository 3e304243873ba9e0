"""Approximate queries backed by bounded-size sketches, for when exact results aren't required."""
