"""Group near-duplicate documents by the similarity of their word shingle sets."""
