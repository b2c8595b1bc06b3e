"""Keyword, vector and hybrid (rank fusion) search over the findings."""
