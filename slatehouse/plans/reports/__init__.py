"""Exact and approximate reports over the star schema."""
