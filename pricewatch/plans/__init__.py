"""Whole jobs: read inputs, chain operators, write outputs."""
