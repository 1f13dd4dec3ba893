"""Composite jobs: the neighbourhood panel built from the operators."""
