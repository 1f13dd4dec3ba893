"""Readers, sinks and fixed schemas of the zone tables."""
