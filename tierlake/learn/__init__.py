"""Spark ML side: reproducible splits, the model chain, tuning, registry and scoring."""
