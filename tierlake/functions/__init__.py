"""Column expressions used by the operators: name keys, lenient number parsing, labels."""

from tierlake.functions.columns import bucket_label, lenient_decimal, normalize_key, to_col

__all__ = ["bucket_label", "lenient_decimal", "normalize_key", "to_col"]
