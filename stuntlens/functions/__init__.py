"""Column expressions shared by the operators. All run inside the JVM (no Python UDFs)."""
from stuntlens.functions.calendar import MONTH_NAMES, STAMP_PATTERN, month_name, stamp_parts
from stuntlens.functions.cells import (
    MISSING_TOKENS, NUMBER_PATTERN, cell_value, clean_name, is_label_row, is_missing,
    is_number_text, join_key, name_key, parse_count, strip_name,
)
from stuntlens.functions.formatting import count_of, fixed, grouped_int, percent_text, truncated
from stuntlens.functions.rates import group_rate, nan_to_null, null_rate, total_rate, village_rate

__all__ = [
    "MISSING_TOKENS", "MONTH_NAMES", "NUMBER_PATTERN", "STAMP_PATTERN",
    "cell_value", "clean_name", "count_of", "fixed", "group_rate", "grouped_int",
    "is_label_row", "is_missing", "is_number_text", "join_key",
    "month_name", "name_key", "nan_to_null", "null_rate", "parse_count",
    "percent_text", "stamp_parts", "strip_name",
    "total_rate", "truncated", "village_rate",
]
