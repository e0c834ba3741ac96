"""Column expressions: text splitting, lenient number reading and the report rules."""

from tabulon.functions.numbers import (
    INTEGER_PATTERN,
    NUMBER_PATTERN,
    exact_difference,
    is_readable_number,
    read_integer,
    read_number,
)
from tabulon.functions.rules import (
    age_band,
    deviation_flag,
    full_name,
    proficiency,
    temperature_change,
)
from tabulon.functions.text import (
    clean_line,
    split_tokens,
    strip_byte_order_mark,
    strip_carriage_return,
    token_count,
)

__all__ = [
    "INTEGER_PATTERN",
    "NUMBER_PATTERN",
    "age_band",
    "clean_line",
    "deviation_flag",
    "exact_difference",
    "full_name",
    "is_readable_number",
    "proficiency",
    "read_integer",
    "read_number",
    "split_tokens",
    "strip_byte_order_mark",
    "strip_carriage_return",
    "temperature_change",
    "token_count",
]
