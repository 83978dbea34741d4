"""Column expressions shared by the jobs.  All are built-in Spark expressions,
so they run inside whole-stage code generation with no Python in the hot path."""
from keywise.functions.numbers import finite_or_null, nan_to_null, parse_decimal, threshold_label
from keywise.functions.text import (
    capitalize_first,
    field,
    longest_token,
    non_empty_tokens,
    raw_tagged_parts,
    split_fields,
    tagged_parts,
    token_hits,
    trim_space,
)

__all__ = [
    "finite_or_null",
    "nan_to_null",
    "parse_decimal",
    "threshold_label",
    "capitalize_first",
    "field",
    "longest_token",
    "non_empty_tokens",
    "raw_tagged_parts",
    "split_fields",
    "tagged_parts",
    "token_hits",
    "trim_space",
]
