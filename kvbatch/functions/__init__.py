"""Column expressions shared by the operators and jobs."""

from kvbatch.functions.kv import (
    bracket,
    first_segment,
    hash_part,
    int_key_reason,
    split_key_value,
    strict_int,
)

__all__ = [
    "bracket",
    "first_segment",
    "hash_part",
    "int_key_reason",
    "split_key_value",
    "strict_int",
]
