"""Column expressions shared by the operators (all JVM-side built-ins)."""

from recflow.functions.columns import (
    cosine,
    dot,
    genre_list,
    hash_unit,
    hash_u32,
    l2_norm,
    parse_decimal_text,
    parse_whole_text,
    round6,
    tconst_of,
    word_tokens,
)

__all__ = [
    "cosine",
    "dot",
    "genre_list",
    "hash_unit",
    "hash_u32",
    "l2_norm",
    "parse_decimal_text",
    "parse_whole_text",
    "round6",
    "tconst_of",
    "word_tokens",
]
